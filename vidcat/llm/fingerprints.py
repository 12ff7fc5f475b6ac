"""Document fingerprints that feel edits: order MinHash in DataFrame expressions.

A text's two-word k-mers are numbered by occurrence and hashed; the least
hashes are selected, put back in text order, and each is hashed together with
the one after it.  Texts that share long stretches share most of these tuples;
texts with the same words in another order do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidcat.sources.scratch import ScratchTable

SELECTED = 64
POSITION_BITS = 24
_POSITION = (1 << POSITION_BITS) - 1
# Steps that find a repeated k-mer's occurrence number by bisection.
_STEPS = [1 << b for b in reversed(range(POSITION_BITS))]


def _kmer(x: Column) -> Column:
    return F.shiftright(x, POSITION_BITS)


def _pack(value: Column, position: Column) -> Column:
    """A hash in the high bits and a position in the low ones."""
    return F.shiftleft(_kmer(value), POSITION_BITS).bitwiseOR(position.cast("long").bitwiseAND(F.lit(_POSITION)))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column `name`: 32-bit tuple hashes of the whole text, in text order.

    A text without a word has an empty fingerprint.  Each step is a column of
    its own, so that no array is built again for each of its elements.
    """
    words, sorted_kmers = f"_{name}_words", f"_{name}_kmers"
    out = df.withColumn(words, F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != ""))
    following = F.slice(F.col(words), F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    hashed = F.zip_with(F.col(words), following, lambda a, b: F.xxhash64(a, b))
    out = out.withColumn(sorted_kmers, F.sort_array(F.transform(hashed, _pack)))

    def before(i: Column) -> Column:
        return F.get(F.col(sorted_kmers), i)

    def numbered(x: Column, i: Column) -> Column:
        def step(number: Column, add: Column) -> Column:
            at = i - number - add
            return F.when((at >= 0) & (_kmer(before(at)) == _kmer(x)), number + add).otherwise(number)

        occurrence = F.aggregate(F.array(*map(F.lit, _STEPS)), F.lit(0), step)
        first = (i == 0) | (_kmer(before(i - 1)) != _kmer(x))
        value = F.when(first, F.xxhash64(_kmer(x))).otherwise(F.xxhash64(_kmer(x), occurrence))
        return _pack(F.coalesce(value, F.lit(0)), x)

    least = F.slice(F.sort_array(F.transform(F.col(sorted_kmers), numbered)), 1, SELECTED)
    by_position = F.sort_array(F.transform(least, lambda x: F.shiftleft(x, 64 - POSITION_BITS).bitwiseOR(F.shiftrightunsigned(x, POSITION_BITS))))
    chosen = f"_{name}_chosen"
    out = out.withColumn(chosen, F.transform(by_position, lambda x: x.bitwiseAND(F.lit((1 << (64 - POSITION_BITS)) - 1))))
    after = F.slice(F.col(chosen), F.lit(2), F.greatest(F.size(chosen) - 1, F.lit(0)))
    out = out.withColumn(name, F.zip_with(F.col(chosen), after, lambda a, b: F.hash(a, b)))
    return out.drop(words, sorted_kmers, chosen)


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' tuples that both have, 0 to 1; two empty fingerprints are alike."""
    shared, union = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(shared / union)


def fingerprint_text(fingerprint: Column) -> Column:
    """The tuples as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def next_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): the id that follows in descending order; the greatest one follows the least.

    Ids are sorted by range over many tasks; one row per range links the ranges.
    """
    ids = docs.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    ranged = ScratchTable(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids").df
    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    below = F.lag("top").over(Window.orderBy("part"))
    links = tops.select("part", F.coalesce(below, F.max("top").over(Window.partitionBy())).alias("below"))
    within = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("within", within).join(F.broadcast(links), "part").select("doc_id", F.coalesce("within", "below").alias("next_id"))


def fingerprint_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it.

    The edit replaces the last half of the code points by the first as many of
    the next document's (or all it has).  Returns per row: `doc_id`, `next_id`,
    `n_chars`, `edited` (the text), and the arrays `fingerprint` and
    `edited_fingerprint`.  A null text is an empty one.  Of rows that repeat an id, the
    least text stands for the document when it is someone's next; a row without
    an id has an empty next document.
    """
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = every.filter("doc_id IS NOT NULL").repartition("doc_id")  # read by both joins, shuffled once
    follows = ScratchTable(next_ids(docs), "next-ids").df
    lengths = docs.groupBy("doc_id").agg(F.max(F.floor(F.char_length("text") / 2)).alias("half"))
    wanted = follows.join(lengths, "doc_id").select(F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"), "half")
    one_each = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    starts = one_each.join(wanted, "doc_id").select(
        F.col("for_id").alias("doc_id"), F.col("doc_id").alias("next_id"), F.expr("substring(text, 1, int(half))").alias("start")
    )
    n = F.char_length("text")
    edited = F.expr("concat(substring(text, 1, int(n_chars - floor(n_chars / 2))), coalesce(substring(start, 1, int(floor(n_chars / 2))), ''))")
    alone = every.filter("doc_id IS NULL").withColumns({"next_id": F.lit(None).cast("long"), "start": F.lit("")})
    both = texts.join(starts, "doc_id", "left").unionByName(alone).withColumn("n_chars", n.cast("long")).withColumn("edited", edited)
    printed = with_fingerprint(with_fingerprint(both, "text", "fingerprint"), "edited", "edited_fingerprint")
    return printed.select("doc_id", "next_id", "n_chars", "edited", "fingerprint", "edited_fingerprint")


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `n_chars`, `edited_sha256`, both fingerprints as text, `near_edited`, `near_next`."""
    rows = ScratchTable(fingerprint_with_edit(docs).withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited"), "fingerprints").df
    others = rows.groupBy("doc_id").agg(F.min("fingerprint").alias("other")).withColumnRenamed("doc_id", "next_id")
    near_next = F.when(F.col("other").isNull(), 0.0).otherwise(likeness(F.col("fingerprint"), F.col("other")))
    return rows.join(others, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprint_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), near_next.alias("near_next"),
    )
