"""Phrases whose words occur together more often than apart.

Prefix-free parsing: a text is cut wherever the last words seen hash to a
trigger, and neighbouring chunks share those words.  The cuts depend on the
words alone, so copied passages give the same chunks wherever they stand, and
Spark keeps one of each with its number of occurrences.  Word sequences are
then counted inside distinct chunks and weighted; one that starts in the
shared words belongs to the next chunk, so none counts twice.

Sequences of one to four words are counted length by length.  A longer one can
only be frequent if both sequences that it is made of are, which a bit table
of fixed size tells for most others; it never turns a frequent one away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidcat.sources.scratch import ScratchTable

LONGEST = 4
OVERLAP = LONGEST - 1
# One window of words in so many ends a chunk.
TRIGGER = 32
LEAST_COUNT = 30
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

# Stands for any punctuation; no word can hold it.
BREAK = "."
_BREAKS = "[.,;:!?\n-\r]+"
TABLE_BITS = 26
BATCH_BYTES = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about BATCH_BYTES of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
        yield batch.slice(start, end - start)


def _word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _next_hash(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash of a sequence one word longer."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _MIX + words
    return mixed ^ (mixed >> np.uint64(32))


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Words in lower case, and BREAK for punctuation; each text ends with as many breaks as chunks share words."""
    plain = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BREAKS, f" {BREAK} ")
    ended = pc.binary_join_element_wise(plain, f" {BREAK}" * OVERLAP, "")
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(ended))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for batch in batches for s in _slices(batch)):
        tokens = _tokens(part["text"])
        offsets = tokens.offsets.to_numpy().astype(np.int64) - tokens.offsets[0].as_py()
        words = tokens.flatten().dictionary_encode()
        codes = words.indices.to_numpy()
        hashes = _word_hashes(words.dictionary)[codes]
        window = hashes[:-2]
        for i in range(1, OVERLAP):
            window = _next_hash(window, hashes[i:len(hashes) - OVERLAP + 1 + i])
        # A chunk starts with each text and with each trigger inside one, and ends after the next start's window.
        last = np.zeros(len(codes), bool)
        for i in range(OVERLAP):
            last[offsets[1:] - 1 - i] = True
        inner = np.flatnonzero(window % np.uint64(TRIGGER) == 0)
        starts = np.union1d(inner[~last[inner]], offsets[:-1])
        doc = np.searchsorted(offsets, starts, "right") - 1
        following = np.append(starts[1:], len(codes))
        ends = np.where(np.append(doc[1:], -1) == doc, following + OVERLAP, offsets[doc + 1])
        sizes = ends - starts
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - starts, sizes)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.dictionary.take(pa.array(codes[taken])))
        yield pa.RecordBatch.from_arrays([part["lang"].take(pa.array(doc)), pc.binary_join(lists, " ")], ["lang", "chunk"])


def distinct_chunks(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, chunk, times): each distinct chunk of a language's texts and how often it occurs."""
    texts = docs.select(F.coalesce(lang_column, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_chunks, "lang STRING, chunk STRING").groupBy("lang", "chunk").agg(F.count("*").alias("times"))


class _Sequences:
    """The word sequences of a batch of chunks, with a hash of each that includes its language."""

    def __init__(self, batch: pa.RecordBatch, overlap: int):
        tokens = pc.split_pattern(batch["chunk"], " ")
        self.offsets = tokens.offsets.to_numpy().astype(np.int64) - tokens.offsets[0].as_py()
        words = tokens.flatten().dictionary_encode()
        self.words, self.codes = words.dictionary, words.indices.to_numpy()
        sizes = np.diff(self.offsets)
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        langs = batch["lang"].dictionary_encode()
        self.lang = _word_hashes(langs.dictionary)[langs.indices.to_numpy()][self.row]
        self.hashes = _word_hashes(self.words)[self.codes]
        breaks = pc.equal(self.words, BREAK).to_numpy(zero_copy_only=False)
        # How many words follow each other from here on, and whether a sequence may start here.
        stops = np.flatnonzero(breaks[self.codes]) if len(self.codes) else np.zeros(0, np.int64)
        ends = self.offsets[1:][self.row]
        at = np.searchsorted(stops, np.arange(len(self.codes)))
        self.room = np.minimum(np.append(stops, len(self.codes))[at], ends) - np.arange(len(self.codes))
        self.own = np.arange(len(self.codes)) < ends - overlap

    def starts(self, length: int) -> np.ndarray:
        return np.flatnonzero(self.own & (self.room >= length))

    def hash_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        value = _next_hash(self.lang[starts], self.hashes[starts])
        for i in range(1, length):
            value = _next_hash(value, self.hashes[starts + i])
        return value

    def distinct(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """One start of each distinct sequence, and which of them each start belongs to."""
        _, first, group = np.unique(self.hash_at(starts, length), return_index=True, return_inverse=True)
        parts = [self.lang, *(self.codes[i:] for i in range(length))]
        if all((p[starts] == p[starts[first[group]]]).all() for p in parts):
            return starts[first], group
        # Two sequences share a hash: compare the words themselves.
        _, first, group = np.unique(np.stack([p[starts].astype(np.uint64) for p in parts]), axis=1, return_index=True, return_inverse=True)
        return starts[first], group.ravel()

    def text_at(self, starts: np.ndarray, length: int) -> pa.Array:
        taken = self.codes[(starts[:, None] + np.arange(length)).ravel()]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1) * length, pa.int32()), self.words.take(pa.array(taken)))
        return pc.binary_join(lists, " ")


def _positions(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _count(length: int, table):
    """(lang, phrase, times) of the sequences of `length` words; the empty phrase stands for all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if table is None else table.value
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _Sequences(batch, OVERLAP)
            starts = found.starts(length)
            times = batch["times"].to_numpy()
            if bits is not None:
                for shift in (0, 1):
                    at = _positions(found.hash_at(starts + shift, length - 1))
                    starts = starts[(bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            first, group = found.distinct(starts, length)
            sums = np.zeros(len(first), np.int64)
            np.add.at(sums, group, times[found.row[starts]])
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(found.row[first])), found.text_at(first, length), pa.array(sums)], ["lang", "phrase", "times"]
            )
            if length == 1:
                words = np.bincount(found.row[starts], minlength=batch.num_rows) * times
                totals = pa.table({"lang": batch["lang"], "times": words}).group_by("lang").aggregate([("times", "sum")])
                yield pa.RecordBatch.from_arrays(
                    [totals["lang"].combine_chunks(), pa.array([""] * totals.num_rows), totals["times_sum"].combine_chunks()], ["lang", "phrase", "times"]
                )

    return counted


def _hashed(length: int):
    """The place of each phrase in the bit table, from 1."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _Sequences(pa.RecordBatch.from_arrays([batch["lang"], batch["phrase"]], ["lang", "chunk"]), 0)
                yield pa.RecordBatch.from_arrays([pa.array(_positions(found.hash_at(found.offsets[:-1], length)) + 1)], ["place"])

    return places


def _bit_table(frequent: DataFrame, length: int):
    """A broadcast table of 2^TABLE_BITS bits, one set for each frequent phrase, whatever their number."""
    places = frequent.filter("phrase <> ''").select("lang", "phrase").mapInArrow(_hashed(length), "place BIGINT")
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for row in parts.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        table[(row["part"] - 1) * len(own):row["part"] * len(own)] = own
    return frequent.sparkSession.sparkContext.broadcast(table)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, phrase, length, times) of every sequence of one to four words with at least `least` occurrences.

    The row with the empty phrase, of length 0, counts all words of a language.
    """
    chunks = ScratchTable(distinct_chunks(docs, text_column, lang_column), "chunks")
    found, table = None, None
    for length in range(1, LONGEST + 1):
        counts = chunks.df.mapInArrow(_count(length, table), "lang STRING, phrase STRING, times BIGINT")
        total = counts.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).filter((F.col("times") >= least) | (F.col("phrase") == ""))
        sized = total.withColumn("length", F.when(F.col("phrase") == "", 0).otherwise(length))
        own = ScratchTable(sized, f"phrases-{length}").df
        found = own if found is None else found.unionByName(own)
        if length < LONGEST:
            table = _bit_table(own, length)
    chunks.drop()
    return found


def _part(first: Column, last: Column) -> Column:
    """Words `first` to `last` of a phrase, from 1."""
    return F.array_join(F.slice("words", first, last - first + 1), " ")


def mine_phrases(docs: DataFrame, top: int = TOP_PHRASES, least: int = LEAST_COUNT, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The `top` strongest phrases of two to four words in each language.

    Words are whatever stands between spaces and tabs once A-Z is in lower
    case; punctuation and line ends separate them.  A phrase with `a`
    occurrences is cut in two where its parts, with `l` and `r` occurrences of
    their own, hold together least: `score` is 2,000,000 a / (l + r), rounded
    down, so a million means that neither part ever stands alone.  Phrases that
    mostly (80%) occur inside one longer phrase are left out.  `n` counts all
    words of the language.

    A null text counts as empty and a null language as `und`.  Every row
    counts, repeated ones too; other columns play no part.  An empty table
    gives no rows.
    """
    frequent = frequent_phrases(docs, least, text_column, lang_column)
    phrases = frequent.filter("length > 1").withColumn("words", F.split("phrase", " "))
    counts = frequent.filter("length BETWEEN 1 AND 3").select("lang", "phrase", "times")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "k", F.col("times").alias("a"), _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("length")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCORE_SCALE} DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.filter("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    within = inner.groupBy("lang", _part(F.col("at"), F.col("at") + F.col("size") - 1).alias("phrase")).agg(F.max("times").alias("inside"))
    free = weakest.join(within, ["lang", "phrase"], "left").filter(
        F.expr(f"inside IS NULL OR CAST(inside AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * {ABSORBED_PERCENT}")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = free.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
    words = frequent.filter("length = 0").select("lang", F.col("times").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
