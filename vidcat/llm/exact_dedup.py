"""Exact duplicates by a distributed content sort.

Texts are range-partitioned on sampled splitters over a short prefix, their
SHA-256 and their id, and sorted outside memory within each partition, so
equal texts lie next to each other.  Each row is then compared in full with
the row before it.  The id is part of the sort key: a text that fills a third
of the table is split over as many partitions as any other third.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidcat.sources.scratch import ScratchTable

PREFIX_CHARS = 16


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark each row whose whole text equals that of the row before, rows that also repeat its id, and number the runs."""
    before, run = None, 0
    part = TaskContext.get().partitionId()
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        own = table.select(["_text", "_sha", "_id"])
        head = before if before is not None else own.slice(0, 1)
        previous = pa.concat_tables([head, own.slice(0, own.num_rows - 1)])
        same = {c: pc.equal(own[c], previous[c]).combine_chunks() for c in ("_text", "_sha")}
        same_id = pc.or_kleene(pc.equal(own["_id"], previous["_id"]), pc.and_(pc.is_null(own["_id"]), pc.is_null(previous["_id"])))
        if pc.any(pc.and_(same["_sha"], pc.invert(same["_text"]))).as_py():
            raise ValueError("two different texts have one SHA-256")
        first = pa.array([before is None] + [False] * (own.num_rows - 1))
        copy = pc.and_(same["_text"], pc.invert(first))
        before = own.slice(own.num_rows - 1, 1)
        out = table.drop_columns(["_text", "_start", "_id"])
        out = out.append_column("_part", pa.array([part] * own.num_rows, pa.int32())).append_column("_first", first)
        out = out.append_column("_copy", copy).append_column("_repeat", pc.and_(copy, pc.fill_null(same_id, False)))
        runs = pc.add(pc.cumulative_sum(pc.cast(pc.invert(copy), pa.int64())), run)
        run = runs[-1].as_py()
        out = out.append_column("_run", runs)
        yield from out.combine_chunks().to_batches()


def sort_by_content(docs: DataFrame, columns: list[str], id_column: str = "doc_id", text_column: str = "text") -> ScratchTable:
    """`columns` of every row in content order, with the outcome of comparing neighbours.

    Of equal texts the row with the largest id comes first.  Added columns:
    `_sha` (SHA-256, binary), `_part` (partition), `_first` (first row of its
    partition), `_copy` (whole text equal to the row before in the partition),
    `_repeat` (a copy with the same id as well) and `_run` (number of the run
    of equal texts in the partition, from 1).
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(
        *columns, text.alias("_text"), F.unhex(F.sha2(text, 256)).alias("_sha"),
        F.substring(text, 1, PREFIX_CHARS).alias("_start"), F.col(id_column).alias("_id"),
    )
    order = [F.col("_start"), F.col("_sha"), F.col("_id").desc_nulls_last()]
    schema = T.StructType(
        [*docs.select(*columns).schema.fields, T.StructField("_sha", T.BinaryType()), T.StructField("_part", T.IntegerType())]
        + [T.StructField(c, T.BooleanType()) for c in ("_first", "_copy", "_repeat")] + [T.StructField("_run", T.LongType())]
    )
    compared = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours, schema)
    return ScratchTable(compared, "content-order")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when all their bytes are; a null text counts as empty.  Of
    equal texts the row with the largest id stays, and just one if that id is
    repeated.  A null id is smaller than any other; if every row of a group
    lacks one, `keep_id` is null and one row stays.  Groups are the runs that
    comparing neighbours finds, so no task holds more of a group than its own
    part of the sorted texts.
    """
    rows = sort_by_content(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), ["doc_id"]).df
    runs = rows.groupBy("_part", "_run").agg(F.max("doc_id").alias("top"), F.count("*").alias("size"), F.min("_sha").alias("_text"))
    # Only a partition's first and last run can go on in another one: two rows per partition decide that.
    ends = runs.groupBy("_part").agg(F.max("_run").alias("_last"))
    outer = runs.join(F.broadcast(ends), "_part").filter("_run = 1 OR _run = _last")
    crossing = outer.groupBy("_text").agg(F.max("top").alias("all_top"), F.sum("size").alias("all_size"), F.count("*").alias("n")).filter("n > 1")
    crossing = crossing.select(F.col("_text").alias("_sha"), "all_top", "all_size")
    found = rows.join(runs.filter("size > 1").drop("_text"), ["_part", "_run"], "left").join(F.broadcast(crossing), "_sha", "left")
    size = F.coalesce("all_size", "size", F.lit(1)).cast("long")
    keep = F.when(size == 1, F.col("doc_id")).when(F.col("all_size").isNotNull(), F.col("all_top")).otherwise(F.col("top"))
    return found.select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep) & ~F.col("_repeat")).alias("kept"), F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` with one row of each text, the one with the largest id; all columns stay as they are.

    A run of equal texts can cross partitions.  The first row of a partition
    goes if an earlier partition ended with the same text: one row per
    partition decides that, and no group is ever gathered.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    of = dict(zip(docs.columns, names, strict=True))
    rows = sort_by_content(plain, names, of[id_column], of[text_column]).df
    runs = rows.filter("NOT _copy").select("_part", "_sha")
    heads = rows.filter("_first").select("_sha").distinct()
    starts = runs.join(F.broadcast(heads), "_sha", "left_semi").groupBy("_sha").agg(F.min("_part").alias("_from"))
    kept = rows.filter("NOT _copy").join(F.broadcast(starts), "_sha", "left").filter("_from IS NULL OR _part = _from")
    return kept.select(*names).toDF(*docs.columns)
