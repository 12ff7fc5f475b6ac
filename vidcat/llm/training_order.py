"""Token files in training order.

Whole texts become token ids, cut into sequences of one length.  A keyed
Feistel network, with cycle-walking for a domain that is no power of four,
gives each sequence its slot: the order is random, needs no table and is the
same whenever the job runs with the same key and input files.  Ranges of
slots are written as shards of fixed-stride rows, so a reader finds any slot by
arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcat.llm.tokens import byte_encoding
from vidcat.llm.workers import give_back_memory
from vidcat.sources.scratch import ScratchTable

ID_BYTES = 2  # vocabularies of up to 65,536 ids
END_ID = 50_256
# A row is its ids and this separator, which reads as one more id, 0.
ROW_END = "\0" * ID_BYTES
MOST_TASKS = 20_000  # with more shards than this, a task writes several of them
PASSES = 4  # the shuffled ids of one pass at a time lie on disk
ROUNDS = 4


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 ... size-1, applied to each index.

    Feistel rounds permute the next power of four; a value that falls outside
    the domain is permuted again until it lies inside.
    """
    half = max(1, ceil((size - 1).bit_length() / 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << shift) | right

    out = once(index.astype(np.uint64))
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks_path: str, length: int) -> DataFrame:
    """(part, index, ids) of every sequence of `length` ids: the task that made it, its number there and its ids.

    Each task joins the ids of its documents, with END_ID after each, and cuts
    them; its last sequence is filled up with END_ID.
    """
    schema = pa.schema([("part", pa.int32()), ("index", pa.int64()), ("ids", pa.binary())])
    stride = length * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = byte_encoding(ranks_path), END_ID.to_bytes(ID_BYTES, "little")
        part, done, rest = TaskContext.get().partitionId(), 0, b""

        def rows(data: bytes) -> pa.RecordBatch:
            nonlocal done
            n = len(data) // stride
            index = np.arange(done, done + n, dtype=np.int64)
            done += n
            ids = [data[i * stride:(i + 1) * stride] for i in range(n)]
            return pa.record_batch([pa.array(np.full(n, part, np.int32)), pa.array(index), pa.array(ids, pa.binary())], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                texts = batch.slice(at, 500)["text"].to_pylist()
                data = rest + b"".join(np.array(encoding.encode_ordinary(t or ""), "<u2").tobytes() + end for t in texts)
                whole = len(data) // stride * stride
                rest = data[whole:]
                yield rows(data[:whole])
            give_back_memory()
        if rest:
            yield rows(rest + end * ((stride - len(rest)) // ID_BYTES))

    return docs.select("text").mapInArrow(cut, "part int, index long, ids binary")


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark removes the shuffle files of each query at its end, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_training_order(docs: DataFrame, path: str, ranks_path: str, length: int = 1024, key: int = 1, shard_bytes: int = 32 << 20) -> int:
    """Write the tokens of all `docs` to `path` as `shard=N` folders with one file each; returns the number of sequences.

    The n sequences fill the slots 0 ... n-1.  All shards but the last hold
    equally many, about `shard_bytes`, so slot s is row s % rows of shard
    s // rows.  A null text is an empty one; very long texts run over many
    sequences; repeated rows are written as often as they occur; an empty table
    writes no shard.  The cut sequences are stored once: that fixes their
    numbers, and a task lost later is run again from there.  They lie on disk
    beside the shuffled ids and the shards, hence the closer compression.  The
    shards are written in PASSES, each a range of slots, whose shuffled ids are
    removed before the next; `_SUCCESS` appears after the last.
    """
    cut = ScratchTable(token_sequences(docs, ranks_path, length), "token-sequences", compression="zstd")
    counts = cut.df.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").toPandas()  # one row for each task
    parts, n = counts["part"].to_numpy(), int(counts["n"].sum())
    before = counts["n"].cumsum().to_numpy() - counts["n"].to_numpy()

    @F.pandas_udf("long")
    def slot(part: pd.Series, index: pd.Series) -> pd.Series:
        return pd.Series(permute(before[np.searchsorted(parts, part.to_numpy())] + index.to_numpy(), n, key))

    rows = max(1, shard_bytes // ((length + 1) * ID_BYTES))
    shards = max(1, ceil(n / rows))
    per_task = ceil(shards / MOST_TASKS)
    per_pass = ceil(shards / PASSES)
    placed = cut.df.select(slot("part", "index").alias("slot"), F.col("ids").cast("string").alias("row"))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / rows).cast("int"))
    with _short_lived_shuffles(cut.spark):
        for first in range(0, shards, per_pass):
            own = min(per_pass, shards - first)
            chosen = placed.filter(F.col("shard").between(first, first + own - 1))
            ranges = chosen.repartitionById(ceil(own / per_task), F.floor((F.col("shard") - first) / per_task).cast("int"))
            options = {"lineSep": ROW_END, "mapreduce.fileoutputcommitter.marksuccessfuljobs": first + own == shards}
            writer = ranges.sortWithinPartitions("shard", "slot").select("shard", "row").write.partitionBy("shard").options(**options)
            writer.mode("append" if first else "error").text(path)
    cut.drop()
    return n


def read_training_order(spark: SparkSession, path: str, length: int = 1024, start: int = 0) -> DataFrame:
    """(slot, shard, row, ids) of every sequence from slot `start` on.

    Earlier shards are not opened, which is how a stopped run resumes.
    """
    stride = (length + 1) * ID_BYTES
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # no documents, no shards
        return spark.createDataFrame([], "slot long, shard int, row long, ids binary")
    full = files.filter("shard = 0").select("length").first()[0] // stride  # rows of every shard but the last

    schema = pa.schema([("slot", pa.int64()), ("shard", pa.int32()), ("row", pa.int64()), ("ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
                data = memoryview(content.as_buffer())  # shards are large: read in place
                first, n = max(0, start - shard * full), len(data) // stride
                for at in range(first, n, 4096):
                    rows = np.arange(at, min(at + 4096, n))
                    ids = pa.array([bytes(data[r * stride:(r + 1) * stride - ID_BYTES]) for r in rows], pa.binary())
                    yield pa.record_batch([pa.array(shard * full + rows), pa.array(np.full(len(rows), shard, np.int32)), pa.array(rows), ids], schema=schema)
                data = content = None
            del batch
            give_back_memory()

    wanted = files.filter(F.col("shard") >= start // full).select("shard", "content")
    return wanted.mapInArrow(unpack, "slot long, shard int, row long, ids binary")
