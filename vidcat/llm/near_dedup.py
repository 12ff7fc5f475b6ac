"""Near-duplicates by SetSketch registers, verified on full shingle sets.

1. Each text becomes its set of five-word shingles and a sketch: register i
   holds the truncated, exponentially spaced minimum of the i-th hash over the
   set.  Sketches of two sets merge by taking the larger registers.
2. Texts with one and the same set are represented by a single row from here
   on, so thousands of copies cost as much as one.
3. Sets that agree on a whole band of registers meet in a bucket, where a joint
   likelihood over all registers estimates the similarity.  The first bands
   propose a spanning forest of each bucket's most similar pairs, and its head;
   the full sets confirm them.  This joins most of a dense group by few links.
4. The buckets of all bands then tell which of the components so far hold
   similar sketches.  Such components form a cluster, and within a cluster any
   two sets of different components are compared in full, so no link is lost
   to the choice of pairs in step 3.
5. Buckets and clusters too large for one task are dealt into parts, and each
   two parts are compared in a block of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcat.operators.components import link_components
from vidcat.llm.workers import give_back_memory
from vidcat.sources.scratch import ScratchTable

SHINGLE_WORDS = 5
# 40 bands of 4 registers: a pair at similarity 0.75 misses every band once in four million times.
BANDS, BAND_REGISTERS = 40, 4
REGISTERS = BANDS * BAND_REGISTERS
BASE, LIMIT = 1.001, 65_534  # register spacing; largest register value
FIRST_BANDS = 3  # searched for the links that join most of a dense group
BLOCK = 1024  # a larger bucket or cluster is dealt into parts of about so many sets
SET_SHINGLES = 512  # a longer set counts as several where full sets are compared
ALL_PAIRS = 16  # up to so many sets in a block, all its pairs are estimated
BROADCAST_IDS = 1_000_000
MARGIN = 4.5  # standard errors of the estimate below the threshold that still get verified

_RANDOM = np.random.default_rng(20240229)
_MULTIPLIERS = _RANDOM.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = _RANDOM.integers(0, 2**32, REGISTERS, np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)  # 32 bits: processors multiply eight at once
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_CODES = _RANDOM.integers(0, 2**63, 256, np.uint64)  # a random number for each byte; A-Z have those of a-z
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a multiplier and of its inverse, modulo 2**64."""
    base = int(_MULTIPLIERS[-1])
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 2**64)))


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: the polynomial of its bytes, as a difference of running sums over the text."""
    data = np.frombuffer(b" " + text.encode() + b" ", np.uint8)
    up, down = _powers(1 << max(16, data.size.bit_length()))
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    before, last = edges[::2], edges[1::2]
    sums = np.cumsum(_CODES[data] * up[:data.size])
    out = (sums[last] - sums[before]) * down[before]
    return out ^ (out >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word shingles; all its words as one if they are fewer."""
    h = _word_hashes(text or "")
    n = min(SHINGLE_WORDS, h.size)
    out = np.full(h.size - n + 1 if n else 0, n, np.uint64)
    for k in range(n):
        out = (out ^ h[k:h.size - n + 1 + k]) * _MULTIPLIERS[k]
        out ^= out >> np.uint64(31)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])] if n else out


def sketch(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint32).max)
    high = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, hashes.size, 256):  # small enough for the processor's cache
        mixed = high[at:at + 256] ^ _SEEDS
        mixed *= _FACTORS
        np.minimum(least, mixed.min(axis=0), out=least)
    unit = (least + 0.5) / 2.0**32
    spaced = np.floor(LIMIT / 2 - np.log(-np.log1p(-unit)) / np.log(BASE))
    return np.clip(spaced, 0, LIMIT).astype("<u2")


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingles(t.as_py()) for t in part["text"]]
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "n_shingles": pa.array([s.size for s in sets], pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "registers": pa.array([sketch(s).tobytes() if s.size else None for s in sets], pa.binary()),
            })
        give_back_memory()


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of each pair of sketches, given the set sizes.

    With narrow spacing a register is equal with probability J, larger in `a`
    with u - vJ and larger in `b` with v - uJ, where u and v are the sizes'
    shares of their sum.  The log-likelihood is concave in J; bisection on its
    slope finds the top.
    """
    equal, above = (a == b).sum(axis=1), (a > b).sum(axis=1)
    below = REGISTERS - equal - above
    u = size_a / (size_a + size_b)
    v = 1 - u
    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(12):
        j = (low + high) / 2
        rising = equal / j > above * v / np.maximum(u - v * j, 1e-12) + below * u / np.maximum(v - u * j, 1e-12)
        low, high = np.where(rising, j, low), np.where(rising, high, j)
    return high


def _spanning_forest(equal: np.ndarray) -> np.ndarray:
    """Pairs that join all rows which positive entries connect, by the largest entries (Prim's algorithm)."""
    best, via = equal[0].astype(np.int16), np.zeros(len(equal), np.int64)
    best[0] = -1  # in the forest
    pairs = []
    for _ in range(len(equal) - 1):
        k = int(best.argmax())
        if best[k] > 0:
            pairs.append((via[k], k))
        best[k] = -1
        closer = (equal[k] > best) & (best >= 0)
        best[closer], via[closer] = equal[k][closer], k
    return np.array(pairs, np.int64).reshape(-1, 2)


def _closest(registers: np.ndarray, group: np.ndarray, least: int) -> np.ndarray:
    """As few pairs as join one block's rows, of different components, by the most equal registers."""
    equal = np.zeros((len(registers), len(registers)), np.uint8)
    for c in np.ascontiguousarray(registers.T):
        equal += c[:, None] == c[None]
    equal[(group[:, None] == group[None]) | (equal < least)] = 0
    return _spanning_forest(equal)


def _joining_pairs(group: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of alike rows that join all groups which any alike rows connect.

    `alike(k, others)` compares row k with other rows.  Only rows whose groups
    aren't joined yet are compared.
    """
    group, pairs = group.copy(), []
    for k in range(len(group) - 1):
        others = k + 1 + np.flatnonzero(group[k + 1:] != group[k])
        if others.size and (near := others[alike(k, others)]).size:
            joined, first = np.unique(group[near], return_index=True)
            pairs += [(k, i) for i in near[first]]
            group[np.isin(group, joined)] = group[k]
    return np.array(pairs, np.int64).reshape(-1, 2)


def _by_block(compare: Callable[[pd.DataFrame], pd.DataFrame]):
    """`compare` for batches of rows sorted by block, given whole blocks."""

    def whole_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = frame["block"] == frame["block"].iloc[-1]
            rest = frame[last]
            if not last.all():
                yield compare(frame[~last])
        if rest is not None:
            yield compare(rest)

    return whole_blocks


def _block_starts(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of sorted rows starts, and its number of rows."""
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    return starts, np.diff(np.r_[starts, len(block)])


def _propose(threshold: float, first: bool):
    """Pairs that seem similar: of documents worth verifying at first, of components that may have links later."""
    cut = threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / REGISTERS)
    least = int(cut * REGISTERS)

    def propose(frame: pd.DataFrame) -> pd.DataFrame:
        registers = np.frombuffer(b"".join(frame["registers"]), "<u2").reshape(len(frame), REGISTERS)
        block, group = frame["block"].to_numpy(), frame["component"].to_numpy()
        ids = frame["doc_id"].to_numpy() if first else group
        starts, sizes = _block_starts(block)
        large = np.repeat(sizes > ALL_PAIRS, sizes)
        found = []
        for s, n in zip(starts[sizes > ALL_PAIRS], sizes[sizes > ALL_PAIRS], strict=True):
            own = registers[s:s + n]
            found.append(s + (
                _closest(own, group[s:s + n], least) if first
                else _joining_pairs(group[s:s + n], lambda k, others, own=own: np.count_nonzero(own[others] == own[k], axis=1) >= least)
            ))
        steps = []
        for step in range(1, ALL_PAIRS):  # small blocks: each row with the next, the one after it, and so on
            i = np.flatnonzero((block[step:] == block[:-step]) & (group[step:] != group[:-step]) & ~large[step:])
            steps.append(np.stack([i, i + step], axis=1))
        i, k = np.concatenate(steps).T
        n = frame["n_shingles"].to_numpy(float)
        found.append(np.stack([i, k], axis=1)[estimated_similarity(registers[i], registers[k], n[i], n[k]) >= cut])
        pairs = np.unique(np.sort(ids[np.concatenate(found)], axis=1), axis=0)
        return pd.DataFrame(pairs, columns=["a", "b"])

    return _by_block(propose)


def _link(threshold: float):
    """Pairs of documents that join all components of a block which links connect, by their full sets."""
    percent = round(threshold * 100)

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        ids, group = frame["doc_id"].to_numpy(), frame["component"].to_numpy()
        found = []
        for s, n in zip(*_block_starts(frame["block"].to_numpy()), strict=True):
            size = np.array([len(x) // 8 for x in frame["s"].iloc[s:s + n]])
            _, codes = np.unique(np.frombuffer(b"".join(frame["s"].iloc[s:s + n]), np.uint64), return_inverse=True)
            sets, present = np.split(codes, np.cumsum(size)[:-1]), np.zeros(codes.max() + 1, np.int32)

            def alike(k: int, others: np.ndarray, size=size, sets=sets, present=present) -> np.ndarray:
                fits = 100 * np.minimum(size[others], size[k]) >= percent * np.maximum(size[others], size[k])
                if fits.any():
                    near = others[fits]
                    present[sets[k]] = 1
                    shared = np.add.reduceat(present[np.concatenate([sets[i] for i in near])], np.cumsum(size[near]) - size[near])
                    present[sets[k]] = 0
                    fits[fits] = 100 * shared >= percent * (size[near] + size[k] - shared)
                return fits

            found.append(s + _joining_pairs(group[s:s + n], alike))
        return pd.DataFrame(ids[np.concatenate(found)], columns=["a", "b"])

    return _by_block(link)


def _members(sets: DataFrame, bands: int) -> DataFrame:
    """(key, doc_id, component, load) of each set in the bucket of each of the first bands."""
    width = 2 * BAND_REGISTERS
    bucket = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda band: F.xxhash64(band, F.col("registers").substr(band * width + 1, F.lit(width))),
    ))
    return sets.select(bucket.alias("key"), "doc_id", "component", F.lit(1).cast("long").alias("load"))


def _shared(members: DataFrame) -> DataFrame:
    """The members of keys that hold several components, with the key's total load and its least id as `head`."""
    rows = ScratchTable(members, "keys").df
    totals = rows.groupBy("key").agg(
        F.sum("load").alias("total"), F.min("doc_id").alias("head"), F.min("component").alias("low"), F.max("component").alias("high")
    ).filter("low < high")
    return ScratchTable(rows.join(totals.select("key", "total", "head"), "key"), "members").df


def _blocks(members: DataFrame) -> DataFrame:
    """(doc_id, component, block): any two members of a key that differ in component meet in a block.

    A large key is dealt into parts, a large component's members apart from
    the others, and each two parts are a block unless one component fills both.
    """
    large = members.filter(f"total > {BLOCK}")
    own = large.groupBy("key", "component").agg(F.sum("load").alias("own")).withColumn("owner", F.expr(f"if(own > {BLOCK}, component, null)"))
    dealt = own.groupBy("key", "owner").agg(F.ceil(F.sum("own") / BLOCK).alias("parts"))
    part = F.xxhash64("key", "owner", "salt").alias("part")
    parts = dealt.withColumn("salt", F.explode(F.expr("sequence(0L, parts - 1)"))).select("key", "owner", part)
    pairs = parts.join(parts.toDF("key", "other_owner", "other"), "key").filter("part < other AND coalesce(owner <> other_owner, true)")
    blocks = pairs.select(F.xxhash64("part", "other").alias("block"), F.explode(F.array("part", "other")).alias("part"))
    owners = own.alias("o").join(dealt.alias("d"), F.expr("o.key = d.key AND o.owner <=> d.owner")).select("o.key", "o.component", "o.owner", "d.parts")
    rows = large.join(owners, ["key", "component"]).withColumn("salt", F.expr("pmod(xxhash64(key, doc_id), parts)"))
    return members.filter(f"total <= {BLOCK}").select("doc_id", "component", F.col("key").alias("block")).unionByName(
        rows.select("doc_id", "component", part).join(blocks, "part").select("doc_id", "component", "block")
    )


def _similar(blocks: DataFrame, sets: DataFrame, threshold: float, first: bool) -> DataFrame:
    """Pairs (a, b) that seem similar within a block."""
    rows = blocks.join(sets.select("doc_id", "registers", "n_shingles"), "doc_id")
    return rows.repartition("block").sortWithinPartitions("block").mapInPandas(_propose(threshold, first), "a long, b long")


def _first_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs of documents that join most of what the first bands can; each needs to be verified."""
    members = _shared(_members(sets, FIRST_BANDS))
    salt = F.pmod(F.xxhash64("key", "doc_id"), F.ceil(F.col("total") / BLOCK))
    alike = _similar(members.select("doc_id", "component", F.xxhash64("key", salt).alias("block")), sets, threshold, True)
    heads = members.filter(f"total > {BLOCK} AND head <> doc_id").select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    return alike.unionByName(heads).distinct()


def _remaining_links(sets: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between the components of `sets`, enough to join all that have any."""
    similar = ScratchTable(_similar(_blocks(_shared(_members(sets, BANDS))), sets, threshold, False).distinct(), "similar").df
    clusters = link_components(similar).select(F.col("node").alias("component"), F.col("component").alias("key"))
    load = F.ceil(F.col("n_shingles") / SET_SHINGLES)
    members = _shared(sets.join(clusters, "component").select("key", "doc_id", "component", load.alias("load")))
    rows = _blocks(members).join(_full_sets(docs, members.select("doc_id")).filter("length(s) > 0"), "doc_id")
    return rows.repartition("block").sortWithinPartitions("block").mapInPandas(_link(threshold), "a long, b long")


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on doc_id; the ids are broadcast only if they are few."""
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", how)


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, s): the shingle sets of the documents with these ids."""
    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t).tobytes())

    return ScratchTable(_with_ids(docs, ids, "left_semi").select("doc_id", full_set("text").alias("s")), "shingle-sets").df


def _verify(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets are at least `threshold` alike."""
    percent = round(threshold * 100)

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        def enough(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= percent * (x.size + y.size - shared)

        return pd.Series([enough(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _full_sets(docs, wanted)
    of = {end: sets.select(F.col("doc_id").alias(end), F.col("s").alias(f"s{end}")) for end in ("a", "b")}
    return pairs.join(of["a"], "a").join(of["b"], "b").filter(alike("sa", "sb")).select("a", "b")


def near_duplicates(docs: DataFrame, threshold: float = 0.75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `n_shingles`, `component_id` and `kept`.

    Documents whose shingle sets have at least `threshold` of their union in
    common are linked; `component_id` is the least id reachable over links, and
    the document with that id is kept.  A null or blank text has no shingles
    and no links.  Rows that share an id are each judged by their own text.  A
    row without an id is never a group's representative; it is dropped if its
    text is like a document with an id, and kept with a null component if not.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = ScratchTable(
        docs.mapInArrow(_sketch_rows, "doc_id long, n_shingles long, set_key binary, registers binary"), "sketches"
    ).df
    sets = ScratchTable(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "sets",
    ).df
    pairs = ScratchTable(_first_pairs(sets.withColumn("component", F.col("doc_id")), threshold), "pairs").df
    labels = link_components(_verify(pairs, docs, threshold))
    known = sets.join(labels, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    stars = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))  # few steps are left to do from these
    labels = link_components(_remaining_links(known, docs, threshold).unionByName(stars))
    named = sets.join(labels, F.col("doc_id") == F.col("node"), "left").filter("component IS NOT NULL OR copies > 1").select(
        "set_key", F.coalesce("component", "doc_id").alias("found")
    )
    component = F.coalesce("found", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one with the least `doc_id`."""
    groups = near_duplicates(docs, threshold)
    dropped = ScratchTable(groups.filter("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct(), "near-copies").df
    return _with_ids(docs, dropped, "left_anti")
