"""Exact and near duplicates against brute force, and the corpus pipeline."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows
from vidcat.llm import exact_dedup, near_dedup, queries
from vidcat.operators.components import link_components

BASE = [f"w{i}" for i in range(60)]
# Made up for the test: copies with one to ten changed words, short, repeated, blank and null texts.
TEXTS = [" ".join(BASE[:60 - k]) for k in range(0, 40, 3)] + [" ".join(BASE).upper(), "a b", "A  b", "a b c", "", " ", None, None, "x " * 5000, "x " * 5001]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, None, i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again", 0), (None, TEXTS[0], None, 0), (None, "alone here", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, copies int")


def brute_force(rows):
    """Least id reachable over links of similarity 0.75, by comparing all pairs of word-tuple sets."""
    sets, parent = {}, {}
    for r in rows:
        words = [w for w in (r.text or "").encode().lower().split()]
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[r.doc_id] = r.doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_exact_duplicates_match_sql(spark):
    for scale in ("sf0.001", "sf0.01"):
        assert_same_rows(queries.exact_duplicates(spark, sf_dir(scale)), sf_dir(scale), queries.EXACT_DUPLICATES_SQL)


def test_one_row_of_each_text_stays(docs):
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert sum(r.kept for r in found) == len({t or "" for t in TEXTS} | {"alone here"})
    assert {r.keep_id for r in found if r.group_size == 3} == {len(TEXTS) - 3}  # null and empty texts are equal
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in found if r.kept)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_a_text_that_fills_many_partitions(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'the same', concat('text ', id)) AS text").repartition(7)
    assert exact_dedup.drop_exact_duplicates(rows).count() == 2001
    assert exact_dedup.exact_duplicates(rows).filter("group_size = 1000 AND keep_id = 2997").count() == 1000


def test_near_duplicates_match_brute_force(spark, docs):
    stored = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "documents.parquet"))
    for table in (docs, stored):
        expected = brute_force(table.filter("doc_id IS NOT NULL").collect())
        found = near_dedup.near_duplicates(table).collect()
        assert len(found) == table.count()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.filter("text = 'alone here'").count() == 1
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_shingles_see_ascii_space_and_case_only():
    assert (near_dedup.shingles(" One two\x0b THREE\tfour five  SIX ") == near_dedup.shingles("one two three four five six")).all()
    for other in ("É b c d e", "é b c d\u00a0e", "é b c de", "é b c e d"):  # a no-break space is part of a word
        assert near_dedup.shingles(other) != near_dedup.shingles("é b c d e")
    words = [f"{i:x}" for i in range(100_000)]  # longer than one table of powers
    assert near_dedup.shingles(" ".join(words)).size == len(words) - 4


def test_sketches_estimate_similarity():
    random = np.random.default_rng(3)
    for size, shared in ((40, 30), (1000, 750)):
        sets = [random.integers(0, 2**63, size, np.uint64) * np.uint64(2) for _ in range(200)]
        rest = (size - shared) // 2
        a, b = (np.stack([near_dedup.sketch(s) for s in part]) for part in ([s[rest:] for s in sets], [s[:size - rest] for s in sets]))
        sizes = np.full(200, float(size - rest))
        found = near_dedup.estimated_similarity(a, b, sizes, sizes)
        assert abs(found.mean() - (size - 2 * rest) / size) < 0.015 and found.std() < 0.045


def test_spanning_forest_connects_what_all_pairs_connect():
    random = np.random.default_rng(1)
    for n in [2, 5, 30] * 20:
        likeness = random.integers(0, 160, (n, n)).astype(np.uint8)
        likeness = np.minimum(likeness, likeness.T) * (1 - np.eye(n, dtype=np.uint8))
        forest = near_dedup._spanning_forest(likeness)
        assert len(forest) < n
        for least in (1, 110, 140):  # so do the pairs above any likeness
            joined = [np.eye(n, dtype=bool) for _ in range(2)]
            joined[0][tuple(forest[likeness[tuple(forest.T)] >= least].T)] = True
            joined[1] |= likeness >= least
            reach = [np.linalg.matrix_power((j | j.T).astype(float), n) > 0 for j in joined]
            assert (reach[0] == reach[1]).all()


def test_a_dense_group_is_joined_whole(spark):
    # Made up for the test: 1,500 texts that each change three words of one base text.
    rows = [(i, " ".join(w if (i * 7 + k) % 97 else f"{i}-{k}" for k, w in enumerate(f"v{n}" for n in range(240)))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_dedup.near_duplicates(docs).select("component_id").distinct().count() == 1


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 50])
def test_a_family_near_the_threshold_matches_brute_force(spark, monkeypatch, block):
    # Made up for the test: 300 texts that each change four words of one base text, about 0.7 alike.
    monkeypatch.setattr(near_dedup, "BLOCK", block)  # small ones deal the family into many parts
    random = np.random.default_rng(5)
    texts = []
    for i in range(300):
        words = [f"v{n}" for n in range(204)]
        for k in random.choice(204, 4, replace=False):
            words[k] = f"{i}-{k}"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    expected = brute_force(docs.collect())
    assert 20 < len({component for _, component in expected.values()}) < 280
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == expected


def test_pipeline_keeps_clean_documents_once(spark):
    docs = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir("sf0.001"))
        assert docs.columns == columns
    packed = corpus_pipeline.run(spark, sf_dir("sf0.001"))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert link_components(spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")).filter("component = 0").count() == 301


def test_stages_stand_empty_tables_and_columns_of_their_own_names(spark):
    data = sf_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(data, "documents.parquet"))
    names = ("features", "tokens", "rate", "copies", "_words", "label", "prediction", "component_id", "keep_id")
    own = docs.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), data).count() == 0
        kept = stage(spark, own, data)
        assert kept.columns == own.columns and kept.count() > 0
        assert kept.filter(" OR ".join(f"{n} <> concat('{n} ', doc_id)" for n in names)).count() == 0
    assert corpus_pipeline.packed_sequences(spark, docs.limit(0), data).count() == 0
