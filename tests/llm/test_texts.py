"""Operators on single texts: tokens, packing, order, language, quality, licences, URLs, fingerprints."""

import hashlib
import os
import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import sf_dir
from vidcat.llm import fingerprints, licenses, mixing, packing, quality, queries, training_order, url_filter
from vidcat.llm.text_style import split_words
from vidcat.llm.tokens import byte_encoding, word_encoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Made up for the test: odd characters, joined words, special tokens, a very long text.
ODD_TEXTS = [
    None, "", " ", "...", "Don't STOP, it's 42nd!", "naïve Straße élan ΣΑΣ İstanbul", "été café", "a b c\x1cd\x85e",
    "x<|endoftext|>Y <|startoftext|>", "你好 мир 🙂🙂 ok.", "foo&&& bar*** (baz). 'tis", "word " * 30_000, "same", "same",
]


@pytest.fixture()
def odd(spark):
    rows = [(i if i != 3 else None, t, None, "s", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, bucket string, n_shingles int")


@pytest.fixture()
def docs(spark):
    return spark.read.parquet(os.path.join(sf_dir("sf0.001"), "documents.parquet"))


@pytest.fixture()
def empty(odd):
    return odd.limit(0)


def test_word_ids_equal_the_tokenizers(docs):
    plain = Tokenizer.from_file(WORDS)
    for text in [t or "" for t in ODD_TEXTS] + [r.text for r in docs.select("text").collect()]:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(word_encoder(WORDS).encode(text), "<u4").tolist() == expected
        assert word_encoder(WORDS).count(text) == len(expected)


@pytest.mark.parametrize("table", ["docs", "odd"])
def test_packing_is_a_round_trip(table, request):
    source = request.getfixturevalue(table)
    pieces = packing.pack_documents(source, WORDS).toPandas()
    texts = sorted((r.text or "" for r in source.select("text").collect()))
    ids = []
    for _, own in pieces.sort_values("start").groupby("doc_id", dropna=False):
        for start in own["start"][own["start"] == 0].index[:1]:
            if (own["start"] == 0).sum() == 1:
                assert own["length"].sum() == own["doc_tokens"].loc[start]
                ids.append(b"".join(own["ids"]))
    expected = {word_encoder(WORDS).encode(t) + b"\1\0\0\0" for t in texts}
    assert set(ids) == expected
    used = pieces.sort_values("offset").groupby("sequence_id")
    for _, own in used:
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        total = own["length"].sum()
        assert total <= 2048 and own["sequence_length"].iloc[0] in {total, 2048}
    assert (used["sequence_length"].first() - used["length"].sum()).sum() <= 2048 * source.rdd.getNumPartitions()
    sequences = pieces.drop_duplicates("sequence_id").groupby("step_group")["sequence_length"]
    assert (sequences.nunique() == 1).all()
    assert (sequences.sum() < 16_384).sum() <= source.rdd.getNumPartitions() and sequences.sum().max() == 16_384
    assert (sequences.first() < 2048).any() or table == "odd"


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 1000, 4096, 5000):
        assert sorted(training_order.permute(np.arange(size), size, 5)) == list(range(size))
    assert (training_order.permute(np.arange(1000), 1000, 5) != training_order.permute(np.arange(1000), 1000, 6)).any()


def test_no_documents_have_no_order(spark, empty, scratch):
    training_order.write_training_order(empty, f"{scratch}/none", RANKS, length=64)
    assert training_order.read_training_order(spark, f"{scratch}/none", 64).count() == 0


def test_training_order_keeps_every_id(spark, docs, odd, scratch):
    for name, table in (("docs", docs), ("odd", odd.coalesce(1))):
        n = training_order.write_training_order(table, f"{scratch}/{name}", RANKS, length=64, shard_bytes=40_000)
        rows = training_order.read_training_order(spark, f"{scratch}/{name}", 64).orderBy("slot").collect()
        assert [(r.slot, r.shard, r.row) for r in rows] == [(i, i // 307, i % 307) for i in range(n)]
        ids = np.frombuffer(b"".join(r.ids for r in rows), "<u2")
        texts = [r.text or "" for r in table.select("text").collect()]
        expected = np.concatenate([[*byte_encoding(RANKS).encode_ordinary(t), training_order.END_ID] for t in texts]).astype("<u2")
        padding = len(ids) - len(expected)
        assert 0 <= padding < 64
        plain = np.append(expected, np.full(padding, training_order.END_ID, "<u2")).reshape(-1, 64)
        order = training_order.permute(np.arange(n), n, 1)
        assert (ids.reshape(-1, 64)[order] == plain).all()
        assert np.abs(np.diff(order)).mean() > n / 5  # neighbours are torn apart
        for start in (0, 306, 307, n - 1):
            resumed = training_order.read_training_order(spark, f"{scratch}/{name}", 64, start).orderBy("slot").collect()
            assert resumed == rows[start:]


def test_stored_sequences_are_compressed_closely(docs, scratch, monkeypatch):
    """They take disk beside the shards, until those are written."""
    stored = []
    monkeypatch.setattr(training_order.ScratchTable, "drop", lambda table: stored.extend(table.df.inputFiles()))
    training_order.write_training_order(docs, f"{scratch}/order", RANKS, length=64)
    assert stored and all(".zstd." in file for file in stored)


def test_shuffled_sequences_leave_the_disk_with_each_pass(spark, docs, scratch, monkeypatch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> int:
        folders = [Path(d.getPath()) for d in disk.localDirs()]
        return sum(f.stat().st_size for d in folders for f in d.rglob("shuffle_*.data"))

    before, stored, setting = shuffled(), [], "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual = spark.conf.get(setting)
    monkeypatch.setattr(training_order.ScratchTable, "drop", lambda table: stored.append(table))
    n = training_order.write_training_order(docs, f"{scratch}/order", RANKS, length=64, shard_bytes=40_000)
    until = time.monotonic() + 10  # Spark removes them in the background
    while shuffled() - before > 0.1 * n * 128 and time.monotonic() < until:
        time.sleep(0.1)
    assert stored and shuffled() - before <= 0.1 * n * 128
    assert spark.conf.get(setting) == usual


def test_quality_on_held_out_documents(spark, odd, empty):
    scored = queries.document_quality(spark, sf_dir("sf0.01")).filter("held_out")
    labels = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "labels.parquet"))
    rows = scored.join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.93
    labelled = spark.createDataFrame([(4, 1, 0), (5, 0, 0), (6, None, 0), (None, 1, 0), (4, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(odd, labelled)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.score_quality(empty, quality.fit_quality(empty, labelled)).count() == 0


def test_license_notices(spark, odd):
    # Made up for the test.
    texts = [
        "Some code.\nReleased under the MIT License.\nMore.", "released UNDER the mit  license! And then other words follow here.",
        "This work is licensed under the\nGNU General Public License, version 3.", "The license of this restaurant was released last year.", None,
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.license for r in rows] == ["MIT", "MIT", "GPL-3.0", None, None]
    assert rows[0].dice == 1.0 and rows[4].licenses == []
    assert licenses.scan_licenses(odd).filter("license IS NOT NULL").count() == 0


def test_similar_licenses_keep_their_own_terms(spark):
    # Made up for the test: notices that differ from a template in one telling word or number.
    expected = {
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License.": "CC-BY-SA-3.0",
        "Licensed under the Apache License, Version 1.1.": None,
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as "
        "published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.": None,
        "Released under the BSD License.": "BSD", "Released under the zlib license": "Zlib", "Released under the ISC license.": "ISC",
        "Licensed under the Apache License, Version 2.": "Apache-2.0",
    }
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert {t: r.license for t, r in zip(expected, rows, strict=True)} == expected


def test_dice_equals_a_plain_version(spark):
    def bigrams(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return set(zip(words, words[1:], strict=False))

    random = np.random.default_rng(1)
    notices = {"A": ["one two three four five six seven"], "B": ["one two four three five six seven eight"]}
    texts = [" ".join(random.choice(notices["A"][0].split(), random.integers(1, 12))) for _ in range(300)]
    texts += [" ".join(np.delete(notices[k][0].split(), random.integers(0, 7))) for k in "AB" for _ in range(20)]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices, 0.6).collect()
    for r in rows:
        own = bigrams(texts[r.doc_id])
        best = max((2 * len(own & bigrams(n[0])) / max(1, len(own) + len(bigrams(n[0]))), k) for k, n in notices.items())
        assert (r.license, r.dice) == ((best[1], pytest.approx(best[0])) if best[0] >= 0.6 else (None, 0.0))


def test_wrapped_license_notice_inside_a_paragraph(spark):
    # Made up for the test.
    text = "Some ten other words stand here before the notice itself. This work is licensed under the\nGNU General Public License, version 3. More words."
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.license, row.dice) == ("GPL-3.0", 1.0)


def test_full_license_texts_inside_documents(spark):
    # Made up for the test: licence texts as files hold them, between other words.
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    clause = """
3. Neither the name of Example Labs nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    texts = [f"A story comes first. It is long.\n\n{t}\n\nThen the story goes on." for t in (mit, bsd, bsd + clause, isc, f"{bsd + clause}\n\nAnother file:\n\n{bsd}")]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["ISC"], ["BSD-2-Clause", "BSD-3-Clause"]]


def test_url_parts_rules_and_verdicts(spark):
    # Made up for the test.
    cases = {
        "http://www.Example.com/en/5?x#y": ("www.example.com", "/en/5", "www.example.com/en/"), "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/"), "http://a.net/es/?": ("a.net", "/es/", "net/es/"),
        "http://a.com": ("a.com", "", None), "nothing": ("", "", None), None: ("", "", None), "http://best-casino-bets.org/x": ("best-casino-bets.org", "/x", None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    model = url_filter.fit_url_classifier(url_filter.site_examples(spark))
    rows = url_filter.judge_urls(pages, model, queries.URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == list(cases.values())
    assert [r.verdict for r in rows] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "block"]


def test_fingerprints_follow_the_edit(docs, odd, empty):
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(docs).collect()}
    texts = [(r.doc_id, r.text) for r in docs.orderBy(F.desc("doc_id")).collect()]
    prints = {}
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, rows[doc_id].fingerprint) == rows[doc_id].fingerprint
    assert np.mean([r.near_edited for r in rows.values()]) > 5 * np.mean([r.near_next for r in rows.values()])
    assert fingerprints.document_fingerprints(odd).count() == odd.count()
    assert fingerprints.document_fingerprints(empty).count() == 0


def test_occurrences_and_order_change_a_fingerprint(spark):
    texts = ["a b a b a b c", "a b a b c", "c b a b a b a", "a b a b a b c"]
    rows = fingerprints.with_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "p").collect()
    assert rows[0].p == rows[3].p and len({tuple(r.p) for r in rows}) == 3


def test_mixing_meets_the_targets(spark, odd, empty):
    data = sf_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(data, f"{t}.parquet")) for t in ("documents", "labels"))
    mixed = mixing.mix_documents(docs, mixing.label_domains(labels), mixing.TARGET_SHARES, WORDS).toPandas()
    plain = Tokenizer.from_file(WORDS)
    for text, tokens in mixed[["text", "tokens"]].head(50).itertuples(index=False):
        assert tokens == len(plain.encode(text or "", add_special_tokens=False).ids)
    expected = (mixed["tokens"] * mixed["rate"]).to_numpy() @ np.stack(mixed["membership"])
    assert np.allclose(expected / expected.sum(), [mixing.TARGET_SHARES[d] for d in mixing.DOMAINS], atol=0.01)
    labelled = mixing.label_domains(spark.createDataFrame([(4, 1, 0), (5, 0, 0), (7, 1, 1)], "doc_id long, quality int, toxic int"))
    assert mixing.mix_documents(odd, labelled, mixing.TARGET_SHARES, WORDS).count() == odd.count()
    assert mixing.mix_documents(empty, labelled, mixing.TARGET_SHARES, WORDS).count() == 0
    assert mixing.mix_documents(odd, labelled.limit(0), mixing.TARGET_SHARES, WORDS).filter("copies = 1").count() == odd.count()


def test_a_worker_reads_each_text_once_for_mixing(docs, capsys):
    """Style and tokens are measured by one Python worker a task, not by one each."""
    mixing._with_features(docs.select("doc_id", "text"), mixing.token_count("text", WORDS).alias("tokens")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_tokens_are_counted_once_for_each_distinct_word(monkeypatch):
    encoder, merged = word_encoder(WORDS), []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda word: merged.append(word) or merge(word))
    assert encoder.sizes(pa.array(["streaming", "Streaming", "streaming.", "STREAMING!!"] * 50)).tolist() == [1, 1, 2, 2] * 50
    assert merged == ["streaming"]
    # Made up for the test: letters that change when normalised, marks after them, special tokens.
    odd = ["İ.", "é.", "É,", "ﬁ!", "יִ.", "你好.", "ok²...", "ΑΣ.", "e\u0301.", "й!", "<|endoftext|>.", "<|ENDOFTEXT|>", "a<|", "|||", "½%", "don't."]
    plain = Tokenizer.from_file(WORDS)
    assert encoder.sizes(pa.array(odd)).tolist() == [len(plain.encode(t, add_special_tokens=False).ids) for t in odd]


def test_counting_many_words_takes_little_memory():
    """Workers count within an executor's memory; Python strings of all distinct words would fill much of it."""
    words = pa.array([f"{i:x}" for i in range(150_000)])
    encoder = word_encoder(WORDS)
    tracemalloc.start()
    sizes = encoder.sizes(words)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sizes) == len(words) and most < 8_000_000


def test_words_are_split_at_white_space():
    texts = [*ODD_TEXTS, " a  b\x0bc\r\n", "\n", "a\x1cb\xa0c"] * 90
    found = [
        distinct.take(pa.array(words[start:end])).to_pylist()
        for _, bounds, words, distinct in split_words(pa.array(texts)) for start, end in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    assert found == [[w.decode() for w in (t or "").encode().split()] for t in texts]


def test_clean_documents_stay_where_toxic_ones_are_rare(spark):
    data = sf_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(data, f"{t}.parquet")) for t in ("documents", "labels"))
    domains = mixing.label_domains(labels)
    rare = docs.join(domains.filter("domain = 'toxic' AND doc_id % 40 > 0"), "doc_id", "left_anti")
    clean = domains.filter("domain = 'clean'")
    kept = corpus_pipeline.target_mixture(spark, rare, data)
    assert kept.join(clean, "doc_id").count() >= 0.95 * rare.join(clean, "doc_id").count()
