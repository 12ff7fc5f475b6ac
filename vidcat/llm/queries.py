"""Named queries `f(spark, data_dir) -> DataFrame`: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcat.llm import (
    exact_dedup, fingerprints, licenses, mixing, near_dedup, packing, phrases, quality, training_order, url_filter,
)
from vidcat.llm import personal_data as personal
from vidcat.sources.scratch import scratch_path
from vidcat.sources.tables import read_table

SEQUENCE_LENGTH = 1024
# Rules of the crawl: the longest `host/path` that fits a page decides.
URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def training_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order, and list every row with a checksum of its ids."""
    path = scratch_path(spark, "training-order")
    training_order.write_training_order(read_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.tiktoken"), SEQUENCE_LENGTH)
    return training_order.read_training_order(spark, path, SEQUENCE_LENGTH).select("slot", "shard", "row", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(5) == 0
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return quality.score_quality(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and copies of every document in a mixture of clean, low-quality and toxic text."""
    labelled = mixing.label_domains(read_table(spark, data_dir, "labels"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    mixed = mixing.mix_documents(docs, labelled, mixing.TARGET_SHARES, _tokenizer("word_bpe_49k.json"))
    return mixed.drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page, by rule or by its URL's look."""
    model = url_filter.fit_url_classifier(url_filter.site_examples(spark))
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.document_fingerprints(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data lies in every document, and how much there is of each kind."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents"), name="spans")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal.CERTAIN_KINDS]
    certain = of(*personal.CERTAIN_KINDS)
    return found.select("doc_id", *counts, F.sha2(personal.span_text(certain), 256).alias("base_sha256"), personal.span_text("spans").alias("spans"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))
