"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as a stored table,
and returns what it keeps; the last returns packed pieces.  `run` applies them
all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vidcat.llm import exact_dedup, language, mixing, near_dedup, packing
from vidcat.sources.scratch import ScratchTable
from vidcat.sources.tables import read_table


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus labels, and those without a letter."""
    return language.keep_known_languages(docs, language.fit_language_model(docs))


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out low-quality and toxic documents to their target shares at most; clean ones stay."""
    labelled = mixing.label_domains(read_table(spark, sf_dir, "labels"))
    return mixing.keep_mixed(docs, labelled, mixing.TARGET_SHARES, _tokenizer(), limited=("low_quality", "toxic"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack_documents(docs, _tokenizer())


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_near_copies),
    ("mixing", target_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, storing what each keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = ScratchTable(stage(spark, docs, sf_dir), name.replace(" ", "-")).df
    return docs
