"""Mixing documents of several domains to target shares of the tokens.

A classifier fitted on a labelled table gives each document a membership in
every domain.  Projected gradient descent then fits one rate per document, so
that the expected tokens of each domain match their target.  A document's rate
follows from its memberships and the gradients so far, which are a handful of
numbers: no rate is stored, and every iteration is one distributed sum.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidcat.llm.text_style import STYLE_MEASURES, split_words, style_measures
from vidcat.llm.tokens import word_encoder
from vidcat.llm.workers import give_back_memory
from vidcat.sources.scratch import ScratchTable

HASHED_WORDS = 1 << 14
DOMAINS = ("clean", "low_quality", "toxic")
TARGET_SHARES = {"clean": 0.94, "low_quality": 0.04, "toxic": 0.02}


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from the labels of quality and toxicity; unlabelled rows are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).dropna().dropDuplicates(["doc_id"])


def _with_features(docs: DataFrame, *measures: Column) -> DataFrame:
    """Add `features`, which are style and hashed words, and other measures of the text.

    Python measures are taken in one select, so that one worker a task reads the text once for all of them.
    """
    text = F.coalesce("text", F.lit(""))
    out = docs.select("*", array_to_vector(style_measures("text")).alias("_style"), *measures)
    out = out.withColumn("_words", F.split(F.lower(text), r"[^\p{L}]+"))
    out = HashingTF(numFeatures=HASHED_WORDS, binary=True, inputCol="_words", outputCol="_hashed").transform(out)
    out = VectorSizeHint(inputCol="_style", size=len(STYLE_MEASURES), handleInvalid="optimistic").transform(out)
    out = VectorAssembler(inputCols=["_style", "_hashed"], outputCol="features").transform(out)
    return out.drop("_style", "_words", "_hashed")


def token_count(text: str, tokenizer_path: str) -> Column:
    """The number of ids that the tokenizer at this path makes of each whole text; none for a null text."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        parts, distinct = [], [pa.array([], pa.string())]
        for _, bounds, words, own in split_words(texts):
            parts.append((bounds, words, len(own)))
            distinct.append(own)
        chunks = pa.concat_arrays(distinct).dictionary_encode()  # most words occur in several parts
        del distinct
        sizes = word_encoder(tokenizer_path).sizes(chunks.dictionary)[chunks.indices.to_numpy()]
        del chunks
        counts = [np.zeros(0, np.int64)]
        for bounds, words, n in parts:
            own, sizes = sizes[:n], sizes[n:]
            counts.append(np.diff(np.concatenate([[0], np.cumsum(own[words])])[bounds]))
        give_back_memory()
        return pa.array(np.concatenate(counts))

    return count(text)


def fit_domains(docs: DataFrame, labelled: DataFrame, max_rows: int = 8_000) -> tuple[LogisticRegressionModel | None, list[str]]:
    """A classifier of `labelled.domain` and its domains in order, from about `max_rows` labelled documents at most.

    There is no classifier if `docs` holds labelled documents of one domain only, or none.
    """
    share = max_rows / max(max_rows, labelled.count())
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = ScratchTable(_with_features(rows).select("features", "domain"), "domain-sample").df
    domains = sorted(r.domain for r in sample.select("domain").distinct().collect())
    if len(domains) < 2:
        return None, domains
    label = (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double")
    learner = LogisticRegression(family="multinomial", regParam=0.003, maxIter=40)
    return learner.fit(sample.select("features", label.alias("label")).coalesce(1)), domains


def _rates(membership: np.ndarray, gradients: list[np.ndarray], most: float) -> np.ndarray:
    """Rates after these gradient steps: from 1, each step and then the projection to 0 ... most."""
    rate = np.ones(len(membership))
    for gradient in gradients:
        rate = np.clip(rate - membership @ gradient, 0.0, most)
    return rate


def fit_rates(
    scored: DataFrame, domains: list[str], shares: Mapping[str, float], most: float = 1.0,
    limited: Collection[str] = (), iterations: int = 25, tolerance: float = 2e-3,
) -> Column:
    """The rate column for rows of (tokens, membership).

    The total is the largest at which no domain has to supply more than `most`
    times its tokens.  The shares of `limited` domains are upper limits: if they
    have fewer tokens, they supply those and the total stays.  Steps are scaled by each domain's size, which keeps them
    stable; they end when all domains are within `tolerance` of the total.
    """
    gradients: list[np.ndarray] = []
    weights = ScratchTable(scored.select("tokens", "membership"), "weights")  # without the texts, every pass is a few short tasks
    names = [f"d{k}" for k in range(len(domains))]

    def totals() -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    membership = batch["membership"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                    expected = batch["tokens"].to_numpy(zero_copy_only=False) * _rates(membership, gradients, most)
                    yield pa.RecordBatch.from_arrays([pa.array([x], pa.float64()) for x in expected @ membership], names=names)

        sums = weights.df.mapInArrow(add, ", ".join(f"{n} double" for n in names))
        return np.array([x or 0.0 for x in sums.agg(*map(F.sum, names)).first()])

    have = now = totals()
    wanted = np.array([shares.get(d, 0.0) for d in domains])
    total = min((most * h / w for d, h, w in zip(domains, have, wanted, strict=True) if w > 0 and d not in limited), default=0.0)
    target = np.where([d in limited for d in domains], np.minimum(wanted * total, most * have), wanted * total)
    while total > 0 and len(gradients) < iterations and np.abs(now - target).max() > tolerance * total:
        gradients.append((now - target) / np.maximum(have, 1e-9))
        now = totals()
    weights.drop()

    @F.pandas_udf(T.DoubleType())
    def rate(memberships: pd.Series) -> pd.Series:
        return pd.Series(_rates(np.stack(memberships.to_numpy()), gradients, most) if len(memberships) else [], dtype=float)

    return rate("membership")


def score_domains(docs: DataFrame, model: LogisticRegressionModel, tokenizer_path: str) -> ScratchTable:
    """`docs` with `tokens` and `membership` (one probability per domain), written once."""
    scored = model.transform(_with_features(docs, token_count("text", tokenizer_path).alias("tokens")))
    return ScratchTable(scored.select(*docs.columns, "tokens", vector_to_array("probability").alias("membership")), "memberships")


def mix_documents(
    docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], tokenizer_path: str,
    most: float = 1.0, limited: Collection[str] = (), seed: int = 11,
) -> DataFrame:
    """`doc_id`, `tokens`, `membership`, `rate` and `copies` of every document, and its other columns.

    `copies` is the rate rounded up or down by a hash of id and text, so that
    it is `rate` on average and the same in every run.  Columns of `docs` named
    like an added one are replaced.  Shares of `limited` domains are upper limits.
    A null text has no tokens; repeated rows are rated alike.  Without labelled
    documents of two domains every rate is 1.
    """
    docs = docs.drop("tokens", "membership", "rate", "copies", "features")
    model, domains = fit_domains(docs, labelled)
    if model is None:
        return docs.withColumn("rate", F.lit(1.0)).withColumn("copies", F.lit(1))
    scored = score_domains(docs, model, tokenizer_path).df
    unit = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / (1 << 40)
    return scored.withColumn("rate", fit_rates(scored, domains, shares, most, limited)).withColumn("copies", F.floor(F.col("rate") + unit).cast("int"))


def keep_mixed(
    docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], tokenizer_path: str, limited: Collection[str] = ()
) -> DataFrame:
    """The rows of `docs` that the mixture takes, with all their columns as they are, whatever their names."""
    names = [c if c in ("doc_id", "text") else f"own{i}" for i, c in enumerate(docs.columns)]
    mixed = mix_documents(docs.toDF(*names), labelled, shares, tokenizer_path, limited=limited)
    return mixed.filter("copies > 0").select(*names).toDF(*docs.columns)
