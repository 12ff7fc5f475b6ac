"""Document quality learned from preferences between pairs (Bradley-Terry).

Every preferred document of a bounded labelled sample beats documents of the
other label.  Logistic loss on the difference of their measures gives each
document a strength, and the strength's quantile among labelled documents
places the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidcat.llm.text_style import STYLE_MEASURES, style_measures

THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Strength is weights . (measures - centre); `cut` is the strength that scores THRESHOLD."""

    centre: list[float]
    weights: list[float]
    cut: float


def _fit_preferences(good: np.ndarray, bad: np.ndarray, pairs_per_row: int = 8, penalty: float = 1.0) -> np.ndarray:
    """Weights by Newton's method on the loss of `good` beating `bad`, over random pairs."""
    random = np.random.default_rng(7)
    rows = pairs_per_row * max(len(good), len(bad))
    difference = good[random.integers(len(good), size=rows)] - bad[random.integers(len(bad), size=rows)]
    w = np.zeros(difference.shape[1])
    for _ in range(25):
        lose = 1 / (1 + np.exp(np.clip(difference @ w, -30, 30)))
        slope = difference.T @ lose - penalty * w
        curve = (difference * (lose * (1 - lose))[:, None]).T @ difference + penalty * np.eye(w.size)
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Learn from documents whose `labels.quality` is 1 (preferred) or 0.

    At most about `max_rows` labelled documents are read, chosen by a hash of
    their id.  Rows without an id, text or label are left out.  If one label is
    missing, every document scores the same.
    """
    known = labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
    share = max_rows / max(max_rows, known.count())
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select(
        "quality", style_measures("text").alias("x")
    ).collect()
    x = np.array([r.x for r in rows]).reshape(-1, len(STYLE_MEASURES))
    good = np.array([r.quality == 1 for r in rows], bool)
    if good.all() or not good.any():
        return QualityModel([0.0] * x.shape[1], [0.0] * x.shape[1], 0.0)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - centre) / scale
    weights = _fit_preferences(z[good], z[~good])
    strength = z @ weights
    return QualityModel(centre.tolist(), (weights / scale).tolist(), float(np.quantile(strength, 1 - good.mean())))


def quality_score(model: QualityModel, text: Column) -> Column:
    """0 to 1, higher for better texts; the model's quantile threshold lies at THRESHOLD."""
    terms = F.zip_with(
        style_measures(text), F.array(*map(F.lit, model.centre)), lambda x, c: x - c
    )
    strength = F.aggregate(
        F.zip_with(terms, F.array(*map(F.lit, model.weights)), lambda x, w: x * w), F.lit(0.0), lambda total, term: total + term
    )
    return 1 / (1 + F.exp(F.lit(model.cut + float(np.log(1 / THRESHOLD - 1))) - strength))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted) of every whole text; a null text is scored as an empty one."""
    return docs.select("doc_id", quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
