"""A quality classifier: regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed text statistics.  Its covariance is
shrunk towards the covariance of all rows and then towards a multiple of the
identity, so that it can be inverted even for few or constant statistics.  A
text's score compares the two log densities, whose Mahalanobis distances come
from Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import add_columns, read_table
from quayside.llm.text_statistics import STATISTICS, text_statistics

KEEP_FROM = 0.7
HELD_OUT = 2
N_FEATURES = 9
# Shares of the pooled covariance and of the identity in a class covariance.
POOLED, IDENTITY = 0.1, 0.02


def features(texts: list[str | None]) -> np.ndarray:
    """N_FEATURES transformed statistics per text, finite for empty and null texts too."""
    if not texts:
        return np.zeros((0, N_FEATURES))
    s = dict(zip(STATISTICS, np.array([text_statistics(text) for text in texts], float).T))
    words = s["n_words"] + 1
    return np.stack([
        np.log(words), np.log((s["word_chars"] + 5) / words), np.log(s["n_symbols"] / words + 0.01),
        np.log(s["n_exclamations"] / words + 0.01), np.log((s["n_upper"] + 1) / (s["n_lower"] + 2) + 0.01),
        np.log(s["n_repeat_words"] / (words + 40) + 0.05), np.log((s["n_distinct_words"] + 40) / (words + 40)),
        np.log(s["n_dup_lines"] / (s["n_lines"] + 5) + 0.05), np.log(s["n_stutters"] / (words + 5) + 0.02),
    ], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): log prior, mean, Cholesky factor of the inverse covariance, log determinant."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QualityModel:
        """Fit from each class's row count, feature sums and sums of feature products.

        If a class has no row, the two cannot be told apart and every score is 1.
        """
        if not counts.all():
            return cls(np.array([-np.inf, 0.0]), np.zeros_like(sums), np.zeros_like(products), np.zeros(2))
        counts = counts[:, None] + 1e-9
        means = sums / counts
        scatter = products - counts[:, :, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / max(counts.sum(), 1)
        own = scatter / counts[:, :, None]
        size = np.trace(pooled) / len(pooled) + 1e-6
        covariances = (1 - POOLED - IDENTITY) * own + POOLED * pooled + IDENTITY * size * np.eye(len(pooled))
        factors = np.linalg.cholesky(np.linalg.inv(covariances))
        log_dets = -2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
        return cls(np.log((counts[:, 0] + 1) / (counts.sum() + 2)), means, factors, log_dets)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class, 0 to 1, for each row of features."""
        away = np.einsum("cnf,cfg->cng", rows - self.means[:, None, :], self.factors)
        bad, good = self.log_priors[:, None] - (self.log_dets[:, None] + (away**2).sum(2)) / 2
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from every labelled document that is not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are
    skipped, and of contradicting labels for one id the lower counts.  Only sums
    over the rows reach the driver, so all labelled rows take part.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & ~is_held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality")))
    measured = add_columns(docs.select("doc_id", "text").where(~is_held_out()), ["text"],
                           lambda texts: [list(features(texts.to_pylist()))], "features array<double>")

    def moments(batches):
        total = np.zeros((2, 1 + N_FEATURES + N_FEATURES**2))
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), float).reshape(-1, N_FEATURES)
            quality = batch.column(0).to_numpy(zero_copy_only=False)
            for label in (0, 1):
                x = rows[quality == label]
                total[label] += np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = (measured.drop("text").join(known, "doc_id").select("quality", "features")
            .mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")))
    total = np.zeros(2 * (1 + N_FEATURES + N_FEATURES**2))
    for row in sums.collect():
        total[row["place"]] = row["value"]
    total = total.reshape(2, -1)
    return QualityModel.from_moments(total[:, 0], total[:, 1 : 1 + N_FEATURES],
                                     total[:, 1 + N_FEATURES :].reshape(2, N_FEATURES, N_FEATURES))


def add_score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` plus ``score_col``: how likely each whole text is good."""
    return add_columns(docs, [text_col], lambda texts: [model.score(features(texts.to_pylist()))], f"`{score_col}` double")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model learnt from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return add_score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
