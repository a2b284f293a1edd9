"""Document quality by a regularised quadratic discriminant.

Each text becomes a few transformed statistics. Both classes are modelled as
normal distributions over these, with covariances shrunk towards the pooled
covariance and towards a diagonal. The score compares the two densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statistics of a text, in order. Shares are square roots, which evens out their spread.
STATISTICS = [
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "marks",  # ASCII characters other than letters, digits, white space, full stops and commas
    "stops",  # full stops and commas
    "repeated_words",  # words equal to the one before
    "repeated_lines",
    "lone_marks",  # words of one character that is a mark
]
WIDTH = len(STATISTICS)
# Added to the number of characters in their shares, so that one mark in a short text weighs little.
DAMPING = 30


def _character_groups() -> np.ndarray:
    """Per byte value a 0/1 row: capital, digit, mark, stop."""
    groups = np.zeros((256, 4), np.int64)
    for code in range(33, 127):
        char = chr(code)
        column = 0 if char.isupper() else 1 if char.isdigit() else 3 if char in ".," else None if char.isalpha() else 2
        if column is not None:
            groups[code, column] = 1
    return groups


CHARACTER_GROUPS = _character_groups()
MARKS = {bytes([code]) for code in np.flatnonzero(CHARACTER_GROUPS[:, 2])}


def text_statistics(text: str | None) -> np.ndarray:
    """The values of ``STATISTICS`` for one whole text; all 0 for a missing text or one without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(WIDTH)
    characters = sum(map(len, words))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CHARACTER_GROUPS / (characters + DAMPING)
    lines = [line for line in data.split(b"\n") if line]
    repeated = sum(map(eq, words, words[1:])) / len(words), 1 - len(set(lines)) / len(lines)
    lone = sum(map(MARKS.__contains__, words)) / len(words) if shares[2] else 0.0
    return np.array([np.log(len(words)), np.log(characters / len(words)), *np.sqrt([*shares, *repeated, lone])])


@dataclass(frozen=True)
class QualityModel:
    """Priors, means and lower Cholesky factors of the covariances, for the classes 0 and 1."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        log_density = []
        for prior, mean, factor in zip(self.log_priors, self.means, self.factors):
            # The squared length of the solution is the Mahalanobis distance.
            distance = (np.linalg.solve(factor, (statistics - mean).T) ** 2).sum(axis=0)
            log_density.append(prior - distance / 2 - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of 1, x and x xᵀ per class over a partition, one row per entry."""
    sums = np.zeros((2, WIDTH + 1, WIDTH + 1))
    for batch in batches:
        x = np.stack(batch["statistics"].to_numpy(zero_copy_only=False))
        x = np.hstack([np.ones((len(x), 1)), x])
        label = np.asarray(batch["label"])
        for k in (0, 1):
            sums[k] += x[label == k].T @ x[label == k]
    yield pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["entry", "value"])


def statistics_of(text: Column) -> Column:
    """Column with the statistics of each text."""

    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return run(text)


def fit(labelled: DataFrame, towards_pooled: float = 0.1, towards_diagonal: float = 0.05) -> QualityModel:
    """Fit the discriminant to rows of ``statistics`` and ``label`` (0 or 1; other labels take no part).

    The class covariance is first mixed with the pooled one, then with its own
    diagonal, by the two given shares; a small constant keeps it invertible. Only
    sums over all rows reach the Spark driver. A class without rows takes the
    pooled mean and covariance. Without any rows every score is 0.5.
    """
    rows = labelled.filter(F.col("label").isin(0, 1)).select("statistics", F.col("label").cast("int").alias("label"))
    parts = rows.mapInArrow(_moments, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    sums = np.zeros(2 * (WIDTH + 1) ** 2)
    for entry, value in parts.collect():
        sums[entry] = value
    by_class = sums.reshape(2, WIDTH + 1, WIDTH + 1)

    def normal(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(total[0, 0], 1.0)
        mean = total[0, 1:] / n
        return mean, total[1:, 1:] / n - np.outer(mean, mean)

    overall, counts = normal(by_class.sum(axis=0)), by_class[:, 0, 0]
    classes = [normal(total) if total[0, 0] else overall for total in by_class]
    pooled = sum(n * cov for n, (_, cov) in zip(counts, classes)) / max(counts.sum(), 1.0)
    factors = []
    for _, cov in classes:
        cov = (1 - towards_pooled) * cov + towards_pooled * pooled
        cov = (1 - towards_diagonal) * cov + towards_diagonal * np.diag(np.diag(cov))
        factors.append(np.linalg.cholesky(cov + 1e-6 * np.eye(WIDTH)))
    return QualityModel(
        np.log((counts + 1) / (counts.sum() + 2)), np.stack([mean for mean, _ in classes]), np.stack(factors)
    )


def score_of(model: QualityModel, statistics: Column) -> Column:
    """Column with the probability that a text with these statistics is good."""

    @F.pandas_udf("double")
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy()))) if len(rows) else pd.Series(dtype=float)

    return run(statistics)
