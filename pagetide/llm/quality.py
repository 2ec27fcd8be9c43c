"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on document statistics."""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass
from itertools import groupby
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, col, posexplode_outer

from pagetide.llm.documents import iter_texts, make_text_udf
from pagetide.operators.joins import BloomFilter

QUALITY_THRESHOLD = 0.7
_NUM_FEATURES = 15

_SMALL, _CAPITAL, _DIGIT, _BLANK, _PAUSE, _OUTCRY, _SYMBOL = _KINDS = range(7)
_CHAR_CLASS_BY_CATEGORY = {"Lu": _CAPITAL, "L": _SMALL, "M": _SMALL, "N": _DIGIT}
# Ordinary punctuation is counted separately from exclamation and question marks, which low-quality text overuses.
_PAUSES = ".,;:'\"()-‘’“”«»–—、。，"
_OUTCRIES = "!?¡¿！？"
_MAX_CLASSIFIED_CODE_POINT = 0xFFFF


def _classify_char(character: str) -> int:
    if character.isspace():
        return _BLANK
    if character in _PAUSES + _OUTCRIES:
        return _PAUSE if character in _PAUSES else _OUTCRY
    category = unicodedata.category(character)
    return _CHAR_CLASS_BY_CATEGORY.get(
        category, _CHAR_CLASS_BY_CATEGORY.get(category[0], _SYMBOL)
    )


_CHAR_CLASS_BY_CODE_POINT = np.array(
    [_classify_char(chr(code)) for code in range(_MAX_CLASSIFIED_CODE_POINT + 1)],
    np.uint8,
)


def statistics(text: str) -> np.ndarray:
    """Compute the feature vector of the full text. Sizes are log-transformed and ratios are arcsine-transformed to
    bring both closer to a normal distribution. A ratio with a zero denominator is 0.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_counts = np.bincount(
        _CHAR_CLASS_BY_CODE_POINT.take(code_points, mode="clip"), minlength=len(_KINDS)
    )
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line]
    counts_and_totals = [
        (char_counts[_SMALL] + char_counts[_CAPITAL], len(text)),
        (char_counts[_CAPITAL], char_counts[_SMALL] + char_counts[_CAPITAL]),
        (char_counts[_DIGIT], len(text)),
        (char_counts[_PAUSE], len(text)),
        (char_counts[_OUTCRY], len(text)),
        (char_counts[_SYMBOL], len(text)),
        (sum(map(str.isalpha, words)), len(words)),
        (len(words) - len(word_counts), len(words)),
        (max(word_counts.values(), default=1) - 1, len(words)),
        (sum(map(eq, words, words[1:])), len(words)),
        (
            max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))),
            len(words),
        ),
        (len(lines) - len(set(lines)), len(lines)),
    ]
    ratios = [count / max(total, 1) for count, total in counts_and_totals]
    sizes = [
        len(words),
        (len(text) - char_counts[_BLANK]) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    ]
    return np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class Gaussian:
    """Gaussian for one class. Stores the covariance's inverse Cholesky factor, so a distance is one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, num_examples: float, mean: np.ndarray, covariance: np.ndarray
    ) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            np.log(num_examples) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier. Always scores 1 if fitted without bad examples, or 0 if fitted on only bad ones."""

    good: Gaussian | None
    bad: Gaussian | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each feature vector from `statistics`."""
        if self.good is None or self.bad is None:
            return np.full(len(features), float(self.bad is None))
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability that the text is good. Null is scored as an empty string."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = np.array(
                [statistics(text) for text in iter_texts(texts)]
            ).reshape(-1, _NUM_FEATURES)
            return pa.array(self.probabilities(features))

        return quality_score(text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the classifier on all documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    Other labels and null ids are ignored, and a document with conflicting labels is treated as bad. Each class
    covariance is shrunk towards the pooled covariance by `pooling`, then towards the overall variances by `shrinkage`.
    This keeps it invertible even for a class with a single example. The text column is never shuffled.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labels = labels.withColumn(
        "doc_id", col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    labelled = BloomFilter.of(labels, "doc_id").passing(
        docs.select("doc_id", "text"), "doc_id"
    )
    features = labelled.select(
        "doc_id",
        make_text_udf(statistics, pa.list_(pa.float64()))("text").alias("point"),
    )
    moments = _compute_moments(
        features.join(labels, "doc_id").select("quality", "point")
    )
    if not moments:
        return QualityModel(None, None)

    class_stats = {
        label: _count_mean_covariance(sums) for label, sums in moments.items()
    }
    num_examples, _, overall_covariance = _count_mean_covariance(sum(moments.values()))
    pooled_covariance = (
        sum(count * covariance for count, _, covariance in class_stats.values())
        / num_examples
    )
    variances = np.diag(np.maximum(overall_covariance.diagonal(), 1e-6))
    gaussians = {
        label: Gaussian.of(
            count,
            mean,
            _blend(
                _blend(covariance, pooled_covariance, pooling), variances, shrinkage
            ),
        )
        for label, (count, mean, covariance) in class_stats.items()
    }
    return QualityModel(good=gaussians.get(1), bad=gaussians.get(0))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0) per row, including duplicates."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`, preserving all columns. Requires no shuffle."""
    return docs.filter(model.score() >= threshold)


def _compute_moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of the feature vectors per label. Prepending a 1 also captures their count and sum."""
    augmented = examples.withColumn("point", array_prepend("point", 1.0))
    product_sums = (
        F.sum(col("value") * col("point")[i]) for i in range(_NUM_FEATURES + 1)
    )
    sums = (
        augmented.select("*", posexplode_outer("point").alias("index", "value"))
        .groupBy("quality", "index")
        .agg(*product_sums)
    )
    by_label = groupby(sorted(sums.collect()), key=lambda row: row.quality)
    return {label: np.array([row[2:] for row in rows]) for label, rows in by_label}


def _count_mean_covariance(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)


def _blend(estimate: np.ndarray, target: np.ndarray, weight: float) -> np.ndarray:
    return (1 - weight) * estimate + weight * target
