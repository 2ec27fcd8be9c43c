"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed n-grams. A document's weight measures how much more likely its features are
in the target. Adding Gumbel noise and taking the top scores gives a sample without replacement. Log values are stored
as fixed-point integers (thousandths), so sums do not depend on how the rows are partitioned.

The text column is scanned twice, and scoring never shuffles it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    conv,
    desc,
    lit,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pagetide.llm.documents import document_key, row_struct, join_input_rows
from pagetide.llm.hashed_features import FeatureHasher
from pagetide.operators.joins import BloomFilter, union_by_name
from pagetide.operators.ordering import with_position
from pagetide.session import run_concurrently
from pagetide.sources import scratch

_UNITS_PER_NAT = 1000
_MEASURES_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_features": pa.int64(), "weight": pa.int64()}
)


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weights. `gains` holds each `hasher` bucket's target-to-corpus log frequency ratio, in thousandths."""

    hasher: FeatureHasher
    gains: np.ndarray

    def measures(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's `n_words`, `n_features` and `weight` (floored mean gain, 0 if empty)."""

        @arrow_udf(from_arrow_type(_MEASURES_TYPE))
        def compute_measures(texts: pa.Array) -> pa.Array:
            chunks = [np.zeros((len(_MEASURES_TYPE), 0), np.int64)]
            for n_words, row_ids, buckets in self.hasher.slabs(texts):
                n_features = np.bincount(row_ids, minlength=len(n_words))
                gain_sums = np.zeros(len(n_words), np.int64)
                np.add.at(gain_sums, row_ids, self.gains[buckets])
                chunks.append(
                    np.array(
                        [n_words, n_features, gain_sums // np.maximum(n_features, 1)]
                    )
                )
            return pa.StructArray.from_arrays(
                list(np.hstack(chunks)), fields=list(_MEASURES_TYPE)
            )

        return compute_measures(text)


def count_features_by_bucket(docs: DataFrame, hasher: FeatureHasher) -> np.ndarray:
    """Count features per hash bucket across all texts. Each task emits one histogram regardless of its input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(hasher.buckets, np.int64)
        for batch in batches:
            for _, _, buckets in hasher.slabs(batch["text"]):
                histogram += np.bincount(buckets, minlength=hasher.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(histogram), "features": histogram[histogram > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_partition, "bucket long, features long")
        .groupBy("bucket")
        .sum("features")
    )
    buckets, n_features = np.array(totals.collect(), np.int64).reshape(-1, 2).T
    counts = np.zeros(hasher.buckets, np.int64)
    counts[buckets] = n_features
    return counts


def fit_importance(
    docs: DataFrame, target: DataFrame, hasher: FeatureHasher | None = None
) -> ImportanceModel:
    """Fit the model from the feature counts of every `text` in both tables, including duplicate rows.

    Both sets of counts use add-one smoothing, so an empty table gives the uniform distribution.
    """
    hasher = hasher or FeatureHasher()
    counts = run_concurrently(
        docs.sparkSession,
        lambda df: (count_features_by_bucket(df, hasher) + 1).tolist(),
        [docs, target],
    )
    corpus_total = float(sum(counts[docs]))
    target_total = float(sum(counts[target]))
    ratios = (
        n_target * corpus_total / (n_corpus * target_total)
        for n_corpus, n_target in zip(counts[docs], counts[target])
    )
    return ImportanceModel(
        hasher,
        np.array([floor(_UNITS_PER_NAT * log(ratio)) for ratio in ratios], np.int64),
    )


def plan_resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight`, `score`, `rank`, `n_words` and `document` for every row.

    Among rows with at least `min_words` words, the top `percent` by score are sampled, rounding the count down.
    `rank` starts at 1 for sampled rows and is null otherwise. Ties are broken by ascending id, nulls last. The noise
    depends only on `seed` and the id, so duplicate rows get equal scores and consecutive ranks. A null id is hashed as
    an empty string.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage to draw must lie between 0 and 100.")
    weighted = docs.select(document_key(), model.measures().alias("measures")).select(
        "document", "measures.*"
    )
    score = col("weight") + _gumbel_noise(col("document.doc_id"), seed)
    scored = scratch.save(weighted.withColumn("score", score))
    is_eligible = col("n_words") >= min_words

    sample_size, score_cutoff = _find_score_cutoff(scored.where(is_eligible), percent)
    is_candidate = is_eligible & (col("score") >= score_cutoff) & lit(sample_size > 0)
    ranked = with_position(scored.where(is_candidate), desc("score"), "document")
    rank = when(col("position") <= sample_size, col("position")).alias("rank")
    plan = union_by_name([ranked, scored.where(~is_candidate)])
    return plan.select(
        "document.doc_id", "n_features", "weight", "score", rank, "n_words", "document"
    )


def apply_resample(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the full rows of `docs` sampled by `plan_resample`. A Bloom filter drops most others before shuffling."""
    sampled_keys = scratch.save(plan.where(col("rank").isNotNull()).select("document"))
    candidates = BloomFilter.of(sampled_keys, "document").passing(
        docs.select(document_key(), row_struct()), "document"
    )
    return join_input_rows(sampled_keys, candidates).select("row.*")


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))


def _find_score_cutoff(eligible: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and the lowest score in the sample.

    Scores are logarithms of 64-bit counts in thousandths, so the collected histogram always has under 250,000 rows.
    """
    histogram = sorted(eligible.groupBy("score").count().collect(), reverse=True) or [
        (0, 0)
    ]
    scores, row_counts = np.array(histogram, np.int64).T
    sample_size = int(row_counts.sum()) * percent // 100
    return sample_size, int(scores[np.searchsorted(np.cumsum(row_counts), sample_size)])
