"""Build training batches from raw documents: quality filtering, exact and near deduplication, mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
return rows from their input with the columns unchanged. Null text is treated as empty, a null id or source is treated
as a regular value, and empty input produces empty output. Documents are evaluated without truncation and are split
into sequences during packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pagetide.llm import (
    exact_dedup,
    jaccard_join,
    mixing,
    packing,
    quality,
    queries,
    token_counts,
)
from pagetide.llm.documents import read_table, text_or_empty
from pagetide.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Duplicates get the same label."""
    return quality.drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.remove_whitespace(), length(text_or_empty())
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near or exact duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that each source's word count is proportional to its weight."""
    return mixing.sample_mix(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches, including those of upsampled rows. Return one row per sequence."""
    return packing.pack_batches(
        docs, token_counts.token_count(token_counts.read_vocabulary())
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
