"""Named queries. Each applies one operator to a full table in a folder: `documents`, `pages` or `embeddings`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    lower,
    sha2,
    try_sum,
    when,
)

from pagetide.llm import (
    exact_dedup,
    fingerprints,
    html_extraction,
    mixing,
    quality,
    resampling,
    url_filter,
)
from pagetide.llm.documents import read_table, text_or_empty
from pagetide.llm.jaccard_join import jaccard_join
from pagetide.llm.near_dedup import NearDuplicateConfig, mark_near_duplicates
from pagetide.llm.packing import pack_batches
from pagetide.llm.sharding import assign_shards
from pagetide.llm.token_counts import count_tokens, read_vocabulary, token_count
from pagetide.llm.url_filter import ALLOW, BLOCK, Rule
from pagetide.llm.vector_codes import encode_vectors, fit_codebooks
from pagetide.operators.joins import Lookup
from pagetide.sources import scratch

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# A URL that matches no rule can resemble allowed and blocked URLs equally, so block it only if the model is confident.
BLOCK_ABOVE = 0.9


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 25% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col(key).cast("string")) % 4 == 2, lit(False))


def train_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents in `folder`, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return quality.fit_quality(read_table(spark, folder, "documents"), labels)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words to take from each document for a source mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).drop("document")


def url_filter_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on the rule-labelled URLs.

    Pages marked `held_out` are excluded from training, so their `block_chance` can be validated against the rules.
    """
    pages = read_table(spark, folder, "pages")
    model = url_filter.fit_url_model(
        url_filter.label_by_rules(pages.filter(~is_held_out("page_id")), URL_RULES)
    )
    return url_filter.classify_urls(pages, URL_RULES, model, BLOCK_ABOVE).withColumn(
        "held_out", is_held_out("page_id")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(read_table(spark, folder, "documents"))


def fingerprint_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using its fingerprint."""
    return fingerprints.find_near_duplicates(read_table(spark, folder, "documents"))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each sequence of each document."""
    return pack_batches(
        read_table(spark, folder, "documents"), token_count(read_vocabulary())
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the WordPiece tokens in each document."""
    return count_tokens(read_table(spark, folder, "documents"), read_vocabulary())


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    model = html_extraction.fit_extractor(html_extraction.generate_example_pages(spark))
    extracted = html_extraction.extract_main_text(
        read_table(spark, folder, "pages"), model
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    scored = quality.score_quality(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that differ only in whitespace and mark the longest in each group as kept."""
    docs = read_table(spark, folder, "documents")
    marked = exact_dedup.mark_exact_duplicates(
        docs, exact_dedup.remove_whitespace(), length(text_or_empty())
    )
    return marked.withColumn("text_sha256", sha2("content", 256)).drop("content")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the `benchmark` texts and its rank in a weighted 10% sample."""
    docs = read_table(spark, folder, "documents")
    model = resampling.fit_importance(docs, read_table(spark, folder, "benchmark"))
    return resampling.plan_resample(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantisation error and the total error for its label."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors)
    encoded = scratch.save(encode_vectors(vectors, codebooks, "label"))
    total_error = when(count("error") == count("*"), try_sum("error"))
    label_errors = Lookup.of(
        encoded.groupBy("label").agg(total_error.alias("label_error"))
    )
    return label_errors.attach(encoded, "label", match_nulls=True).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component of near duplicates (four-word shingles) and whether it is kept."""
    return mark_near_duplicates(
        read_table(spark, folder, "documents"), NearDuplicateConfig(shingle_words=4)
    )
