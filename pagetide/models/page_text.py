"""Page text models: page type classification (report or article) and topic clustering."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pagetide.functions import html, page_schema
from pagetide.functions.times import start_of_day
from pagetide.functions.urls import page_url
from pagetide.models.classifier import with_probability
from pagetide.operators import metrics, pages
from pagetide.operators.joins import Lookup
from pagetide.operators.ordering import top_value_by, top_n_per_group
from pagetide.operators.reports import deduplicate_hits, report
from pagetide.settings import Site
from pagetide.sources import scratch

NUM_WORD_FEATURES = 1 << 15
WORDS_PER_TOPIC = 8
# A word is program-specific if the share of a program's pages using it is at least this many times that of any other.
PROGRAM_WORD_LIFT = 2

_WORD = r"[\p{L}\p{M}\p{N}]++"


def page_words(snapshots: DataFrame, site: Site) -> DataFrame:
    """Tokenise each stored page's full visible text into lowercase `words`, keeping its declared program and type."""
    with_text = pages.fetched(snapshots).withColumn("text", html.body_text(col("html")))
    with_metadata = pages.with_schema_metadata(with_text, site)
    words = regexp_extract_all(lower(html.decode_entities(col("text"))), lit(_WORD), 0)
    return with_metadata.select(
        "page_url", "fetched_ts", "program", "page_type", words.alias("words")
    )


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_WORD_FEATURES
    )


def page_type_model(snapshots: DataFrame, site: Site, test_start: date) -> DataFrame:
    """Predict each stored page's probability of being a report rather than an article, using only its body text.

    The model is trained on pages that declare their type and were fetched before `test_start`. Later ones are
    held out as the `test` split, and pages that declare no type are `unlabelled`.
    """
    known_type = nullif(col("page_type"), lit(page_schema.OTHER_TYPE))
    is_before_cutoff = col("fetched_ts") < start_of_day(test_start)
    split = (
        when(known_type.isNull(), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    labelled_df = scratch.save(page_words(snapshots, site)).withColumns(
        {
            "split": split,
            "known_type": known_type,
            "label": (known_type == "Report").cast("double"),
        }
    )
    binary_tf = _build_hashing_tf().setBinary(True).transform(labelled_df)
    features_df = Normalizer(inputCol="counts", outputCol="features").transform(
        binary_tf
    )
    scored = with_probability(
        features_df, features_df.filter(col("split") == "train"), penalty=0.1
    )
    return scored.select(
        "page_url",
        "split",
        "known_type",
        when(col("probability") >= 0.5, "Report")
        .otherwise("Article")
        .alias("predicted_type"),
        col("probability").alias("report_probability"),
    )


def _program_words(docs: DataFrame) -> DataFrame:
    """Return the words that distinguish one declared program from all others. A site with one program has none."""
    page_counts = (
        docs.filter(col("program").isNotNull())
        .groupBy("program")
        .agg(count("*").alias("pages"))
    )
    page_counts, num_programs = scratch.save_and_measure(page_counts, count("*"))
    tokens = docs.select("program", explode(array_distinct("words")).alias("word"))
    doc_freqs = Lookup.of(page_counts).attach(
        tokens.groupBy("word", "program").count(), "program"
    )
    shares = doc_freqs.withColumn("share", col("count") / col("pages"))
    top_two = top_n_per_group(shares, ["word"], [desc("share")], 2)
    first, second = (
        zeroifnull(F.max(when(col("position") == rank, col("share"))))
        for rank in (1, 2)
    )
    flagged_words = top_two.groupBy("word").agg(
        (first >= PROGRAM_WORD_LIFT * second).alias("telling")
    )
    return flagged_words.filter(col("telling") & lit(num_programs > 1)).select("word")


def _remove_program_words(docs: DataFrame) -> DataFrame:
    """Remove `_program_words` from each page's `words`, so that pages don't simply cluster by program."""
    tokens = docs.select("page_url", "program", explode("words").alias("word"))
    filtered_tokens = Lookup.of(_program_words(docs)).attach(
        tokens, "word", how="left_anti"
    )
    return filtered_tokens.groupBy("page_url", "program").agg(
        collect_list("word").alias("words")
    )


def assign_page_topics(snapshots: DataFrame, site: Site, theme_count: int) -> DataFrame:
    """Assign each page a topic (`theme`) by clustering on TF-IDF, excluding program-specific words.

    Pages with no remaining words are dropped. Bisecting k-means is used because standard k-means initialises its
    centroids from single pages and gets stuck there on sparse text.
    """
    docs = _remove_program_words(scratch.save(page_words(snapshots, site)))
    docs, num_docs = scratch.save_and_measure(
        docs.sortWithinPartitions("page_url"), count("*")
    )
    if not num_docs:
        return docs.withColumn("theme", lit(0))
    stages = [
        _build_hashing_tf(),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    features_df = scratch.save(
        Pipeline(stages=stages)
        .fit(docs)
        .transform(docs)
        .select(*docs.columns, "features")
    )
    model = BisectingKMeans(k=theme_count, seed=7, predictionCol="theme").fit(
        features_df
    )
    return scratch.save(model.transform(features_df).drop("features"))


def _top_words_by_topic(page_topics: DataFrame) -> DataFrame:
    """Return each topic's `top_words`: those that are common in its pages and rare in other topics."""
    doc_freqs = (
        page_topics.select("theme", explode(array_distinct("words")).alias("word"))
        .groupBy("theme", "word")
        .count()
    )
    shares = Lookup.of(
        page_topics.groupBy("theme").agg(
            (count("*") / max(page_topics.count(), 1)).alias("share")
        )
    )
    expected = col("share") * F.sum("count").over(Window.partitionBy("word"))
    scored = shares.attach(doc_freqs, "theme").withColumn(
        "score", col("count") * log(col("count") / expected)
    )
    top_words = top_n_per_group(
        scored, ["theme"], [desc("score"), "word"], WORDS_PER_TOPIC
    )
    sorted_words = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy("theme").agg(
        array_join(sorted_words, " ").alias("top_words")
    )


def content_topics(
    snapshots: DataFrame, hits: DataFrame, site: Site, theme_count: int = 6
) -> DataFrame:
    """Return one row per topic in the page text, with its top words, page counts and traffic metrics.

    `main_program` is the most common declared program among the topic's pages. A low `main_program_share` indicates
    a topic that spans programs, and `undeclared_pages` counts its pages with no declared program.
    """
    page_topics = assign_page_topics(snapshots, site, theme_count)
    main_program_pages = F.max(
        when(col("program").isNotNull(), col("count")).otherwise(0)
    )
    program_stats = (
        page_topics.groupBy("theme", "program")
        .count()
        .groupBy("theme")
        .agg(
            F.sum("count").alias("pages"),
            top_value_by("program", "count").alias("main_program"),
            (main_program_pages / F.sum("count")).alias("main_program_share"),
            F.sum(when(col("program").isNull(), col("count"))).alias(
                "undeclared_pages"
            ),
        )
    )
    deduped_hits = deduplicate_hits(
        hits, page_url(), "user_id", "event_name", "engagement_seconds"
    )
    topic_hits = Lookup.of(page_topics.select("page_url", "theme")).attach(
        deduped_hits, "page_url"
    )
    report_metrics = [
        metrics.page_views(),
        metrics.total_users(),
        metrics.engagement_seconds(),
        metrics.conversions(site),
    ]
    traffic = report(topic_hits, ["theme"], report_metrics)
    return (
        _top_words_by_topic(page_topics)
        .join(program_stats, "theme")
        .join(traffic, "theme", "left")
        .fillna(0)
    )
