"""Fuzzy-matches unknown titles to stored pages with an exact set similarity join that avoids a cross join.

Titles are compared as word sets. Two sets of given sizes need a minimum overlap to reach the similarity threshold,
so they must share a word in their prefixes (their few rarest words). Only sets that join on a prefix word and both
sizes are compared. This is the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins" (2006).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from pagetide.functions.titles import stripped_title
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.settings import Site
from pagetide.sources import scratch

MIN_SIMILARITY = Fraction(4, 5)


def _words(site: Site) -> Column:
    text = replace(lower("page_title"), lit(site.title_suffix.lower()), lit(""))
    return sort_array(array_remove(array_distinct(split(text, " ")), ""))


def _times(count: Column, ratio: Fraction) -> Column:
    """Multiply `count` by `ratio`, avoiding floating-point error whenever the product is an integer."""
    return count * ratio.numerator / ratio.denominator


def _split_join_sides(df: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into unknown and stored titles, prefixing `columns` with the name of each side."""
    unknown = df.filter(~col("stored")).withColumnsRenamed(
        {name: f"unknown_{name}" for name in columns}
    )
    stored = df.filter(col("stored")).withColumnsRenamed(
        {name: f"stored_{name}" for name in columns}
    )
    return unknown.drop("stored"), stored.drop("stored")


def _prefix_filter_keys(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate join keys: one row per set, feasible candidate size and prefix word. A match must share a key."""
    words = word_sets.select("set", "stored", explode("words").alias("word"))
    frequencies = Lookup.of(words.groupBy("word").agg(F.count("*").alias("frequency")))
    words_by_frequency = sort_array(collect_list(struct("frequency", "word")))["word"]
    size = F.size("words")
    partner_size = col("partner_size")
    is_stored = col("stored")
    partner_sizes = sequence(
        ceil(_times(size, threshold)), floor(_times(size, 1 / threshold))
    )
    min_overlap = ceil(_times(size + partner_size, threshold / (1 + threshold)))
    return (
        frequencies.attach(words, "word")
        .groupBy("set", "stored")
        .agg(words_by_frequency.alias("words"))
        .withColumn("partner_size", explode(partner_sizes))
        .select(
            "set",
            "stored",
            when(is_stored, size).otherwise(partner_size).alias("stored_size"),
            when(is_stored, partner_size).otherwise(size).alias("unknown_size"),
            explode(F.slice("words", 1, (size - min_overlap + 1).cast("int"))).alias(
                "word"
            ),
        )
    )


def _similar_sets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of `unknown_words` and `stored_words` whose Jaccard `similarity` is at least `threshold`."""
    sets_with_ids = scratch.save(
        word_sets.withColumn("set", monotonically_increasing_id())
    )
    unknown_keys, stored_keys = _split_join_sides(
        scratch.save(_prefix_filter_keys(sets_with_ids, threshold)), "set"
    )
    candidate_pairs = Lookup.of(stored_keys).attach(
        unknown_keys, "word", "stored_size", "unknown_size"
    )

    unknown_sets, stored_sets = _split_join_sides(sets_with_ids, "set", "words")
    intersection_size = F.size(array_intersect("unknown_words", "stored_words"))
    union_size = F.size(array_union("unknown_words", "stored_words"))
    return (
        candidate_pairs.select("unknown_set", "stored_set")
        .distinct()
        .join(unknown_sets, "unknown_set")
        .join(stored_sets, "stored_set")
        .filter(intersection_size >= _times(union_size, threshold))
        .select(
            "unknown_words",
            "stored_words",
            (intersection_size / union_size).alias("similarity"),
        )
    )


def near_title_matches(
    hits: DataFrame,
    dimension: DataFrame,
    site: Site,
    threshold: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Match each visited title missing from the dimension to every stored page that meets the similarity threshold.

    Similarity is the Jaccard index of the two titles' word sets, ignoring case and spacing.
    Titles with the same word set are compared only once, regardless of how many variants or IDs they have.
    """
    visited_titles = hits.select(stripped_title(site)).dropna().distinct()
    unmatched_titles = visited_titles.join(
        dimension.select("page_title").distinct(), "page_title", "left_anti"
    )
    titles = scratch.save(
        union_by_name([dimension.select("page_id", "page_title"), unmatched_titles])
        .withColumns({"stored": col("page_id").isNotNull(), "words": _words(site)})
        .withColumnRenamed("page_title", "title")
        .filter(F.size("words") > 0)
    )
    unknown, stored = _split_join_sides(titles, "title", "words")
    return (
        _similar_sets(titles.select("stored", "words").distinct(), threshold)
        .join(unknown.drop("page_id"), "unknown_words")
        .join(stored, "stored_words")
        .select("unknown_title", "page_id", "stored_title", "similarity")
    )
