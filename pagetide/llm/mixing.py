"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only built-in DataFrame functions.

A source with a target of 2.4 times its size contributes two guaranteed copies of every document, plus a sample for the
remaining 0.4. The number of sampled documents is fixed in advance. Sampling is stratified into classes of nearly equal
document size, so that this also fixes the sample's word count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    nanvl,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pagetide.llm.documents import document_key, row_struct, join_input_rows, word_count
from pagetide.operators.joins import Lookup, BloomFilter, null_safe_join
from pagetide.operators.ordering import with_position, with_running_totals
from pagetide.sources import scratch

# Sizes within a class differ by less than 20%, and no source has more than 256 classes.
_CLASSES_PER_DOUBLING = 4
_CLASS_KEYS = ("source", "size_class")
_RANDOM_BITS = 52


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordered by source name with nulls last."""
    sources = with_position(docs.select("source").distinct(), asc_nulls_last("source"))
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[(col("position") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    propensity: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs` go into the mix.

    `budget` times the total document size is allocated to sources by their `weight` in `weights`. Each `target` is
    capped at `max_copies` times the `source_size`, and any excess is redistributed among the other sources. Null is
    treated as a regular source, and sources without a positive weight contribute nothing.

    `size` defaults to the word count. Within a size class, inclusion odds are proportional to `propensity`, such as a
    quality score; it defaults to the size, and non-positive values count as 1. Random draws depend only on `seed` and
    the row, so reruns are deterministic. Documents of size 0 get only their guaranteed copies. Ties on the sampling key
    go to the smaller id; duplicate rows have equal keys, so a sample may include only some of them.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (size times copies), `source`, `copies`, `inclusion`
    (the probability of the sampled copy) and `document` (the join key for `apply_mix`).
    """
    ranked = _rank_within_classes(
        docs.select(*_measure_columns(size, propensity)),
        weights,
        budget,
        max_copies,
        seed,
    )
    copies = col("certain") + (col("rank") <= col("draws")).cast("int")
    return ranked.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "inclusion",
        "document",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`. Copies keep their `doc_id`."""
    selected = scratch.save(plan.filter(col("copies") > 0).select("document", "copies"))
    candidates = BloomFilter.of(selected, "document").passing(
        docs.select(document_key("source"), row_struct()), "document"
    )
    joined = join_input_rows(selected, candidates)
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    propensity: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the same rows as `plan_mix` followed by `apply_mix`, selecting them in their existing partitions.

    Each class's sample consists of the rows that sort before its cutoff, the first excluded row. Only the cutoffs are
    stored and each row's sort key is recomputed for comparison, so `size` and `propensity` must be deterministic.
    Duplicate rows that straddle a cutoff can't be resolved by comparison and are fetched with a join.
    """
    measures = _measure_columns(size, propensity)
    ranked = _rank_within_classes(
        docs.select(*measures), weights, budget, max_copies, seed
    )
    is_sampled = col("rank") <= col("draws")
    at_cutoff = col("rank").between(col("draws"), col("draws") + 1)
    cutoffs = Lookup.of(
        ranked.filter(at_cutoff)
        .groupBy(*_CLASS_KEYS, "certain", "draws", "members", "mean_propensity")
        .agg(
            F.max(when(is_sampled, col("place"))).alias("last"),
            F.min(when(~is_sampled, col("place"))).alias("cut"),
        )
    )
    keyed = _add_sampling_order(
        cutoffs.attach(
            _assign_size_classes(docs.select(*measures, row_struct())),
            *_CLASS_KEYS,
            match_nulls=True,
        ),
        seed,
    )
    copies = col("certain") + coalesce(col("place") < col("cut"), lit(True)).cast("int")
    selected = keyed.select("row", explode(array_repeat(lit(True), copies))).select(
        "row.*"
    )

    if cutoffs.rows.filter(col("last") == col("cut")).isEmpty():
        return selected
    with_cutoff = cutoffs.select(*_CLASS_KEYS, "cut").attach(
        ranked.filter(is_sampled), *_CLASS_KEYS, match_nulls=True
    )
    tied = with_cutoff.filter(col("place") == col("cut")).withColumn("copies", lit(1))
    return selected.union(apply_mix(docs, tied))


def _measure_columns(size: Column | None, propensity: Column | None) -> list[Column]:
    """Return the columns needed for sampling: document key, source, size and optional propensity."""
    size = (
        greatest(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size")
    )
    propensity_cols = (
        [] if propensity is None else [propensity.cast("double").alias("propensity")]
    )
    return [document_key("source"), col("source"), size, *propensity_cols]


def _assign_size_classes(doc_stats: DataFrame) -> DataFrame:
    propensity = col(
        "propensity" if "propensity" in doc_stats.columns else "size"
    ).cast("double")
    return doc_stats.withColumns(
        {
            "propensity": when(
                (propensity > 0) & (propensity < float("inf")), propensity
            ).otherwise(1.0),
            "size_class": coalesce(
                floor(log2("size") * _CLASSES_PER_DOUBLING), lit(-1)
            ),
        }
    )


def _rank_within_classes(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int
) -> DataFrame:
    """Add each row's source `target`, its class's `certain` copies and `draws`, and its `rank` within the class."""
    if budget < 0 or max_copies < 1 or max_copies != int(max_copies):
        raise ValueError(
            "budget can't be negative, and max_copies must be a whole number of at least 1."
        )
    stratified = _assign_size_classes(scratch.save(doc_stats))
    classes = stratified.groupBy(*_CLASS_KEYS).agg(
        count("*").alias("members"),
        F.sum("size").alias("words"),
        avg("propensity").alias("mean_propensity"),
        (F.sum(col("size") * col("propensity")) / F.sum("propensity")).alias(
            "words_per_draw"
        ),
    )
    sample_sizes = Lookup.of(
        _compute_sample_sizes(
            _allocate_targets(_group_by_source(classes, weights), budget, max_copies)
        )
    )
    keyed = _add_sampling_order(
        sample_sizes.attach(stratified, *_CLASS_KEYS, match_nulls=True), seed
    ).withColumn("sample", struct(*_CLASS_KEYS))
    return with_running_totals(
        keyed, "sample", col("block"), ["place.pareto", "document"], {"rank": lit(1)}
    )


def _group_by_source(classes: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate to one row per source, with its weight and its classes in descending order of document size."""
    class_stats = struct(
        "size_class", "members", "words", "mean_propensity", "words_per_draw"
    )
    sources = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        sort_array(collect_list(class_stats), asc=False).alias("classes"),
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_sources = null_safe_join(sources, weights, ["source"], "left")
    return weighted_sources.withColumn(
        "weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))
    )


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    sources, total_size = scratch.save_and_measure(sources, F.sum("source_size"))
    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        sums = [F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))]
        capped_size, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (total_size * budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(col("weight") * level, cap))
        level = next_level


def _compute_sample_sizes(sources: DataFrame) -> DataFrame:
    """Return one row per source and size class, with its guaranteed copies (`certain`) and sample size (`draws`).

    Each class's rounding error in words (`owed`) is carried over to the next class, whose documents are shorter.
    """
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))

    def allocate_draws(acc: Column, size_class: Column) -> Column:
        target_words = acc["owed"] + (rate - floor(rate)) * size_class["words"]
        rounded_draws = F.round(
            try_divide(target_words, size_class["words_per_draw"])
        ).cast("long")
        draws = least(greatest(rounded_draws, lit(0)), size_class["members"])
        remainder = target_words - least(
            draws * size_class["words_per_draw"], size_class["words"]
        )
        return struct(
            remainder.alias("owed"), array_append(acc["draws"], draws).alias("draws")
        )

    initial = struct(lit(0.0), array()).cast(
        "struct<owed: double, draws: array<bigint>>"
    )
    allocated = sources.withColumn(
        "draws", aggregate("classes", initial, allocate_draws)["draws"]
    )
    return allocated.select(
        "source",
        "source_size",
        "target",
        floor(rate).cast("int").alias("certain"),
        inline(arrays_zip("classes", "draws")),
    ).select("source", "source_size", "target", "certain", "draws", "classes.*")


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _add_sampling_order(df: DataFrame, seed: int) -> DataFrame:
    """Add `inclusion` probability, the within-class sort key `place` (random odds / inclusion odds) and `block`."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "document"), 64 - _RANDOM_BITS) + 0.5
    ) / 2.0**_RANDOM_BITS
    rel_propensity = col("propensity") / col("mean_propensity")
    inclusion = (
        col("draws")
        * rel_propensity
        / (col("draws") * rel_propensity + (col("members") - col("draws")))
    )
    pareto = try_divide(_odds(uniform), _odds(inclusion))

    # Same order, but nearly uniform on (0, 1): splits a class of n rows into sqrt(n) independently ranked blocks.
    normalized_key = uniform / (uniform + (1 - uniform) * rel_propensity)
    # The odds ratio is undefined if none or all of a class is sampled, but sort keys must still ascend with blocks.
    sort_key = struct(coalesce(pareto, normalized_key).alias("pareto"), "document")
    return df.withColumns(
        {
            "inclusion": inclusion,
            "place": sort_key,
            "block": floor(normalized_key * sqrt("members")),
        }
    )
