"""Merges the deliveries of retried hits into one row per hit.

Collectors resend unacknowledged hits, possibly days later and with fields missing. Deliveries are ordered by
`received_ts` and then by `delivery_id`, which is null for the initial attempt and so sorts first. Each field takes
its first non-null value, so a retry fills in missing values but never overwrites existing ones.

A merged row tracks which delivery each value came from. This lineage makes the merge commutative, associative
and idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, lit, when
from pyspark.sql.types import ArrayType, StructType

from pagetide.operators.joins import BloomFilter
from pagetide.sources.schemas import HITS, LONG, TEXT, TIMESTAMP, schema

_LINEAGE_TYPE = ArrayType(
    schema(field=TEXT, delivery=schema(received_ts=TIMESTAMP, delivery_id=LONG))
)
# `received_ts` and `delivery_id` come from the first delivery. `restored_from` lists the fields filled by later ones.
MERGED_HITS = StructType(
    [
        *HITS,
        *schema(
            delivery_id=LONG, last_received_ts=TIMESTAMP, restored_from=_LINEAGE_TYPE
        ),
    ]
)

_FIELDS = [name for name in HITS.names if name not in ("event_id", "received_ts")]


def merge_deliveries(
    deliveries: DataFrame, materialize: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Merge deliveries (hits with a `delivery_id` column) into one `MERGED_HITS` row per `event_id`.

    `materialize` is applied to the few rows that needed merging, so callers that reuse the result can persist them.
    """
    defaults = {
        "last_received_ts": col("received_ts"),
        "restored_from": lit(None).cast(_LINEAGE_TYPE),
    }
    hits = deliveries.withColumns(defaults).select(*MERGED_HITS.names)
    # Nearly all hits are delivered once. Counting ids first lets them bypass the sort and shuffle.
    duplicate_ids = BloomFilter.of_repeats([deliveries], "event_id")
    return duplicate_ids.stopped(hits, "event_id").unionByName(
        materialize(remerge_hits(duplicate_ids.passing(hits, "event_id")))
    )


def remerge_hits(merged: DataFrame) -> DataFrame:
    """Combine already merged rows into one per `event_id`. Partial aggregation reduces hot ids before the shuffle."""

    def build_first_value_sql(field: str) -> str:
        return f"min(if({field} IS NULL, NULL, struct(coalesce(origins['{field}'], first) AS delivery, {field})))"

    def build_lineage_sql(field: str) -> str:
        return f"if({field}.delivery > first, struct('{field}' AS field, {field}.delivery), NULL)"

    with_lineage = merged.selectExpr(
        "*",
        "struct(received_ts, delivery_id) AS first",
        "map_from_entries(restored_from) AS origins",
    )
    first_values = with_lineage.groupBy("event_id").agg(
        F.min("first").alias("first"),
        F.max("last_received_ts").alias("last_received_ts"),
        *(expr(build_first_value_sql(field)).alias(field) for field in _FIELDS),
    )
    lineage = expr(
        f"array_compact(array({', '.join(map(build_lineage_sql, _FIELDS))}))"
    ).alias("restored_from")
    flattened = first_values.select(
        "event_id",
        "first.*",
        "last_received_ts",
        lineage,
        *(f"{name}.{name}" for name in _FIELDS),
    )
    lineage_or_null = when(array_size("restored_from") > 0, col("restored_from"))
    return flattened.withColumn("restored_from", lineage_or_null).select(
        *MERGED_HITS.names
    )
