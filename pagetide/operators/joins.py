"""Join utilities that handle skewed keys."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from pagetide.sources import scratch

BROADCAST_BYTES = 64 * 1024 * 1024
SIEVE_WORDS = 1 << 20
_FIELD_BYTES = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    counted_in: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting each hot key in proportion to its row count in `left`.

    A key is hot if it has more rows than an average shuffle partition of `left`. Right rows are replicated only for
    hot keys. Detecting them requires a scan of `left`, unless `counted_in` names a column of `right` that holds each
    key's left row count. The salt is a hash of the row and its partition ID, which also spreads identical rows.
    Unlike a random salt, it is deterministic across task retries.
    """
    key_hash = xxhash64(*(col(key).cast(left.schema[key].dataType) for key in keys))
    key_counts = (
        right.select(key_hash, counted_in)
        if counted_in
        else left.groupBy(key_hash).count()
    )
    hot_keys = _hot_keys(key_counts.toDF("key_hash", "rows"))
    if hot_keys is None:
        return _join(left, right, keys, how, match_nulls)

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.join(
            broadcast(hot_keys), key_hash == col("_hot_key"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop(*hot_keys.columns)

    num_salts = coalesce("_salts", lit(1))
    id_cols = ["event_id"] if "event_id" in left.columns else left.columns
    left = add_salt(left, pmod(F.hash(*id_cols, spark_partition_id()), num_salts))
    right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return _join(left, right, [*keys, "_salt"], how, match_nulls).drop("_salt")


def _hot_keys(key_counts: DataFrame) -> DataFrame | None:
    """Return the keys that exceed the average partition size with their salt counts, or None if there are none.

    There are always fewer hot keys than shuffle partitions.
    """
    spark = key_counts.sparkSession
    rows_per_partition = key_counts.agg(
        ceil(F.sum("rows") / int(spark.conf.get("spark.sql.shuffle.partitions")))
    ).scalar()
    salt_counts = key_counts.select(
        col("key_hash").alias("_hot_key"),
        ceil(col("rows") / rows_per_partition).alias("_salts"),
    )
    hot_keys = [row.asDict() for row in salt_counts.filter(col("_salts") > 1).collect()]
    hot_key_array = from_json(
        lit(json.dumps(hot_keys)), "array<struct<_hot_key: bigint, _salts: int>>"
    )
    return (
        spark.range(1, numPartitions=1).select(inline(hot_key_array))
        if hot_keys
        else None
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    return (
        null_safe_join(left, right, keys, how)
        if match_nulls
        else left.join(right, list(keys), how)
    )


def _estimate_column_bytes(field: StructField) -> Column:
    """Return an aggregate that estimates an upper bound on the column's uncompressed size in memory."""
    return F.sum(expr(_value_bytes_sql(f"`{field.name}`", field.dataType))).alias(
        field.name
    )


def _value_bytes_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        size_exprs = [
            _value_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        ]
    elif isinstance(kind, ArrayType):
        size_exprs = [f"zeroifnull(array_size({value})) * {_FIELD_BYTES}L"]
    else:
        size_exprs = (
            [f"zeroifnull(octet_length({value}))"]
            if isinstance(kind, StringType | BinaryType)
            else []
        )
    return " + ".join([f"{_FIELD_BYTES}L", *size_exprs])


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a size estimate, for joining to much larger tables.

    Up to `BROADCAST_BYTES`, it is broadcast to avoid shuffling the large side. Above that, the join is salted.
    Map columns and non-numeric arrays are not supported.
    """

    rows: DataFrame
    column_bytes: Mapping[str, int]

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Materialize `rows` and estimate the size of each column."""
        return cls(
            *scratch.save_and_observe(rows, *map(_estimate_column_bytes, rows.schema))
        )

    @property
    def size_bytes(self) -> int:
        """The estimated size in bytes, or 0 if the lookup is empty."""
        return sum(self.column_bytes.values())

    def select(self, *columns: str, **renamed: str) -> Lookup:
        """Return a lookup with only the given columns. Pass `new="old"` to select and rename a column."""
        source_cols = {**dict(zip(columns, columns)), **renamed}
        rows = self.rows.select(*source_cols.values()).toDF(*source_cols)
        return Lookup(
            rows,
            {name: self.column_bytes[source] for name, source in source_cols.items()},
        )

    def attach(
        self,
        large: DataFrame,
        *keys: str,
        how: str = "inner",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join `large` to the lookup, using a broadcast or salted join depending on the lookup's size."""
        if self.size_bytes <= BROADCAST_BYTES:
            return _join(large, broadcast(self.rows), keys, how, match_nulls)
        return salted_join(large, self.rows, keys, how, match_nulls)

    def restrict(self, large: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of `large` whose keys are in the lookup (semi join). Null keys never match."""
        return self.select(*keys).attach(large, *keys, how="left_semi")

    def thin_out(self, wide_df: DataFrame, key: str) -> DataFrame:
        """Filter like `restrict`, for rows too wide to shuffle.

        If the keys are too large to broadcast, this falls back to a Bloom filter and may return false positives.
        """
        if self.column_bytes[key] <= BROADCAST_BYTES:
            return self.restrict(wide_df, key)
        return BloomFilter.of(self.rows, key).passing(wide_df, key)

    def flag(self, large: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column `name` for whether each row's key is in the lookup. Lookup keys must be unique."""
        keys = self.select(key)
        flagged_keys = replace(keys, rows=keys.rows.withColumn(name, lit(True)))
        return flagged_keys.attach(large, key, how="left").fillna(False, [name])


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter for pre-filtering wide rows map-side, before an exact join shuffles them.

    It is stored as a table of at most `SIEVE_WORDS` 64-bit words, so it can be broadcast regardless of key count.
    There are no false negatives. The false positive rate is 1 in 1,000 at two million keys and 1 in 30 at eight
    million. A saturated filter, which would match most absent keys, has `words=None` and matches everything at no cost.
    """

    words: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> BloomFilter:
        """Build a filter from every `key` in `rows`."""
        word_index, mask = _bloom_word_and_mask(key)
        bitset = rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        words, false_positive_rate_sum = scratch.save_and_measure(
            bitset, F.sum((bit_count("_bits") / 64) ** 4)
        )
        return cls(words if false_positive_rate_sum < SIEVE_WORDS / 2 else None)

    @classmethod
    def of_repeats(cls, tables: Iterable[DataFrame], key: str) -> BloomFilter:
        """Build a filter from every `key` that is duplicated in the union of `tables`."""
        key_counts = (
            union_by_name(rows.select(key) for rows in tables).groupBy(key).count()
        )
        return cls.of(key_counts.filter(col("count") > 1), key)

    def passing(self, large: DataFrame, key: str) -> DataFrame:
        """Return the rows of `large` whose key might be in the filter."""
        return self._sift(large, key, passes=True)

    def stopped(self, large: DataFrame, key: str) -> DataFrame:
        """Return the rows of `large` whose key is definitely not in the filter."""
        return self._sift(large, key, passes=False)

    def flag(self, large: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column `name` for whether each row's key might be in the filter."""
        if self.words is None:
            return large.withColumn(name, lit(True))
        word_index, mask = _bloom_word_and_mask(key)
        # A semi join would be pushed down below the key's projection and recompute the key for every bit.
        probed = large.join(broadcast(self.words), word_index == col("_word"), "left")
        might_contain = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
        return probed.withColumn(name, might_contain).drop(*self.words.columns)

    def _sift(self, large: DataFrame, key: str, passes: bool) -> DataFrame:
        return (
            self.flag(large, key, "_held")
            .filter("_held" if passes else "NOT _held")
            .drop("_held")
        )


def _bloom_word_and_mask(key: str) -> tuple[Column, Column]:
    """Return a key's word index and the mask of the four bits it sets. Shift amounts are taken modulo 64."""
    hash_sql = f"xxhash64(`{key}`)"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset})))"
        for offset in (40, 46, 52, 58)
    )
    return pmod(expr(hash_sql), lit(SIEVE_WORDS)), expr(mask_sql)
