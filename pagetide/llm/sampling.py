"""Bounded-size sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**62


def bounded_sample(df: DataFrame, row_count: int, key: str, limit: int) -> DataFrame:
    """Deterministically sample at most `limit` of the `row_count` rows by taking the smallest hashes of `key`.

    A map-side filter keeps about twice `limit` rows, so only those can reach the final single task.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    return (
        df.filter(key_hash / _HASH_RANGE * row_count < 2 * limit)
        .orderBy(key_hash, key)
        .limit(limit)
    )
