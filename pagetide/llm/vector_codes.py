"""Compresses embeddings to a few bytes each by product quantisation (Jégou et al., 2011).

Vectors are rows with a `vec_id` and an `embedding`. Each is split into equal-length subvectors, and each subvector is
replaced by the index of the nearest centroid in its codebook. All arithmetic uses integers, so codebooks and codes
are independent of partitioning. Vectors are never shuffled: each task emits only partial sums per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    mode,
    struct,
)

from pagetide.llm.grid_cells import CellSearch, smallest_exact_dtype, max_abs

_INT64_MAX = 2**63 - 1
# Scaled components are clipped to this magnitude.
_MAX_COMPONENT = 2**62


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks. `entries[part, index]` is a subvector centroid, in units of 1/`scale`."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        """The vector dimensionality, or 0 if the codebooks were fitted on no vectors."""
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals. Codes are comparable if digests match."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    num_centroids: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit codebooks with `rounds` iterations of Lloyd's algorithm over all vectors.

    Centroids are initialised from the `num_centroids` vectors with the smallest ids, so fewer vectors give smaller
    codebooks. A component x becomes floor(`scale`·x), clipped to ±2⁶². Each iteration sets every centroid to the
    floored mean of its assigned subvectors. Centroids of empty clusters are unchanged.

    Null vectors and vectors with a null or non-finite component are skipped. The dimensionality is the most common
    length divisible by `parts`, with ties going to the shortest; vectors of other lengths are skipped too. Rows are
    not deduplicated. Null ids sort last, and vectors with the same id are ordered by their components.
    """
    if parts < 1 or scale < 1 or not 1 <= num_centroids <= 256:
        raise ValueError(
            "Codebooks need at least one part, a scale of 1 or more, and 1 to 256 entries."
        )
    dimensions = _most_common_length(vectors, parts)
    if not dimensions:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    valid_df = vectors.filter(_is_valid_vector(dimensions))
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(num_centroids)
        .select("embedding")
        .collect()
    )
    codebooks = Codebooks(
        _to_integer_subvectors(
            pa.array([row.embedding for row in seeds]), parts, scale
        ),
        scale,
    )
    for _ in range(rounds):
        codebooks = _update_centroids(codebooks, valid_df)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, *passthrough_cols: str
) -> DataFrame:
    """Return `vec_id`, `passthrough_cols`, `code` and `error` for every row that `fit_codebooks` would use.

    The code has one byte per subvector: the index of the nearest centroid, with ties going to the lowest. `error` is
    the squared reconstruction error in scaled units, or null if it overflows a 64-bit integer.
    """

    @arrow_udf("struct<code: binary, error: long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searchers = None
        for embeddings in filter(len, batches):
            searchers = searchers or list(map(CellSearch, codebooks.entries))
            subvectors = _to_integer_subvectors(
                embeddings, len(searchers), codebooks.scale
            )
            indexes, distances = zip(*map(CellSearch.nearest, searchers, subvectors))
            codes = [
                code.tobytes() for code in np.column_stack(indexes).astype(np.uint8)
            ]
            errors = map(sum, zip(*(part.tolist() for part in distances)))
            fields = pa.array(codes), pa.array(
                [error if error <= _INT64_MAX else None for error in errors], pa.int64()
            )
            yield pa.StructArray.from_arrays(fields, ["code", "error"])

    valid_df = vectors.filter(_is_valid_vector(codebooks.dimensions))
    encoded = valid_df.select(
        struct("vec_id", *passthrough_cols).alias("row"),
        encode("embedding").alias("coded"),
    )
    return encoded.select("row.*", "coded.*")


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct an approximate vector from its code, in the original units. A null code returns null."""

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        centroids = codebooks.entries / codebooks.scale
        parts = np.arange(len(codebooks.entries))
        vectors = [
            code and centroids[parts, np.frombuffer(code, np.uint8)].ravel()
            for code in codes.to_pylist()
        ]
        return pa.array(vectors, pa.list_(pa.float64()))

    return decode(code)


def _is_finite() -> Column:
    """Check that all components of `embedding` are finite and non-null.

    NaN sorts above infinity, and `array_contains` returns null if there is no match and the array contains a null.
    """
    components = col("embedding").cast("array<double>")
    infinity = float("inf")
    return (array_max(components) < infinity) & ~array_contains(components, -infinity)


def _is_valid_vector(dimensions: int) -> Column:
    return (array_size("embedding") == dimensions) & _is_finite()


def _most_common_length(vectors: DataFrame, parts: int) -> int:
    lengths = vectors.filter(_is_finite()).select(
        array_size("embedding").alias("length")
    )
    return (
        lengths.filter(col("length") % parts == 0)
        .agg(mode("length", deterministic=True))
        .first()[0]
        or 0
    )


def _to_integer_subvectors(embeddings: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Scale embeddings to integers and split them into an array of shape (parts, vectors, subvector length)."""
    clip_bound = _MAX_COMPONENT / scale
    scaled = np.floor(
        embeddings.flatten().to_numpy().astype(np.float64).clip(-clip_bound, clip_bound)
        * scale
    )
    return (
        scaled.astype(np.int64).reshape(len(embeddings), parts, -1).transpose(1, 0, 2)
    )


def _update_centroids(codebooks: Codebooks, valid_df: DataFrame) -> Codebooks:
    """Run one iteration of Lloyd's algorithm. Each codebook component is summed as a decimal to avoid overflow."""
    parts, num_centroids, sub_dim = codebooks.entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searchers = list(map(CellSearch, codebooks.entries))
        cluster_sizes = np.zeros((parts, num_centroids), np.int64)
        sums = np.zeros((parts, num_centroids, sub_dim), object)
        for batch in filter(len, batches):
            for part, points in enumerate(
                _to_integer_subvectors(batch["embedding"], parts, codebooks.scale)
            ):
                indexes, _ = searchers[part].nearest(points)
                batch_sums = np.zeros(
                    (num_centroids, sub_dim),
                    smallest_exact_dtype(max_abs(points) * len(points)),
                )
                np.add.at(batch_sums, indexes, points.astype(batch_sums.dtype))
                cluster_sizes[part] += np.bincount(indexes, minlength=num_centroids)
                sums[part] += batch_sums.astype(object)
        counts = np.repeat(cluster_sizes.ravel(), sub_dim)
        nonempty_indexes = np.flatnonzero(counts)
        totals = pa.array(sums.ravel()[nonempty_indexes].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {
                "component": nonempty_indexes,
                "total": totals,
                "members": counts[nonempty_indexes],
            }
        )

    partial_sums = valid_df.select("embedding").mapInArrow(
        sum_partition, "component long, total decimal(38, 0), members long"
    )
    new_centroids = codebooks.entries.flatten()
    for component, total, cluster_size in (
        partial_sums.groupBy("component").sum("total", "members").collect()
    ):
        new_centroids[component] = int(total) // cluster_size
    return Codebooks(
        new_centroids.reshape(parts, num_centroids, sub_dim), codebooks.scale
    )
