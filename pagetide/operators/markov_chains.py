"""Computes the fundamental matrix of an absorbing Markov chain with any number of states."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode_outer

from pagetide.sources import scratch

# Maximum side length of a square matrix tile. A full-size tile takes half a megabyte.
TILE_SIZE = 256
# Iterate until the unabsorbed probability mass, summed over all start states, falls below this threshold.
_CONVERGENCE_TOLERANCE = 1e-15
# Per tile: the current `power` of Q, the sum of its entries (`unfinished`) and the partial sum of the series (`total`).
_TILE_SCHEMA = "row long, column long, power binary, unfinished double, total binary"


def compute_expected_visits(transitions: DataFrame, state_count: int) -> DataFrame:
    """Compute the expected `visits` from each `origin` to each `state`, excluding the initial visit. Zeros are omitted.

    `transitions` holds the transition probability (`chance`) from `origin` to `state`, both zero-indexed. For this
    matrix Q, the result is Q + Q^2 + Q^3 + ... Each iteration doubles the number of terms, so even a million-step
    path generated by a crawler needs only about 25 iterations.
    """
    tile_size = max(min(state_count, TILE_SIZE), 1)
    tiles, residual = scratch.save_and_measure(
        _build_tiles(transitions, tile_size), F.sum("unfinished")
    )
    while residual > _CONVERGENCE_TOLERANCE:
        tiles, residual = scratch.save_and_measure(
            _double_power_series(tiles, tile_size), F.sum("unfinished")
        )

    @arrow_udf("array<double>")
    def deserialize_tiles(serialized: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(tile) for tile in serialized.to_pylist()],
            pa.list_(pa.float64()),
        )

    cells = tiles.select(
        "row",
        "column",
        posexplode_outer(deserialize_tiles("total")).alias("cell", "visits"),
    )
    return cells.filter(col("visits") > 0).selectExpr(
        f"row * {tile_size} + cell div {tile_size} AS origin",
        f"column * {tile_size} + cell % {tile_size} AS state",
        "visits",
    )


def _build_tiles(transitions: DataFrame, tile_size: int) -> DataFrame:
    def build_tile(key: tuple, cells: pa.Table) -> pa.Table:
        tile = np.bincount(
            cells["cell"].to_numpy(), cells["chance"].to_numpy(), tile_size * tile_size
        )
        matrices = {
            "power": [tile.tobytes()],
            "unfinished": [tile.sum()],
            "total": [tile.tobytes()],
        }
        return pa.table({"row": [key[0]], "column": [key[1]], **matrices})

    cells = transitions.selectExpr(
        f"origin div {tile_size} AS row",
        f"state div {tile_size} AS column",
        f"origin % {tile_size} * {tile_size} + state % {tile_size} AS cell",
        "chance",
    )
    return cells.groupBy("row", "column").applyInArrow(build_tile, _TILE_SCHEMA)


def _double_power_series(tiles: DataFrame, tile_size: int) -> DataFrame:
    """Double the number of terms: update the power P to P @ P and the partial sum T to T + P @ T."""

    def sum_products(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        power, total = np.zeros((2, tile_size, tile_size))
        for term in (
            term
            for batch in batches
            for term in batch.select(["left", "power", "total"]).to_pylist()
        ):
            operands = {
                name: np.frombuffer(tile).reshape(tile_size, tile_size)
                for name, tile in term.items()
                if tile
            }
            power += operands["left"] @ operands["power"] if "left" in operands else 0
            total += (
                operands["left"] @ operands["total"]
                if "left" in operands
                else operands["total"]
            )
        matrices = {
            "power": [power.tobytes()],
            "unfinished": [power.sum()],
            "total": [total.tobytes()],
        }
        yield pa.record_batch({"row": [key[0]], "column": [key[1]], **matrices})

    left = tiles.filter(col("unfinished") > 0).selectExpr(
        "row", "column AS between", "power AS left"
    )
    products = left.join(tiles.withColumnRenamed("row", "between"), "between").drop(
        "between", "unfinished"
    )
    terms = products.unionByName(
        tiles.select("row", "column", "total"), allowMissingColumns=True
    )
    return terms.groupBy("row", "column").applyInArrow(sum_products, _TILE_SCHEMA)
