"""Exact nearest-neighbour search over a codebook, with candidates cached per grid cell.

The space is partitioned into cubic cells. For any point in a cell, the distance to its nearest entry is bounded by the
smallest of the entries' maximum distances to that cell. Entries whose minimum distance exceeds this bound are pruned
for the whole cell. The remaining candidates are cached by cell coordinates, and only they are compared with its points.
"""

from __future__ import annotations

import numpy as np

# The cache is cleared when full. These three settings do not affect results.
MEMO_CELLS = 1 << 16
_CELLS_PER_DEVIATION = 4
_POINTS_PER_CHUNK = 512


def smallest_exact_dtype(max_value: int) -> type:
    """Return the smallest dtype for integers up to `max_value`: int32, int64 or object (Python integers)."""
    return np.int32 if max_value < 2**31 else np.int64 if max_value < 2**63 else object


def max_abs(values: np.ndarray) -> int:
    """Return the maximum absolute value."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


class CellSearch:
    """Nearest-neighbour search over the rows of the integer matrix `entries`. Use one instance per task."""

    def __init__(self, entries: np.ndarray, cell_width: int | None = None):
        self.entries = entries
        self.cell_width = cell_width or max(
            int(np.median(entries.std(axis=0)) / _CELLS_PER_DEVIATION), 1
        )
        # Maps each visited cell to a bitmask of its candidate nearest entries.
        self.memo: dict[bytes, bytes] = {}

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index."""
        chunks = (
            points[start : start + _POINTS_PER_CHUNK]
            for start in range(0, len(points), _POINTS_PER_CHUNK)
        )
        indexes, distances = zip(*map(self._nearest_in_slab, chunks))
        return np.concatenate(indexes), np.concatenate(distances)

    def contenders(self, points: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the candidate entries for each point's cell."""
        cells = np.ascontiguousarray(points // self.cell_width, np.int64)
        keys = _rows_to_bytes(cells)
        if len(self.memo) > MEMO_CELLS:
            self.memo.clear()
        if cache_misses := {
            key: row for row, key in enumerate(keys) if key not in self.memo
        }:
            is_candidate = self._undominated(
                cells[list(cache_misses.values())].astype(self._type_for(points))
            )
            self.memo.update(
                zip(cache_misses, _rows_to_bytes(np.packbits(is_candidate, axis=1)))
            )
        bits = np.frombuffer(b"".join(map(self.memo.get, keys)), np.uint8).reshape(
            len(points), -1
        )
        return np.unpackbits(bits, axis=1, count=len(self.entries)).view(bool)

    def _type_for(self, points: np.ndarray) -> type:
        return smallest_exact_dtype(
            (max_abs(points) + max_abs(self.entries) + self.cell_width) ** 2
            * points.shape[1]
        )

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Return each cell's candidate mask. Axes have few distinct coordinates, so their distances are reused."""
        min_distances, max_distances = np.zeros(
            (2, len(cells), len(self.entries)), cells.dtype
        )
        for cell_coords, entry_coords in zip(
            cells.T, self.entries.T.astype(cells.dtype)
        ):
            unique_coords, inverse = np.unique(cell_coords, return_inverse=True)
            below = unique_coords[:, None] * self.cell_width - entry_coords
            above = 1 - self.cell_width - below
            min_distances += (np.maximum(np.maximum(below, above), 0) ** 2)[inverse]
            max_distances += (np.minimum(below, above) ** 2)[inverse]
        return min_distances <= max_distances.min(axis=1, keepdims=True)

    def _nearest_in_slab(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dtype = self._type_for(points)
        all_point_ids = np.arange(len(points))
        point_ids, entry_ids = np.divmod(
            np.flatnonzero(self.contenders(points)), len(self.entries)
        )
        deltas = points.astype(dtype).take(point_ids, axis=0) - self.entries.astype(
            dtype
        ).take(entry_ids, axis=0)
        distances = np.einsum("ij,ij->i", deltas, deltas)
        min_distances = np.minimum.reduceat(
            distances, np.searchsorted(point_ids, all_point_ids)
        )
        nearest_pairs = np.flatnonzero(distances == min_distances[point_ids])
        return (
            entry_ids[
                nearest_pairs[np.searchsorted(point_ids[nearest_pairs], all_point_ids)]
            ],
            min_distances,
        )


def _rows_to_bytes(matrix: np.ndarray) -> list[bytes]:
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel().tolist()
