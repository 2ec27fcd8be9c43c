"""Computes pairwise intersection sizes between two collections of sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pagetide.llm.tiling import pairs

# Approximate cost of counting one pair individually, measured in matrix product cells.
_CELLS_PER_PAIR = 400
_COLUMNS_PER_PRODUCT = 1024


class Postings:
    """An inverted index over sets: `values` in ascending order, with the set index of each in `owners`."""

    def __init__(self, sets: Sequence[np.ndarray]):
        values = np.concatenate(sets)
        order = np.argsort(values)
        self.count = len(sets)
        self.values = values[order]
        self.owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]

    def overlaps(self, other: Postings) -> np.ndarray:
        """Return a matrix of intersection sizes, with one row per set in `self` and one column per set in `other`.

        Values shared by many pairs are counted by multiplying incidence matrices. The rest are counted pair by pair.
        """
        starts, ends = other._ranges(self.values)
        self_starts, self_ends = self._ranges(self.values)
        is_frequent = (ends - starts) * (
            self_ends - self_starts
        ) * _CELLS_PER_PAIR >= self.count * other.count

        counts = np.zeros(self.count * other.count, np.int64)
        for self_idx, other_idx in pairs(starts, np.where(is_frequent, starts, ends)):
            np.add.at(
                counts, self.owners[self_idx] * other.count + other.owners[other_idx], 1
            )
        counts = counts.reshape(self.count, other.count)
        frequent_values = self.values[
            is_frequent & (self_starts == np.arange(len(is_frequent)))
        ]
        for offset in range(0, len(frequent_values), _COLUMNS_PER_PRODUCT):
            columns = frequent_values[offset : offset + _COLUMNS_PER_PRODUCT]
            counts += (self._incidence(columns) @ other._incidence(columns).T).astype(
                np.int32
            )
        return counts

    def _ranges(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.values, values), np.searchsorted(
            self.values, values, "right"
        )

    def _incidence(self, values: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.count, len(values)), np.float32)
        for column, posting in pairs(*self._ranges(values)):
            matrix[self.owners[posting], column] = 1
        return matrix
