"""Exact Jaccard verification of the document pairs in a tile, within a single task.

Each document is encoded relative to a centre set C, which may be empty. Its *changes* are the symmetric difference with
C: m missing shingles and e added ones. Its *debt* is 2(qm + pe) - (q - p)|C|. Expanding the intersection and union
shows that two documents have a similarity of at least p/q if and only if

    2(p + q) * (number of shared changes) >= the sum of their debts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pagetide.llm.documents import iter_texts
from pagetide.llm.overlaps import Postings
from pagetide.llm.tiling import (
    TILE_KEYS,
    union_components,
    get_comparison_ranges,
    find_run_bounds,
    rebatch_by_tile,
)

_SETS_PER_CHUNK = 256


class JaccardVerifier:
    """Links texts whose `shingles` (distinct 64-bit hashes) have a Jaccard similarity of at least `threshold`."""

    def __init__(self, shingles: Callable[[str], np.ndarray], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0, and not above 1.")
        self.shingles = shingles
        self._p, self._q = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def debt(self, missing: int, added: int, centre: int) -> int:
        """Compute a set's debt from its missing and added shingle counts and the size of the centre."""
        return 2 * (self._q * missing + self._p * added) - (self._q - self._p) * centre

    def against(self, text: str, centre: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the changes and debt of `text` relative to `centre`."""
        text_shingles = self.shingles(text)
        changes = np.setxor1d(text_shingles, centre, assume_unique=True)
        added = (len(changes) + len(text_shingles) - len(centre)) // 2
        return changes, self.debt(len(changes) - added, added, len(centre))

    def linked_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each linked `document`, its component `root` in the tile, and its matches' total `copies` as `links`.

        Each input row has a `debt` and either `changes` or, if the centre is empty, `text`. Pairs that share an
        `earlier` group are skipped.
        """
        for batch in rebatch_by_tile(batches):
            candidate_starts, _ = get_comparison_ranges(batch)
            roots = np.arange(len(batch))
            links = np.zeros(len(batch), np.int64)
            copies = batch["copies"].to_numpy()
            for start, end in pairwise(find_run_bounds(batch, TILE_KEYS)):
                tile_roots = np.arange(end - start)
                for left, right in self._linked_pairs(
                    batch[start:end], candidate_starts[start:end] - start
                ):
                    np.add.at(links, start + left, copies[start + right])
                    np.add.at(links, start + right, copies[start + left])
                    union_components(tile_roots, left, right)
                roots[start:end] = start + tile_roots
            columns = {
                "document": batch["document"],
                "root": batch["document"].take(roots),
                "links": links,
            }
            yield pa.record_batch(columns).filter(links > 0)

    def _linked_pairs(
        self, tile: pa.RecordBatch, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the linked pairs in a tile, comparing row i with the rows from `starts[i]` onwards."""
        num_probes = np.count_nonzero(starts < len(tile))
        offset = starts[0]
        if not num_probes:
            return
        records = zip(iter_texts(tile["text"]), tile["changes"].to_pylist())
        changes = [
            self.shingles(text) if diff is None else np.frombuffer(diff, np.uint64)
            for text, diff in records
        ]
        debts = tile["debt"].to_numpy()
        earlier = tile["earlier"].to_numpy(zero_copy_only=False)
        change_postings = Postings(changes[offset:])
        group_postings = Postings(earlier[offset:])
        for start in range(0, num_probes, _SETS_PER_CHUNK):
            chunk = slice(start, min(start + _SETS_PER_CHUNK, num_probes))
            scores = (
                2
                * (self._p + self._q)
                * Postings(changes[chunk]).overlaps(change_postings)
            )
            linked = (scores - debts[offset:] >= debts[chunk, None]) & (
                np.arange(offset, len(tile)) >= starts[chunk, None]
            )
            if len(group_postings.values):
                linked &= Postings(earlier[chunk]).overlaps(group_postings) == 0
            left, right = np.nonzero(linked)
            yield start + left, offset + right
