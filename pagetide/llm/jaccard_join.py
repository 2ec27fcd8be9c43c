"""A self-join on n-gram Jaccard similarity, with Bayesian pruning (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).

Candidate pairs come from MinHash bands. Their signatures are compared incrementally, and a pair is pruned once it is
too unlikely to reach the threshold. The rest are verified on their full shingle sets, so there are no false positives.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from pagetide.llm.band_join import BandSearch, find_similarity_classes
from pagetide.llm.documents import keep_representatives
from pagetide.llm.minhash import MinHasher

PERMUTATIONS = 160
BAND_ROWS = 5
VALUES_PER_STEP = 32


def compute_threshold_posteriors(threshold: float, num_compared: int) -> list[float]:
    """Return the posterior probability that similarity >= `threshold` for each match count from 0 to `num_compared`.

    Under a uniform prior, m matches in n give a Beta(m + 1, n - m + 1) posterior. Its tail above the threshold is the
    probability of at most m successes in n + 1 trials with success probability `threshold`.
    """
    p, trials = Fraction(threshold), num_compared + 1
    terms = (comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return [float(total) for total in accumulate(terms)]


class BayesianPairFilter:
    """Prunes pairs whose posterior probability of reaching `threshold` falls below `tolerance`.

    A pair is never pruned while all values compared so far match.
    """

    def __init__(
        self,
        threshold: float,
        tolerance: float,
        values: int,
        step: int = VALUES_PER_STEP,
    ):
        self.steps = []
        for start in range(0, values, step):
            num_compared = min(start + step, values)
            min_matches = sum(
                prob < tolerance
                for prob in compute_threshold_posteriors(threshold, num_compared)
            )
            self.steps.append(
                (slice(start, num_compared), min(min_matches, num_compared))
            )

    def __call__(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left), np.int32)
        for positions, min_matches in self.steps:
            matches += (
                signatures[left, positions] == signatures[right, positions]
            ).sum(axis=1, dtype=np.int32)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return each row's `doc_id`, `class_id`, `n_links` and whether it is its class's `representative`.

    Rows are linked if their shingles have a Jaccard similarity of at least `threshold`. A class is a connected
    component, identified by its smallest id. With the defaults, the false negative rate is about 1 in 100,000 for pairs
    exactly at the threshold, and far lower for more similar pairs.

    Texts with fewer than `shingle_words` words are linked only to texts with the same words. Null, empty and blank
    texts form one class. Duplicate rows are linked to each other and get the same result.
    """
    return find_similarity_classes(
        docs, _build_band_search(threshold, shingle_words, tolerance)
    ).drop("document")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` class, the one with the smallest id, with all its columns.

    Rows that a prefilter shows to have no links stay in their partitions; only the rest are shuffled.
    """
    classes = find_similarity_classes(
        docs, _build_band_search(threshold, shingle_words, tolerance), count_links=False
    )
    return keep_representatives(docs, classes.filter("linked"))


def _build_band_search(
    threshold: float, shingle_words: int, tolerance: float
) -> BandSearch:
    hasher = MinHasher(PERMUTATIONS, shingle_words)
    pair_filter = BayesianPairFilter(threshold, tolerance, PERMUTATIONS)
    return BandSearch(hasher, threshold, BAND_ROWS, pair_filter)
