"""Word shingling and MinHash signatures (Broder, 1997) for individual texts."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_intdigest

# Odd multipliers from the SplitMix64 generator, which diffuse each input bit across the 64-bit word.
_ROLL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF_HASH_BITS = np.uint64(32)
# Number of shingles permuted at once. Keeps the working set in the CPU cache regardless of text length.
_CHUNK_SIZE = 1024


def hash_word_shingles(words: list[bytes], length: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of all `length`-word shingles. Shorter or empty input is one shingle."""
    words = words + [b""] * (length - len(words))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        shingles = shingles * _ROLL + word_hashes[offset : offset + len(shingles)]
    shingles = np.sort((shingles ^ shingles >> _HALF_HASH_BITS) * _MIX)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


class MinHasher:
    """Hashes shingles of `shingle_words` words with `permutations` universal hash functions.

    Each function is x -> (a * x + b) mod 2**32 with a random odd a: a permutation whose high bits are a multiply-shift
    hash. The probability that two signatures match at a given position is the Jaccard similarity of their texts.
    """

    def __init__(self, permutations: int = 128, shingle_words: int = 5, seed: int = 0):
        if permutations < 1 or shingle_words < 1:
            raise ValueError(
                "MinHash needs at least one permutation and one word per shingle."
            )
        self.permutations = permutations
        self.shingle_words = shingle_words
        coeffs = np.array(
            [xxh32_intdigest(b"%d" % index, seed) for index in range(2 * permutations)],
            np.uint32,
        )
        self._factors = coeffs[0::2, None] | np.uint32(1)
        self._offsets = coeffs[1::2, None]

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's word shingles.

        The text is lower-cased and split on ASCII whitespace. A text with too few words, or none, yields one shingle.
        """
        return hash_word_shingles(text.lower().encode().split(), self.shingle_words)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, remixed so that each of its 32 bits is discriminative."""
        keys = (shingles >> _HALF_HASH_BITS).astype(np.uint32)
        minima = np.full(self.permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _CHUNK_SIZE):
            permuted = self._factors * keys[start : start + _CHUNK_SIZE]
            permuted += self._offsets
            np.minimum(minima, permuted.min(axis=1), out=minima)
        return (
            (minima.astype(np.uint64) * _MIX >> _HALF_HASH_BITS)
            .astype(np.uint32)
            .view(np.int32)
        )
