"""Vectorized CRC-32 feature hashing of word n-grams, one chunk of texts at a time.

The distinct features in a chunk are grouped by length. Each group forms a byte matrix with one feature per row, and its
CRCs are updated together, column by column. The bucket ids are then mapped back to every occurrence of each feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target size in bytes of each chunk of texts. Does not affect results.
SLAB_BYTES = 1 << 22
# Wider rows are processed in chunks, so that a very long word doesn't cost one iteration per byte.
_MAX_MATRIX_WIDTH = 64
# The bit-reversed CRC-32 polynomial, and the initial register value and final XOR mask.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)

# Byte normalization table: lower-cases A-Z and maps non-alphanumeric ASCII to 0, the separator.
_WORD_BYTE_TABLE = np.array(
    [
        code if code > 127 or chr(code).isalnum() else 0
        for code in bytes(range(256)).lower()
    ],
    np.uint8,
)


def _build_crc_table() -> np.ndarray:
    remainders = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        remainders = (remainders >> 1) ^ (remainders & 1) * _POLYNOMIAL
    return remainders


_CRC_TABLE = _build_crc_table()


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes each space-joined n-gram of `shortest` to `longest` words to the bucket crc32 modulo `buckets`.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null texts have no words.
    """

    buckets: int = 10_000
    shortest: int = 1
    longest: int = 1

    def __post_init__(self):
        if self.buckets < 1 or not 1 <= self.shortest <= self.longest:
            raise ValueError(
                "Features need at least one bucket, and 1 <= shortest <= longest words."
            )

    def slabs(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, for each consecutive chunk, the word count per text and the text index and bucket per feature."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets, _ = _get_offsets_and_bytes(texts)
        chunk_starts = np.unique(offsets[:-1] // SLAB_BYTES, return_index=True)[1]
        for start, end in pairwise([*chunk_starts, len(texts)]):
            words, word_counts = _tokenize(texts[start:end])
            features, text_ids = self._runs(
                words, np.repeat(np.arange(end - start), word_counts)
            )
            encoded = features.dictionary_encode()
            buckets = crc32(encoded.dictionary).astype(np.int64) % self.buckets
            yield word_counts, text_ids, buckets[encoded.indices.to_numpy()]

    def _runs(
        self, words: pa.Array, text_ids: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        if self.longest == 1:
            return words, text_ids
        ngrams = []
        ngram_text_ids = []
        space = pa.scalar(b" ", pa.large_binary())
        for length in range(self.shortest, self.longest + 1):
            starts = np.flatnonzero(
                text_ids[: max(len(text_ids) - length + 1, 0)] == text_ids[length - 1 :]
            )
            ngrams.append(
                pc.binary_join_element_wise(
                    *(words.take(starts + step) for step in range(length)), space
                )
            )
            ngram_text_ids.append(text_ids[starts])
        return pa.concat_arrays(ngrams), np.concatenate(ngram_text_ids)


def _get_offsets_and_bytes(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based value offsets, including the end offset, and the underlying bytes."""
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _tokenize(texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the words of all texts in order, and the word count of each text."""
    text_starts, raw = _get_offsets_and_bytes(texts)
    normalized = _WORD_BYTE_TABLE.take(raw)
    in_word = normalized != 0
    prev_in_word = np.append(False, in_word)
    prev_in_word[text_starts] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = normalized[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.diff(np.searchsorted(np.flatnonzero(is_word_start), text_starts))


def crc32(values: pa.LargeBinaryArray) -> np.ndarray:
    """Compute the unsigned CRC-32 of every value, using one byte matrix per distinct length."""
    offsets, data = _get_offsets_and_bytes(values)
    lengths = np.diff(offsets)
    by_length = np.argsort(lengths)
    checksums = np.zeros(len(values), np.uint32)
    widths, group_starts = np.unique(lengths[by_length], return_index=True)
    for width, rows in zip(widths, np.split(by_length, group_starts[1:])):
        matrix = np.lib.stride_tricks.sliding_window_view(data, width)[offsets[rows]]
        update = _update_crc if width <= _MAX_MATRIX_WIDTH else _update_crc_chunked
        checksums[rows] = update(np.full(len(rows), _ALL_ONES), matrix) ^ _ALL_ONES
    return checksums


def _update_crc(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the CRC registers, each updated with its row of bytes."""
    for column in matrix.T:
        registers = _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _update_crc_chunked(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute the same result as `_update_crc` in about 4 * sqrt(width) steps.

    CRC is linear: updating with a chunk equals updating with as many zero bytes, XOR the chunk's CRC from a zero
    register. The latter is computed for all chunks at once as rows of a narrow matrix; the former is a per-byte lookup.
    """
    num_rows, width = matrix.shape
    chunk_size = isqrt(width)
    head = matrix[:, : width % chunk_size]
    chunks = matrix[:, width % chunk_size :].reshape(-1, chunk_size)
    chunk_crcs = _update_crc(np.zeros(len(chunks), np.uint32), chunks).reshape(
        num_rows, -1
    )
    shifts = np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    zero_pad_table = _update_crc(
        np.arange(256, dtype=np.uint32) << shifts, np.zeros((1, chunk_size), np.uint8)
    )

    registers = _update_crc(registers, head)
    for column in chunk_crcs.T:
        registers = (
            np.bitwise_xor.reduce(
                zero_pad_table[shifts // 8, (registers >> shifts) & 255]
            )
            ^ column
        )
    return registers
