"""Count greedy WordPiece tokens in linear time without materialising them (LinMaxMatch; Song et al., 2021).

Words are byte sequences separated by ASCII whitespace. Word-initial tokens are stored with a leading space, and a
space is prepended to each word before matching, so one trie holds both word-initial and continuation tokens.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import deque
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_ROOT, _NO_LINK = 0, -1
# Matching is vectorised across words. The rare words longer than this many bytes are faster to match individually.
_MAX_VECTORIZED_BYTES = 64
# Transitions are keyed by state and byte. End of word is an extra symbol with no transition from any state.
_SYMBOL_BITS, _END = 9, 256
# Splitting uses about ten times the memory of the input text, so it is done in chunks of this size.
_CHUNK_BYTES = 1 << 20


def read_vocabulary(path: str | os.PathLike | None = None) -> list[bytes]:
    """Read tokens from a `.tiktoken` rank file, or a text file with one per line and `##` before continuation tokens.

    If `path` is omitted, read `DEFAULT_VOCABULARY` from the directory in the `TOKENIZER_DIR` environment variable.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}."
        )
    file = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        if path is None
        else Path(path)
    )
    lines = [line for line in file.read_bytes().splitlines() if line]
    if file.suffix == ".tiktoken":
        return [b64decode(line.split(b" ")[0]) for line in lines]
    return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]


class LongestMatchAutomaton:
    """Vocabulary trie with failure links for greedy longest-match tokenisation.

    When the next byte has no transition, the matcher pops `popped[state]` tokens from the front of the consumed input
    and continues from `failure[state]`. It never backtracks over the input.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminals = set()
        for token in vocabulary:
            state = _ROOT
            for byte in token:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            terminals.add(state)

        self.moves = {
            state << _SYMBOL_BITS | byte: child
            for state, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self.failure = [_NO_LINK] * len(children)
        self.popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, state in children[parent].items():
                self.failure[state], self.popped[state] = (
                    (_ROOT, 1) if state in terminals else self._fail(parent, byte)
                )
                queue.append(state)

        keys, targets = zip(
            *sorted(self.moves.items()), (len(children) << _SYMBOL_BITS, _NO_LINK)
        )
        self._arrays = tuple(map(np.array, (keys, targets, self.failure, self.popped)))

    def _fail(self, state: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` has a transition. Return the next state and the number of tokens popped."""
        popped = 0
        while True:
            popped += self.popped[state]
            state = self.failure[state]
            next_state = (
                _NO_LINK
                if state == _NO_LINK
                else self.moves.get(state << _SYMBOL_BITS | byte)
            )
            if next_state is not None:
                return next_state, popped

    def count(self, word: bytes) -> int:
        """Count the tokens in a word. A word that cannot be fully matched counts as a single unknown token."""
        get_transition = self.moves.get
        failure = self.failure
        popped = self.popped
        state, n_tokens = _ROOT, 0
        for byte in b" " + word:
            while (next_state := get_transition(state << _SYMBOL_BITS | byte)) is None:
                n_tokens += popped[state]
                if (state := failure[state]) == _NO_LINK:
                    return 1
            state = next_state
        while state != _ROOT:
            n_tokens += popped[state]
            if (state := failure[state]) == _NO_LINK:
                return 1
        return n_tokens

    def count_all(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each word of an array (vectorised `count`). Empty words count as 0."""
        keys, targets, failure, popped = self._arrays
        lengths = pc.binary_length(words).to_numpy()
        joined_words = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), " "
        )[0].as_buffer()
        symbols = np.frombuffer(b" %b " % joined_words, np.uint8).astype(np.int16)
        ends = np.cumsum(lengths + 1)
        counts = np.zeros(len(words), np.int64)
        for word_index in np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES):
            counts[word_index] = self.count(words[word_index].as_buffer().to_pybytes())

        active = np.flatnonzero((lengths > 0) & (lengths <= _MAX_VECTORIZED_BYTES))
        offsets = (ends - lengths - 1)[active]
        states = np.full(len(active), _ROOT)
        while len(active):
            lookup_keys = states << _SYMBOL_BITS | np.where(
                offsets < ends[active], symbols[offsets], _END
            )
            key_indices = np.searchsorted(keys, lookup_keys)
            has_transition = keys[key_indices] == lookup_keys
            counts[active] += popped[states] * ~has_transition
            offsets = offsets + has_transition
            states = np.where(has_transition, targets[key_indices], failure[states])
            counts[active[states == _NO_LINK]] = 1
            unfinished = (states > _ROOT) | (states == _ROOT) & (offsets < ends[active])
            active = active[unfinished]
            offsets = offsets[unfinished]
            states = states[unfinished]
        return counts


def token_count(vocabulary: Iterable[bytes], text: Column | str = "text") -> Column:
    """Return a column with the full text's token count, or 0 if it is null or blank. Word length is unlimited."""
    # Spark broadcasts the automaton with the UDF. Its size depends only on the vocabulary: 4 MB for 50,000 tokens.
    automaton = LongestMatchAutomaton(vocabulary)

    def count_chunk(texts: pa.Array) -> np.ndarray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = words.flatten().dictionary_encode()
        cumulative_counts = np.append(
            0,
            np.cumsum(
                automaton.count_all(encoded.dictionary)[encoded.indices.to_numpy()]
            ),
        )
        return np.diff(cumulative_counts[words.offsets.to_numpy()])

    @arrow_udf("long")
    def count_batch(texts: pa.Array) -> pa.Array:
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _CHUNK_BYTES
        )
        bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        return pa.array(
            np.concatenate(
                [count_chunk(texts[start:end]) for start, end in pairwise(bounds)]
            )
        )

    return count_batch(text)


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return `doc_id` and `token_count` as `n_tokens` for every row, including duplicates. Requires no shuffle."""
    return docs.select("doc_id", token_count(vocabulary).alias("n_tokens"))
