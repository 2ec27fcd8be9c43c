"""Test that the automaton's token counts match greedy longest-match tokenization."""

import os
from base64 import b64encode

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from pagetide.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, split_words
from tests.support import assert_same_rows, collect_sorted_rows


def greedy_count(word, tokens, max_token_length):
    word, start, count = b" " + word, 0, 0
    while start < len(word):
        match_ends = (
            end
            for end in range(min(len(word), start + max_token_length), start, -1)
            if word[start:end] in tokens
        )
        if (start := next(match_ends, None)) is None:
            return 1
        count += 1
    return count


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", " "]), st.text("abc", max_size=5)).map("".join),
        max_size=40,
    ),
    st.lists(st.text("abc", min_size=1, max_size=14), max_size=30),
)
def test_counts_match_greedy_tokenization_for_any_vocabulary(vocabulary, words):
    for tokens in (
        {token.encode() for token in vocabulary | alphabet}
        for alphabet in (set(), set(" abc"))
    ):
        automaton, expected = LongestMatchAutomaton(tokens), [
            greedy_count(word.encode(), tokens, 6) for word in words
        ]
        assert [automaton.count(word.encode()) for word in words] == expected
        assert list(automaton.count_all(pa.array(words, pa.string()))) == expected


def test_wordpiece_counts_match_tokenizers_library(tmp_path):
    tokens = [
        "[UNK]",
        *dict.fromkeys(
            [
                "ba",
                "bace",
                "é",
                "di",
                "la",
                *(f"##{word[:4]}" for word in generate_text(5).split()),
            ]
        ),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(tokens), encoding="utf-8")
    automaton = LongestMatchAutomaton(read_vocabulary(tmp_path / "vocab.txt"))
    tokenizer = WordPiece({token: token_id for token_id, token in enumerate(tokens)})
    words = generate_text(6, 3_000).split()
    counts = [automaton.count(word.encode()) for word in words]
    assert (
        counts == [len(tokenizer.tokenize(word)) for word in words] and max(counts) > 2
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files"
)
def test_counts_match_greedy_tokenization_for_default_vocabulary():
    tokens = set(read_vocabulary())
    automaton = LongestMatchAutomaton(tokens)
    max_token_length = max(map(len, tokens))
    for (
        word
    ) in f"{generate_text(7, 2_000)} internationalisation 水路 🌱".encode().split():
        assert automaton.count(word) == greedy_count(word, tokens, max_token_length)


def test_handles_edge_cases_and_empty_input(odd, empty, tmp_path):
    tokens = {
        *(bytes([byte]) for byte in range(256)),
        b" ba",
        b"ce",
        b"xxx",
        "水".encode(),
    }
    (tmp_path / "ranks.tiktoken").write_bytes(
        b"".join(b"%s 0\n" % b64encode(token) for token in tokens)
    )
    vocabulary = read_vocabulary(tmp_path / "ranks.tiktoken")
    expected = [
        (
            doc_id,
            sum(greedy_count(word.encode(), tokens, 3) for word in split_words(text)),
        )
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(collect_sorted_rows(count_tokens(odd, vocabulary)), expected)
    assert count_tokens(empty, vocabulary).collect() == []
