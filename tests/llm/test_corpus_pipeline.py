"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagetide.llm import queries, token_counts
from pagetide.sources import scratch
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_text,
    with_changed_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

CLEAN = [(i, generate_text(i, 150), "ab"[i % 4 == 0]) for i in range(100, 160)]
# These texts are corrupted on purpose.
JUNK = [
    (i, generate_text(i, 150).upper().replace(" ", "!! "), "a") for i in range(200, 220)
]
EXACT_COPY = (300, CLEAN[0][1], "a")
NEAR_COPY = (301, with_changed_words(CLEAN[1][1], [70]).replace("70", ""), "a")
CORPUS = [*CLEAN, *JUNK, EXACT_COPY, NEAR_COPY]


@pytest.fixture
def folder(tmp_path, monkeypatch):
    labels = [{"doc_id": row[0], "quality": int(row in CLEAN)} for row in CLEAN + JUNK]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table(list(zip(*CORPUS)), schema=DOCUMENT_SCHEMA),
        tmp_path / "documents.parquet",
    )
    # With an empty vocabulary, every word maps to a single unknown token.
    (tmp_path / token_counts.DEFAULT_VOCABULARY).touch()
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    return str(tmp_path)


def collect_stage_results(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch.save(stage(spark, docs, folder))
        yield docs.collect()


def test_stages_remove_low_quality_and_duplicate_documents_with_edge_case_rows(
    spark, odd, folder
):
    docs = with_conflicting_columns(frame(spark, CORPUS)).unionByName(odd)
    *stage_outputs, packed = collect_stage_results(spark, docs, folder)
    assert all(
        list(row.asDict()) == docs.columns and list(row[3:]) == CONFLICTING_COLUMNS
        for rows in stage_outputs
        for row in rows
    )

    quality_filtered, exact_deduped, near_deduped, mixed = (
        [row for row in rows if 100 <= (row.doc_id or 0) < 400]
        for rows in stage_outputs
    )
    assert sorted(row[:3] for row in quality_filtered) == [
        *CLEAN,
        EXACT_COPY,
        NEAR_COPY,
    ]
    assert sorted(row[:3] for row in exact_deduped) == [*CLEAN, NEAR_COPY]
    assert sorted(row[:3] for row in near_deduped) == CLEAN
    assert {row[:3] for row in mixed} <= set(CLEAN) and 1 < max(
        Counter(row.doc_id for row in mixed).values()
    ) <= 3
    assert sum(row.length for row in packed) == sum(
        len(split_words(row.text)) + 1 for row in stage_outputs[-1]
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, odd, folder, name):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd, folder).collect()
    if name == "packing":
        assert sum(row.length for row in result) == sum(
            len(split_words(text)) + 1 for _, text, _ in EDGE_CASE_DOCUMENTS
        )
    else:
        assert set() < set(result) <= set(odd.collect())
        assert name == "mix_sources" or len(result) == len(
            {"".join(split_words(row.text)) for row in odd.collect()}
        )


def test_end_to_end_run_respects_source_weights(spark, folder):
    source_by_id = {doc_id: source for doc_id, _, source in CLEAN}
    assert Counter(
        source_by_id[row.doc_id] for row in corpus_pipeline.run(spark, folder).collect()
    ) == {"a": 20, "b": 40}


def test_empty_input_returns_no_rows(spark, empty, folder):
    assert list(collect_stage_results(spark, empty, folder)) == [[]] * len(
        corpus_pipeline.STAGES
    )


def test_token_count_and_packing_queries_include_every_word(spark, folder):
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text, _ in CORPUS]
    assert (
        collect_sorted_rows(
            queries.document_token_counts(spark, folder), "doc_id", "n_tokens"
        )
        == word_counts
    )
    packed = collect_sorted_rows(
        queries.training_batches(spark, folder), "doc_id", "length"
    )
    assert packed == [(doc_id, count + 1) for doc_id, count in word_counts]
