"""Test exact deduplication against a reference implementation that groups by the full text."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from pagetide.llm import exact_dedup, queries, sql
from pagetide.llm.documents import text_or_empty
from pagetide.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    remove_whitespace,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    frame,
    uses_python_udf,
    sql_over_documents,
    split_words,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    sample_folder,
)

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for members in map(sorted, groups.values()):
        yield from (
            (member[-1], members[0][-1], len(members), rank == 0)
            for rank, member in enumerate(members)
        )


@pytest.fixture(params=[1, 10_000], ids=["across tasks", "in one task"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SMALL_GROUP_ROWS", request.param)


def test_edge_case_rows_match_reference(odd, either_way):
    marked = mark_exact_duplicates(odd, remove_whitespace(), length(text_or_empty()))
    assert_same_rows(
        collect_sorted_rows(marked, *DEDUP_COLUMNS),
        reference_exact_dedup(EDGE_CASE_DOCUMENTS),
    )
    assert not uses_python_udf(marked)


def test_defaults_require_identical_text_and_keep_smallest_id(spark):
    docs = frame(
        spark, [(3, "a b"), (2, "a b"), (1, "a  b"), (None, "a b"), (4, "A b")]
    )
    expected = [
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (None, 2, 3, False),
    ]
    assert collect_sorted_rows(mark_exact_duplicates(docs), *DEDUP_COLUMNS) == expected


def test_hash_collisions_do_not_merge_distinct_texts_under_skew(
    spark, monkeypatch, either_way
):
    monkeypatch.setattr(
        exact_dedup, "content_hash", lambda content: length(content) % 2
    )
    rows = [
        (i, "hot" + " " * (i % 7) if i % 3 else f"text {i // 6}") for i in range(600)
    ]
    marked = mark_exact_duplicates(
        frame(spark, rows), remove_whitespace(), length("text")
    )
    assert_same_rows(
        collect_sorted_rows(marked, *DEDUP_COLUMNS), reference_exact_dedup(rows)
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(odd):
    deduped = drop_exact_duplicates(odd)
    rows = deduped.collect()
    assert deduped.columns == odd.columns
    assert sorted(row.text or "" for row in rows) == sorted(
        {text or "" for _, text, _ in EDGE_CASE_DOCUMENTS}
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_empty_input_returns_no_rows(empty):
    assert mark_exact_duplicates(empty).collect() == []


@pytest.mark.samples
def test_query_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    assert_same_table(
        queries.exact_duplicates(spark, folder).toArrow(),
        sql_over_documents(sql.EXACT_DUPLICATES, folder),
    )
