"""Grid-cell search produces the same vector codes as brute-force nearest-centroid search."""

from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagetide.llm import grid_cells, queries
from pagetide.llm.grid_cells import CellSearch
from pagetide.llm.vector_codes import decode_vector, encode_vectors, fit_codebooks
from tests.llm.support import frame, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, sample_folder

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def brute_force_nearest(points, centroids):
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_encode(rows, dtype=np.int64):
    valid_rows = [
        row
        for row in rows
        if row[1] and all(value is not None and isfinite(value) for value in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    fixed_point_vectors = np.array(
        [[floor(1024 * value) for value in row[1]] for row in valid_rows], dtype
    )
    codes, errors, components = [], 0, []
    for points in np.split(fixed_point_vectors, 4, axis=1):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest, _ = brute_force_nearest(points, centroids)
            for index in set(nearest):
                centroids[index] = points[nearest == index].sum(axis=0) // int(
                    np.count_nonzero(nearest == index)
                )
        nearest, distances = brute_force_nearest(points, centroids)
        codes, errors, components = (
            [*codes, nearest],
            errors + distances,
            [*components, *centroids.ravel()],
        )
    digest = sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    return [
        (row[0], bytes(list(code)).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, zip(*codes), errors)
    ]


def run_embedding_codes(spark, folder, rows):
    with_conflicting_columns(frame(spark, rows, EMBEDDING_SCHEMA)).repartition(
        3
    ).write.parquet(f"{folder}/embeddings.parquet")
    return collect_sorted_rows(queries.embedding_codes(spark, str(folder)))


@pytest.mark.parametrize("cell_width", [None, 1, 3, 1_000])
@pytest.mark.parametrize(
    ("reach", "width"), [(4, 2), (300, 16), (2**20, 3), (2**62, 2)]
)
def test_cell_search_is_exact_across_cell_widths_ties_and_magnitudes(
    monkeypatch, cell_width, reach, width
):
    monkeypatch.setattr(grid_cells, "MEMO_CELLS", 600)
    points = np.random.default_rng(reach % 97).integers(-reach, reach, (1_700, width))
    expected = brute_force_nearest(points.astype(object), points[:50].astype(object))
    search = CellSearch(points[:50], cell_width)
    assert [actual.tolist() for actual in search.nearest(points)] == [
        reference.tolist() for reference in expected
    ]
    assert len(search.memo) < 1_200


def test_cell_search_caches_cells_and_prunes_candidates():
    points = np.random.default_rng(1).normal(0, 200, (20_000, 2)).astype(np.int64)
    search = CellSearch(points[:256])
    assert (
        search.contenders(points).sum(axis=1).mean() < 20 and len(search.memo) < 1_000
    )


def test_encoding_handles_invalid_rows_ties_and_skew(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-3, 4, (600, 8)) / 512).tolist()
    rows = [
        (300 - index, vector, [None, 1, 2][index % 3])
        for index, vector in enumerate(vectors)
    ]
    rows += [rows[0]] * 300 + [(None, vectors[1], None), (-299, vectors[2], 7)]
    invalid_vectors = [
        None,
        [],
        *([bad_value, *vectors[0][1:]] for bad_value in (None, nan, inf, -inf)),
    ]
    wrong_dim_rows = [(-2_000, [0.5] * 4, 1), (-2_001, [0.5] * 7, 1)]
    actual = run_embedding_codes(
        spark,
        tmp_path,
        [*rows, *((-1_000, vector, 1) for vector in invalid_vectors), *wrong_dim_rows],
    )
    assert_same_rows(actual, reference_encode(rows))


def test_large_components_are_exact_and_error_is_null_on_int64_overflow(
    spark, tmp_path
):
    rows = [(index, [float(index % 200)] * 4, 0) for index in range(256)]
    rows += [
        (300 + index, [2.0**40 * index, 1.0, 2.0, 3.0], index) for index in range(1, 30)
    ]
    expected = [
        (*row[:2], *(n if n < 2**63 else None for n in row[2:4]), row[4])
        for row in reference_encode(rows, object)
    ]
    assert_same_rows(run_embedding_codes(spark, tmp_path, rows), expected)
    assert {row[2] is None for row in expected} == {False, True}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1), (2, [1.0], 1)]], ids=["empty", "unusable"]
)
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert run_embedding_codes(spark, tmp_path, rows) == []


def test_round_trip_is_lossless_for_small_input(spark):
    rows = [(index, [index / 4, -index / 8, 3.0, 1 / 1024], 0) for index in range(9)]
    vectors_df = frame(spark, rows, EMBEDDING_SCHEMA)
    codebooks = fit_codebooks(vectors_df, parts=2, rounds=1)
    decoded_df = encode_vectors(vectors_df, codebooks).select(
        "vec_id", decode_vector("code", codebooks).alias("vector"), "error"
    )
    assert collect_sorted_rows(decoded_df) == rows


@pytest.mark.samples
def test_query_matches_brute_force_on_sample_data(spark):
    folder = sample_folder("sf0.1")
    rows = zip(*pq.read_table(f"{folder}/embeddings.parquet").to_pydict().values())
    assert_same_rows(
        collect_sorted_rows(queries.embedding_codes(spark, folder)),
        reference_encode(rows),
    )
