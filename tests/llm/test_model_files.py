"""Test that models produce the same results after being saved and reloaded."""

import pytest

from pagetide.llm import html_extraction, quality, resampling, url_filter, vector_codes
from pagetide.llm.model_files import load_model, save_model
from tests.llm.support import PAGE_SCHEMA, frame, generate_text
from tests.support import collect_sorted_rows

# Every second text is corrupted on purpose.
DOCUMENTS = [
    (seed, generate_text(seed).upper() if seed % 2 else generate_text(seed))
    for seed in range(40)
]


def quality_model(spark):
    docs = frame(spark, DOCUMENTS)
    model = quality.fit_quality(
        docs, docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    )
    return model, lambda fitted_model: quality.score_quality(docs, fitted_model)


def importance_model(spark):
    docs = frame(spark, DOCUMENTS)
    return resampling.fit_importance(
        docs, frame(spark, DOCUMENTS[:3])
    ), lambda fitted_model: docs.select(fitted_model.measures())


def url_model(spark):
    pages = frame(
        spark, [(i, f"http://{'ab'[i % 2]}.test/{i}") for i in range(200)], PAGE_SCHEMA
    )
    model = url_filter.fit_url_model(
        pages.selectExpr("url", "page_id % 2 = 0 AS blocked"), trees=5
    )
    return model, lambda fitted_model: url_filter.classify_urls(pages, [], fitted_model)


def extractor(spark):
    pages = html_extraction.generate_example_pages(spark, 30)
    model = html_extraction.fit_extractor(pages, trees=5)
    return model, lambda fitted_model: pages.select(
        html_extraction.main_text("html", fitted_model)
    )


def codebooks(spark):
    vectors = spark.range(50).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id)) AS embedding"
    )
    return vector_codes.fit_codebooks(
        vectors, 2, 8, rounds=1
    ), lambda fitted_model: vector_codes.encode_vectors(vectors, fitted_model)


@pytest.mark.parametrize(
    "fit", [quality_model, importance_model, url_model, extractor, codebooks]
)
def test_save_load_round_trip_preserves_model_output(spark, tmp_path, fit):
    model, apply_model = fit(spark)
    save_model(spark, model, str(tmp_path))
    assert collect_sorted_rows(
        apply_model(load_model(spark, str(tmp_path)))
    ) == collect_sorted_rows(apply_model(model))


def test_load_rejects_truncated_model_file(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"part": "Code')
    with pytest.raises(FileNotFoundError, match="no complete model"):
        load_model(spark, str(tmp_path))
