"""Tests for model accuracy on held-out data, data leakage and handling of insufficient data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, expr, sort_array, struct

from pagetide.models import (
    classifier,
    forecast,
    page_text,
    propensity,
    recommendations,
    segments,
)
from pagetide.plans import models, sql
from pagetide.sources import scratch
from tests.support import (
    hit,
    collect_sorted_rows,
    sample_folder,
    snapshot,
    run_duckdb_sql,
    table,
)

TUESDAY = date(2024, 2, 6)


def area_under_curve(scores, is_positive):
    positives = is_positive.sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * (~is_positive).sum()
    )


@pytest.mark.samples
def test_page_type_model_meets_auc_threshold_on_held_out_pages(spark):
    scored = models.page_type_model(spark, sample_folder("sf0.1")).toPandas()
    held_out = scored[scored.split == "test"]
    assert scored.report_probability.between(0, 1).all() and len(held_out) >= 200
    assert (
        area_under_curve(held_out.report_probability, held_out.known_type == "Report")
        >= 0.75
    )


def test_page_type_model_fits_only_on_body_text_of_training_pages(spark, site):
    def make_page(url, page_type, body, day):
        script = f'<script>schema.org "keywords":["{page_type}"]</script>'
        return snapshot(
            url,
            f"<title>{page_type}</title><body>{script * 2}{body}",
            fetched_ts=datetime(2024, 2, day),
        )

    pages = [
        make_page("report", "report", "findings tables", 5),
        make_page("article", "article", "story quotes", 5),
        *(
            make_page(f"held out {i}", "article", "findings tables", 6)
            for i in range(5)
        ),
        make_page("unlabelled", "video", "findings tables", 5),
    ]
    snapshots = table(spark, "page_snapshots", [*pages, snapshot("failed")])
    probs = dict(
        collect_sorted_rows(
            page_text.page_type_model(snapshots, site, TUESDAY),
            "page_url",
            "report_probability",
        )
    )
    assert (
        probs["report"]
        == probs["held out 0"]
        == probs["unlabelled"]
        > 0.5
        > probs["article"]
    )

    single_class_df = page_text.page_type_model(
        snapshots.where("page_url != 'article'"), site, TUESDAY
    )
    assert set(
        collect_sorted_rows(single_class_df, "predicted_type", "report_probability")
    ) == {("Report", 0.5)}


def test_topic_model_recovers_synthetic_topics_with_their_traffic(spark, site):
    topic_words = {
        "sun": "solar panel roof",
        "bus": "depot route fare",
        "sea": "kelp tide harbour",
    }
    pages = [
        snapshot(
            f"http://{name}/{i}",
            f"<body>the and {words} {words.split()[i % 3]} aside{i}",
        )
        for name, words in topic_words.items()
        for i in range(8)
    ]
    snapshots = table(
        spark,
        "page_snapshots",
        [*pages, snapshot("http://blank", "<p>"), snapshot("http://failed")],
    )
    hits = table(
        spark,
        "hits",
        [
            hit(full_page_url=url)
            for url in ("sun/1", "sun/2", "bus/1", "elsewhere", None)
        ]
        * 2,
    )
    topics = page_text.content_topics(snapshots, hits, site, theme_count=3).collect()
    assert {
        frozenset(row.top_words.split()[:3]): (row.pages, row.page_views)
        for row in topics
    } == {
        frozenset(topic_words[name].split()): (8, views)
        for name, views in {"sun": 2, "bus": 1, "sea": 0}.items()
    }


def test_topic_model_finds_topics_shared_across_programs(spark, site):
    def make_page(program, topic, index):
        program_terms = " ".join(f"{program}{i}" for i in range(12))
        script = f'<script>schema.org "articleSection":"{program}"</script>' * 2
        return snapshot(
            f"http://{program}/{topic}/{index}",
            f"<body>{script}the {program_terms} {topic}",
        )

    programs_by_topic = {
        "loans grants": ["grid", "farms"],
        "jobs training": ["grid", "farms", "ships", "homes"],
    }
    pages = [
        make_page(program, topic, i)
        for topic, programs in programs_by_topic.items()
        for program in programs
        for i in range(5)
    ]
    topics = page_text.content_topics(
        table(spark, "page_snapshots", pages), table(spark, "hits", []), site, 2
    ).collect()
    loan_topics = [
        row for row in topics if set(row.top_words.split()[:2]) == {"loans", "grants"}
    ]
    assert [(row.pages, row.main_program_share) for row in loan_topics] == [(10, 0.5)]
    assert sorted(row.main_program_share for row in topics) == [0.25, 0.5]


@pytest.mark.samples
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_propensity_ranks_held_out_sessions_and_is_calibrated(spark, scale):
    scored = models.conversion_propensity(spark, sample_folder(scale)).toPandas()
    assert len(scored) >= 2_000
    assert area_under_curve(scored.probability, scored.converted) >= 0.62
    assert scored.probability.mean() == pytest.approx(scored.converted.mean(), rel=0.25)


def test_propensity_uses_only_session_start_features(spark, site):
    conversion = {"event_name": "donationComplete", "engagement_seconds": 500}
    one_day = timedelta(days=1)
    hits = [
        hit(session_id="past converted", **conversion),
        hit(session_id="past idle", device="mobile"),
        hit(one_day, session_id="a", **conversion),
        hit(one_day * 2, session_id="a", device="mobile"),
        hit(one_day, session_id="b"),
        hit(
            one_day,
            session_id="c",
            device=None,
            country="Unseen",
            page_title=None,
            full_page_url=None,
        ),
    ]
    converted, unconverted, unseen = collect_sorted_rows(
        propensity.conversion_propensity(table(spark, "hits", hits), site, TUESDAY)
    )
    assert (converted[1], unconverted[1]) == (True, False)
    assert converted[2] == unconverted[2] and 0 < unseen[2] < 1


@pytest.mark.samples
def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(spark):
    users = models.audience_segments(spark, sample_folder("sf0.01")).toPandas()
    log_features = np.log1p(users[list(segments.ACTIVITY_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= 0.4 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95


def test_classifier_works_in_spark_session_with_observed_metrics(spark):
    train_df = spark.range(20).select(
        array_to_vector(array("id")).alias("features"), expr("double(id > 9) AS label")
    )
    train_df, _ = scratch.save_and_measure(train_df, F.count("*"))
    scored_df = classifier.with_probability(train_df, train_df, penalty=1)
    assert all((row.probability > 0.5) == row.label for row in scored_df.collect())


def test_users_with_identical_features_share_a_segment(spark, site):
    hits = [
        hit(user_id=user, engagement_seconds=seconds)
        for user, seconds in [(1, None), (2, -5), (None, 9)]
    ]
    segments_df = segments.audience_segments(table(spark, "hits", hits * 2), site)
    assert collect_sorted_rows(segments_df) == [(1, 1, 1, 0, 0, 0), (2, 1, 1, 0, 0, 0)]


@pytest.mark.samples
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_channel_mean_baseline(spark, scale):
    predicted = models.channel_forecast(spark, sample_folder(scale)).toPandas()
    history_query = f"FROM traffic_all WHERE measure_type = 'Sessions' AND event_date < '{predicted.event_date.min()}'"
    history = run_duckdb_sql(history_query, sample_folder(scale)).to_pandas()
    baseline = predicted.channel.map(
        history.groupby("channel").measure_count.sum() / history.event_date.nunique()
    )
    assert (
        len(predicted) == 14 * history.channel.nunique()
        and (predicted.forecast_sessions >= 0).all()
    )
    errors = [
        (estimate - predicted.actual_sessions).abs().sum()
        for estimate in (predicted.forecast_sessions, baseline)
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_forecast_excludes_held_out_and_missing_days_from_training(spark):
    def make_sessions_row(offset, count, channel="Direct"):
        return 1, date(2024, 1, 1) + timedelta(offset), channel, "Sessions", count

    history = [
        make_sessions_row(offset, 10.0 if offset % 7 < 5 else 2.0)
        for offset in range(56)
        if not 10 <= offset < 20
    ]
    held_out = [make_sessions_row(69, 1_000.0), make_sessions_row(69, 5.0, "New")]
    traffic_df = table(spark, "traffic_all", history + held_out)
    predicted = forecast.channel_forecast(traffic_df).orderBy("event_date").toPandas()
    assert list(predicted.forecast_sessions) == pytest.approx(([10] * 5 + [2] * 2) * 2)
    assert list(predicted.actual_sessions) == [0] * 13 + [1_000]


@pytest.mark.parametrize(
    ("days", "followed"), [(1, 0), (27, 0.47), (28, 0.5), (29, 0.53), (140, 0.99)]
)
def test_forecast_trend_weight_increases_with_history_length(spark, days, followed):
    trend_rows = [
        (1, date(2024, 1, 1) + timedelta(day), "Direct", "Sessions", 1_000.0 + day)
        for day in range(days + 14)
    ]
    predicted = collect_sorted_rows(
        forecast.channel_forecast(table(spark, "traffic_all", trend_rows)),
        "event_date",
        "forecast_sessions",
    )
    assert (predicted[7][1] - predicted[0][1]) / 7 == pytest.approx(followed, abs=0.04)


@pytest.mark.samples
def test_recommendations_predict_held_out_page_views(spark):
    folder = sample_folder("sf0.01")
    recommended = (
        models.page_recommendations(spark, folder)
        .toPandas()
        .groupby("user_id")
        .page_title.agg(set)
    )
    views = (
        run_duckdb_sql(sql.statement("content_views"), folder)
        .to_pandas()
        .dropna(subset="user_id")
    )
    is_train = views.event_ts.dt.date < models.HELD_OUT_HITS_FROM
    train_pages, test_pages = (
        split.groupby("user_id").page.agg(set)
        for split in (views[is_train], views[~is_train])
    )
    popular_pages = list(
        views[is_train]
        .groupby("page")
        .user_id.nunique()
        .sort_values(ascending=False)
        .index
    )
    assert all(
        len(recommended[user] - pages) == 5 for user, pages in train_pages.items()
    )

    relevant_pages = {
        user: (test_pages[user] - train_pages[user]) & set(popular_pages)
        for user in train_pages.index.intersection(test_pages.index)
    }
    baseline = {
        user: set([page for page in popular_pages if page not in train_pages[user]][:5])
        for user in relevant_pages
    }
    model_matches = sum(
        bool(recommended[user] & pages) for user, pages in relevant_pages.items()
    )
    baseline_matches = sum(
        bool(baseline[user] & pages) for user, pages in relevant_pages.items()
    )
    assert model_matches >= baseline_matches / 2 > 0
    assert any(recommended[user] != baseline[user] for user in relevant_pages)


def test_recommends_all_unread_pages_when_few_remain(spark, site):
    pages_by_user = {1: "ABCDEFGH", 2: "ABCDEF", 3: "A", None: "Z"}
    hits = [
        hit(user_id=user, session_id=None, page_title=page)
        for user, pages in pages_by_user.items()
        for page in pages
    ]
    hits.append(hit(timedelta(days=1), user_id=4, page_title="Later"))
    recommended_df = recommendations.page_recommendations(
        table(spark, "hits", hits), site, TUESDAY
    )
    per_user_df = recommended_df.groupBy("user_id").agg(
        sort_array(collect_list(struct("position", "page_title")))
    )
    assert {
        user: [tuple(entry) for entry in entries]
        for user, entries in per_user_df.collect()
    } == {
        2: list(enumerate("GH", 1)),
        3: list(enumerate("BCDEF", 1)),
    }
