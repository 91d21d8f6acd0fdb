"""Tests for model accuracy on held-out data, temporal leakage, and output validity on edge-case input."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from nearcell.functions.events import has_event
from nearcell.models.anomalies import score_locations
from nearcell.models.communes import impute_communes
from nearcell.models.events import score_event_types, score_propensity
from nearcell.models.segments import segment_customers
from nearcell.operators.frames import DAY_KEY, collect_feed_dates
from nearcell.queries import inputs, models, proximity
from nearcell.queries.definitions import VALID_LOCATION_PREDICATE, DAILY_CTES
from nearcell.queries.inputs import LAST_WEEK
from nearcell.sources.workspace import materialize
from tests.builders import MONDAY, SUNDAY, make_points_df
from tests.comparing import assert_matches_sql, assert_rows

# Per model: reference SQL for the deterministic columns, and a predicate that each predicted column must satisfy.
DETERMINISTIC_OUTPUTS = {
    models.customer_segments: (
        f"SELECT customer_id, nearby_customers, nearby_type1, nearby_type2 FROM ({proximity.CUSTOMER_FEATURES_SQL})",
        {"segment": "segment BETWEEN 0 AND 4"},
    ),
    models.event_type_model: (
        f"""{DAILY_CTES}
        SELECT feed_date, id AS customer_id, 1 IN events AS is_type1 FROM labelled WHERE feed_date >= '2025-01-06'""",
        {"type1_probability": "type1_probability BETWEEN 0 AND 1"},
    ),
    models.event_propensity_model: (
        f"""
        SELECT DISTINCT id AS customer_id, EXISTS (
            FROM labels_data l
            WHERE l.id = g.id AND event IS NOT NULL AND l.feed_date BETWEEN '2025-01-06' AND '2025-01-12'
        ) AS had_event
        FROM geo_data g WHERE {VALID_LOCATION_PREDICATE} AND feed_date < '2025-01-06'""",
        {"event_probability": "event_probability BETWEEN 0 AND 1"},
    ),
    models.commune_imputation: (
        f"{DAILY_CTES} SELECT feed_date, id AS customer_id, east, north FROM points WHERE coalesce(comuna, '') = ''",
        {"predicted_comuna": "predicted_comuna <> ''", "inside_box": "true"},
    ),
    models.commune_load_forecast: (
        f"""{DAILY_CTES}
        SELECT comuna, DATE '2025-01-06' + ahead::INT AS forecast_date,
               count(*) FILTER (feed_date = DATE '2025-01-06' + ahead::INT) AS actual_customers
        FROM (SELECT *, unnest(range(7)) AS ahead FROM points WHERE comuna IS NOT NULL)
        GROUP BY comuna, ahead HAVING min(feed_date) < '2025-01-06'""",
        {"forecast_customers": "forecast_customers BETWEEN 0 AND 1e9"},
    ),
    models.location_anomaly_scores: (
        f"{DAILY_CTES} SELECT feed_date, id AS customer_id, comuna, east, north FROM points",
        {
            "from_usual_m": "coalesce(from_usual_m, 0) >= 0",
            "from_commune_m": "coalesce(from_commune_m, 0) >= 0",
            "anomaly_score": "anomaly_score BETWEEN 0 AND 1",
            "is_anomaly": "is_anomaly = (anomaly_score > 0.5)",
        },
    ),
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "model", DETERMINISTIC_OUTPUTS, ids=lambda model: model.__name__
)
def test_rows_are_complete_and_values_in_range(spark, request, model, tables):
    data_dir = request.getfixturevalue(tables)
    sql, prediction_checks = DETERMINISTIC_OUTPUTS[model]
    result = materialize(model(spark, data_dir))
    row_count = assert_matches_sql(result.drop(*prediction_checks), sql, data_dir)
    assert result.where(" AND ".join(prediction_checks.values())).count() == row_count


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir", "large_dir"])
def test_segments_are_compact_and_match_nearest_centroid(spark, request, tables):
    customers = models.customer_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = np.log1p(customers[["nearby_customers", "nearby_type1", "nearby_type2"]])
    centroids = features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(customers)), customers.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_each_profile_gets_own_segment_when_fewer_profiles_than_segments(spark):
    rows = [("a", 0.0, 0.0, None), ("b", 1.0, 0.0, None), ("c", 900.0, 0.0, None)]
    customers = segment_customers(make_points_df(spark, rows, "events array<int>"))
    segments = dict(customers.select("customer_id", "segment").collect())
    assert segments["a"] == segments["b"] != segments["c"]


def test_event_type_model_meets_auc_threshold(spark, sample_dir):
    scored = models.event_type_model(spark, sample_dir).toPandas()
    assert compute_roc_auc(scored.is_type1, scored.type1_probability) >= 0.8


def test_event_type_score_has_no_target_or_temporal_leakage(spark, tiny_dir):
    points = materialize(inputs.labelled(spark, tiny_dir, DAY_KEY))
    baseline = (
        score_event_types(points, LAST_WEEK).orderBy("feed_date", "customer_id").first()
    )
    is_scored_row = (F.col("id") == baseline.customer_id) & (
        F.col("feed_date") == baseline.feed_date
    )
    flipped = F.when(has_event(1), F.lit([2])).otherwise(F.lit([1]))
    is_future = F.col("feed_date") > baseline.feed_date
    perturbed = points.withColumn(
        "events", F.when(is_scored_row | is_future, flipped).otherwise(F.col("events"))
    )
    rescored = (
        score_event_types(perturbed, LAST_WEEK)
        .orderBy("feed_date", "customer_id")
        .first()
    )
    assert rescored.is_type1 != baseline.is_type1
    assert rescored.type1_probability == baseline.type1_probability


def test_propensity_ranks_well_and_is_calibrated_without_temporal_leakage(
    spark, sample_dir
):
    scored = models.event_propensity_model(spark, sample_dir).toPandas()
    assert compute_roc_auc(scored.had_event, scored.event_probability) >= 0.75
    assert scored.event_probability.mean() == pytest.approx(
        scored.had_event.mean(), abs=0.05
    )

    past_feeds = (
        feed.where(F.col("feed_date") < LAST_WEEK)
        for feed in inputs.feeds(spark, sample_dir)
    )
    past_only_scores = score_propensity(*past_feeds, LAST_WEEK).drop("had_event")
    assert_rows(
        past_only_scores, scored.drop(columns="had_event").itertuples(index=False)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_imputed_communes_match_reference_bounding_boxes(spark, request, tables):
    inside_box = (
        models.commune_imputation(spark, request.getfixturevalue(tables))
        .toPandas()
        .inside_box
    )
    assert inside_box.dropna().mean() >= 0.9
    assert inside_box.dropna().sum() >= 0.75 * len(inside_box)


def test_imputation_recovers_masked_communes(spark, sample_dir):
    points = (
        inputs.load_points(spark, sample_dir, DAY_KEY)
        .where("comuna <> ''")
        .withColumn("hidden", F.col("comuna"))
    )
    masked = points.withColumn(
        "comuna", F.when(F.col("feed_date") != MONDAY, F.col("comuna"))
    )
    imputed = impute_communes(masked).toPandas()
    assert (imputed.predicted_comuna == imputed.hidden).mean() >= 0.9


def test_imputation_has_no_distance_limit_but_requires_labelled_neighbour(spark):
    unlabelled = ("a", 100_000.0, 4_500_000.0, "")
    labelled = ("b", 900_000.0, 9_500_000.0, "c1")
    for rows, expected in (([unlabelled, labelled], "c1"), ([unlabelled], None)):
        assert (
            impute_communes(make_points_df(spark, rows, "comuna string"))
            .first()
            .predicted_comuna
            == expected
        )


@pytest.mark.parametrize(
    ("tables", "allowed"), [("tiny_dir", 1.25), ("sample_dir", 1.0), ("large_dir", 0.8)]
)
def test_forecast_error_relative_to_commune_mean_baseline(
    spark, request, tables, allowed
):
    data_dir = request.getfixturevalue(tables)
    forecast = models.commune_load_forecast(spark, data_dir).toPandas()
    history = inputs.load_points(spark, data_dir, DAY_KEY).where(
        F.col("feed_date") < LAST_WEEK
    )
    baseline = forecast.comuna.map(
        dict(history.groupBy("comuna").count().collect())
    ) / len(collect_feed_dates(history))
    error = (forecast.forecast_customers - forecast.actual_customers).abs().sum()
    assert error <= allowed * (baseline - forecast.actual_customers).abs().sum()


def test_anomaly_must_be_outlier_for_both_customer_and_commune(spark):
    # Residents of two communes 200 km apart, plus three synthetic outliers.
    commune_northings = {"north": 200_000.0, "south": 0.0}
    week = [MONDAY + timedelta(days=offset) for offset in range(7)]
    rows = [
        (f"{comuna} {i}", 100.0 * i, northing + 300 * math.sin(day.day), comuna, day)
        for comuna, northing in commune_northings.items()
        for i in range(10)
        for day in week
    ]
    corrupt = ("south 1", 100.0, 90_000.0, "south", SUNDAY)
    traveller = ("south 2", 200.0, 200_000.0, "north", SUNDAY)
    wrong_commune = ("south 3", 300.0, 0.0, "north", SUNDAY)
    points = make_points_df(
        spark,
        [*rows, corrupt, traveller, wrong_commune],
        "comuna string, feed_date date",
    )
    assert_rows(
        score_locations(points).where("is_anomaly").select("customer_id", "feed_date"),
        [("south 1", SUNDAY)],
    )


def test_displaced_sample_positions_score_highest(spark, sample_dir):
    # Inject anomalies by shifting about 2% of positions by 60 km.
    is_displaced = F.pmod(F.xxhash64("customer_id", "feed_date"), F.lit(50)) == 0
    points = inputs.load_points(spark, sample_dir, DAY_KEY).withColumn(
        "customer_id", F.col("id")
    )
    points = points.withColumn(
        "north", F.col("north") + 60_000 * is_displaced.cast("int")
    ).drop("customer_id")
    scored = (
        score_locations(points)
        .select(is_displaced.alias("displaced"), "anomaly_score")
        .toPandas()
    )
    assert compute_roc_auc(scored.displaced, scored.anomaly_score) >= 0.98
