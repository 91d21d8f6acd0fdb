"""Machine learning queries on the feeds. Predictive models hold out the last week and train on the earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.functions.geometry import POSITION_COLUMNS, commune_bounding_box
from nearcell.models.anomalies import score_locations
from nearcell.models.communes import forecast_load, impute_communes
from nearcell.models.events import score_event_types, score_propensity
from nearcell.models.segments import segment_customers
from nearcell.operators.frames import DAY_KEY
from nearcell.operators.skew import broadcast_if_small
from nearcell.queries import inputs
from nearcell.queries.inputs import LAST_WEEK
from nearcell.sources.feeds import COMMUNE_BOXES


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by neighbourhood density and nearby event types."""
    return segment_customers(inputs.points(spark, data_dir))


def event_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type 1 probability of the last week's events from neighbourhood features, to detect label errors."""
    return score_event_types(inputs.labelled(spark, data_dir, DAY_KEY), LAST_WEEK)


def event_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known customer's probability of an event in the last week, for campaign targeting."""
    return score_propensity(*inputs.feeds(spark, data_dir), LAST_WEEK)


def commune_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing communes in the daily points. Bounding boxes are used only for validation (`inside_box`)."""
    imputed = impute_communes(inputs.load_points(spark, data_dir, DAY_KEY))
    boxes = COMMUNE_BOXES.load(spark, data_dir).withColumnRenamed(
        "comuna", "predicted_comuna"
    )
    is_inside_box = commune_bounding_box().contains(*POSITION_COLUMNS)
    return imputed.join(broadcast_if_small(boxes), "predicted_comuna", "left").select(
        "feed_date",
        F.col("id").alias("customer_id"),
        *POSITION_COLUMNS,
        "predicted_comuna",
        is_inside_box.alias("inside_box"),
    )


def commune_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily located customers per commune in the last week, for capacity planning."""
    return forecast_load(inputs.load_points(spark, data_dir, DAY_KEY), LAST_WEEK)


def location_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily point by its distance from the typical positions of both its customer and its commune."""
    return score_locations(inputs.load_points(spark, data_dir, DAY_KEY))
