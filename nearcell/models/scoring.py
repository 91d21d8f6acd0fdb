"""Shared helpers for the two event models: area-level rate features and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.geometry import CELL_COLUMNS
from nearcell.operators.grid import with_cells
from nearcell.operators.skew import broadcast_if_small

# A block is a square BLOCK_SIZE_M metres wide. A district is 2 ** _DISTRICT_BITS blocks wide.
BLOCK_SIZE_M = 400.0
_DISTRICT_BITS = 2

AREA_LEVELS = ("block", "district")


def with_area_totals(
    df: DataFrame, by: Sequence[str] = (), up_to: str | None = None
) -> DataFrame:
    """Add `<area>_hits` and `<area>_trials`: the sums of `hits` and `trials` over a row's block and its district.

    With `up_to`, the sums are running totals ordered by that column, including ties. Rows are pre-aggregated by block
    before the windows run, so dense districts do not cause skew.
    """
    gridded = with_cells(df, BLOCK_SIZE_M)
    keys = [*CELL_COLUMNS, *by, *([up_to] if up_to else [])]
    area_keys = {
        "block": CELL_COLUMNS,
        "district": [F.shiftright(index, _DISTRICT_BITS) for index in CELL_COLUMNS],
    }
    totals = []
    for area, partition_cols in area_keys.items():
        window = Window.partitionBy(*partition_cols, *by)
        window = window.orderBy(up_to) if up_to else window
        totals += [
            F.sum(F.sum(name)).over(window).alias(f"{area}_{name}")
            for name in ("hits", "trials")
        ]
    return gridded.join(
        broadcast_if_small(gridded.groupBy(*keys).agg(*totals)), keys
    ).drop(*CELL_COLUMNS)


def smoothed_rate(hits: Column, trials: Column, prior: float, weight: float) -> Column:
    """Return `hits / trials`, smoothed toward `prior` with `weight` pseudo-observations."""
    return (hits + weight * prior) / (trials + weight)


def compute_base_rate(df: DataFrame) -> float:
    """Compute the Laplace-smoothed overall hit rate. It is above 0, and below 1 unless hits exceed trials."""
    hits, trials = df.agg(F.sum("hits"), F.sum("trials")).first()
    return ((hits or 0) + 1) / ((trials or 0) + 2)


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression that supports codegen.

    If the training data does not contain both classes, return the smoothed positive rate as a constant.
    """
    examples = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("int").alias("label"),
    )
    positives, total = examples.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(examples)
    # Round the coefficients for reproducible scores: their last digits depend on task completion order.
    weighted_features = (
        round(float(weight), 6) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(weighted_features, F.lit(round(model.intercept, 6)))))
