"""Customer segmentation by neighbourhood density and nearby event types."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.functions.geometry import POSITION_COLUMNS
from nearcell.operators.counting import with_neighbour_counts
from nearcell.operators.neighbourhood import event_groups
from nearcell.parallel import run_concurrently
from nearcell.rules import RADIUS_M
from nearcell.sources.workspace import materialize

# K-means can converge to a poor local optimum or leave a cluster empty, so keep the best of several initializations.
KMEANS_NUM_INITS = 3


def segment_customers(
    points: DataFrame, num_segments: int = 5, radius: float = RADIUS_M
) -> DataFrame:
    """Return each customer's neighbour counts, total and by event type, and a k-means `segment` on the log counts.

    Many customers share the same three counts, so the model is fitted on the distinct triples, weighted by customer
    count. This optimizes the same objective on a table that barely grows with the input.
    """
    count_aliases = {f"{group}_count": f"nearby_{group}" for group in event_groups()}
    with_counts = with_neighbour_counts(
        points.select("id", *POSITION_COLUMNS, "events"), event_groups(), radius
    )
    customers = materialize(
        with_counts.select("id", *count_aliases).toDF(
            "customer_id", *count_aliases.values()
        )
    )
    features = array_to_vector(
        F.array(*(F.log1p(name) for name in count_aliases.values()))
    )
    profiles = materialize(
        customers.groupBy(*count_aliases.values())
        .count()
        .withColumn("features", features)
    )
    num_profiles = profiles.count()
    if num_profiles <= 1:
        return customers.withColumn("segment", F.lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        # Unlike k-means||, random initialization over distinct profiles always yields enough centres.
        kmeans = KMeans(
            k=min(num_segments, num_profiles),
            initMode="random",
            seed=seed,
            maxIter=100,
            weightCol="count",
        )
        return kmeans.setPredictionCol("segment").fit(profiles)

    models = run_concurrently(
        points.sparkSession,
        *(partial(fit_kmeans, seed) for seed in range(KMEANS_NUM_INITS)),
    )
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(customers.withColumn("features", features)).drop(
        "features"
    )
