"""SparkSession setup for the CLI. All other code uses the session provided by its caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Each default applies only if the cluster configuration does not set the key.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing Python call sites costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Config precedence: `conf_overrides` > `spark-submit` > `DEFAULT_SPARK_CONF`."""
    conf = SparkConf().setAll(list((conf_overrides or {}).items()))
    # `spark-submit` settings are only available after the JVM has started.
    SparkContext._ensure_initialized(conf=conf)
    conf = SparkConf().setAll(conf.getAll()).setAppName(app_name)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
