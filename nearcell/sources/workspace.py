"""Shared storage for intermediate results, so that completed work survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The session's own folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearcell-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage. Use it for results read more than once, and in loops."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and collect aggregate metrics in the same job."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(metrics))]
    df = materialize(
        df.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    return df, [observation.get[name] for name in names]
