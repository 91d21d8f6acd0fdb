"""A streaming job that monitors data quality in the location feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.functions.dates import at_hour, is_late_arrival
from nearcell.operators.cleaning import is_in_area
from nearcell.operators.frames import collect_feed_dates
from nearcell.operators.quality import get_landing_times
from nearcell.rules import MAX_NULL_RATE
from nearcell.sources.feeds import GEO
from nearcell.streaming.job import StreamJob

_COUNT_COLUMNS = ("row_count", "null_ids", "null_comunas", "bad_coordinates")


class QualityMonitor(StreamJob):
    """Counts null keys, bad coordinates and late rows per landing hour, and flags hours above the null rate threshold.

    The stream stores counts per file. Landing notices are reloaded for every report, so a file is included as soon as
    it has a notice, whether that arrives before or after its rows. Files without a notice are excluded.
    """

    feeds = (GEO,)

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        read_notices: Callable[[], DataFrame],
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, landing, folder, files_per_batch)
        self._read_notices = read_notices
        schema = ", ".join(
            [
                "file_id bigint, feed_date date",
                *(f"{name} bigint" for name in _COUNT_COLUMNS),
            ]
        )
        self._files = self._increments(
            "files",
            schema,
            lambda df: df.groupBy("file_id", "feed_date").agg(*_sum_counts()),
        )

    def rows(self) -> DataFrame:
        flags = F.lit(True), F.isnull("id"), F.isnull("comuna"), ~is_in_area()
        indicators = (
            flag.cast("long").alias(name)
            for name, flag in zip(_COUNT_COLUMNS, flags, strict=True)
        )
        return self._stream(GEO).select("file_id", "feed_date", *indicators)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._files.append(batch_df, batch_id, collect_feed_dates(batch_df))

    def result(self) -> DataFrame:
        hourly_df = (
            self._files.rows()
            .join(get_landing_times(self._read_notices()), "file_id")
            .groupBy(at_hour("landed_at", F.hour("landed_at")).alias("hour_start"))
            .agg(
                *_sum_counts(),
                F.sum(F.when(is_late_arrival(), F.col("row_count")).otherwise(0)).alias(
                    "late_rows"
                ),
            )
        )
        return hourly_df.withColumn(
            "breach",
            F.greatest("null_ids", "null_comunas") / F.col("row_count") > MAX_NULL_RATE,
        )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
