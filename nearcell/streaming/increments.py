"""Streaming job state stored as appended increments, so that each batch writes only its own rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.sources.dated import read_partitions
from nearcell.sources.files import Folder
from nearcell.sources.layout import balanced, create_zstd_writer

# Once a date partition has this many increments, the most recent ones are compacted.
MAX_INCREMENTS = 16


class _Increment(NamedTuple):
    day: date
    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"feed_date={self.day}/batches={self.first}-{self.last}"


class Increments:
    """A merge-on-read Parquet table, partitioned as `feed_date=<day>/batches=<first>-<last>`.

    `combine` merges rows on read. It must preserve the columns and give the same result when applied incrementally.
    Without it, the table is append-only and never compacted. A partition whose batch range falls within another's is
    superseded. The directory layout is the only metadata, and a replayed batch overwrites its own partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.combine = combine
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Return the full table with its increments merged."""
        return self._combined(self.rows())

    def rows(
        self, feed_dates: Sequence[date] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Return the unmerged rows, optionally limited to `feed_dates` and to batch IDs below `before`."""
        active = (
            increment
            for increments in self._current(self._stored(feed_dates)).values()
            for increment in increments
        )
        return self._read(
            [increment for increment in active if increment.last < before]
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        feed_dates: Sequence[date],
        as_they_are: bool = False,
    ) -> None:
        """Append a batch whose rows belong to `feed_dates`.

        Rows are merged and repartitioned by date first. Set `as_they_are` to write them unchanged and avoid a shuffle.
        """
        stored = [
            increment
            for increment in self._stored(feed_dates)
            if increment.last < batch_id
        ]
        for day, active in self._current(stored).items():
            if self.combine and len(active) >= MAX_INCREMENTS:
                # Increments superseded by the previous compaction have had no new readers since then.
                for superseded in {
                    increment for increment in stored if increment.day == day
                } - set(active):
                    self._folder.remove_if_claimed(superseded.folder)
                self._compact(active)
        df = df if as_they_are else self._arranged(df)
        self._write(df, [_Increment(day, batch_id, batch_id) for day in feed_dates])

    def _compact(self, active: list[_Increment]) -> None:
        """Compact the most recent increments into one.

        Leading increments larger than all later ones combined are skipped, so a row is rewritten only O(log n) times.
        """
        sizes = [self._folder.size(increment.folder) for increment in active]
        start = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        self._write(
            self._arranged(self._read(active[start:])),
            [active[start]._replace(last=active[-1].last)],
        )

    def _write(self, df: DataFrame, increments: Sequence[_Increment]) -> None:
        if not increments:
            return
        for increment in increments:
            self._folder.claim(increment.folder)
        output_df = df.withColumn(
            "batches", F.lit(f"{increments[0].first}-{increments[0].last}")
        )
        writer = create_zstd_writer(output_df).partitionBy("feed_date", "batches")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return balanced(self._combined(df), ["feed_date"])

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df).select(*df.columns) if self.combine else df

    def _read(self, increments: Sequence[_Increment]) -> DataFrame:
        partition_paths = [
            f"{self.path}/{increment.folder}" for increment in increments
        ]
        return read_partitions(
            self.spark, self.path, partition_paths, f"{self.schema}, batches string"
        ).drop("batches")

    def _stored(self, feed_dates: Sequence[date] | None) -> list[_Increment]:
        def parse_increment(path: str) -> _Increment:
            day, batch_range = (
                segment.partition("=")[2] for segment in path.split("/")
            )
            return _Increment(
                date.fromisoformat(day), *map(int, batch_range.split("-"))
            )

        patterns = ["*"] if feed_dates is None else feed_dates
        return [
            parse_increment(path)
            for day in patterns
            for path in self._folder.find(f"feed_date={day}/batches=*")
        ]

    @staticmethod
    def _current(stored: Sequence[_Increment]) -> dict[date, list[_Increment]]:
        """Return the active (not superseded) increments for each date, oldest first."""
        active = defaultdict(list)
        for increment in sorted(
            stored, key=lambda increment: (increment.first, -increment.last)
        ):
            if (
                not active[increment.day]
                or increment.last > active[increment.day][-1].last
            ):
                active[increment.day].append(increment)
        return active
