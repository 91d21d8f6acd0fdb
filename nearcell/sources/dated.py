"""Plain Parquet tables partitioned by day or week, compatible with any Parquet reader."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearcell.functions.dates import get_week_start, get_iso_weeks
from nearcell.operators.frames import quoted
from nearcell.parallel import run_concurrently
from nearcell.sources.files import Folder
from nearcell.sources.layout import (
    Layout,
    as_computed,
    balanced,
    create_zstd_writer,
    one_file_per_partition,
)
from nearcell.sources.workspace import materialize

_EXPIRED = "_EXPIRED"


def read_partitions(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: str | None
) -> DataFrame:
    """Read the given partition paths, including partition columns. If `schema` is None, merge the file schemas."""
    reader = spark.read.option("basePath", base_path) if paths else spark.read
    if schema is None:
        return reader.option("mergeSchema", True).parquet(*paths)
    return (
        reader.schema(schema)
        .parquet(*paths)
        .select(*map(quoted, StructType.fromDDL(schema).names))
    )


class DatePartitionedTable:
    """A table partitioned by `feed_date`. Writes overwrite the target partitions and leave the others unchanged."""

    partition_by: tuple[str, ...] = ("feed_date",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        layout: Layout | None = None,
    ):
        """With a `schema`, an unwritten table reads as empty. Without one, reads merge the schemas of all files."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout
        self._folder = Folder(spark, path)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the given days (default: all), including partition columns. Files of other days are not listed."""
        paths = [
            self.path_of(day) for day in self.days() if days is None or day in days
        ]
        return read_partitions(self.spark, self.path, paths, self.schema)

    def read_stored(self, days: Sequence[date]) -> DataFrame:
        """Read the given days as an external Parquet reader would, including expired partitions not yet deleted."""
        paths = [self.path_of(day) for day in self._days_with("") if day in days]
        return read_partitions(self.spark, self.path, paths, self.schema)

    def replace(
        self, df: DataFrame, days: Sequence[date], layout: Layout | None = None
    ) -> None:
        """Overwrite the partitions for `days` with `df`. Days without rows are emptied; rows of other days are ignored.

        `layout` overrides the table's layout, for example when `df` is already partitioned by day.
        """
        df = df.filter(self._day.isin(list(days)))
        existing_files = {
            day: self._files(day) for day in set(days) & set(self._days_with(""))
        }
        for day in days:
            self._folder.claim(self._day_folder(day))
        layout = layout or self.layout or (balanced if len(days) > 1 else as_computed)
        writer = create_zstd_writer(layout(df, self.partition_by)).partitionBy(
            *self.partition_by
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        # Dynamic overwrite skips days with no rows. File names are unique per write, so unchanged names identify them.
        for day, files in existing_files.items():
            if self._files(day) == files:
                df.filter(F.lit(False)).drop(*self.partition_by).write.mode(
                    "overwrite"
                ).parquet(self.path_of(day))

    def days(self) -> list[date]:
        """Return the sorted partition dates, excluding expired ones."""
        return sorted(set(self._days_with("")) - set(self.expired_days()))

    def expire(self, days: Iterable[date]) -> None:
        """Expire the partitions for the given days.

        Partitions created by this instance are deleted. Others get a tombstone marker so that reads skip them, and
        physical deletion is left to the storage lifecycle policy or the table owner.
        """
        for folder in map(self._day_folder, set(days) & set(self.days())):
            if not self._folder.remove_if_claimed(folder):
                self._folder.create(f"{folder}/{_EXPIRED}")

    def expired_days(self) -> list[date]:
        """Return the days marked by `expire` but not yet deleted. Rewriting a day clears its marker."""
        return self._days_with(f"/{_EXPIRED}")

    def path_of(self, day: date) -> str:
        """Return the partition path for a day."""
        return f"{self.path}/{self._day_folder(day)}"

    @property
    def _day(self) -> Column:
        return F.col(self.partition_by[-1])

    def _day_folder(self, day: date) -> str:
        return f"feed_date={day}"

    def _files(self, day: date) -> list[str]:
        return self._folder.find(f"{self._day_folder(day)}/*.parquet")

    def _days_with(self, suffix: str) -> list[date]:
        names = self._folder.find(
            "/".join(f"{column}=*" for column in self.partition_by) + suffix
        )
        return [
            date.fromisoformat(name.removesuffix(suffix).rpartition("=")[2])
            for name in names
        ]


class RunHistory(DatePartitionedTable):
    """One snapshot per run, partitioned by `week_start` and then `processing_date`."""

    partition_by = ("week_start", "processing_date")

    def as_of(self, dates: Sequence[date]) -> DataFrame:
        """Return the latest non-empty snapshot on or before each date, with that date in `as_of_date`.

        Runs are scanned backwards from each date, so snapshots after the date or before the match are not opened.
        """
        has_rows = cache(lambda run: not self.read([run]).isEmpty())
        runs = self.days()[::-1]
        latest_runs = {
            day: next((run for run in runs if run <= day and has_rows(run)), None)
            for day in dates
        }
        matches = {day: run for day, run in latest_runs.items() if run}
        as_of = F.array(
            *(F.when(self._day == run, F.lit(day)) for day, run in matches.items())
        ).cast("array<date>")
        return self.read(sorted(set(matches.values()))).withColumn(
            "as_of_date", F.explode(F.array_compact(as_of))
        )

    def _day_folder(self, day: date) -> str:
        return f"week_start={get_week_start(day)}/processing_date={day}"


class WeekPartitionedDailyTable(DatePartitionedTable):
    """A daily table partitioned by ISO `week` and then `feed_date`."""

    partition_by = ("week", "feed_date")

    def _day_folder(self, day: date) -> str:
        return f"week={get_iso_weeks([day])[0]}/feed_date={day}"


class WeeklyTable:
    """A summary table partitioned by ISO `week` and then the `within` columns. Writes overwrite whole weeks."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, within: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.within = tuple(within)

    def weeks(self) -> list[str]:
        """Return the weeks that have been written."""
        return [
            name.removeprefix("week=")
            for name in Folder(self.spark, self.path).find("week=*")
        ]

    def read(self, weeks: Sequence[str] | None = None) -> DataFrame:
        """Read the given weeks (default: all)."""
        paths = [
            f"{self.path}/week={week}"
            for week in self.weeks()
            if weeks is None or week in weeks
        ]
        return read_partitions(self.spark, self.path, paths, self.schema)

    def replace(self, df: DataFrame, weeks: Sequence[str]) -> None:
        """Overwrite the partitions for `weeks` with `df`, which is fully materialized before the first write."""
        df = materialize(
            one_file_per_partition(
                df.filter(F.col("week").isin(list(weeks))), ["week", *self.within]
            )
        )

        def write_week(week: str) -> None:
            week_df = df.filter(F.col("week") == week).drop("week")
            week_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(f"{self.path}/week={week}", partitionBy=list(self.within))

        run_concurrently(self.spark, *(partial(write_week, week) for week in weeks))
