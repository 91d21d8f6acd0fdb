"""A feed's raw layer: append-only Parquet files partitioned by day.

A partition's directory is the sole source of truth for its contents, so sources can write files to it directly, and
reading a day lists only that day's files. A ledger next to the partitions tracks ingested files by modification date.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearcell.operators.frames import literal_table, union_all
from nearcell.sources.dated import read_partitions
from nearcell.sources.feeds import Feed
from nearcell.sources.files import Folder
from nearcell.sources.layout import create_zstd_writer

# Ingested rows go to `feed_date=YYYY-MM-DD`. Sources that write directly may also use `date=YYYY-MM-DD`.
_PARTITION_KEYS = ("feed_date", "date")

# The source file's path and its modification time in epoch milliseconds.
LINEAGE_COLUMNS = ("landed_file", "landed_millis")
DAY_MILLIS = 86_400_000

_LEDGER_FOLDER = "_ledger"
_LINEAGE_SCHEMA = "landed_file string, landed_millis bigint"


class RawTable:
    """A feed's raw table. `feed_date` comes from the partition path, and missing delivery columns read as null."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.spark = spark
        self.path = path
        self.feed = feed
        self._folder = Folder(spark, path)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the given days (default: all)."""

        def read_by_key(key: str) -> DataFrame:
            schema = StructType(
                [
                    field
                    for field in self.feed.reading_schema()
                    if field.name != "feed_date"
                ]
            )
            reader = self.spark.read.schema(
                schema if key in schema.names else schema.add(key, "date")
            )
            df = (
                reader.option("basePath", self.path) if paths[key] else reader
            ).parquet(*paths[key])
            return (
                df
                if key == "feed_date"
                else df.withColumn("feed_date", F.col(key)).drop(
                    *{key} - declared_columns
                )
            )

        paths = self._day_folders(days)
        declared_columns = set(self.feed.columns)
        return self.feed.as_declared(
            union_all(
                map(read_by_key, [key for key in paths if paths[key]] or ["feed_date"])
            )
        )

    def check(self, days: Sequence[date] | None = None) -> None:
        """Raise `SchemaError` unless every file for `days` has the feed's key fields with the expected types."""
        if paths := [
            path for key_paths in self._day_folders(days).values() for path in key_paths
        ]:
            self.feed.check_files(self.spark, paths, self.feed.key_fields)

    def append(self, batch_df: DataFrame, batch_name: str) -> None:
        """Idempotently append a named batch and record its `LINEAGE_COLUMNS` in the ledger.

        Files are written to a hidden pending directory and moved to their partitions only once the write is complete.
        A retry that finds the completion marker skips the write and moves any remaining files.
        """
        pending_dir = f"_pending/{batch_name}"
        self._folder.claim(pending_dir)
        if not self._folder.exists(f"{pending_dir}/_WRITTEN"):
            attempt_dir = f"{pending_dir}/{uuid.uuid4().hex}"
            obs = Observation()
            df = batch_df.observe(
                obs, F.collect_set(F.struct(*LINEAGE_COLUMNS)).alias("files")
            ).drop(*LINEAGE_COLUMNS)
            dated_df = df.withColumn("feed_date", df[self.feed.day])
            create_zstd_writer(dated_df).partitionBy("feed_date").parquet(
                f"{self.path}/{attempt_dir}"
            )
            files_df = literal_table(self.spark, obs.get["files"], _LINEAGE_SCHEMA)
            ledger_df = files_df.withColumn(
                "landed_day", F.floor(F.col("landed_millis") / DAY_MILLIS)
            )
            ledger_df.write.partitionBy("landed_day").parquet(
                f"{self.path}/{attempt_dir}/{_LEDGER_FOLDER}"
            )
            self._folder.create(f"{pending_dir}/_WRITTEN", attempt_dir)
        self.finish(batch_name)

    def finish(self, batch_glob: str) -> None:
        """Publish the remaining files of fully written batches whose names match `batch_glob`."""
        for attempt_dir in map(
            self._folder.read_text, self._folder.find(f"_pending/{batch_glob}/_WRITTEN")
        ):
            for partition_glob in ("feed_date=*", f"{_LEDGER_FOLDER}/*"):
                for pending_file in self._folder.find(
                    f"{attempt_dir}/{partition_glob}/*.parquet"
                ):
                    self._folder.publish(
                        pending_file, pending_file.removeprefix(f"{attempt_dir}/")
                    )

    def forget(self, batch_name: str) -> None:
        """Delete the pending state of a batch appended by this instance. Call only once it cannot be retried."""
        self._folder.remove_if_claimed(f"_pending/{batch_name}")

    def ledger(self, since_millis: int | None = None) -> DataFrame:
        """Read the `LINEAGE_COLUMNS` of ingested files from the day of `since_millis` on (default: latest day only)."""
        days = sorted(
            int(name.rpartition("=")[2])
            for name in self._folder.find(f"{_LEDGER_FOLDER}/landed_day=*")
        )
        days = (
            days[-1:]
            if since_millis is None
            else [day for day in days if day >= since_millis // DAY_MILLIS]
        )
        paths = [f"{self.path}/{_LEDGER_FOLDER}/landed_day={day}" for day in days]
        return read_partitions(
            self.spark, f"{self.path}/{_LEDGER_FOLDER}", paths, _LINEAGE_SCHEMA
        )

    def _day_folders(self, days: Sequence[date] | None) -> dict[str, list[str]]:
        def list_partitions(key: str) -> list[str]:
            names = self._folder.find(f"{key}=????-??-??")
            return [
                name
                for name in names
                if days is None or date.fromisoformat(name.partition("=")[2]) in days
            ]

        return {
            key: [f"{self.path}/{name}" for name in list_partitions(key)]
            for key in _PARTITION_KEYS
        }
