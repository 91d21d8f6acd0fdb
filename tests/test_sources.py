"""Tests for feed readers, the shared scratch directory, and date-partitioned and versioned tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nearcell.operators.frames import literal_table, with_week
from nearcell.operators.pairs import with_processing_date
from nearcell.sources.dated import DatePartitionedTable, RunHistory
from nearcell.sources.feeds import LABELS, SchemaError
from nearcell.sources.files import build_exact_glob
from nearcell.sources.layout import clustered_by, clustered_by_position
from nearcell.sources.versioned import VersionedTable
from nearcell.sources.workspace import new_scratch_path, get_scratch_dir
from tests.builders import (
    MONDAY,
    SUNDAY,
    TUESDAY,
    WEDNESDAY,
    label,
    write_parquet_file,
    parquet_files,
    make_points_df,
)
from tests.comparing import assert_rows

SCHEMA = "feed_date date, value int"


def rows(spark, *values):
    return literal_table(spark, values, SCHEMA)


class TestFeeds:
    def test_accepts_export_with_different_column_case_and_numeric_types(
        self, spark, tmp_path
    ):
        path = write_parquet_file(
            tmp_path,
            {"ID": "string", "Event": "bigint", "note": "string"},
            [("a", 2, "extra")],
        )
        labels = LABELS.read_checked(spark, path)
        assert labels.dtypes == [("id", "string"), ("event", "int")]
        assert_rows(labels, [("a", 2)])

    def test_schema_error_lists_missing_and_mistyped_key_fields(self, spark, tmp_path):
        path = write_parquet_file(tmp_path, {"event": "string"}, [("2",)])
        with pytest.raises(
            SchemaError,
            match="id should be string but is missing; event should be int but is string",
        ):
            LABELS.read_checked(spark, path)

    @pytest.mark.parametrize(
        "drifted",
        [{"id": "string", "kind": "int"}, {"id": "string", "event": "double"}],
    )
    def test_validates_schema_of_every_file(self, spark, tmp_path, drifted):
        write_parquet_file(
            tmp_path / "a", {"id": "string", "event": "int"}, [("a", None)]
        )
        write_parquet_file(tmp_path / "b", drifted, [("a", 2)])
        with pytest.raises(SchemaError, match="event should be int"):
            LABELS.read_checked(spark, f"{tmp_path}/*")

    def test_wildcard_glob_matches_many_files_and_exact_glob_matches_one(
        self, spark, tmp_path
    ):
        for seq, name in enumerate(["day[1]", "day1"]):
            write_parquet_file(tmp_path / name, LABELS.columns, [label(seq, name, 1)])
        assert LABELS.read_checked(spark, f"{tmp_path}/day*").count() == 2
        assert_rows(
            LABELS.read(spark, build_exact_glob(f"{tmp_path}/day[1]")).select("id"),
            [("day[1]",)],
        )


class TestSharedFolder:
    @staticmethod
    def session(master, conf):
        return SimpleNamespace(
            conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
        )

    def test_scratch_path_is_under_checkpoint_dir(self, spark):
        assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(
            spark, "trial"
        )

    def test_cluster_uses_configured_checkpoint_dir(self):
        cluster_session = self.session(
            "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
        )
        get_scratch_dir(cluster_session)
        cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
            "hdfs:///shared"
        )

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_never_falls_back_to_local_dir(self, master):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_dir(self.session(master, {}))


class TestDatedTable:
    def test_replace_overwrites_or_clears_only_target_partitions(self, spark, tmp_path):
        table = DatePartitionedTable(spark, str(tmp_path / "table"), SCHEMA)
        assert table.read().count() == 0
        table.replace(
            rows(spark, (SUNDAY, 1), (MONDAY, 2), (TUESDAY, 3)),
            [SUNDAY, MONDAY, TUESDAY],
        )
        sunday_files = parquet_files(table.path_of(SUNDAY))
        table.replace(rows(spark, (MONDAY, 20), (SUNDAY, 10)), [MONDAY, TUESDAY])
        assert_rows(table.read(), [(SUNDAY, 1), (MONDAY, 20)])
        assert_rows(table.read([MONDAY]), [(MONDAY, 20)])
        assert parquet_files(table.path_of(SUNDAY)) == sunday_files

    def test_added_column_is_null_in_old_partitions(self, spark, tmp_path):
        table = DatePartitionedTable(spark, str(tmp_path))
        table.replace(rows(spark, (SUNDAY, 1)), [SUNDAY])
        table.replace(
            rows(spark, (MONDAY, 2)).withColumn("added", F.lit("new")), [MONDAY]
        )
        assert_rows(table.read().select("value", "added"), [(1, None), (2, "new")])

    def test_expire_deletes_only_partitions_created_by_same_instance(
        self, spark, tmp_path
    ):
        DatePartitionedTable(spark, str(tmp_path), SCHEMA).replace(
            rows(spark, (SUNDAY, 1)), [SUNDAY]
        )
        table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
        table.replace(rows(spark, (MONDAY, 2), (TUESDAY, 3)), [MONDAY, TUESDAY])
        for _ in range(2):
            table.expire([SUNDAY, MONDAY])
        assert_rows(table.read(), [(TUESDAY, 3)])
        assert not Path(table.path_of(MONDAY)).exists()
        assert parquet_files(table.path_of(SUNDAY))
        assert table.expired_days() == [SUNDAY]

        table.replace(rows(spark, (SUNDAY, 10)), [SUNDAY])
        assert_rows(table.read(), [(SUNDAY, 10), (TUESDAY, 3)])

    def test_as_of_skips_emptied_run(self, spark, tmp_path):
        history = RunHistory(spark, str(tmp_path))
        history.replace(
            with_processing_date(rows(spark, (SUNDAY, 1), (MONDAY, 2), (WEDNESDAY, 3))),
            [SUNDAY, MONDAY, WEDNESDAY],
        )
        history.replace(with_processing_date(rows(spark)), [MONDAY])
        result = history.as_of([date(2024, 1, 1), SUNDAY, TUESDAY, WEDNESDAY]).select(
            "as_of_date", "value"
        )
        assert_rows(result, [(SUNDAY, 1), (TUESDAY, 1), (WEDNESDAY, 3)])


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), "feed_date", ["week"])
        table.replace(
            with_week(rows(spark, (SUNDAY, 1), (MONDAY, 2), (TUESDAY, 3))),
            [SUNDAY, MONDAY, TUESDAY],
        )
        return table

    @staticmethod
    def values(df):
        return sorted(row.value for row in df.collect())

    def test_old_versions_are_retained_and_restore_copies_no_data(self, spark, table):
        initial_files = parquet_files(table.path)
        assert (
            table.replace(
                with_week(rows(spark, (MONDAY, 20), (TUESDAY, 30))), [SUNDAY, MONDAY]
            )
            == 2
        )
        assert self.values(table.read()) == [3, 20]
        assert self.values(table.read([TUESDAY, WEDNESDAY])) == [3]
        assert initial_files.items() < parquet_files(table.path).items()

        all_files = parquet_files(table.path)
        assert table.restore(1) == 3
        assert [self.values(table.read(version=version)) for version in (1, 2, 3)] == [
            [1, 2, 3],
            [3, 20],
            [1, 2, 3],
        ]
        assert parquet_files(table.path) == all_files

    def test_failed_merge_leaves_table_unchanged(self, spark, table):
        def inject_failure(merged):
            return merged.withColumn(
                "value", F.raise_error("lost the cluster").cast("int")
            )

        with pytest.raises(PySparkException, match="lost the cluster"):
            table.merge(with_week(rows(spark, (MONDAY, 5))), [MONDAY], inject_failure)
        assert (table.latest_version(), self.values(table.read())) == (1, [1, 2, 3])
        table.merge(
            with_week(rows(spark, (MONDAY, 5))), [MONDAY], lambda merged: merged
        )
        assert self.values(table.read()) == [1, 2, 3, 5]

    def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
        self, spark, table
    ):
        new_batch = with_week(rows(spark, (WEDNESDAY, 4)))
        with pytest.raises(SchemaError, match="value as int"):
            table.replace(new_batch.withColumn("value", F.lit("four")), [WEDNESDAY])
        table.replace(new_batch.withColumn("added", F.lit("new")), [WEDNESDAY])
        assert_rows(
            table.read([TUESDAY, WEDNESDAY]).select("value", "added"),
            [(3, None), (4, "new")],
        )
        assert "added" not in table.read(version=1).columns

    def test_write_fails_on_concurrent_commit(self, spark, table):
        def commit_concurrently(df, partition_by):
            table.replace(with_week(rows(spark, (MONDAY, 20))), [MONDAY])
            return df

        stale_writer = VersionedTable(
            spark, table.path, "feed_date", ["week"], layout=commit_concurrently
        )
        with pytest.raises(FileExistsError):
            stale_writer.replace(with_week(rows(spark, (SUNDAY, 10))), [SUNDAY])
        assert self.values(table.read()) == [1, 3, 20]

    def test_writer_cleans_up_only_its_own_superseded_commits(self, spark, table):
        writer = VersionedTable(
            spark, table.path, "feed_date", ["week"], keep_versions=2
        )
        for value in (10, 20, 30):
            writer.replace(
                with_week(rows(spark, (MONDAY, value))), [SUNDAY, MONDAY, TUESDAY]
            )
        commits = sorted(
            path.name.split("-")[0] for path in Path(table.path, "data").iterdir()
        )
        assert commits == ["commit=v1", "commit=v3", "commit=v4"]
        assert [name.split("-")[0] for name in writer.unused_folders(2)] == [
            "data/commit=v1"
        ]

    def test_missing_table_cannot_be_read_or_restored(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path / "absent"), "week", ["week"])
        with pytest.raises(FileNotFoundError):
            table.read()
        with pytest.raises(ValueError, match="no version 1"):
            table.restore(1)


class TestLayouts:
    @staticmethod
    def files_that_may_hold(directory, ranges):
        """Return the number of files whose min/max statistics overlap all ranges, and the total file count."""

        def overlaps_ranges(path):
            group = pq.ParquetFile(path).metadata.row_group(0)
            stats = {
                column.path_in_schema: column.statistics
                for column in map(group.column, range(group.num_columns))
            }
            return all(
                stats[name].min <= high and low <= stats[name].max
                for name, (low, high) in ranges.items()
            )

        return sum(map(overlaps_ranges, parquet_files(directory))), len(
            parquet_files(directory)
        )

    @pytest.fixture
    def points(self, spark, configure):
        configure(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "16",
            }
        )
        return make_points_df(
            spark,
            [
                (f"p{x * 64 + y:04d}", float(x), float(y))
                for x in range(64)
                for y in range(64)
            ],
        )

    def test_id_lookup_prunes_to_one_file(self, points, tmp_path):
        clustered_by("id")(points, []).write.parquet(str(tmp_path / "t"))
        assert self.files_that_may_hold(tmp_path, {"id": ("p2000", "p2000")}) == (1, 16)

    def test_small_bounding_box_prunes_most_files(self, points, tmp_path):
        clustered_by_position(points, []).write.parquet(str(tmp_path / "t"))
        candidate_files, total_files = self.files_that_may_hold(
            tmp_path, {"east": (2, 10), "north": (2, 10)}
        )
        assert candidate_files <= 2
        assert total_files == 16
