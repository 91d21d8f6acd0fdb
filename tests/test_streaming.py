"""Tests for streaming jobs with late-arriving files, duplicate rows, restarts and crashes."""

from __future__ import annotations

import os
import threading
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from nearcell.cli import main
from nearcell.operators.frames import literal_table
from nearcell.operators.pairs import PAIR_KEY
from nearcell.sources.feeds import (
    DAILY_FEEDS,
    GEO,
    LABELS,
    LANDED_FILES,
    POI,
    SchemaError,
)
from nearcell.sources.files import Folder
from nearcell.sources.lake import Lake
from nearcell.sources.versioned import VersionedTable
from nearcell.streaming.customers import CustomerState, DailyPairs, LocationStaging
from nearcell.streaming.increments import Increments
from nearcell.streaming.ingest import ingest
from nearcell.streaming.matches import LabelledLocations, PoiVisits
from nearcell.streaming.monitor import QualityMonitor
from tests.builders import (
    EAST,
    MONDAY,
    NORTH,
    SUNDAY,
    TUESDAY,
    label,
    write_parquet_file,
    make_location_row,
    parquet_files,
)
from tests.comparing import assert_rows

# The second batch resends a row, updates b's Monday location with a lower seq, and adds c's label and d's location.
FIRST_BATCH = {
    GEO: [
        *(
            make_location_row(10, "a", 0, 0),
            make_location_row(11, "b", 30, 0),
            make_location_row(12, "c", 0, 40),
        ),
        *(
            make_location_row(13, "a", 0, 0, SUNDAY),
            make_location_row(14, "b", 10, 0, SUNDAY),
        ),
    ],
    LABELS: [
        *(label(10, "a", 1), label(11, "b", 2), label(12, "d", 2)),
        *(label(13, "a", 2, SUNDAY), label(14, "b", 2, SUNDAY)),
    ],
}
SECOND_BATCH = {
    GEO: [
        make_location_row(10, "a", 0, 0),
        make_location_row(1, "b", 900, 0),
        make_location_row(20, "d", 905, 0),
        make_location_row(21, None, 0, 0),
    ],
    LABELS: [label(10, "a", 1), label(20, "c", 2), label(21, "e", 10)],
}
FILE_NOTIFICATION = (1, "geo", MONDAY, "f", datetime(2024, 12, 30, 5, 59))


def static_tables(spark, kind):
    if kind is PoiVisits:
        return [
            lambda: literal_table(
                spark, [(1, "kiosk", "c1", EAST, NORTH, 1, "Kiosk", TUESDAY)], POI.ddl
            )
        ]
    if kind is QualityMonitor:
        return [lambda: literal_table(spark, [FILE_NOTIFICATION] * 2, LANDED_FILES.ddl)]
    return []


EXPECTED = {
    LocationStaging: (
        ["feed_date", "id", "seq"],
        [
            *((SUNDAY, "a", 13), (SUNDAY, "b", 14)),
            *(
                (MONDAY, "a", 10),
                (MONDAY, "b", 1),
                (MONDAY, "c", 12),
                (MONDAY, "d", 20),
            ),
        ],
    ),
    CustomerState: (
        ["id", "east", "events"],
        [
            ("a", EAST, [1, 2]),
            ("b", EAST + 30, [2]),
            ("c", EAST, [2]),
            ("d", EAST + 905, [2]),
            ("e", None, [10]),
        ],
    ),
    DailyPairs: (
        ["feed_date", *PAIR_KEY],
        [(SUNDAY, "a", "b"), (MONDAY, "a", "c"), (MONDAY, "b", "d")],
    ),
    LabelledLocations: (
        ["geo_seq", "label_seq"],
        [(10, 10), (11, 11), (1, 11), (12, 20), (20, 12), (13, 13), (14, 14)],
    ),
    PoiVisits: (
        ["feed_date", "visitors", "min_distance_m"],
        [(SUNDAY, 2, 0.0), (MONDAY, 3, 0.0)],
    ),
    QualityMonitor: (["*"], [(datetime(2024, 12, 30, 5), 9, 1, 0, 0, 2, True)]),
}


def write_landing_batch(landing_dir, batch):
    for feed, rows in batch.items():
        write_parquet_file(landing_dir / feed.name, feed.columns, rows)


@pytest.mark.parametrize("kind", EXPECTED, ids=lambda kind: kind.__name__)
def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, kind):
    class CrashingJob(kind):
        def absorb(self, batch, batch_id):
            super().absorb(batch, batch_id)
            raise ConnectionError("crashed after the write, before the checkpoint")

    job_args = (
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
        *static_tables(spark, kind),
    )
    write_landing_batch(tmp_path / "landing", FIRST_BATCH)
    kind(*job_args).catch_up()
    write_landing_batch(tmp_path / "landing", SECOND_BATCH)
    with pytest.raises(StreamingQueryException, match="crashed"):
        CrashingJob(*job_args).catch_up()

    restarted_job = kind(*job_args)
    restarted_job.catch_up()
    columns, expected_rows = EXPECTED[kind]
    assert_rows(restarted_job.result().select(*columns), expected_rows)


@pytest.mark.parametrize("kind", EXPECTED, ids=lambda kind: kind.__name__)
def test_result_is_independent_of_arrival_order_and_batch_size(spark, tmp_path, kind):
    job = kind(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
        *static_tables(spark, kind),
        files_per_batch=1,
    )
    for batch in (SECOND_BATCH, FIRST_BATCH):
        write_landing_batch(tmp_path / "landing", batch)
    job.catch_up()
    columns, expected_rows = EXPECTED[kind]
    assert_rows(job.result().select(*columns), expected_rows)


def test_compacting_recent_tier_preserves_customer_state(spark, tmp_path):
    job = CustomerState(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    job.settle_every = 2
    state_table = VersionedTable(spark, f"{job.folder}/customers", "tier", ["tier"])
    for batch, expected_recent_count in (
        (FIRST_BATCH, 0),
        (SECOND_BATCH, 5),
        (FIRST_BATCH, 0),
    ):
        write_landing_batch(tmp_path / "landing", batch)
        job.catch_up()
        assert state_table.read(["recent"]).count() == expected_recent_count
    columns, expected_rows = EXPECTED[CustomerState]
    assert_rows(job.result().select(*columns), expected_rows)


def test_daily_pairs_updates_only_affected_partitions_after_each_batch(spark, tmp_path):
    dirs = str(tmp_path / "landing"), str(tmp_path / "job")
    command = ["stream", "pairs", "--landing", dirs[0], "--output", dirs[1]]
    write_landing_batch(tmp_path / "landing", FIRST_BATCH)
    main(command, spark)
    pairs_df = DailyPairs(spark, *dirs).result()
    assert_rows(
        pairs_df.select("feed_date", "distance_m"), [(SUNDAY, 10.0), (MONDAY, 30.0)]
    )

    existing_files = parquet_files(tmp_path / "job")
    write_landing_batch(tmp_path / "landing", SECOND_BATCH)
    main(command, spark)
    written_files = parquet_files(tmp_path / "job").items() - existing_files.items()
    assert written_files
    assert all(f"feed_date={MONDAY}" in path for path, _ in written_files)


@pytest.mark.parametrize(
    ("memory", "taken"), [([], "abc"), (["--memory-days", "7"], "ab")]
)
def test_old_files_are_skipped_only_when_max_file_age_is_set(
    spark, tmp_path, memory, taken
):
    dirs = str(tmp_path / "landing"), str(tmp_path / "job")
    for file_age_by_customer in ({"a": 0}, {"b": 6, "c": 8}):
        for customer_id, age_days in file_age_by_customer.items():
            existing_files = parquet_files(dirs[0])
            write_landing_batch(
                tmp_path / "landing",
                {GEO: [make_location_row(age_days, customer_id, 0, 0)]},
            )
            (path,) = parquet_files(dirs[0]).keys() - existing_files.keys()
            os.utime(path, (os.path.getmtime(path) - age_days * 86_400,) * 2)
        main(
            ["stream", "staging", "--landing", dirs[0], "--output", dirs[1], *memory],
            spark,
        )
    assert_rows(LocationStaging(spark, *dirs).result().select("id"), zip(taken))


def test_ingest_appends_each_file_once_and_unchanged(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    landing_dirs = {feed: str(tmp_path / feed.name) for feed in DAILY_FEEDS}
    write_landing_batch(tmp_path, FIRST_BATCH)
    ingest(lake, landing_dirs)
    existing_files = parquet_files(lake.root)
    write_landing_batch(tmp_path, SECOND_BATCH)
    for _ in range(2):
        ingest(lake, landing_dirs)
    for feed in DAILY_FEEDS:
        assert_rows(
            lake.raw(feed).select(*feed.columns), FIRST_BATCH[feed] + SECOND_BATCH[feed]
        )
    assert existing_files.items() < parquet_files(lake.root).items()


def test_ingest_includes_files_with_old_modification_time(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    landing_dirs = {GEO: str(tmp_path / "geo")}
    write_landing_batch(tmp_path, FIRST_BATCH)
    ingest(lake, landing_dirs)
    existing_files = parquet_files(tmp_path / "geo")
    write_landing_batch(tmp_path, SECOND_BATCH)
    for path in parquet_files(tmp_path / "geo").keys() - existing_files.keys():
        os.utime(path, (86_400, 86_400))
    for _ in range(2):
        ingest(lake, landing_dirs)
    assert lake.raw_table(GEO).ledger(since_millis=0).count() == 2
    assert lake.raw(GEO).count() == len(FIRST_BATCH[GEO] + SECOND_BATCH[GEO])


@pytest.mark.parametrize(
    "kind", [LocationStaging, DailyPairs, LabelledLocations, PoiVisits]
)
def test_small_batch_on_large_partition_has_low_write_amplification(
    spark, tmp_path, kind
):
    def make_batch(indices, base_seq, y_offset):
        locations = [
            make_location_row(
                base_seq + i,
                f"c{i}",
                40 * (i % 10_000),
                1000 * (i // 10_000) + y_offset,
            )
            for i in indices
        ]
        return {
            GEO: locations,
            LABELS: [label(base_seq + i, f"c{i}", 1) for i in indices],
        }

    job = kind(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
        *static_tables(spark, kind),
    )
    write_landing_batch(tmp_path / "landing", make_batch(range(100_000), 100, 0))
    job.catch_up()
    existing_files = parquet_files(job.folder)
    write_landing_batch(tmp_path / "landing", make_batch(range(5), 0, 35))
    job.catch_up()
    written_files = parquet_files(job.folder).items() - existing_files.items()
    assert 0 < sum(pq.read_metadata(path).num_rows for path, _ in written_files) <= 30
    expected_counts = {
        LocationStaging: 100_000,
        DailyPairs: 99_989,
        LabelledLocations: 100_015,
        PoiVisits: 1,
    }
    assert job.result().count() == expected_counts[kind]


def test_compaction_limits_increment_count_without_rewriting_large_increment(
    spark, tmp_path, monkeypatch
):
    def sum_by_key(df):
        return df.groupBy("feed_date", "id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr("nearcell.streaming.increments.MAX_INCREMENTS", 3)
    table = Increments(
        spark, str(tmp_path), "id bigint, feed_date date, n bigint", sum_by_key
    )
    counts_df = spark.range(20_000).withColumns(
        {"feed_date": F.lit(MONDAY), "n": F.lit(1)}
    )
    table.append(counts_df, 0, [MONDAY])
    existing_files = parquet_files(tmp_path)
    for batch_id in (1, 2, 3, 3, 4, 5, 5, 6, 7):
        table.append(counts_df.filter("id < 2"), batch_id, [MONDAY])
    assert_rows(table.read().groupBy("n").count(), [(1, 19_998), (8, 2)])
    assert len(list(tmp_path.glob("*/batches=*"))) <= 5
    assert existing_files.items() < parquet_files(tmp_path).items()


def test_monitor_counts_file_with_late_notification(spark, tmp_path):
    notifications_dir = write_parquet_file(
        tmp_path / "notices", LANDED_FILES.columns, []
    )
    job = QualityMonitor(
        spark,
        str(tmp_path),
        str(tmp_path / "job"),
        partial(LANDED_FILES.read, spark, notifications_dir),
    )
    write_landing_batch(tmp_path, SECOND_BATCH)
    job.catch_up()
    assert job.result().isEmpty()
    write_parquet_file(notifications_dir, LANDED_FILES.columns, [FILE_NOTIFICATION])
    assert_rows(job.result().select("row_count", "null_ids"), [(4, 1)])


RENAMED_GEO_COLUMNS = {
    "latitude" if name == "latitud" else name: data_type
    for name, data_type in GEO.columns.items()
}


@pytest.mark.parametrize("place", range(3))
def test_schema_drift_fails_batch_regardless_of_file_position(spark, tmp_path, place):
    lake = Lake(spark, str(tmp_path / "lake"))
    landing_dirs = {GEO: str(tmp_path / "geo")}
    write_parquet_file(
        landing_dirs[GEO], GEO.columns, [(0, None, None, None, None, MONDAY, 1)]
    )
    ingest(lake, landing_dirs)
    for seq in range(3):
        write_parquet_file(
            landing_dirs[GEO],
            RENAMED_GEO_COLUMNS if seq == place else GEO.columns,
            [make_location_row(seq, "a", 0, 0)],
        )
    for target_lake in (lake, Lake(spark, str(tmp_path / "new"))):
        with pytest.raises(
            SchemaError, match="latitud should be double but is missing"
        ):
            ingest(target_lake, landing_dirs)
        assert target_lake.raw(GEO).filter("id = 'a'").isEmpty()

    drifted_path = next(
        path
        for path in parquet_files(landing_dirs[GEO])
        if "latitude" in pq.read_schema(path).names
    )
    pq.write_table(
        pq.read_table(drifted_path).rename_columns(list(GEO.columns)), drifted_path
    )
    ingest(lake, landing_dirs)
    assert lake.raw(GEO).count() == 4


@pytest.mark.parametrize(
    "columns", [RENAMED_GEO_COLUMNS, {**GEO.columns, "latitud": "string"}]
)
def test_schema_drift_stops_running_ingest(spark, tmp_path, columns):
    lake = Lake(spark, str(tmp_path / "lake"))
    landing_dir = write_parquet_file(tmp_path / "geo", GEO.columns, FIRST_BATCH[GEO])
    ingest(lake, {GEO: landing_dir})
    (staged_path,) = parquet_files(
        write_parquet_file(
            tmp_path / "ready", columns, [(1, "z", "c1", None, NORTH, MONDAY, 1)]
        )
    )
    threading.Timer(
        1.5, os.link, [staged_path, f"{landing_dir}/drifted.parquet"]
    ).start()
    watchdog = threading.Timer(
        60, lambda: [query.stop() for query in spark.streams.active]
    )
    watchdog.start()
    try:
        with pytest.raises(SchemaError, match="latitud"):
            ingest(lake, {GEO: landing_dir}, every="1 second")
    finally:
        watchdog.cancel()
    assert lake.raw(GEO).count() == len(FIRST_BATCH[GEO])


def test_crash_during_file_publish_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def crash_on_monday_partition(
        folder, staged_path, name, original_publish=Folder.publish
    ):
        if str(MONDAY) in name:
            raise ConnectionError("crashed")
        original_publish(folder, staged_path, name)

    lake = Lake(spark, str(tmp_path / "lake"))
    landing_dirs = {
        GEO: write_parquet_file(tmp_path / "geo", GEO.columns, FIRST_BATCH[GEO])
    }
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Folder, "publish", crash_on_monday_partition)
        ingest(lake, landing_dirs)
    ingest(lake, landing_dirs)
    assert_rows(lake.raw(GEO).select(*GEO.columns), FIRST_BATCH[GEO])
