"""Append newly landed files to the raw layer, exactly once.

The stream tracks only the last week of files. Files that land with an older modification time, such as delayed copies,
are backfilled by comparing the landing directory with the raw table's ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearcell.parallel import run_concurrently
from nearcell.sources.feeds import Feed
from nearcell.sources.files import Folder, build_exact_glob
from nearcell.sources.lake import Lake
from nearcell.sources.raw import DAY_MILLIS, LINEAGE_COLUMNS, RawTable
from nearcell.streaming.job import start_query

MAX_FILE_AGE_DAYS = 7


def start_ingest(
    lake: Lake,
    feed: Feed,
    landing: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream rows unchanged from a landing directory or glob into the feed's raw table, partitioned by `feed_date`.

    The checkpoint tracks processed files and each batch is appended exactly once, so a restart neither loses nor
    duplicates data. Existing files are never rewritten; late rows are appended to their own date partition.
    """
    raw = lake.raw_table(feed)
    checkpoint = Folder(lake.spark, lake.operations_path("ingest", feed))
    # Batch IDs restart at 0 with a new checkpoint, so a unique ID stored in the checkpoint disambiguates them.
    if not checkpoint.exists("name"):
        checkpoint.create("name", uuid.uuid4().hex)
    checkpoint_id = checkpoint.read_text("name")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw.append(batch_df, f"{checkpoint_id}-{batch_id}")
        raw.forget(f"{checkpoint_id}-{batch_id - 1}")
        if every:
            _backfill_old_files(raw, landing)

    stream_df = _add_lineage_columns(
        feed.stream(lake.spark, landing, files_per_batch, MAX_FILE_AGE_DAYS)
    )
    return start_query(
        stream_df.writeStream.foreachBatch(append_batch), checkpoint.path, every
    )


def ingest(lake: Lake, landings: Mapping[Feed, str], every: str | None = None) -> None:
    """Ingest new files from each landing path, either once or at the trigger interval `every`.

    Schema drift in a file raises `SchemaError`, and none of its batch is written. The next run resumes once the file
    has been replaced or removed. On a feed's first run, all its landed files are validated before any stream starts.
    """
    spark = lake.spark
    new_feeds = [
        feed
        for feed in landings
        if not Folder(spark, lake.operations_path("ingest", feed)).exists()
    ]
    run_concurrently(
        spark,
        *(
            partial(feed.check_files, spark, [landings[feed]], feed.required_in_files)
            for feed in new_feeds
        ),
    )
    active_queries = {
        feed: start_ingest(lake, feed, landing, every)
        for feed, landing in landings.items()
    }
    try:
        while active_queries:
            for feed, query in list(active_queries.items()):
                with feed.explaining_faults(spark, feed.required):
                    if query.awaitTermination(timeout=5):
                        del active_queries[feed]
    finally:
        for query in active_queries.values():
            query.stop()
    backfill_feeds = [feed for feed in landings if feed not in new_feeds and not every]
    run_concurrently(
        spark,
        *(
            partial(_backfill_old_files, lake.raw_table(feed), landings[feed])
            for feed in backfill_feeds
        ),
    )


def _add_lineage_columns(df: DataFrame) -> DataFrame:
    lineage_exprs = F.col("_metadata.file_path"), F.unix_millis(
        "_metadata.file_modification_time"
    )
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, lineage_exprs, strict=True)))


def _backfill_old_files(raw: RawTable, landing: str) -> None:
    """Append files that are too old for the stream and missing from the ledger. Assumes no batch is in flight."""
    spark, feed = raw.spark, raw.feed
    raw.finish("old-*")
    latest_millis = raw.ledger().agg(F.max("landed_millis")).first()[0] or 0
    landed_files_df = _add_lineage_columns(
        spark.read.format("binaryFile").load(landing)
    ).select(*LINEAGE_COLUMNS)
    old_files_df = landed_files_df.filter(
        F.col("landed_millis") < latest_millis - MAX_FILE_AGE_DAYS * DAY_MILLIS
    )
    if (earliest_millis := old_files_df.agg(F.min("landed_millis")).first()[0]) is None:
        return
    missed_files = old_files_df.join(
        raw.ledger(earliest_millis), "landed_file", "left_anti"
    ).collect()
    if paths := [build_exact_glob(unquote(file.landed_file)) for file in missed_files]:
        feed.check_files(spark, paths, feed.required_in_files)
        reader = (
            spark.read.option("basePath", landing)
            if feed.dated_by_folder
            else spark.read
        )
        backfill_df = _add_lineage_columns(
            feed.as_declared(reader.schema(feed.reading_schema()).parquet(*paths))
        )
        if not backfill_df.isEmpty():
            raw.append(backfill_df, f"old-{uuid.uuid4().hex}")
