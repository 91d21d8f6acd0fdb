"""Base class and shared helpers for streaming jobs.

Arbitrarily late rows are accepted, so a watermark could never evict state. Jobs whose state grows with the data
therefore keep it in tables instead of Spark's state store: each batch is reduced and appended, and the increments are
merged on read. Merging uses min, max and set union, so results do not depend on file order or batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nearcell.sources.feeds import UNBOUNDED_DAYS, Feed
from nearcell.streaming.increments import Increments


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval `every` (e.g. `1 minute`), or with `availableNow` if none is given."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class StreamJob(ABC):
    """Reads `feeds` from their directories under `landing`, and stores its checkpoint and tables under `folder`.

    A new job using the same directories resumes from the checkpoint.
    """

    feeds: tuple[Feed, ...]

    # Maximum file age in days: newer file names are tracked in memory, and older files are skipped. A low value is
    # safe when a file's modification time is its arrival time, as in an object store.
    memory_days = UNBOUNDED_DAYS

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.folder = folder
        self.files_per_batch = files_per_batch

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the job in the background. See `start_query` for `every`."""
        writer = self.rows().writeStream.foreachBatch(self.absorb)
        return start_query(writer, f"{self.folder}/checkpoint", every)

    def catch_up(self) -> None:
        """Process the files that have landed so far, then stop."""
        self.start().awaitTermination()

    def landing_path(self, feed: Feed) -> str:
        """Return the landing directory for a feed."""
        return f"{self.landing}/{feed.name}"

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame that the job processes."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `rows` to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def _stream(self, feed: Feed) -> DataFrame:
        return feed.stream(
            self.spark, self.landing_path(feed), self.files_per_batch, self.memory_days
        )

    def _increments(
        self,
        table_name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Increments:
        return Increments(self.spark, f"{self.folder}/{table_name}", schema, combine)
