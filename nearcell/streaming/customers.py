"""Streaming jobs that maintain one row per customer, per customer and day, or per pair."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.geometry import CELL_COLUMNS, POSITION_COLUMNS
from nearcell.operators.cleaning import (
    filter_valid_labels,
    filter_valid_locations,
    drop_null_rows,
)
from nearcell.operators.dedup import keep_first, keep_latest
from nearcell.operators.frames import DAY_KEY, collect_feed_dates, union_all
from nearcell.operators.grid import explode_to_adjacent_cells, with_cells
from nearcell.operators.pairs import PAIR_KEY
from nearcell.operators.sieve import BloomFilter, reduce_duplicates
from nearcell.operators.spatial import SEARCH_RADIUS_MARGIN, radius_join
from nearcell.rules import RADIUS_M
from nearcell.sources.feeds import GEO, LABELS
from nearcell.sources.layout import as_computed
from nearcell.sources.versioned import VersionedTable
from nearcell.sources.workspace import materialize
from nearcell.streaming.increments import Increments
from nearcell.streaming.job import StreamJob

_CUSTOMER_DAY_KEYS = ["id", "feed_date"]


class LocationStaging(StreamJob):
    """Keeps the first valid location per customer and day. The lowest `seq` wins, regardless of arrival order."""

    feeds = (GEO,)

    def rows(self) -> DataFrame:
        return filter_valid_locations(self._stream(GEO)).select(
            "feed_date", "id", "seq", "comuna", *POSITION_COLUMNS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._points.append(
            self._first_rows(batch_df),
            batch_id,
            collect_feed_dates(batch_df),
            as_they_are=True,
        )

    def result(self) -> DataFrame:
        return self._points.read()

    @cached_property
    def _points(self) -> Increments:
        schema = "feed_date date, id string, seq bigint, comuna string, east double, north double"
        return self._increments("points", schema, self._first_rows)

    @staticmethod
    def _first_rows(df: DataFrame) -> DataFrame:
        return reduce_duplicates(
            df,
            _CUSTOMER_DAY_KEYS,
            partial(keep_first, keys=_CUSTOMER_DAY_KEYS),
            DAY_KEY,
        )


class CustomerState(StreamJob):
    """Maintains one row per customer in either feed, with the last known position and all event types seen so far.

    Every batch updates customers across the whole table, so a direct merge would be a full rewrite each time. The
    table has two tiers instead: batches are upserted into the small `recent` tier, which is compacted into the
    `settled` tier every `settle_every` batches. The two tiers are merged on read.
    """

    feeds = (GEO, LABELS)
    settle_every = 20

    # Number of batches a reader can lag behind before the files it is reading are cleaned up.
    keep_versions = 10

    def rows(self) -> DataFrame:
        location_struct = F.struct(
            F.col("feed_date").alias("last_seen_date"),
            "seq",
            "comuna",
            *POSITION_COLUMNS,
        )
        locations_df = filter_valid_locations(self._stream(GEO)).select(
            "id", location_struct.alias("sighting")
        )
        labels_df = filter_valid_labels(self._stream(LABELS)).select(
            "id",
            F.array("event").alias("events"),
            F.col("feed_date").alias("last_event_date"),
        )
        return union_all([locations_df, labels_df])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        tiers = (
            ["recent", "settled"] if batch_id % self.settle_every == 0 else ["recent"]
        )

        def merge_into_target_tier(df: DataFrame) -> DataFrame:
            return self._current(df).withColumn("tier", F.lit(tiers[-1]))

        self._tiers.merge(batch_df, tiers, merge_into_target_tier)

    def result(self) -> DataFrame:
        customers_df = self._current(self._tiers.read())
        return customers_df.select(
            "id", "sighting.*", "events", "last_event_date"
        ).drop("seq")

    @cached_property
    def _tiers(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/customers",
            "tier",
            ["tier"],
            as_computed,
            self.keep_versions,
        )

    @staticmethod
    def _current(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            F.max("sighting").alias("sighting"),
            _union_event_sets(),
            F.max("last_event_date").alias("last_event_date"),
        )


class DailyPairs(StreamJob):
    """Incrementally maintains the daily pair table.

    A late row can change a customer's position and invalidate existing pairs. Each batch therefore retracts the stored
    pairs of its customers and recomputes them against their neighbours. It scans the batch's date partitions to find
    both groups, but shuffles and writes only their rows, leaving other dates untouched. Customers without events
    cannot be in a pair and are skipped.
    """

    feeds = (GEO, LABELS)

    def rows(self) -> DataFrame:
        locations_df = filter_valid_locations(self._stream(GEO)).select(
            "id", "feed_date", "seq", *POSITION_COLUMNS
        )
        labels_df = filter_valid_labels(self._stream(LABELS)).select(
            "id", "feed_date", F.array("event").alias("events")
        )
        return union_all([locations_df, labels_df])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        feed_dates = collect_feed_dates(batch_df)
        self._customers.append(batch_df, batch_id, feed_dates, as_they_are=True)
        customers_df = self._customers.rows(feed_dates)
        labelled_bloom = BloomFilter.of(
            drop_null_rows(customers_df, ["events"]), _CUSTOMER_DAY_KEYS
        )
        # False positives are harmless: the customer's pairs are retracted and then recomputed.
        affected_bloom = BloomFilter.of(
            labelled_bloom.catch(batch_df, _CUSTOMER_DAY_KEYS), _CUSTOMER_DAY_KEYS
        )
        affected_df, others_df = affected_bloom.split(
            labelled_bloom.catch(customers_df, _CUSTOMER_DAY_KEYS), _CUSTOMER_DAY_KEYS
        )
        changed_df = materialize(self._labelled(affected_df))

        cell_size = RADIUS_M * SEARCH_RADIUS_MARGIN
        cell_keys = [*CELL_COLUMNS, *DAY_KEY]
        cell_bloom = BloomFilter.of(
            explode_to_adjacent_cells(
                with_cells(changed_df, cell_size).select(*cell_keys), CELL_COLUMNS
            ),
            cell_keys,
        )
        nearby_df = cell_bloom.catch(
            with_cells(drop_null_rows(others_df, ["seq"]), cell_size), cell_keys
        )
        neighbours_df = BloomFilter.of(nearby_df, _CUSTOMER_DAY_KEYS).catch(
            others_df, _CUSTOMER_DAY_KEYS
        )
        candidates_df = changed_df.union(materialize(self._labelled(neighbours_df)))
        pair_sides = [
            F.struct(*(F.col(prefix + name).alias(name) for name in ("id", "events")))
            for prefix in ("", "nearby_")
        ]
        low = F.least(*pair_sides)
        high = F.greatest(*pair_sides)
        matches_df = radius_join(candidates_df, changed_df, by=DAY_KEY).filter(
            F.col("id") != F.col("nearby_id")
        )
        pairs_df = matches_df.select(
            "feed_date",
            low["id"],
            high["id"],
            low["events"],
            high["events"],
            "distance_m",
        )

        stored_df = self._pairs.rows(feed_dates, before=batch_id)
        retracted_df = union_all(
            affected_bloom.catch(stored_df, [id_column, *DAY_KEY])
            for id_column in PAIR_KEY
        )
        changes = [
            pairs_df.withColumn("revision", F.lit(2 * batch_id + 1).cast("long")).toDF(
                *stored_df.columns
            ),
            retracted_df.select(
                *DAY_KEY, *PAIR_KEY, F.lit(2 * batch_id).alias("revision")
            ),
        ]
        self._pairs.append(union_all(changes), batch_id, feed_dates)

    def result(self) -> DataFrame:
        return drop_null_rows(self._pairs.read(), ["distance_m"]).drop("revision")

    @cached_property
    def _customers(self) -> Increments:
        schema = "id string, feed_date date, seq bigint, east double, north double, events array<int>"
        return self._increments("customers", schema, self._per_day)

    @cached_property
    def _pairs(self) -> Increments:
        """The changelog of pairs. A row with a null distance is a tombstone for its pair."""
        schema = (
            "feed_date date, customer_id string, nearby_customer_id string, customer_events array<int>, "
            "nearby_events array<int>, distance_m double, revision bigint"
        )
        return self._increments(
            "pairs",
            schema,
            partial(keep_latest, keys=[*PAIR_KEY, *DAY_KEY], order=["revision"]),
        )

    @staticmethod
    def _per_day(df: DataFrame) -> DataFrame:
        first_location_aggs = (
            F.min_by(name, "seq").alias(name) for name in ("seq", *POSITION_COLUMNS)
        )
        return df.groupBy(*_CUSTOMER_DAY_KEYS).agg(
            *first_location_aggs, _union_event_sets()
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return drop_null_rows(self._per_day(df), ["seq", "events"]).drop("seq")


def _union_event_sets() -> Column:
    """Aggregate event sets into their union, or null if empty. Identical sets are deduplicated before the shuffle."""
    events = F.sort_array(F.array_distinct(F.flatten(F.collect_set("events"))))
    return F.when(F.size(events) > 0, events).alias("events")
