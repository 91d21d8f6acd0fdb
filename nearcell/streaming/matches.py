"""Streaming jobs that join incoming locations to events or to points of interest."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.functions.geometry import POSITION_COLUMNS
from nearcell.operators.cleaning import (
    clean_sites,
    filter_valid_labels,
    filter_valid_locations,
    drop_null_rows,
)
from nearcell.operators.frames import CUSTOMER_DAY_KEY, collect_feed_dates, union_all
from nearcell.operators.pairs import prefilter_near_sites, find_nearby_sites
from nearcell.operators.sieve import BloomFilter, reduce_duplicates
from nearcell.operators.skew import salted_join, find_skewed_keys
from nearcell.sources.feeds import GEO, LABELS
from nearcell.sources.workspace import materialize
from nearcell.streaming.increments import Increments
from nearcell.streaming.job import StreamJob

_MATCH_SCHEMA = "geo_seq bigint, label_seq bigint, id string, feed_date date, event int, comuna string, east double, north double"


class LabelledLocations(StreamJob):
    """Joins each event to every valid location for the same customer and day, regardless of arrival order.

    A row is new only in the first batch that contains it. New locations are joined to all of their customers' labels,
    and earlier locations to the new labels, so each match is appended once even if a row is redelivered or a batch is
    replayed. Only the batch's customers that have a label are shuffled. Matches are stored in a plain Parquet table
    partitioned by date.
    """

    feeds = (GEO, LABELS)

    def rows(self) -> DataFrame:
        locations_df = filter_valid_locations(self._stream(GEO)).withColumnRenamed(
            "seq", "geo_seq"
        )
        labels_df = filter_valid_labels(self._stream(LABELS)).withColumnRenamed(
            "seq", "label_seq"
        )
        return union_all([locations_df, labels_df]).drop("file_id")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        feed_dates = collect_feed_dates(batch_df)
        combined_df = union_all(
            [
                batch_df,
                self._seen.rows(feed_dates, before=batch_id).withColumn(
                    "seen", F.lit(True)
                ),
            ]
        )
        labelled_bloom = BloomFilter.of(
            drop_null_rows(combined_df, ["label_seq"]), CUSTOMER_DAY_KEY
        )
        affected_bloom = BloomFilter.of(
            labelled_bloom.catch(batch_df, CUSTOMER_DAY_KEY), CUSTOMER_DAY_KEY
        )
        grouped = affected_bloom.catch(combined_df, CUSTOMER_DAY_KEY).groupBy(
            *batch_df.columns
        )
        deduped_df = materialize(grouped.agg((F.count("seen") == 0).alias("is_new")))
        new_df = deduped_df.filter("is_new")
        old_df = deduped_df.filter(~F.col("is_new"))
        self._seen.append(batch_df, batch_id, feed_dates, as_they_are=True)
        self._matches.append(
            self._match(new_df, deduped_df).union(self._match(old_df, new_df)),
            batch_id,
            feed_dates,
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    @staticmethod
    def _match(location_source_df: DataFrame, label_source_df: DataFrame) -> DataFrame:
        join_keys = ["id", "feed_date"]
        locations_df = drop_null_rows(location_source_df, ["geo_seq"]).select(
            *join_keys, "geo_seq", "comuna", *POSITION_COLUMNS
        )
        labels_df = drop_null_rows(label_source_df, ["label_seq"]).select(
            *join_keys, "label_seq", "event"
        )
        skewed_keys = find_skewed_keys(locations_df, labels_df, join_keys)
        matches_df = salted_join(
            locations_df,
            labels_df,
            join_keys,
            skewed_keys,
            F.xxhash64("geo_seq"),
            F.xxhash64("label_seq"),
        )
        return matches_df.select(
            "geo_seq", "label_seq", *join_keys, "event", "comuna", *POSITION_COLUMNS
        )

    @cached_property
    def _seen(self) -> Increments:
        return self._increments("seen", _MATCH_SCHEMA, lambda df: df.distinct())

    @cached_property
    def _matches(self) -> Increments:
        return self._increments("matches", _MATCH_SCHEMA)


class PoiVisits(StreamJob):
    """Counts, per site and day, the distinct customers with any valid location within the radius.

    An exact distinct count needs the visitor IDs, so stored visits are merged to one row per site, day and visitor.
    The sites are read once, when the job is created.
    """

    feeds = (GEO,)

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        read_poi: Callable[[], DataFrame],
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, landing, folder, files_per_batch)
        self._sites = materialize(clean_sites(read_poi()).drop("comuna", "poi_name"))
        schema = "feed_date date, customer_id string, poi_id string, event_type int, distance_m double"
        self._visitors = self._increments("visitors", schema, self._closest)

    def rows(self) -> DataFrame:
        return filter_valid_locations(self._stream(GEO)).select(
            "feed_date", "id", *POSITION_COLUMNS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate first: the join can spread skewed distinct rows across tasks, but not duplicates of one row.
        candidates_df = prefilter_near_sites(batch_df, self._sites)
        locations_df = reduce_duplicates(
            candidates_df, candidates_df.columns, lambda df: df.distinct()
        )
        visits_df = find_nearby_sites(locations_df, self._sites).drop("listed_on")
        self._visitors.append(
            visits_df, batch_id, collect_feed_dates(batch_df), as_they_are=True
        )

    def result(self) -> DataFrame:
        visits_by_site = self._visitors.read().groupBy(
            "poi_id", "feed_date", "event_type"
        )
        return visits_by_site.agg(
            F.count("*").alias("visitors"), F.min("distance_m").alias("min_distance_m")
        )

    @staticmethod
    def _closest(visits_df: DataFrame) -> DataFrame:
        visit_keys = ["customer_id", "poi_id", "feed_date", "event_type"]

        def keep_min_distance(duplicates_df: DataFrame) -> DataFrame:
            return duplicates_df.groupBy(*visit_keys).agg(
                F.min("distance_m").alias("distance_m")
            )

        return reduce_duplicates(visits_df, visit_keys, keep_min_distance)
