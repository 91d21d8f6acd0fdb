"""Points of interest (POI) pipeline. Uses the same lake layers without modifying any other source's tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from nearcell.operators.cleaning import clean_sites
from nearcell.operators.frames import collect_feed_dates, with_week
from nearcell.operators.pairs import prefilter_near_sites, find_nearby_sites
from nearcell.rules import RADIUS_M
from nearcell.sources.feeds import GEO, POI
from nearcell.sources.lake import Lake


def stage_sites(lake: Lake) -> None:
    """Stage each site under its first valid record's date. Deduplication spans all days, so this is a full refresh."""
    raw_sites = lake.raw(POI)
    lake.staging(POI).replace(clean_sites(raw_sites), collect_feed_dates(raw_sites))


def match_customers(lake: Lake, days: Sequence[date], radius: float = RADIUS_M) -> None:
    """For each of the staged `days`, write the customers within `radius` of each site listed on or before that day."""
    sites = lake.staging(POI).read()
    matches = find_nearby_sites(
        prefilter_near_sites(lake.staging(GEO).read(days), sites, radius), sites, radius
    )
    valid_matches = matches.filter(F.col("listed_on") <= F.col("feed_date")).drop(
        "listed_on"
    )
    lake.poi_customers.replace(with_week(valid_matches), days)
