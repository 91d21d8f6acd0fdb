"""Read-only audits of saved proximity job runs, using only the stored output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.operators.frames import union_all
from nearcell.plans.proximity_etl import ProximityOutput

VIOLATION_TYPES = ("duplicated", "missing", "orphan")


def audit_runs(output: ProximityOutput, run_date: date | None = None) -> DataFrame:
    """Return table row counts, key counts by violation type and `passed` for each non-empty run, or for `run_date`."""
    return (
        _keys(output, run_date)
        .groupBy("processing_date")
        .agg(
            F.sum("pair_rows").alias("pair_rows"),
            F.sum("bi_rows").alias("bi_rows"),
            *(
                F.count_if(F.array_contains("faults", violation)).alias(
                    f"{violation}_keys"
                )
                for violation in VIOLATION_TYPES
            ),
            F.bool_and(F.size("faults") == 0).alias("passed"),
        )
    )


def find_key_violations(
    output: ProximityOutput, run_date: date | None = None
) -> DataFrame:
    """Return each run's (`customer_id`, `event_type`) keys that have violations, listed in `faults`.

    A key is duplicated if it has multiple BI rows, missing if the pair table implies it but it has no BI row, and an
    orphan if it has BI rows but no matching pair.
    """
    return _keys(output, run_date).filter(F.size("faults") > 0).drop("pair_rows")


def _keys(output: ProximityOutput, run_date: date | None) -> DataFrame:
    """Reconcile the pair and BI tables in one aggregation. Each pair is counted under its customer's first event."""
    run_dates = run_date and [run_date]
    customer_key = ("processing_date", "customer_id")
    expected_df = output.pairs.read(run_dates).select(
        *customer_key, F.posexplode_outer("customer_events").alias("at", "event_type")
    )
    actual_df = output.bi.read(run_dates).select(
        *customer_key, "event_type", F.lit(True).alias("in_bi")
    )
    bi_count = F.count("in_bi")
    is_expected = F.count("at") > 0
    violation_conditions = (
        bi_count > 1,
        is_expected & (bi_count == 0),
        ~is_expected & (bi_count > 0),
    )
    return (
        union_all([expected_df, actual_df])
        .groupBy(*customer_key, "event_type")
        .agg(
            F.count_if(F.isnull("in_bi") & (F.coalesce("at", F.lit(0)) == 0)).alias(
                "pair_rows"
            ),
            bi_count.alias("bi_rows"),
            F.array_compact(
                F.array(*map(F.when, violation_conditions, VIOLATION_TYPES))
            ).alias("faults"),
        )
    )
