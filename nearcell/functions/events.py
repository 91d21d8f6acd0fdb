"""Column expressions for event sets, stored as sorted integer arrays (null for customers with no events)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def has_event(event_type: Column | int, events: Column | str = "events") -> Column:
    """Check whether the event set contains `event_type`. The result is never null."""
    return F.coalesce(F.array_contains(events, event_type), F.lit(False))


def format_event_sets(df: DataFrame) -> DataFrame:
    """Format every array column as a comma-separated string, e.g. `1,2`, for tools that cannot read arrays."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns(
        {
            name: F.array_join(F.col(name).cast("array<string>"), ",")
            for name in array_cols
        }
    )
