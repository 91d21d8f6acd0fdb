"""Synthetic test tables with many edge cases. All corrupt values are deliberate."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta

from tests.builders import EAST, NORTH

# Covers two ISO years, a two-week gap, a missing day, both sides of the retention cutoff and a day after the run date.
DAYS = [date(2024, 12, day) for day in (13, 14, 29, 30, 31)] + [
    date(2025, 1, day) for day in (2, 3, 5, 6, 8, 9, 14)
]

# Two of these sort differently as UTF-8 bytes and as UTF-16 code units.
IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\ufeffa",
    "\uffffz",
    "\U0001f600",
    "x" * 3000,
    "2025-01-06 a",
]
IDS += [f"customer {number}" for number in range(45)]

# Several of these are invalid as partition directory names, or would be read back as a number or as null.
COMMUNES = [
    None,
    "",
    "c1",
    "C1",
    "007",
    "1e5",
    "a/b=%20",
    "ñuñoa",
    "__HIVE_DEFAULT_PARTITION__",
    "y" * 400,
]

INVALID_POSITIONS = [
    (None, NORTH),
    (EAST, None),
    (None, 1.0),
    (math.nan, NORTH),
    (EAST, math.inf),
    (-math.inf, math.nan),
    (0.0, 0.0),
    (-33.4, -70.6),
    (NORTH, EAST),
    (EAST * 100, NORTH),
    (99_999.99, NORTH),
    (EAST, 9_500_000.01),
]
REMOTE_POSITIONS = [
    (100_000.0, 4_500_000.0),
    (900_000.0, 9_500_000.0),
    (EAST + 100_000, NORTH),
    (EAST, NORTH + 3e5),
]
TEXT_COORDINATES = [
    *(
        None,
        "",
        " ",
        "300000",
        "  300000.5 ",
        "+6.3e6",
        "6.3E+06",
        "-1",
        "300000,5",
        "300000 m",
        "3e5d",
        "0x1p18",
    ),
    *(
        "NaN",
        "inf",
        "1e999",
        "300000.",
        ".5",
        "\t300000",
        "300000\n",
        "٣٠٠٠٠٠",
        "N/A",
        "6300000",
        "6300000.25",
    ),
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)

    def random_position() -> tuple:
        """Return a position, usually on a 10 m lattice to produce ties and distances of exactly 0 and 50 m."""
        lattice_point = EAST + 10 * rng.randint(-14, 14), NORTH + 10 * rng.randint(
            -6, 6
        )
        candidates = [
            lattice_point,
            (EAST, NORTH),
            rng.choice(INVALID_POSITIONS),
            rng.choice(REMOTE_POSITIONS),
        ]
        return rng.choices(candidates, weights=[12, 3, 3, 2])[0]

    def random_commune() -> str | None:
        return rng.choice(COMMUNES + ["c1"] * 8)

    def random_event() -> int | None:
        return rng.choice([None, -1, 0, 3, 10] + [1] * 3 + [2] * 6)

    def random_delivery(base_file_id: int) -> tuple:
        day = rng.choice(DAYS)
        return day, base_file_id + 10 * DAYS.index(day) + rng.randrange(4)

    def to_feed_rows(rows: list[tuple]) -> list[tuple]:
        """Add sequence numbers, duplicate 10% of the rows and shuffle the result."""
        sequenced_rows = [(3 * seq, *row) for seq, row in enumerate(rows)]
        sequenced_rows += rng.sample(sequenced_rows, len(sequenced_rows) // 10)
        return rng.sample(sequenced_rows, len(sequenced_rows))

    geo = [
        (rng.choice(IDS), random_commune(), *random_position(), *random_delivery(0))
        for _ in range(700)
    ]
    labels = [
        (
            rng.choice([*IDS[:40], "never located"]),
            random_event(),
            *random_delivery(1000),
        )
        for _ in range(300)
    ]
    poi = [
        (
            rng.choice(IDS[:16]),
            random_commune(),
            *random_position(),
            random_event(),
            "Café",
            rng.choice(DAYS),
        )
        for _ in range(30)
    ]
    drift = [
        (rng.choice(IDS[:5]), random_commune(), east, north, DAYS[-1], None)
        for east in TEXT_COORDINATES
        for north in ("6300000", rng.choice(TEXT_COORDINATES))
    ]
    grants = [
        (
            audience,
            random_commune(),
            rng.choice([None, False, True]),
            rng.choice([None, False, True]),
        )
        for audience in ["analysts", "Analysts", "field team; north", ""] * 5
    ]
    return {
        "geo_data": to_feed_rows(
            [*geo, (None, "only nulls", None, math.nan, date(2025, 1, 10), 999)]
        ),
        "labels_data": to_feed_rows([*labels, ("a", 1, date(2025, 1, 4), 1999)]),
        "geo_drift": to_feed_rows(drift),
        "poi_data": to_feed_rows(poi),
        "landed_files": _build_file_notifications(),
        "commune_boxes": [
            (name, EAST - 100, EAST + 100, NORTH - 50, NORTH + 50)
            for name in ("c1", "007", "unused")
        ],
        "audience_grants": grants,
    }


def _build_file_notifications() -> list[tuple]:
    """Build arrival notifications. Each day's files are early, at the deadline, a microsecond late and unlisted."""
    delays = [timedelta(hours=-3), timedelta(0), timedelta(microseconds=1)]
    notifications = [
        (
            base_file_id + 10 * index + part,
            feed,
            day,
            f"{feed}/{day}/{part}",
            datetime.combine(day, time(6)) + delay,
        )
        for feed, base_file_id in (("geo", 0), ("labels", 1000))
        for index, day in enumerate(DAYS)
        for part, delay in enumerate(delays)
    ]
    late_only_file = (
        1999,
        "labels",
        date(2025, 1, 4),
        "labels/late",
        datetime(2025, 1, 9, 12),
    )
    other_feed_file = (5000, "GEO", date(2025, 1, 1), "other", datetime(2025, 1, 1, 1))
    return [*notifications, *notifications[::5], late_only_file, other_feed_file]
