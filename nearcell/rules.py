"""Business rules shared by all jobs. Operators use them as defaults that callers can override."""

from nearcell.functions.geometry import BoundingBox

# Inclusive bounds for valid UTM positions, in metres. The feeds store easting in `latitud` and northing in `longitud`.
VALID_AREA = BoundingBox(
    min_east=100_000, max_east=900_000, min_north=4_500_000, max_north=9_500_000
)

# Maximum distance (inclusive) at which two customers count as neighbours.
RADIUS_M = 50.0

# Event types used in business reports. The feed also contains other types, which cleaning retains.
EVENT_TYPES = (1, 2)

# A delivery fails the quality check when either rate strictly exceeds its threshold.
MAX_NULL_RATE = 0.05
MAX_DUPLICATE_RATE = 0.01

# Files are due by this hour (UTC) on their feed date.
DEADLINE_HOUR = 6

# Daily staging partitions expire when they reach this age.
RETENTION_DAYS = 30
