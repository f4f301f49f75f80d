"""Default parameters of the congestion model.

Every operator takes these as keyword arguments; the values here are the
defaults the model was specified with.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Run time used when a caller gives none: the end of the sample period.
DEFAULT_AS_OF = datetime(2025, 6, 29, 18, 30, 0, tzinfo=timezone.utc)

# Local zone for the staged calendar fields.
LOCAL_TZ = "Asia/Manila"

# Local hours that count as peak hours, inclusive.
PEAK_FIRST_HOUR = 6
PEAK_LAST_HOUR = 20

# Accepted event types and cargo types, compared exactly.
EVENT_TYPES = ("ARRIVAL", "DEPARTURE")
CARGO_TYPES = ("CONTAINER", "RORO", "BULK", "TANKER", "PASSENGER", "GENERAL")

# Score weights in points out of 100: berth fill, wait and arrival surge.
WEIGHT_BERTH = 40
WEIGHT_WAIT = 35
WEIGHT_SURGE = 25

# A mean wait of this many hours saturates the wait term.
WAIT_SATURATION_HOURS = 24

# Days of history behind the baseline arrival rate.
BASELINE_DAYS = 7

# Lower score bounds of the congestion levels, highest first.
LEVEL_CUTS = (("CRITICAL", 80), ("HIGH", 60), ("MODERATE", 40))
LOWEST_LEVEL = "LOW"

# Score at or above which a port is alerted on.
ALERT_THRESHOLD = 75

# Maximum string lengths of the raw event table, in characters.
RAW_EVENT_LENGTHS = (
    ("vessel_name", 120),
    ("imo_number", 20),
    ("port_code", 5),
    ("event_type", 15),
    ("cargo_type", 20),
    ("shipping_line", 80),
    ("source", 20),
)

# Maximum string lengths of the port dimension, in characters.
PORT_LENGTHS = (("port_code", 5), ("port_name", 120), ("operator", 120), ("region", 80))

# Source tag given to events loaded by the ingestion path.
DEFAULT_SOURCE = "synthetic"
