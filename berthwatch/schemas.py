"""Declared schemas of every table the engine reads or writes.

Reads always apply these schemas instead of inferring them, so a file whose
types drift fails at the scan rather than deep inside a model.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DURATION = T.DecimalType(12, 2)
# A score has no lower bound: a stay reversed by weeks pulls it below -999.99.
SCORE = T.DecimalType(12, 2)
ALERT_SCORE = T.DecimalType(5, 2)

PORTS = _struct(
    ("port_code", T.StringType()),
    ("port_name", T.StringType()),
    ("region", T.StringType()),
    ("berth_count", T.ShortType()),
    ("operator", T.StringType()),
    ("latitude", T.DecimalType(8, 5)),
    ("longitude", T.DecimalType(8, 5)),
    ("is_active", T.BooleanType()),
    ("updated_at", T.TimestampType()),
)

RAW_EVENTS = _struct(
    ("event_id", T.StringType()),
    ("vessel_name", T.StringType()),
    ("imo_number", T.StringType()),
    ("port_code", T.StringType()),
    ("berth_id", T.ShortType()),
    ("event_type", T.StringType()),
    ("cargo_type", T.StringType()),
    ("shipping_line", T.StringType()),
    ("gross_tonnage", T.IntegerType()),
    ("draft_meters", T.DecimalType(4, 1)),
    ("expected_duration_hrs", T.DecimalType(5, 1)),
    ("event_timestamp", T.TimestampType()),
    ("source", T.StringType()),
    ("ingested_at", T.TimestampType()),
)

# Event payload as a producer sends it: the raw columns without the load fields.
EVENT_BATCH = T.StructType([f for f in RAW_EVENTS.fields if f.name not in ("source", "ingested_at")])

STAGED_EVENTS = _struct(
    ("event_id", T.StringType()),
    ("vessel_name", T.StringType()),
    ("imo_number", T.StringType()),
    ("port_code", T.StringType()),
    ("berth_id", T.ShortType()),
    ("event_type", T.StringType()),
    ("cargo_type", T.StringType()),
    ("shipping_line", T.StringType()),
    ("gross_tonnage", T.IntegerType()),
    ("draft_meters", T.DecimalType(4, 1)),
    ("expected_duration_hrs", T.DecimalType(5, 1)),
    ("event_timestamp", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
    ("event_date", T.DateType()),
    ("event_hour", T.ShortType()),
    ("is_peak_hour", T.BooleanType()),
    ("staged_at", T.TimestampType()),
)

STAYS = _struct(
    ("turnaround_id", T.StringType()),
    ("arrival_event_id", T.StringType()),
    ("imo_number", T.StringType()),
    ("vessel_name", T.StringType()),
    ("port_code", T.StringType()),
    ("berth_id", T.ShortType()),
    ("cargo_type", T.StringType()),
    ("shipping_line", T.StringType()),
    ("expected_duration_hrs", T.DecimalType(5, 1)),
    ("arrived_at", T.TimestampType()),
    ("departed_at", T.TimestampType()),
    ("actual_duration_hrs", DURATION),
    ("delay_hrs", DURATION),
    ("is_delayed", T.BooleanType()),
    ("computed_at", T.TimestampType()),
)

SCORES = _struct(
    ("score_id", T.StringType()),
    ("port_code", T.StringType()),
    ("score_hour", T.TimestampType()),
    ("berth_capacity", T.ShortType()),
    ("active_vessels", T.IntegerType()),
    ("arrivals_count", T.IntegerType()),
    ("departures_count", T.IntegerType()),
    ("avg_wait_hours", DURATION),
    ("max_wait_hours", DURATION),
    ("berth_utilisation_pct", DURATION),
    ("congestion_score", SCORE),
    ("congestion_level", T.StringType()),
    ("computed_at", T.TimestampType()),
)

ALERT_LOG = _struct(
    ("alert_id", T.StringType()),
    ("port_code", T.StringType()),
    ("alert_type", T.StringType()),
    ("congestion_score", ALERT_SCORE),
    ("threshold_value", ALERT_SCORE),
    ("message", T.StringType()),
    ("notified", T.BooleanType()),
    ("notified_at", T.TimestampType()),
    ("triggered_at", T.TimestampType()),
)

DELIVERY_RECEIPTS = _struct(
    ("receipt_id", T.LongType()),
    ("alert_id", T.StringType()),
    ("channel", T.StringType()),
    ("status", T.StringType()),
    ("http_status", T.IntegerType()),
    ("detail", T.StringType()),
    ("attempted_at", T.TimestampType()),
)

LEVEL_HISTORY = _struct(
    ("version_id", T.StringType()),
    ("port_code", T.StringType()),
    ("score_hour", T.TimestampType()),
    ("congestion_score", SCORE),
    ("congestion_level", T.StringType()),
    ("berth_utilisation_pct", DURATION),
    ("active_vessels", T.IntegerType()),
    ("computed_at", T.TimestampType()),
    ("version_updated_at", T.TimestampType()),
    ("valid_from", T.TimestampType()),
    ("valid_to", T.TimestampType()),
)

# Source tables by the name their files carry.
SOURCE_TABLES = {
    "ports": PORTS,
    "vessel_events": RAW_EVENTS,
    "alert_log": ALERT_LOG,
    "delivery_receipts": DELIVERY_RECEIPTS,
}

# Tables that the models are stored in, by name.
STORED_TABLES = {
    "staged_events": STAGED_EVENTS,
    "stays": STAYS,
    "scores": SCORES,
}
