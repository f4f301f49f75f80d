"""Stays: pair each vessel's arrivals and departures at a port.

The n-th arrival of a vessel at a port pairs with its n-th departure, both
numbered by (event_timestamp, event_id).  This is a match on rank, not an
as-of join: nothing requires the departure to come after the arrival, so a
missing event shifts every later pair of that vessel and port.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions import exact
from ..functions import time as tfn
from ..functions.ids import uuid_from
from .ranking import group_row_number, large_groups

VISIT_KEYS = ("imo_number", "port_code")


# What a stay takes from its arrival, besides vessel, port and time.
ARRIVAL_COLUMNS = ("event_id", "vessel_name", "berth_id", "cargo_type", "shipping_line", "expected_duration_hrs")


def visit_ranks(staged: DataFrame, large: list[int] | None = None) -> DataFrame:
    """Number each staged event among the vessel's events of its type at its port.

    `large` holds the `large_groups` of vessel and port, if they are known already.
    """
    return group_row_number(
        staged, [*VISIT_KEYS, "event_type"], ["event_timestamp", "event_id"],
        tfn.utc_hour_floor(F.col("event_timestamp")), "visit_rank", VISIT_KEYS, large)


def pairing_columns(staged: DataFrame) -> DataFrame:
    """Staged events with what pairing needs: whole arrivals, but only the times of departures.

    Departures at the same instant are interchangeable, so their order needs no id.
    """
    arrival = F.col("event_type") == "ARRIVAL"
    return staged.select(*VISIT_KEYS, "event_type", "event_timestamp",
                         *[F.when(arrival, F.col(c)).alias(c) for c in ARRIVAL_COLUMNS])


def pair_visits(ranked: DataFrame) -> DataFrame:
    """Match the n-th arrival with the n-th departure of each vessel at each port.

    Written as one aggregation on (vessel, port, visit rank) instead of a
    join of arrivals to departures: each group holds at most one arrival and
    one departure, so the ranked events are scanned once and no group can be
    large.  They lie by vessel and port already, so nothing is shuffled again.
    Departures without an arrival of their rank vanish.
    """
    is_arrival = F.col("event_type") == "ARRIVAL"
    arrival = F.struct(
        F.col("event_id").alias("arrival_event_id"), "vessel_name", "berth_id", "cargo_type", "shipping_line",
        "expected_duration_hrs", F.col("event_timestamp").alias("arrived_at"))
    grouped = ranked.groupBy(*VISIT_KEYS, "visit_rank").agg(
        F.max(F.when(is_arrival, arrival)).alias("_a"),
        F.max(F.when(F.col("event_type") == "DEPARTURE", F.col("event_timestamp"))).alias("departed_at"))
    return grouped.filter(F.col("_a").isNotNull()).select(
        "_a.arrival_event_id", "imo_number", "_a.vessel_name", "port_code", "_a.berth_id", "_a.cargo_type",
        "_a.shipping_line", "_a.expected_duration_hrs", "_a.arrived_at", "departed_at")


def stay_id() -> Column:
    return uuid_from("arrival_event_id")


def stay_metrics(pairs: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Actual hours, delay and delayed flag; all NULL on an open stay.

    Durations are exact microsecond differences, rounded half away from zero
    in integer arithmetic; the delayed flag compares unrounded values.
    """
    micros = exact.elapsed_micros(F.col("arrived_at"), F.col("departed_at"))
    expected_micros = exact.unscaled(F.col("expected_duration_hrs"), 1) * F.lit(exact.MICROS_PER_HOUR // 10)
    closed = F.col("departed_at").isNotNull()
    actual = exact.scaled(exact.micros_to_hundredths_of_hour(micros), 2)
    delay = exact.scaled(exact.micros_to_hundredths_of_hour(micros - expected_micros), 2)
    return pairs.withColumns({
        "actual_duration_hrs": F.when(closed, actual),
        "delay_hrs": F.when(closed, delay),
        "is_delayed": F.when(closed, micros > expected_micros),
        "turnaround_id": stay_id(),
        "computed_at": as_of if isinstance(as_of, Column) else tfn.ts_lit(as_of),
    }).select(*schemas.STAYS.fieldNames())


def build_stays(staged: DataFrame, as_of: datetime | Column = config.DEFAULT_AS_OF,
                within: DataFrame | None = None) -> DataFrame:
    """One stay per staged arrival, as a full rebuild computes it.

    If `staged` is costly to read twice, `within` names a table that holds all its
    events; large groups are then looked for there.
    """
    large = large_groups(staged if within is None else within, VISIT_KEYS)
    return stay_metrics(pair_visits(visit_ranks(pairing_columns(staged), large)), as_of)
