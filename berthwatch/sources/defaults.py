"""Values that a write fills in where it leaves a column out or null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.ids import uuid_from


def _defaults(now: Column) -> dict[str, dict[str, Column]]:
    """Default of each column by table; ids follow from what identifies the row, so a retry makes the same."""
    return {
        "raw_events": {"source": F.lit(config.DEFAULT_SOURCE), "ingested_at": now},
        "ports": {"is_active": F.lit(True), "updated_at": now},
        "staged_events": {"staged_at": now},
        "stays": {"turnaround_id": uuid_from("arrival_event_id"), "computed_at": now},
        "scores": {"score_id": uuid_from("port_code", F.unix_micros(F.col("score_hour"))), "active_vessels": F.lit(0),
                   "arrivals_count": F.lit(0), "departures_count": F.lit(0),
                   "congestion_level": F.lit(config.LOWEST_LEVEL), "computed_at": now},
        # The trigger time is filled in before the id that it is part of.
        "alert_log": {"triggered_at": now, "notified": F.lit(False),
                      "alert_id": uuid_from("port_code", "alert_type", F.unix_micros(F.col("triggered_at")))},
    }


def apply_defaults(rows: DataFrame, table: str, now: Column, **others: Column) -> DataFrame:
    """Fill the columns that `rows` lacks, and their nulls, with the table's defaults.

    `now` is the load or run time; `others` take the place of single defaults.
    """
    for name, value in (_defaults(now)[table] | others).items():
        rows = rows.withColumn(name, F.coalesce(F.col(name), value) if name in rows.columns else value)
    return rows
