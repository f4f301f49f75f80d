"""Type-2 history of each port's congestion score and level.

`snapshot` applies one run: a port whose score or level differs from its
open version closes that version at the run time and opens a new one; a
port absent from the run keeps its open version.  `replay_snapshots` gives
the history that one run per score hour, oldest first, would build from an
empty start, computed in one pass as runs of unchanged values per port.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import exact
from ..functions import time as tfn
from ..functions.ids import uuid_from

TRACKED = ("congestion_score", "congestion_level")
CARRIED = ("port_code", "score_hour", "congestion_score", "congestion_level", "berth_utilisation_pct",
           "active_vessels", "computed_at")


def _version(rows: DataFrame, valid_from: Column, valid_to: Column) -> DataFrame:
    return rows.select(
        uuid_from("port_code", F.unix_micros(valid_from)).alias("version_id"),
        *CARRIED,
        valid_from.alias("version_updated_at"),
        valid_from.alias("valid_from"),
        valid_to.cast("timestamp").alias("valid_to"),
    ).select(*schemas.LEVEL_HISTORY.fieldNames())


def _changed(a: str, b: str) -> Column:
    cond = None
    for c in TRACKED:
        diff = ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        cond = diff if cond is None else cond | diff
    return cond


def snapshot(history: DataFrame, run_rows: DataFrame, run_time: datetime) -> DataFrame:
    """The history after one snapshot run over `run_rows` (one row per port)."""
    at = tfn.ts_lit(run_time)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull()).alias("o")
    run = run_rows.select(*CARRIED).alias("r")
    joined = open_.join(run, F.col("o.port_code") == F.col("r.port_code"), "full")
    has_open = F.col("o.version_id").isNotNull()
    has_run = F.col("r.port_code").isNotNull()
    change = has_run & (~has_open | _changed("o", "r"))
    keep_open = joined.filter(has_open & ~change).select("o.*")
    close_now = joined.filter(has_open & change).select("o.*").withColumn("valid_to", at)
    opened = _version(joined.filter(change).select("r.*"), at, F.lit(None))
    return (closed.unionByName(keep_open).unionByName(close_now).unionByName(opened)
            .select(*schemas.LEVEL_HISTORY.fieldNames()))


def replay_snapshots(scores: DataFrame) -> DataFrame:
    """History from hourly runs at every score hour, oldest first, from empty.

    Each run at hour h sees the score rows of hour h; a version opens where a
    port's score or level differs from its previous run's and lasts until the
    next change.  The windows are per port, over one row per hour.
    """
    by_port = Window.partitionBy("port_code").orderBy("score_hour")
    prev = scores.select(*CARRIED, *[F.lag(c).over(by_port).alias(f"_prev_{c}") for c in TRACKED],
                         F.lag("score_hour").over(by_port).alias("_prev_hour"))
    change = F.col("_prev_hour").isNull()
    for c in TRACKED:
        change = change | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    starts = prev.filter(change).select(*CARRIED)
    nxt = F.lead("score_hour").over(Window.partitionBy("port_code").orderBy("score_hour"))
    return _version(starts.withColumn("_to", nxt), F.col("score_hour"), F.col("_to"))


def level_dwell_hours(history: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Hours each port spent at each level within [as_of - days, as_of]."""
    lo = tfn.ts_lit(tfn.days_before(as_of, days))
    hi = tfn.ts_lit(as_of)
    start = F.greatest(F.col("valid_from"), lo)
    end = F.least(F.coalesce(F.col("valid_to"), hi), hi)
    overlap = exact.elapsed_micros(start, end)
    spans = history.select("port_code", "congestion_level", overlap.alias("micros")).filter(F.col("micros") > 0)
    return (spans.groupBy("port_code", "congestion_level")
            .agg(F.sum("micros").alias("micros"), F.count(F.lit(1)).alias("versions"))
            .select("port_code", "congestion_level",
                    exact.scaled(exact.micros_to_hundredths_of_hour(F.col("micros")), 2).alias("hours"),
                    "versions"))
