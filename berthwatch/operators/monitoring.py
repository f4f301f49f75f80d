"""Feed and delivery monitoring: how late events load, and how alert delivery fares."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import time as tfn
from .ranking import group_running_sum


def late_arrival_profile(raw: DataFrame, as_of: datetime, late_after_hours: int = 1) -> DataFrame:
    """Per port: loaded events with a time, how many loaded over an hour late, and the worst lag.

    The strict event-time high-water mark skips events that load after a
    later-timed one, so this profile shows where the load-time cursor is
    needed.  Lag is load time minus event time; events dated after their
    load (clock errors) have negative lag and are never late.
    """
    loaded = raw.filter((F.col("ingested_at") <= tfn.ts_lit(as_of)) & F.col("event_timestamp").isNotNull())
    lag = exact.elapsed_micros(F.col("event_timestamp"), F.col("ingested_at"))
    late = lag > F.lit(late_after_hours * exact.MICROS_PER_HOUR)
    per_port = (loaded.groupBy("port_code")
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"),
                     F.max(lag).alias("_max_lag")))
    return per_port.select(
        "port_code", "events", "late_events",
        exact.scaled(exact.round_div(F.col("late_events") * 1000, F.col("events")), 1, 4).alias("late_share_pct"),
        exact.scaled(exact.micros_to_hundredths_of_hour(F.col("_max_lag")), 2).alias("max_lag_hours"))


def delivery_channel_stats(receipts: DataFrame, as_of: datetime) -> DataFrame:
    """Per channel: delivery attempts by outcome and the delivered share, by the run time."""
    seen = receipts.filter(F.col("attempted_at") <= tfn.ts_lit(as_of))
    status = F.col("status")
    agg = seen.groupBy("channel").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "delivered").alias("delivered"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "timeout").alias("timed_out"),
        F.count_if(status.isNull()).alias("no_status"),
        F.countDistinct("alert_id").alias("alerts"))
    return agg.select(
        "channel", "attempts", "delivered", "failed", "timed_out", "no_status", "alerts",
        exact.scaled(exact.round_div(F.col("delivered") * 1000, F.col("attempts")), 1, 4).alias("delivered_pct"))


def berth_overlaps(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Periods in which two or more stays occupy the same berth at once.

    A stay holds its berth from arrival to departure, or to the run time
    while open; reversed stays hold it for no time.  Each stay becomes a +1
    at its arrival and a -1 at its end, and a sweep per (port, berth) keeps a
    running count.  Changes at the same instant are summed first, so back-to-back
    stays do not overlap and a swap of vessels does not end a period.  The sweep is split by day, so a berth
    with very many stays is not one task.  One row per maximal period of a
    constant count of two or more.
    """
    end = F.coalesce(F.col("departed_at"), tfn.ts_lit(as_of))
    held = stays.filter(end > F.col("arrived_at"))
    keys = ["port_code", "berth_id"]
    edges = (held.select(*keys, F.col("arrived_at").alias("t"), F.lit(1).alias("d"))
             .unionByName(held.select(*keys, end.alias("t"), F.lit(-1).alias("d"))))
    edges = edges.groupBy(*keys, "t").agg(F.sum("d").alias("d")).filter(F.col("d") != 0)
    swept = group_running_sum(edges, keys, ["t"], tfn.utc_day_floor(F.col("t")),
                              "d", "vessels", next_col="t_next", next_of="t")
    return (swept.filter((F.col("vessels") >= 2) & (F.col("t_next") > F.col("t")))
            .select(*keys, F.col("t").alias("overlap_start"), F.col("t_next").alias("overlap_end"),
                    F.col("vessels").cast("int").alias("vessels")))
