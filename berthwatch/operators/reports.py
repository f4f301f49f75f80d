"""Reports for reviews: incidents, weekly figures, voyages, delays, missing events and a forecast."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import exact
from ..functions import time as tfn
from .ranking import group_next, group_row_number

FORECAST_HOURS = 24
RECENT_HOURS = 3


def congestion_incidents(scores: DataFrame, alert_log: DataFrame, receipts: DataFrame, as_of: datetime,
                         threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """Longest runs of hours in which a port's score is at or above the threshold.

    An alert belongs to the incident whose hours hold its trigger time, so alerts meet
    scores on port and hour.  An incident in the run hour may go on and has no end yet.
    """
    now, last_hour = tfn.ts_lit(as_of), tfn.ts_lit(tfn.hour_start(as_of))
    delivered = (receipts.where((F.col("status") == "delivered") & (F.col("attempted_at") <= now))
                 .groupBy("alert_id").agg(F.min("attempted_at").alias("delivered_at")))
    alerted = (alert_log.where(F.col("triggered_at") <= now).join(delivered, "alert_id", "left")
               .groupBy("port_code", tfn.utc_hour_floor(F.col("triggered_at")).alias("score_hour"))
               .agg(F.count(F.lit(1)).alias("alerts"), F.min("triggered_at").alias("first_alert_at"),
                    F.min("delivered_at").alias("delivered_at")))
    hot = scores.where(F.col("congestion_score") >= threshold).select("port_code", "score_hour", "congestion_score")
    # Within a run of hours, the hour less the row's number stays the same.
    number = F.row_number().over(Window.partitionBy("port_code").orderBy("score_hour"))
    hours = F.unix_micros("score_hour") / F.lit(tfn.MICROS_PER_HOUR)
    runs = (hot.withColumn("run", hours.cast("long") - number).join(alerted, ["port_code", "score_hour"], "left")
            .groupBy("port_code", "run")
            .agg(F.min("score_hour").alias("started_at"), F.max("score_hour").alias("last_hour"),
                 F.count(F.lit(1)).cast("int").alias("hours"), F.max("congestion_score").alias("peak_score"),
                 F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("alerts"),
                 F.min("first_alert_at").alias("first_alert_at"), F.min("delivered_at").alias("delivered_at")))
    ended = F.when(F.col("last_hour") < last_hour, F.col("last_hour") + F.expr("INTERVAL 1 HOUR"))
    return runs.select("port_code", "started_at", ended.alias("ended_at"), "hours", "peak_score", "alerts",
                       "first_alert_at", "delivered_at")


def weekly_port_report(scores: DataFrame, stays: DataFrame, as_of: datetime) -> DataFrame:
    """Traffic, delays and congestion per port and week from Monday on, with the change of the mean score."""
    week = lambda time: F.date_trunc("week", time).cast("date").alias("week_start")
    scored = scores.groupBy("port_code", week("score_hour")).agg(
        F.sum("arrivals_count").alias("arrivals"), F.sum("departures_count").alias("departures"),
        F.sum(exact.unscaled(F.col("congestion_score"), 2)).alias("total"), F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("congestion_level").isin("HIGH", "CRITICAL")).alias("high_hours"))
    # Stays that arrive after the last scored hour belong to no week yet.
    closed = (stays.where(F.col("departed_at").isNotNull()
                          & (F.col("arrived_at") < tfn.ts_lit(tfn.hour_start(as_of)) + F.expr("INTERVAL 1 HOUR")))
              .groupBy("port_code", week("arrived_at"))
              .agg(F.count(F.lit(1)).alias("closed_stays"), F.count_if("is_delayed").alias("delayed")))
    mean = exact.round_div(F.col("total"), F.col("hours"))
    before = F.lag("mean").over(Window.partitionBy("port_code").orderBy("week_start"))
    return (scored.withColumn("mean", mean).withColumn("before", before)
            .join(closed, ["port_code", "week_start"], "left")
            .select("port_code", "week_start", "arrivals", "departures",
                    F.coalesce("closed_stays", F.lit(0)).cast("long").alias("closed_stays"),
                    exact.scaled(exact.round_div(F.col("delayed") * 1000, F.col("closed_stays")), 1, 5).alias("delay_rate_pct"),
                    exact.scaled(F.col("mean"), 2).alias("mean_score"),
                    exact.scaled(F.col("mean") - F.col("before"), 2).alias("score_change"), "high_hours"))


def voyages(stays: DataFrame) -> DataFrame:
    """Each stay that ended before the same vessel's next stay, at another port, with the time between."""
    following = group_next(stays, ["imo_number"], ["arrived_at", "arrival_event_id"],
                           tfn.utc_day_floor(F.col("arrived_at")), ["port_code"], "next_stay")
    return (following.where((F.col("next_stay.port_code") != F.col("port_code"))
                            & (F.col("departed_at") <= F.col("next_stay.arrived_at")))
            .select("arrival_event_id", "imo_number", F.col("port_code").alias("from_port"),
                    F.col("next_stay.port_code").alias("to_port"),
                    exact.elapsed_micros(F.col("departed_at"), F.col("next_stay.arrived_at")).alias("micros")))


def port_to_port_traffic(stays: DataFrame) -> DataFrame:
    """Voyages, vessels, and mean and median hours under way between each two ports.

    The median comes from ranks, so that no task collects all times of a busy route.
    """
    route = ["from_port", "to_port"]
    sailed = voyages(stays)
    totals = sailed.groupBy(*route).agg(
        F.count(F.lit(1)).alias("voyages"), F.count_distinct("imo_number").alias("vessels"),
        F.sum(F.col("micros").cast("decimal(38,0)")).alias("total"))
    ranked = group_row_number(sailed, route, ["micros", "arrival_event_id"],
                              F.floor(F.col("micros") / tfn.MICROS_PER_HOUR), "place")
    place, count = F.col("place"), F.col("voyages")
    middle = (ranked.join(totals, route).where((2 * place >= count) & (2 * place <= count + 2))
              .where((count % 2 == 0) | (2 * place == count + 1))
              .groupBy(*route).agg(F.sum("micros").alias("sum"), F.count(F.lit(1)).alias("values")))
    unit = tfn.MICROS_PER_HOUR // 100
    return totals.join(middle, route).select(
        *route, "voyages", "vessels",
        exact.scaled(exact.round_div(F.col("total"), (count * unit).cast("decimal(38,0)")), 2).alias("mean_hours"),
        exact.scaled(exact.round_div(F.col("sum"), F.col("values") * unit), 2).alias("median_hours"))


def delay_breakdown(stays: DataFrame) -> DataFrame:
    """Closed and delayed stays for every combination of port, cargo type and shipping line, and all subtotals.

    Stays are summed by all three first, so only these sums are spread over the subtotals.
    """
    by = ["port_code", "cargo_type", "shipping_line"]
    delay = F.when(F.col("is_delayed"), exact.unscaled(F.col("delay_hrs"), 2))
    sums = stays.where(F.col("departed_at").isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("closed"), F.count_if("is_delayed").alias("delayed"), F.sum(delay).alias("delay"))
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    found = sums.cube(*by).agg(
        names.alias("names"), F.sum("closed").alias("closed_stays"), F.sum("delayed").alias("delayed_stays"),
        F.coalesce(F.sum("delay"), F.lit(0)).alias("delay")).where(F.col("closed_stays").isNotNull())
    return found.select(
        F.when(F.col("names") == "", "all").otherwise(F.col("names")).alias("grouped_by"), *by, "closed_stays", "delayed_stays",
        exact.scaled(exact.round_div(F.col("delayed_stays") * 1000, F.col("closed_stays")), 1, 5).alias("delay_rate_pct"),
        exact.scaled(F.col("delay"), 2, 18).alias("total_delay_hrs"))


def missing_movements(staged: DataFrame) -> DataFrame:
    """Movements that must lie between two neighbouring events of a vessel but were never reported.

    After an arrival comes a departure from the same port, and before a departure an
    arrival there; what is missing between two events can be either or both.
    """
    pairs = group_next(staged, ["imo_number"], ["event_timestamp", "event_id"],
                       tfn.utc_day_floor(F.col("event_timestamp")), ["event_type", "port_code"], "then")
    same_port = F.col("then.port_code") == F.col("port_code")
    arrived, departs = F.col("event_type") == "ARRIVAL", F.col("then.event_type") == "DEPARTURE"

    def missing(event_type: str, port: str):
        return F.struct(F.lit(event_type).alias("event_type"), F.col(port).alias("port_code"))

    found = F.array_compact(F.array(F.when(arrived & ~(departs & same_port), missing("DEPARTURE", "port_code")),
                                    F.when(departs & ~(arrived & same_port), missing("ARRIVAL", "then.port_code"))))
    return (pairs.where(F.col("then").isNotNull())
            .select("imo_number", F.explode(found).alias("missing"), F.col("event_id").alias("after_event_id"),
                    F.col("event_timestamp").alias("after_time"), F.col("then.event_id").alias("before_event_id"),
                    F.col("then.event_timestamp").alias("before_time"))
            .select("imo_number", "missing.port_code", "missing.event_type", "after_event_id", "after_time",
                    "before_event_id", "before_time"))


def occupancy_forecast(active: DataFrame, ports: DataFrame, as_of: datetime, hours: int = FORECAST_HOURS) -> DataFrame:
    """Vessels expected in each port in each hour after the run hour.

    The mean of the last RECENT_HOURS says how full a port is now; it already holds
    vessels whose departure was never reported, which means over longer spans lack.
    0 where nothing is known.
    """
    now = tfn.ts_lit(tfn.hour_start(as_of))
    recent = active.where(F.col("score_hour") > now - F.make_dt_interval(hours=F.lit(RECENT_HOURS)))
    level = recent.groupBy("port_code").agg(F.avg("active_vessels").alias("level"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    return (ports.select("port_code", F.col("berth_count").alias("berth_capacity"), ahead.alias("ahead"))
            .join(level, "port_code", "left")
            .select("port_code", (now + F.make_dt_interval(hours=F.col("ahead"))).alias("score_hour"), "berth_capacity",
                    F.coalesce("level", F.lit(0.0)).alias("expected_vessels")))
