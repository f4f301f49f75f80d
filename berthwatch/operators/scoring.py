"""Hourly congestion scores for every port.

The score grid is every port times every hour from the first staged event
through the run hour.  Its inputs are aggregated before they meet the grid:
event counts and waits by (port, hour), occupancy as +1/-1 deltas summed by
(port, hour) and run through a running sum per port.  Nothing joins stays
to hours on the port alone, so the hub port's traffic never becomes one
skewed interval join; the per-port running window sees one row per hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions import exact
from ..functions import time as tfn
from ..functions.ids import uuid_from
from ..functions.levels import score_to_level



def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def one_micro() -> Column:
    return F.expr("INTERVAL 0.000001 SECOND")


def hourly_event_counts(staged: DataFrame) -> DataFrame:
    """Staged arrivals and departures per port and UTC clock hour with any event."""
    return (staged
            .groupBy("port_code", tfn.utc_hour_floor(F.col("event_timestamp")).alias("hour_start"))
            .agg(F.count_if(F.col("event_type") == "ARRIVAL").alias("arrivals"),
                 F.count_if(F.col("event_type") == "DEPARTURE").alias("departures")))


def grid_start(staged: DataFrame) -> Column:
    """First hour of the score grid: the earliest staged event, truncated.

    Computed once, by one partial-then-final aggregate over a single column,
    and used as a literal: the grid, the occupancy deltas and the drill-down
    all clip to it, so a subquery would be re-run for each use.
    """
    first = staged.agg(F.unix_micros(F.min("event_timestamp")).alias("m")).first()["m"]
    if first is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(first - first % tfn.MICROS_PER_HOUR))


def score_grid(ports: DataFrame, start: Column, as_of: datetime) -> DataFrame:
    """Every port with every hour from `start` through the run hour; empty if none."""
    end = tfn.ts_lit(tfn.hour_start(as_of))
    hours = F.when(start <= end, F.sequence(start, end, one_hour()))
    return ports.select("port_code", F.col("berth_count").alias("berth_capacity"),
                        F.explode(hours).alias("score_hour"))


def active_hour_bounds(stays: DataFrame) -> DataFrame:
    """First and last hour each stay touches (last NULL while open).

    A stay is active in hour h when arrived_at <= h + 1 hour and it is open or
    departed_at > h, i.e. from floor(arrived_at - 1us) to floor(departed_at - 1us).
    """
    return stays.select(
        "port_code", "arrival_event_id", "imo_number", "arrived_at", "departed_at",
        tfn.utc_hour_floor(F.col("arrived_at") - one_micro()).alias("first_hour"),
        tfn.utc_hour_floor(F.col("departed_at") - one_micro()).alias("last_hour"),
    ).filter(F.col("last_hour").isNull() | (F.col("last_hour") >= F.col("first_hour")))


def active_vessels_per_hour(grid: DataFrame, stays: DataFrame, start: Column, as_of: datetime) -> DataFrame:
    """Stays touching each grid cell, by summed +1/-1 deltas and a running sum."""
    end = tfn.ts_lit(tfn.hour_start(as_of))
    bounds = active_hour_bounds(stays)
    opens = bounds.select("port_code", F.greatest(F.col("first_hour"), start).alias("delta_hour"),
                          F.lit(1).alias("delta"))
    closes = bounds.filter(F.col("last_hour").isNotNull()).select(
        "port_code", F.greatest(F.col("last_hour") + one_hour(), start).alias("delta_hour"),
        F.lit(-1).alias("delta"))
    deltas = (opens.unionByName(closes)
              .filter(F.col("delta_hour") <= end)
              .groupBy("port_code", "delta_hour").agg(F.sum("delta").alias("delta")))
    running = Window.partitionBy("port_code").orderBy("score_hour").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(deltas, (grid.port_code == deltas.port_code) & (grid.score_hour == deltas.delta_hour), "left")
            .select(grid.port_code, grid.score_hour, F.coalesce(deltas.delta, F.lit(0)).alias("delta"))
            .select("port_code", "score_hour",
                    F.sum("delta").over(running).cast("int").alias("active_vessels")))


def stays_in_port_hour(ports: DataFrame, stays: DataFrame, start: Column, as_of: datetime) -> DataFrame:
    """Which stays are active in each grid hour of their port.

    Each stay is exploded over its own active hours, clipped to the hours of the
    grid; stays at ports outside `ports` drop out before that.
    """
    end = tfn.ts_lit(tfn.hour_start(as_of))
    bounds = active_hour_bounds(stays.join(ports.select("port_code"), "port_code", "left_semi"))
    lo = F.greatest(F.col("first_hour"), start)
    hi = F.least(F.coalesce(F.col("last_hour"), end), end)
    return bounds.select(
        "arrival_event_id", "imo_number", "arrived_at", "departed_at", "port_code",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi, one_hour()))).alias("score_hour")).select(
        "arrival_event_id", "imo_number", "arrived_at", "departed_at", "port_code", "score_hour")


def stay_wait_hundredths() -> Column:
    """A stay's wait in hundredths of an hour: actual when closed, else expected."""
    return F.when(F.col("departed_at").isNotNull(), exact.unscaled(F.col("actual_duration_hrs"), 2)) \
        .otherwise(exact.unscaled(F.col("expected_duration_hrs"), 2))


def hourly_wait_sums(stays: DataFrame) -> DataFrame:
    """Per port and arrival hour: stays, summed and greatest wait in hundredths."""
    return (stays
            .groupBy("port_code", tfn.utc_hour_floor(F.col("arrived_at")).alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.sum(stay_wait_hundredths()).alias("wait_sum"),
                 F.max(stay_wait_hundredths()).alias("wait_max")))


def hourly_wait_stats(stays: DataFrame) -> DataFrame:
    """Mean and longest wait of the stays that arrived in each port-hour."""
    sums = hourly_wait_sums(stays)
    return sums.select(
        "port_code", "arrival_hour", "stays",
        exact.scaled(exact.round_div(F.col("wait_sum"), F.col("stays")), 2).alias("avg_wait_hours"),
        exact.scaled(F.col("wait_max"), 2).alias("max_wait_hours"))


def arrival_baseline(counts: DataFrame, ports: DataFrame, as_of: datetime,
                     days: int = config.BASELINE_DAYS) -> DataFrame:
    """Each port's mean arrivals over its count rows of the last `days` days, at least 1."""
    since = tfn.ts_lit(tfn.days_before(as_of, days))
    recent = (counts.filter(F.col("hour_start") >= since)
              .groupBy("port_code")
              .agg(F.count(F.lit(1)).alias("baseline_hours"), F.sum("arrivals").alias("baseline_arrivals")))
    joined = ports.select("port_code").join(recent, "port_code", "left")
    k = F.coalesce(F.col("baseline_hours"), F.lit(0)).cast("int")
    s = F.coalesce(F.col("baseline_arrivals"), F.lit(0)).cast("long")
    rate = F.when(k > 0, F.greatest(s.cast("double") / k, F.lit(1.0))).otherwise(F.lit(1.0))
    return joined.select("port_code", k.alias("baseline_hours"), s.alias("baseline_arrivals"),
                         rate.alias("rate"))


def score_inputs(staged: DataFrame, stays: DataFrame, ports: DataFrame, as_of: datetime,
                 days: int = config.BASELINE_DAYS, first_hour: Column | None = None) -> DataFrame:
    """The grid with every input of the score, zero-filled, in exact integer units.

    `first_hour` limits the grid to hours from that one on (an incremental
    refresh); occupancy still counts every earlier stay, because deltas
    before the first grid hour are moved onto it.
    """
    start = grid_start(staged)
    if first_hour is not None:
        start = F.when(start.isNotNull(), F.greatest(start, first_hour))  # nothing staged: no grid
    grid = score_grid(ports, start, as_of)
    return assemble_hourly(grid, active_vessels_per_hour(grid, stays, start, as_of), staged, stays, ports, as_of, days)


def recent_score_inputs(events: DataFrame, stays: DataFrame, ports: DataFrame, occupancy: DataFrame,
                        first: datetime, as_of: datetime, days: int = config.BASELINE_DAYS) -> DataFrame:
    """Score inputs from the hour `first` on, given each port's active vessels in that hour.

    `events` and `stays` need only hold what these hours and the baseline depend on:
    events from `first` or the start of the baseline on, and stays that begin or end
    after `first`.  Equal to `score_inputs` over all events and stays.
    """
    start = tfn.ts_lit(first)
    grid = score_grid(ports, start, as_of)
    bounds = active_hour_bounds(stays)
    opens = bounds.select("port_code", F.col("first_hour").alias("delta_hour"), F.lit(1).alias("delta"))
    closes = bounds.select("port_code", (F.col("last_hour") + one_hour()).alias("delta_hour"), F.lit(-1).alias("delta"))
    changes = opens.unionByName(closes).where(F.col("delta_hour") > start)
    present = occupancy.select("port_code", start.alias("delta_hour"), F.col("active_vessels").alias("delta"))
    deltas = (changes.unionByName(present).groupBy("port_code", F.col("delta_hour").alias("score_hour"))
              .agg(F.sum("delta").alias("delta")))
    running = Window.partitionBy("port_code").orderBy("score_hour").rowsBetween(Window.unboundedPreceding, 0)
    active = (grid.join(deltas, ["port_code", "score_hour"], "left")
              .select("port_code", "score_hour", F.coalesce("delta", F.lit(0)).alias("delta"))
              .select("port_code", "score_hour", F.sum("delta").over(running).cast("int").alias("active_vessels")))
    return assemble_hourly(grid, active, events, stays, ports, as_of, days)


def assemble_hourly(grid: DataFrame, active: DataFrame, staged: DataFrame, stays: DataFrame, ports: DataFrame,
                    as_of: datetime, days: int) -> DataFrame:
    """The grid with occupancy, traffic, waits and baselines, zero-filled."""
    counts = hourly_event_counts(staged)
    waits = hourly_wait_sums(stays)
    baseline = arrival_baseline(counts, ports, as_of, days)
    out = (grid
           .join(active, ["port_code", "score_hour"], "left")
           .join(counts.withColumnRenamed("hour_start", "score_hour"), ["port_code", "score_hour"], "left")
           .join(waits.withColumnRenamed("arrival_hour", "score_hour"), ["port_code", "score_hour"], "left")
           .join(baseline, "port_code", "left"))
    return out.select(
        "port_code", "score_hour", "berth_capacity",
        F.coalesce(F.col("active_vessels"), F.lit(0)).cast("int").alias("active_vessels"),
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("long").alias("arrivals_count"),
        F.coalesce(F.col("departures"), F.lit(0)).cast("long").alias("departures_count"),
        F.when(F.col("stays") > 0, exact.round_div(F.col("wait_sum"), F.col("stays")))
         .otherwise(F.lit(0)).cast("long").alias("wait_avg_h"),
        F.coalesce(F.col("wait_max"), F.lit(0)).cast("long").alias("wait_max_h"),
        F.coalesce(F.col("baseline_hours"), F.lit(0)).alias("baseline_hours"),
        F.coalesce(F.col("baseline_arrivals"), F.lit(0)).alias("baseline_arrivals"),
        F.coalesce(F.col("rate"), F.lit(1.0)).alias("rate"),
    )


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def exact_score_hundredths(inputs: DataFrame) -> Column:
    """Score in hundredths, exactly: a common-denominator integer fraction.

    With a active, c berths, W the rounded mean wait in hundredths, n arrivals,
    k baseline hours and r = max(baseline arrivals, k) (k = r = 1 without a
    baseline), the three capped terms are min(a,c)/c, min(W,S)/S and
    min(n k, r)/r, where S is the saturating wait in hundredths.
    """
    c_ok = F.col("berth_capacity") > 0
    c = _dec(F.when(c_ok, F.col("berth_capacity")).otherwise(F.lit(1)))
    a = _dec(F.when(c_ok, F.least(F.col("active_vessels"), F.col("berth_capacity"))).otherwise(F.lit(1)))
    sat = config.WAIT_SATURATION_HOURS * 100
    w = _dec(F.least(F.col("wait_avg_h"), F.lit(sat)))
    has_base = F.col("baseline_hours") > 0
    k = _dec(F.when(has_base, F.col("baseline_hours")).otherwise(F.lit(1)))
    r = _dec(F.when(has_base, F.greatest(F.col("baseline_arrivals"), F.col("baseline_hours"))).otherwise(F.lit(1)))
    n = _dec(F.col("arrivals_count"))
    surge = F.least(n * k, r)
    numerator = (F.lit(100 * config.WEIGHT_BERTH * sat) * a * r
                 + F.lit(100 * config.WEIGHT_WAIT) * w * c * r
                 + F.lit(100 * config.WEIGHT_SURGE * sat) * surge * c)
    denominator = F.lit(sat) * c * r
    return exact.round_div(_dec(numerator), _dec(denominator))


def congestion_scores(staged: DataFrame, stays: DataFrame, ports: DataFrame,
                      as_of: datetime = config.DEFAULT_AS_OF, days: int = config.BASELINE_DAYS) -> DataFrame:
    """The hourly score table as a full rebuild at the run time computes it."""
    inputs = score_inputs(staged, stays, ports, as_of, days)
    return scores_from_inputs(inputs, as_of)


def score_id() -> Column:
    return uuid_from("port_code", F.unix_micros(F.col("score_hour")))


def scores_from_inputs(inputs: DataFrame, as_of: datetime) -> DataFrame:
    score = exact.scaled(exact_score_hundredths(inputs), 2)
    c_ok = F.col("berth_capacity") > 0
    util = F.when(c_ok, exact.scaled(
        exact.round_div(F.col("active_vessels").cast("long") * 10000, F.col("berth_capacity").cast("long")), 2))
    out = inputs.withColumns({
        "score_id": score_id(),
        "avg_wait_hours": exact.scaled(F.col("wait_avg_h"), 2),
        "max_wait_hours": exact.scaled(F.col("wait_max_h"), 2),
        "berth_utilisation_pct": util,
        "congestion_score": score,
        "computed_at": tfn.ts_lit(as_of),
        "arrivals_count": F.col("arrivals_count").cast("int"),
        "departures_count": F.col("departures_count").cast("int"),
    }).withColumn("congestion_level", score_to_level(F.col("congestion_score")))
    return out.select(*schemas.SCORES.fieldNames())


def score_components(inputs: DataFrame) -> DataFrame:
    """Each score's three capped terms and their unrounded weighted total, as doubles."""
    c = F.col("berth_capacity").cast("double")
    fill = F.when(F.col("berth_capacity") > 0, F.least(F.col("active_vessels") / c, F.lit(1.0))).otherwise(F.lit(1.0))
    wait = F.least((F.col("wait_avg_h") / F.lit(100.0)) / F.lit(float(config.WAIT_SATURATION_HOURS)), F.lit(1.0))
    surge = F.least(F.col("arrivals_count") / F.col("rate"), F.lit(1.0))
    return inputs.select(
        "port_code", "score_hour",
        fill.alias("berth_fill"), wait.alias("wait_factor"), surge.alias("surge_factor"),
        (F.lit(float(config.WEIGHT_BERTH)) * fill + F.lit(float(config.WEIGHT_WAIT)) * wait
         + F.lit(float(config.WEIGHT_SURGE)) * surge).alias("weighted_total"))
