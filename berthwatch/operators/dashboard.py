"""Operations dashboard panels, each a function of the stored tables and the run time.

Top-k panels are `orderBy(...).limit(k)`, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition, never a full sort.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import time as tfn
from ..functions.levels import status_band


def _at_hour(scores: DataFrame, as_of: datetime) -> DataFrame:
    h = tfn.hour_start(as_of)
    return tfn.prune_dates(scores, h, h).filter(F.col("score_hour") == tfn.ts_lit(h))


def current_scores(scores: DataFrame, as_of: datetime) -> DataFrame:
    return (_at_hour(scores, as_of)
            .select("port_code", "congestion_score", "congestion_level")
            .orderBy(F.col("congestion_score").desc(), F.col("port_code").asc()))


def current_utilisation(scores: DataFrame, ports: DataFrame, as_of: datetime) -> DataFrame:
    return (_at_hour(scores, as_of).join(ports.select("port_code", "port_name"), "port_code")
            .select("port_code", "port_name", "berth_utilisation_pct")
            .orderBy(F.col("berth_utilisation_pct").desc_nulls_first(), F.col("port_code").asc()))


def vessels_in_port(stays: DataFrame, as_of: datetime, k: int = 20) -> DataFrame:
    """The k earliest-arrived open stays with hours so far against expected hours."""
    micros = exact.elapsed_micros(F.col("arrived_at"), tfn.ts_lit(as_of))
    expected = exact.unscaled(F.col("expected_duration_hrs"), 1) * F.lit(exact.MICROS_PER_HOUR // 10)
    return (stays.filter(F.col("departed_at").isNull())
            .orderBy(F.col("arrived_at").asc(), F.col("arrival_event_id").asc())
            .limit(k)
            .select("arrival_event_id", "port_code", "vessel_name", "berth_id", "cargo_type",
                    exact.scaled(exact.micros_to_tenths_of_hour(micros), 1).alias("hours_in_port"),
                    "expected_duration_hrs",
                    exact.scaled(exact.micros_to_tenths_of_hour(micros - expected), 1).alias("delay_hrs"),
                    F.col("arrived_at").alias("_arrived"))
            .orderBy(F.col("_arrived").asc(), F.col("arrival_event_id").asc())
            .drop("_arrived"))


def _exact_mean(hundredths_sum, count, places: int):
    """Mean of values held in hundredths, rounded to `places` (1 or 2), NULL when empty."""
    factor = 10 ** (2 - places)
    q = exact.round_div(hundredths_sum, count * F.lit(factor))
    return F.when(count > 0, exact.scaled(q, places))


def avg_score_today(scores: DataFrame, as_of: datetime) -> DataFrame:
    today = tfn.prune_dates(scores, tfn.day_start(as_of)).filter(
        F.col("score_hour") >= tfn.ts_lit(tfn.day_start(as_of)))
    agg = today.agg(F.sum(exact.unscaled(F.col("congestion_score"), 2)).alias("s"),
                    F.count(F.lit(1)).alias("n"))
    return agg.select(_exact_mean(F.col("s"), F.col("n"), 1).alias("avg_congestion_score"))


def movements_today(raw: DataFrame, as_of: datetime) -> DataFrame:
    loaded = raw.filter(F.col("ingested_at") <= tfn.ts_lit(as_of))
    return (loaded.filter(F.col("event_timestamp") >= tfn.ts_lit(tfn.day_start(as_of)))
            .agg(F.count(F.lit(1)).alias("total_movements")))


def _closed_today(stays: DataFrame, as_of: datetime) -> DataFrame:
    return stays.filter((F.col("arrived_at") >= tfn.ts_lit(tfn.day_start(as_of)))
                        & F.col("departed_at").isNotNull())


def avg_delay_today(stays: DataFrame, as_of: datetime) -> DataFrame:
    delayed = _closed_today(stays, as_of).filter(F.col("is_delayed"))
    agg = delayed.agg(F.sum(exact.unscaled(F.col("delay_hrs"), 2)).alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(_exact_mean(F.col("s"), F.col("n"), 2).alias("avg_delay_hrs"))


def delay_rate_today(stays: DataFrame, as_of: datetime) -> DataFrame:
    closed = _closed_today(stays, as_of)
    agg = closed.agg(F.count_if(F.col("is_delayed")).alias("d"), F.count(F.lit(1)).alias("n"))
    rate = F.when(F.col("n") > 0, exact.scaled(exact.round_div(F.col("d") * 1000, F.col("n")), 1, 4))
    return agg.select(rate.alias("delay_rate_pct"))


def score_trend_24h(scores: DataFrame, as_of: datetime) -> DataFrame:
    first = tfn.as_utc(as_of) - timedelta(hours=24)
    return (tfn.prune_dates(scores, first).filter(F.col("score_hour") >= tfn.ts_lit(first))
            .select(F.col("score_hour").alias("time"), F.col("port_code").alias("metric"),
                    F.col("congestion_score").alias("value"))
            .orderBy("time", "metric"))


def hourly_traffic_today(raw: DataFrame, as_of: datetime) -> DataFrame:
    loaded = raw.filter(F.col("ingested_at") <= tfn.ts_lit(as_of))
    today = loaded.filter(F.col("event_timestamp") >= tfn.ts_lit(tfn.day_start(as_of)))
    label = F.concat(F.lpad(tfn.utc_hour_of_day(F.col("event_timestamp")).cast("string"), 2, "0"), F.lit(":00"))
    return (today.groupBy(label.alias("hour_of_day"))
            .agg(F.count_if(F.col("event_type") == "ARRIVAL").alias("arrivals"),
                 F.count_if(F.col("event_type") == "DEPARTURE").alias("departures"))
            .orderBy("hour_of_day"))


def most_congested_7d(scores: DataFrame, ports: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Mean and peak score by port name over the last `days` days, highest mean first.

    Scores are pre-aggregated per port before the join to names, so the join
    sees one row per port rather than one per port-hour.
    """
    first = tfn.days_before(as_of, days)
    per_port = (tfn.prune_dates(scores, first).filter(F.col("score_hour") >= tfn.ts_lit(first))
                .groupBy("port_code")
                .agg(F.sum(exact.unscaled(F.col("congestion_score"), 2)).alias("s"),
                     F.count(F.lit(1)).alias("n"), F.max("congestion_score").alias("peak")))
    per_name = (per_port.join(ports.select("port_code", "port_name"), "port_code")
                .groupBy("port_name")
                .agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("peak").alias("peak_score_7d")))
    return (per_name.select("port_name", _exact_mean(F.col("s"), F.col("n"), 2).alias("avg_score_7d"),
                            "peak_score_7d")
            .orderBy(F.col("avg_score_7d").desc(), F.col("port_name").asc()))


def worst_delays_7d(stays: DataFrame, as_of: datetime, days: int = 7, k: int = 15) -> DataFrame:
    since = tfn.ts_lit(tfn.days_before(as_of, days))
    eligible = stays.filter((F.col("arrived_at") >= since) & F.col("is_delayed") & F.col("departed_at").isNotNull())
    top = eligible.orderBy(F.col("delay_hrs").desc(), F.col("arrival_event_id").asc()).limit(k)
    return (top.select("arrival_event_id", "vessel_name", "port_code", "cargo_type",
                       F.round(F.col("actual_duration_hrs"), 1).cast("decimal(12,1)").alias("actual_hrs"),
                       F.col("expected_duration_hrs").alias("expected_hrs"),
                       F.round(F.col("delay_hrs"), 1).cast("decimal(12,1)").alias("delay_hrs"),
                       tfn.utc_date(F.col("arrived_at")).alias("arrival_date"),
                       F.col("delay_hrs").alias("_delay"))
            .orderBy(F.col("_delay").desc(), F.col("arrival_event_id").asc())
            .drop("_delay"))


def event_feed(raw: DataFrame, as_of: datetime, k: int = 50) -> DataFrame:
    loaded = raw.filter(F.col("ingested_at") <= tfn.ts_lit(as_of))
    order = [F.col("event_timestamp").desc_nulls_first(), F.col("event_id").desc(), F.col("ingested_at").desc()]
    return (loaded.orderBy(*order).limit(k)
            .select("event_id", "ingested_at", "event_timestamp", "port_code", "vessel_name", "event_type",
                    "cargo_type", "berth_id", "gross_tonnage", "expected_duration_hrs")
            .orderBy(*order))


def port_codes(ports: DataFrame) -> DataFrame:
    return ports.filter(F.col("port_code").isNotNull()).select("port_code").distinct().orderBy("port_code")


def trend_summary(trend: DataFrame) -> DataFrame:
    return (trend.groupBy("metric")
            .agg(F.avg(F.col("value").cast("double")).alias("mean_value"), F.max("value").alias("max_value"))
            .orderBy("metric"))


def unresolved_alerts(alert_log: DataFrame) -> DataFrame:
    return alert_log.agg(F.count_if(F.col("notified") == F.lit(False)).alias("unresolved_alerts"))


def status_bands(current: DataFrame, utilisation: DataFrame, unresolved: DataFrame,
                 avg_today: DataFrame, delay_rate: DataFrame) -> DataFrame:
    """One row per status value with the colour band of its panel."""
    def rows(df: DataFrame, panel: str, item, value: str) -> DataFrame:
        v = F.col(value).cast("double")
        return df.select(F.lit(panel).alias("panel"), item.cast("string").alias("item"),
                         v.alias("value"), status_band(v, panel).alias("band"))

    none = F.lit(None).cast("string")
    return (rows(current, "score", F.col("port_code"), "congestion_score")
            .unionByName(rows(utilisation, "utilisation", F.col("port_code"), "berth_utilisation_pct"))
            .unionByName(rows(unresolved, "alerts", none, "unresolved_alerts"))
            .unionByName(rows(avg_today, "avg_score", none, "avg_congestion_score"))
            .unionByName(rows(delay_rate, "delay_rate", none, "delay_rate_pct")))
