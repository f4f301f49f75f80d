"""Named jobs over a folder of source tables.

Each job takes a session and the folder holding `vessel_events`, `ports`,
`alert_log` and `delivery_receipts`, plus the run time, and returns its
result as a DataFrame.  Jobs that own a model write it to the warehouse
below the session's shared folder before returning it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions import time as tfn
from ..operators import (alerts, approx, constraints, dashboard, distribution, history, monitoring, quality,
                         reports, scoring, staging, stays)
from ..session import configure, new_run_dir
from ..sources import ports as ports_dim
from ..sources.tables import Warehouse, scan_table
from . import alert_store, refresh
from .models import CongestionModel, models_for

AS_OF = config.DEFAULT_AS_OF


def _model(spark: SparkSession, source_dir: str, as_of: datetime) -> CongestionModel:
    """The stored models of these inputs at this run time, reused when already built."""
    return models_for(spark, source_dir, as_of)


def _fresh_model(spark: SparkSession, source_dir: str, as_of: datetime) -> CongestionModel:
    """Models rebuilt from scratch, for the jobs whose work is the rebuild itself."""
    return models_for(spark, source_dir, as_of, rebuild=True)


def stage_events_full(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rebuild the staged event table: gate, trim, de-duplicate, localise."""
    return _fresh_model(spark, source_dir, as_of).staged


def visit_ranks(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rank of each staged event among its vessel's events of the same type at a port."""
    staged = _model(spark, source_dir, as_of).staged
    return stays.visit_ranks(staged).select(
        "event_id", "imo_number", "port_code", "event_type", "event_timestamp", "visit_rank")


def build_turnaround_full(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Pair arrivals and departures into stays and write the stays table."""
    return _fresh_model(spark, source_dir, as_of).stays


def hourly_event_counts(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Staged arrivals and departures per port and hour."""
    return scoring.hourly_event_counts(_model(spark, source_dir, as_of).staged)


def active_vessels_per_hour(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Stays touching each port-hour of the score grid."""
    m = _model(spark, source_dir, as_of)
    return scoring.active_vessels_per_hour(m.grid, m.stays, m.grid_start, m.as_of)


def stays_in_port_hour(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The stays active in each port-hour of the score grid."""
    m = _model(spark, source_dir, as_of)
    return scoring.stays_in_port_hour(m.ports, m.stays, m.grid_start, m.as_of)


def hourly_wait_stats(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Mean and longest wait of the stays arriving in each port-hour."""
    return scoring.hourly_wait_stats(_model(spark, source_dir, as_of).stays)


def arrival_baseline(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each port's seven-day baseline arrival rate."""
    m = _model(spark, source_dir, as_of)
    return scoring.arrival_baseline(scoring.hourly_event_counts(m.staged), m.ports, m.as_of)


def build_congestion_scores_full(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Score every port and hour and write the scores table."""
    return _fresh_model(spark, source_dir, as_of).scores


def score_components(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The three capped terms behind every hourly score."""
    return scoring.score_components(_model(spark, source_dir, as_of).score_inputs)


# ---------------------------------------------------------------- dashboard

def current_scores(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every port's score and level in the current hour, highest first."""
    m = _model(spark, source_dir, as_of)
    return dashboard.current_scores(m.scores_by_date, m.as_of)


def current_utilisation(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each port's berth utilisation in the current hour, highest first."""
    m = _model(spark, source_dir, as_of)
    return dashboard.current_utilisation(m.scores_by_date, m.ports, m.as_of)


def vessels_in_port(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The twenty longest-waiting vessels still in port."""
    m = _model(spark, source_dir, as_of)
    return dashboard.vessels_in_port(m.stays, m.as_of)


def avg_score_today(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Mean score over today's port-hours."""
    m = _model(spark, source_dir, as_of)
    return dashboard.avg_score_today(m.scores_by_date, m.as_of)


def movements_today(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Raw vessel movements recorded today."""
    m = _model(spark, source_dir, as_of)
    return dashboard.movements_today(m.raw, m.as_of)


def avg_delay_today(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Mean delay of today's closed, delayed stays."""
    m = _model(spark, source_dir, as_of)
    return dashboard.avg_delay_today(m.stays, m.as_of)


def delay_rate_today(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Share of today's closed stays that were delayed."""
    m = _model(spark, source_dir, as_of)
    return dashboard.delay_rate_today(m.stays, m.as_of)


def score_trend_24h(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every port's hourly score over the last 24 hours."""
    m = _model(spark, source_dir, as_of)
    return dashboard.score_trend_24h(m.scores_by_date, m.as_of)


def hourly_traffic_today(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Today's raw arrivals and departures by clock hour."""
    m = _model(spark, source_dir, as_of)
    return dashboard.hourly_traffic_today(m.raw, m.as_of)


def most_congested_7d(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Mean and peak score per port name over the last seven days, highest mean first."""
    m = _model(spark, source_dir, as_of)
    return dashboard.most_congested_7d(m.scores_by_date, m.ports, m.as_of)


def worst_delays_7d(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The fifteen largest delays of the last seven days."""
    m = _model(spark, source_dir, as_of)
    return dashboard.worst_delays_7d(m.stays, m.as_of)


def event_feed(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The fifty latest raw events."""
    m = _model(spark, source_dir, as_of)
    return dashboard.event_feed(m.raw, m.as_of)


def port_codes(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Sorted distinct port codes of the port dimension."""
    configure(spark)
    return dashboard.port_codes(scan_table(spark, source_dir, "ports"))


def trend_summary(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Mean and maximum of each port's 24-hour score series."""
    m = _model(spark, source_dir, as_of)
    return dashboard.trend_summary(dashboard.score_trend_24h(m.scores_by_date, m.as_of))


def unresolved_alerts(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Number of logged alerts still waiting for delivery."""
    configure(spark)
    return dashboard.unresolved_alerts(scan_table(spark, source_dir, "alert_log"))


def status_bands(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Colour band of every dashboard status value."""
    m = _model(spark, source_dir, as_of)
    log = scan_table(spark, source_dir, "alert_log")
    return dashboard.status_bands(
        dashboard.current_scores(m.scores_by_date, m.as_of),
        dashboard.current_utilisation(m.scores_by_date, m.ports, m.as_of),
        dashboard.unresolved_alerts(log),
        dashboard.avg_score_today(m.scores_by_date, m.as_of),
        dashboard.delay_rate_today(m.stays, m.as_of))


def dashboard_panels(m: CongestionModel, alert_log: DataFrame) -> dict[str, DataFrame]:
    """The thirteen dashboard panels over a model's stored tables."""
    a = m.as_of
    return {
        "current_scores": dashboard.current_scores(m.scores_by_date, a),
        "unresolved_alerts": dashboard.unresolved_alerts(alert_log),
        "current_utilisation": dashboard.current_utilisation(m.scores_by_date, m.ports, a),
        "vessels_in_port": dashboard.vessels_in_port(m.stays, a),
        "avg_score_today": dashboard.avg_score_today(m.scores_by_date, a),
        "movements_today": dashboard.movements_today(m.raw, a),
        "avg_delay_today": dashboard.avg_delay_today(m.stays, a),
        "delay_rate_today": dashboard.delay_rate_today(m.stays, a),
        "score_trend_24h": dashboard.score_trend_24h(m.scores_by_date, a),
        "hourly_traffic_today": dashboard.hourly_traffic_today(m.raw, a),
        "most_congested_7d": dashboard.most_congested_7d(m.scores_by_date, m.ports, a),
        "worst_delays_7d": dashboard.worst_delays_7d(m.stays, a),
        "event_feed": dashboard.event_feed(m.raw, a),
    }


def dashboard_refresh(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """All thirteen panels at one run time, one row per panel row.

    Each panel row is carried as JSON beside its panel name and its position
    within the panel, so one DataFrame holds the whole refresh.
    """
    m = _model(spark, source_dir, as_of)
    panels = dashboard_panels(m, scan_table(spark, source_dir, "alert_log"))
    out = None
    for name, df in panels.items():
        position = F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).alias("position")
        whole = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        rows = df.select(F.lit(name).alias("panel"), position, whole.alias("row_json"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- checks

def duplicate_event_ids(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Raw event ids carried by more than one row, with their copies."""
    m = _model(spark, source_dir, as_of)
    return quality.check_unique(m.loaded_raw, "event_id").select("event_id", "copies")


def unknown_port_events(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Raw events whose port code is not in the port dimension."""
    m = _model(spark, source_dir, as_of)
    return quality.check_relationships(m.loaded_raw, "port_code", m.ports, "port_code").select(
        "event_id", "ingested_at", "port_code")


def unaccepted_values(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Raw event and cargo types outside their accepted lists."""
    return quality.unaccepted_values(_model(spark, source_dir, as_of).loaded_raw)


def score_range_violations(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Port-hours scored below 0 or above 100."""
    m = _model(spark, source_dir, as_of)
    return quality.check_score_range(m.scores).select(
        "port_code", "score_hour", "congestion_score", "avg_wait_hours")


def non_positive_stays(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Closed stays whose rounded duration is zero or negative."""
    m = _model(spark, source_dir, as_of)
    return quality.check_positive_turnaround(m.stays).select(
        "arrival_event_id", "imo_number", "port_code", "arrived_at", "departed_at", "actual_duration_hrs")


def run_data_checks(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The full check suite over raw, staged, stay, score and port tables."""
    m = _model(spark, source_dir, as_of)
    return quality.run_checks(m.loaded_raw, m.ports, m.staged, m.stays, m.scores)


def quality_gate_rejects(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Raw rows the staging gate drops, with their failed conditions, written to quarantine."""
    m = _model(spark, source_dir, as_of)
    return m.warehouse.write(staging.quality_gate_rejects(m.loaded_raw), "quarantine")


def constraint_violations(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every rule of the raw event table that writing the loaded rows would break.

    The loaded rows are checked as one write: they are stored in the raw
    table only when nothing is broken, otherwise the write is refused whole.
    """
    m = _model(spark, source_dir, as_of)
    violations = m.warehouse.write(constraints.raw_event_violations(
        m.loaded_raw, m.ports, m.warehouse.read_appended("raw_events", schemas.RAW_EVENTS)), "raw_write_violations")
    if violations.limit(1).count() == 0:
        m.warehouse.append(m.loaded_raw, "raw_events", schemas.RAW_EVENTS)
    return violations


def stored_table_violations(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every row of the staged, stay and score tables that breaks a rule of its table."""
    m = _model(spark, source_dir, as_of)
    found = None
    for name, rows in (("staged_events", m.staged), ("stays", m.stays), ("scores", m.scores)):
        broken = constraints.stored_violations(rows, name, m.ports)
        found = broken if found is None else found.unionByName(broken)
    return found


# ---------------------------------------------------------------- distribution, history, sketches

def score_distribution(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Histogram of hourly scores in ten-point buckets."""
    return distribution.score_distribution(_model(spark, source_dir, as_of).scores)


def snapshot_level_history(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Level history from one snapshot run per score hour, written to the snapshot layer."""
    m = _model(spark, source_dir, as_of)
    return m.warehouse.write(history.replay_snapshots(m.scores), "level_history", schema=schemas.LEVEL_HISTORY)


def level_dwell_hours(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Hours each port spent at each level over the last seven days."""
    m = _model(spark, source_dir, as_of)
    versions = m.warehouse.write(history.replay_snapshots(m.scores), "level_history", schema=schemas.LEVEL_HISTORY)
    return history.level_dwell_hours(versions, m.as_of)


def approx_daily_vessels(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Estimated distinct vessels per port and day."""
    return approx.approx_daily_vessels(_model(spark, source_dir, as_of).staged)


def approx_stay_quantiles(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Approximate median and 90th-percentile stay length per port."""
    return approx.approx_stay_quantiles(_model(spark, source_dir, as_of).stays)


# ---------------------------------------------------------------- alerts

def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_table(spark, source_dir, "alert_log")


def detect_breaches(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF,
                    threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """Ports at or above the alert threshold in the current hour."""
    m = _model(spark, source_dir, as_of)
    return alerts.detect_breaches(m.scores_by_date, m.ports, m.as_of, threshold)


def suppress_repeat_alerts(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF,
                           threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """Breaches not yet alerted for their port and level in the current hour."""
    m = _model(spark, source_dir, as_of)
    return alerts.suppress_repeats(alerts.detect_breaches(m.scores_by_date, m.ports, m.as_of, threshold),
                                   _log(spark, source_dir), m.as_of)


def alert_messages(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF,
                   threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """Notification text for each fresh breach."""
    fresh = suppress_repeat_alerts(spark, source_dir, as_of, threshold)
    return alerts.alert_messages(fresh, threshold)


def alert_check_run(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF,
                    threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """The hourly alert check, appending fresh alerts to the log; returns the appended rows."""
    m = _model(spark, source_dir, as_of)
    log = alert_store.AlertLog(m.warehouse, _log(spark, source_dir))
    return alert_store.run_alert_check(log, m.scores_by_date, m.ports, m.as_of, threshold)


def alert_outbox(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF,
                 webhook_configured: bool = True, mail_configured: bool = True) -> DataFrame:
    """Delivery requests for every pending alert."""
    configure(spark)
    return alerts.alert_outbox(_log(spark, source_dir), scan_table(spark, source_dir, "ports"),
                               webhook_configured, mail_configured)


def mark_alerts_notified(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The alert log after marking delivered alerts, written as its new version."""
    configure(spark)
    wh = Warehouse(spark, new_run_dir(spark, "alerts"))
    marked = alerts.mark_notified(_log(spark, source_dir), scan_table(spark, source_dir, "delivery_receipts"),
                                  tfn.as_utc(as_of))
    return wh.write(marked, "alert_log", schema=schemas.ALERT_LOG)


# ---------------------------------------------------------------- refresh and loads

def full_refresh_run(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rebuild staged events, stays and scores in dependency order; rows per table."""
    return refresh.full_refresh(_fresh_model(spark, source_dir, as_of))


def load_port_dimension(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Validate and store the port dimension; a broken rule refuses the whole load."""
    configure(spark)
    wh = Warehouse(spark, new_run_dir(spark, "dimension"))
    return ports_dim.load_ports(wh, scan_table(spark, source_dir, "ports"), tfn.as_utc(as_of))


# ---------------------------------------------------------------- monitoring

def late_arrival_profile(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per port: how many events loaded over an hour after they happened, and the worst lag."""
    configure(spark)
    return monitoring.late_arrival_profile(scan_table(spark, source_dir, "vessel_events"), tfn.as_utc(as_of))


def delivery_channel_stats(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per delivery channel: attempts by outcome and the delivered share."""
    configure(spark)
    return monitoring.delivery_channel_stats(scan_table(spark, source_dir, "delivery_receipts"), tfn.as_utc(as_of))


def berth_overlaps(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Periods in which two or more stays occupy the same berth at once."""
    m = _model(spark, source_dir, as_of)
    return monitoring.berth_overlaps(m.stays, m.as_of)


# ---------------------------------------------------------------- reports

def congestion_incidents(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each port's spells of congestion, with when they were first alerted and delivered."""
    m = _model(spark, source_dir, as_of)
    return reports.congestion_incidents(m.scores, _log(spark, source_dir),
                                        scan_table(spark, source_dir, "delivery_receipts"), m.as_of)


def weekly_port_report(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Traffic, delays and congestion of each port and week."""
    m = _model(spark, source_dir, as_of)
    return reports.weekly_port_report(m.scores, m.stays, m.as_of)


def port_to_port_traffic(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Voyages and travel times between each two ports."""
    return reports.port_to_port_traffic(_model(spark, source_dir, as_of).stays)


def delay_breakdown(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Delays by port, cargo type and shipping line, with all subtotals."""
    return reports.delay_breakdown(_model(spark, source_dir, as_of).stays)


def missing_movements(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Arrivals and departures that must have happened but were never reported."""
    return reports.missing_movements(_model(spark, source_dir, as_of).staged)


def occupancy_forecast(spark: SparkSession, source_dir: str,
                       as_of: datetime = AS_OF - timedelta(days=1)) -> DataFrame:
    """Vessels expected in each port in each of the next 24 hours, from what is known at the run time."""
    m = _model(spark, source_dir, as_of)
    active = scoring.active_vessels_per_hour(m.grid, m.stays, m.grid_start, m.as_of)
    return reports.occupancy_forecast(active, m.ports, m.as_of)
