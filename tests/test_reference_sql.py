"""Every job with an exact answer equals its reference SQL on DuckDB.

Run on the 0.01 sample and on the small table set that carries nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from berthwatch.plans import jobs, reference_sql

from .oracle import compare

EXACT_JOBS = [
    "stage_events_full", "visit_ranks", "build_turnaround_full", "hourly_event_counts",
    "active_vessels_per_hour", "stays_in_port_hour", "hourly_wait_stats", "arrival_baseline",
    "build_congestion_scores_full", "score_components", "current_scores", "current_utilisation",
    "vessels_in_port", "avg_score_today", "movements_today", "avg_delay_today", "delay_rate_today",
    "score_trend_24h", "hourly_traffic_today", "most_congested_7d", "worst_delays_7d", "event_feed",
    "port_codes", "trend_summary", "unresolved_alerts", "status_bands", "duplicate_event_ids",
    "unknown_port_events", "unaccepted_values", "score_range_violations", "non_positive_stays",
    "run_data_checks", "quality_gate_rejects", "constraint_violations", "score_distribution",
    "snapshot_level_history", "level_dwell_hours", "detect_breaches", "suppress_repeat_alerts",
    "alert_messages", "alert_check_run", "alert_outbox", "mark_alerts_notified", "full_refresh_run",
    "load_port_dimension", "late_arrival_profile", "delivery_channel_stats",
    "berth_overlaps", "stored_table_violations", "congestion_incidents", "weekly_port_report",
    "port_to_port_traffic", "delay_breakdown", "missing_movements",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, data_root, scale, name):
    source = os.path.join(data_root, scale)
    result = getattr(jobs, name)(spark, source)
    compare(result, source, getattr(reference_sql, name.upper()))
