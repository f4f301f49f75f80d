"""A small hand-computed example: three ports, nine events, a run at 12:30."""

import datetime as dt
from decimal import Decimal as D

import pytest

from berthwatch import schemas
from berthwatch.operators import dashboard, distribution, scoring, staging, stays

AS_OF = dt.datetime(2024, 1, 10, 12, 30, tzinfo=dt.timezone.utc)


def t(hh, mm, ss=0):
    return dt.datetime(2024, 1, 10, hh, mm, ss)


# (vessel, port, type, time, expected hours); made-up events for the test.
EVENTS = [
    ("IMO1", "AAA", "ARRIVAL", t(8, 15), "2.0"),
    ("IMO2", "AAA", "ARRIVAL", t(9, 0), "30.0"),
    ("IMO3", "AAA", "ARRIVAL", t(9, 20), "4.0"),
    ("IMO4", "BBB", "DEPARTURE", t(9, 30), "5.0"),
    ("IMO5", "BBB", "ARRIVAL", t(10, 10), "1.0"),
    ("IMO1", "AAA", "DEPARTURE", t(10, 45), "9.0"),
    ("IMO3", "AAA", "DEPARTURE", t(11, 0), "9.0"),
    ("IMO5", "BBB", "DEPARTURE", t(11, 10, 10), "9.0"),
    ("IMO1", "AAA", "ARRIVAL", t(12, 10), "24.0"),
]


@pytest.fixture(scope="module")
def model(spark):
    raw = spark.createDataFrame([
        (f"e{i}", f" Vessel {v} ", v, p, 1, et, "BULK", None, 1000, D("5.0"), D(exp), ts, "feed", ts)
        for i, (v, p, et, ts, exp) in enumerate(EVENTS, 1)], schemas.RAW_EVENTS)
    ports = spark.createDataFrame([
        ("AAA", "Alpha", None, 2, None, None, None, True, t(0, 0)),
        ("BBB", "Bravo", None, 4, None, None, None, True, t(0, 0)),
        ("CCC", "Charlie", None, 3, None, None, None, False, t(0, 0)),
    ], schemas.PORTS)
    staged = staging.stage_events(raw, AS_OF).cache()
    stays_df = stays.build_stays(staged, AS_OF).cache()
    scores = scoring.congestion_scores(staged, stays_df, ports, AS_OF).cache()
    return raw, ports, staged, stays_df, scores


def test_stays(model):
    _, _, _, stays_df, _ = model
    got = sorted((r.imo_number, r.port_code, r.arrived_at, r.departed_at, r.actual_duration_hrs, r.delay_hrs,
                  r.is_delayed) for r in stays_df.collect())
    assert got == sorted([
        ("IMO1", "AAA", t(8, 15), t(10, 45), D("2.50"), D("0.50"), True),
        ("IMO2", "AAA", t(9, 0), None, None, None, None),
        ("IMO3", "AAA", t(9, 20), t(11, 0), D("1.67"), D("-2.33"), False),
        ("IMO5", "BBB", t(10, 10), t(11, 10, 10), D("1.00"), D("0.00"), True),
        ("IMO1", "AAA", t(12, 10), None, None, None, None),
    ])


def test_names_are_trimmed(model):
    _, _, staged, _, _ = model
    assert {r.vessel_name for r in staged.collect()} == {f"Vessel {v}" for v, *_ in EVENTS}


def test_scores(model):
    *_, scores = model
    rows = {(r.port_code, r.score_hour.hour): r for r in scores.collect()}
    assert len(rows) == 15
    expected = {
        ("AAA", 8): (2, 1, 0, "2.50", "2.50", "100.00", "68.65", "HIGH"),
        ("AAA", 9): (3, 2, 0, "15.84", "30.00", "150.00", "88.10", "CRITICAL"),
        ("AAA", 10): (3, 0, 1, "0.00", "0.00", "150.00", "40.00", "MODERATE"),
        ("AAA", 11): (1, 0, 1, "0.00", "0.00", "50.00", "20.00", "LOW"),
        ("AAA", 12): (2, 1, 0, "24.00", "24.00", "100.00", "100.00", "CRITICAL"),
        ("BBB", 9): (0, 0, 1, "0.00", "0.00", "0.00", "0.00", "LOW"),
        ("BBB", 10): (1, 1, 0, "1.00", "1.00", "25.00", "36.46", "LOW"),
        ("BBB", 11): (1, 0, 1, "0.00", "0.00", "25.00", "10.00", "LOW"),
    }
    for key, row in rows.items():
        exp = expected.get(key, (0, 0, 0, "0.00", "0.00", "0.00", "0.00", "LOW"))
        got = (row.active_vessels, row.arrivals_count, row.departures_count, str(row.avg_wait_hours),
               str(row.max_wait_hours), str(row.berth_utilisation_pct), str(row.congestion_score),
               row.congestion_level)
        assert got == exp, key


def test_dashboard_figures(model):
    raw, ports, _, stays_df, scores = model
    in_port = [(r.arrival_event_id, str(r.hours_in_port), str(r.delay_hrs))
               for r in dashboard.vessels_in_port(stays_df, AS_OF).collect()]
    assert in_port == [("e2", "3.5", "-26.5"), ("e9", "0.3", "-23.7")]
    assert str(dashboard.avg_score_today(scores, AS_OF).first()[0]) == "24.2"
    assert dashboard.movements_today(raw, AS_OF).first()[0] == 9
    assert str(dashboard.avg_delay_today(stays_df, AS_OF).first()[0]) == "0.25"
    assert str(dashboard.delay_rate_today(stays_df, AS_OF).first()[0]) == "66.7"
    ranking = [(r.port_name, str(r.avg_score_7d), str(r.peak_score_7d))
               for r in dashboard.most_congested_7d(scores, ports, AS_OF).collect()]
    assert ranking == [("Alpha", "63.35", "100.00"), ("Bravo", "9.29", "36.46"), ("Charlie", "0.00", "0.00")]


def test_histogram(model):
    *_, scores = model
    got = [(r.bucket_start, r.observations, str(r.share_pct))
           for r in distribution.score_distribution(scores).collect()]
    assert got == [(0, 8, "53.3"), (10, 1, "6.7"), (20, 1, "6.7"), (30, 1, "6.7"), (40, 1, "6.7"),
                   (60, 1, "6.7"), (80, 1, "6.7"), (100, 1, "6.7")]
