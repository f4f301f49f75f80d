"""Edge cases of the model's rules, each on a few rows built here."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from berthwatch import schemas
from berthwatch.functions import time as tfn
from berthwatch.functions.levels import score_to_level
from berthwatch.operators import history, ranking, scoring, staging, stays

UTC = dt.timezone.utc


def raw_row(eid, ts, **kw):
    # Made-up raw event for the test.
    row = dict(event_id=eid, vessel_name="MV A", imo_number="IMO1", port_code="AAA", berth_id=1,
               event_type="ARRIVAL", cargo_type="BULK", shipping_line=None, gross_tonnage=100,
               draft_meters=D("5.0"), expected_duration_hrs=D("2.0"), event_timestamp=ts, source="feed",
               ingested_at=ts)
    row.update(kw)
    return tuple(row[f.name] for f in schemas.RAW_EVENTS.fields)


def test_peak_hour_and_local_date(spark):
    times = [dt.datetime(2024, 1, 10, h, m) for h, m in ((21, 59), (22, 0), (12, 59), (13, 0), (16, 0))]
    raw = spark.createDataFrame([raw_row(f"e{i}", ts) for i, ts in enumerate(times)], schemas.RAW_EVENTS)
    got = {r.event_id: (r.is_peak_hour, r.event_hour, r.event_date)
           for r in staging.stage_events(raw, dt.datetime(2024, 2, 1, tzinfo=UTC)).collect()}
    assert [got[f"e{i}"][0] for i in range(4)] == [False, True, True, False]
    assert got["e4"][1:] == (0, dt.date(2024, 1, 11))


def test_gate_drops_each_broken_condition_and_keeps_blank_name(spark):
    ts = dt.datetime(2024, 1, 10, 8)
    broken = [dict(vessel_name=None), dict(imo_number=None), dict(port_code=None), dict(berth_id=None),
              dict(event_timestamp=None), dict(event_type="arrival"), dict(cargo_type="REEFER"),
              dict(gross_tonnage=0), dict(draft_meters=D("0.0")), dict(expected_duration_hrs=None)]
    rows = [raw_row(f"b{i}", ts, **kw) for i, kw in enumerate(broken)] + [raw_row("ok", ts, vessel_name="  ")]
    raw = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    staged = staging.stage_events(raw, dt.datetime(2024, 2, 1, tzinfo=UTC)).collect()
    assert [(r.event_id, r.vessel_name) for r in staged] == [("ok", "")]
    rejects = {r.event_id: r.reasons for r in staging.quality_gate_rejects(raw).collect()}
    assert len(rejects) == 10 and rejects["b6"] == ["bad_cargo_type"] and rejects["b4"] == ["null_event_timestamp"]


def test_earliest_loaded_copy_wins(spark):
    ts = dt.datetime(2024, 1, 10, 8)
    rows = [raw_row("x", ts, ingested_at=ts + dt.timedelta(hours=3), source="replay", berth_id=2),
            raw_row("x", ts, ingested_at=ts + dt.timedelta(minutes=1), berth_id=1)]
    staged = staging.stage_events(spark.createDataFrame(rows, schemas.RAW_EVENTS),
                                  dt.datetime(2024, 2, 1, tzinfo=UTC)).collect()
    assert [(r.event_id, r.berth_id) for r in staged] == [("x", 1)]


def test_levels(spark):
    df = spark.createDataFrame([(D(v) if v else None,) for v in
                                ("39.99", "40", "59.99", "60", "79.99", "80", None)], "s decimal(5,2)")
    assert [r[0] for r in df.select(score_to_level(F.col("s"))).collect()] == \
        ["LOW", "MODERATE", "MODERATE", "HIGH", "HIGH", "CRITICAL", "LOW"]


def test_half_cent_tie_rounds_away_from_zero(spark):
    inputs = spark.createDataFrame(
        [("AAA", dt.datetime(2024, 1, 10), 2, 0, 0, 0, 12, 12, 0, 0, 1.0)],
        "port_code string, score_hour timestamp, berth_capacity short, active_vessels int, arrivals_count long, "
        "departures_count long, wait_avg_h long, wait_max_h long, baseline_hours int, baseline_arrivals long, "
        "rate double")
    assert str(scoring.scores_from_inputs(inputs, dt.datetime(2024, 1, 10, tzinfo=UTC)).first().congestion_score) == "0.18"


def test_reversed_pair_is_active_in_no_hour(spark):
    rows = [raw_row("d", dt.datetime(2024, 1, 10, 8), event_type="DEPARTURE"),
            raw_row("a", dt.datetime(2024, 1, 10, 10))]
    as_of = dt.datetime(2024, 1, 10, 12, 30, tzinfo=UTC)
    staged = staging.stage_events(spark.createDataFrame(rows, schemas.RAW_EVENTS), as_of)
    s = stays.build_stays(staged, as_of)
    assert [str(r.actual_duration_hrs) for r in s.collect()] == ["-2.00"]
    ports = spark.createDataFrame([("AAA", "A", None, 2, None, None, None, True, None)], schemas.PORTS)
    scores = scoring.congestion_scores(staged, s, ports, as_of)
    assert {r.active_vessels for r in scores.collect()} == {0}


def test_empty_input_gives_no_scores(spark):
    as_of = dt.datetime(2024, 1, 10, 12, 30, tzinfo=UTC)
    staged = staging.stage_events(spark.createDataFrame([], schemas.RAW_EVENTS), as_of)
    ports = spark.createDataFrame([("AAA", "A", None, 2, None, None, None, True, None)], schemas.PORTS)
    assert scoring.congestion_scores(staged, stays.build_stays(staged, as_of), ports, as_of).count() == 0


def test_bucketed_row_numbers_equal_a_plain_window(spark):
    df = spark.range(3000).select(
        (F.col("id") % 7).alias("g"),
        F.timestamp_micros((F.col("id") * 7919 % 500) * 600_000_000).alias("ts"),
        F.col("id").cast("string").alias("uid"))
    got = ranking.group_row_number(df, ["g"], ["ts", "uid"], tfn.utc_hour_floor(F.col("ts")), "rk")
    ref = df.withColumn("rk2", F.row_number().over(Window.partitionBy("g").orderBy("ts", "uid")))
    joined = got.join(ref, ["g", "ts", "uid"])
    assert joined.count() == 3000 and joined.filter(F.col("rk") != F.col("rk2")).count() == 0


def test_history_versions(spark):
    h = [dt.datetime(2024, 1, 10, i) for i in range(4)]
    rows = [("AAA", h[0], D("50.00"), "MODERATE"), ("AAA", h[1], D("50.00"), "MODERATE"),
            ("AAA", h[2], D("55.00"), "MODERATE"), ("AAA", h[3], D("55.00"), "MODERATE"),
            ("BBB", h[0], D("10.00"), "LOW")]
    scores = spark.createDataFrame(
        [(p, hh, s, lv, D("1.00"), 1, hh) for p, hh, s, lv in rows],
        "port_code string, score_hour timestamp, congestion_score decimal(5,2), congestion_level string, "
        "berth_utilisation_pct decimal(12,2), active_vessels int, computed_at timestamp")
    got = sorted((r.port_code, r.valid_from, r.valid_to) for r in history.replay_snapshots(scores).collect())
    assert got == [("AAA", h[0], h[2]), ("AAA", h[2], None), ("BBB", h[0], None)]
    # One more run where BBB is absent and AAA is unchanged: nothing changes.
    hist = history.replay_snapshots(scores)
    run = scores.filter((F.col("port_code") == "AAA") & (F.col("score_hour") == h[3]))
    after = sorted((r.port_code, r.valid_from, r.valid_to)
                   for r in history.snapshot(hist, run, dt.datetime(2024, 1, 10, 4, tzinfo=UTC)).collect())
    assert after == got


def test_score_to_level_is_callable_from_sql(spark):
    from berthwatch.functions.levels import register_functions
    register_functions(spark)
    got = [r[0] for r in spark.sql(
        "SELECT score_to_level(CAST(s AS DECIMAL(12,2))) FROM VALUES (39.99), (40), (80), (NULL) AS t(s)").collect()]
    assert got == ["LOW", "MODERATE", "CRITICAL", "LOW"]


def test_local_now_is_manila_wall_clock(spark):
    got = spark.range(1).select(tfn.local_now(dt.datetime(2024, 1, 10, 16, 0, tzinfo=UTC))).first()[0]
    assert got == dt.datetime(2024, 1, 11, 0, 0)


def test_bucketed_running_sum_and_next_equal_plain_windows(spark):
    df = spark.range(2000).select(
        (F.col("id") % 3).alias("g"),
        F.timestamp_micros((F.col("id") * 104729 % 977) * 514_285_714).alias("t"),
        F.when(F.col("id") % 2 == 0, 1).otherwise(-1).alias("d"),
        F.col("id").cast("string").alias("uid"))
    got = ranking.group_running_sum(df, ["g"], ["t", "d", "uid"], tfn.utc_day_floor(F.col("t")), "d", "s",
                                    next_col="t_next", next_of="t")
    w = Window.partitionBy("g").orderBy("t", "d", "uid")
    ref = df.select("uid", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s2"),
                    F.lead("t").over(w).alias("n2"))
    joined = got.join(ref, "uid")
    assert joined.count() == 2000
    assert joined.filter((F.col("s") != F.col("s2")) | ~F.col("t_next").eqNullSafe(F.col("n2"))).count() == 0
