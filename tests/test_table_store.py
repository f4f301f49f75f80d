"""The shared table store: refreshes, cycles, histories and reads from another process."""

import datetime as dt
import json
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from berthwatch import schemas
from berthwatch.plans import stored_cycle, stored_models
from berthwatch.plans.models import CongestionModel
from berthwatch.session import new_run_dir
from berthwatch.sources.store import BrokenRules, ConcurrentChange, TableStore

from .test_edge_cases import raw_row
from .test_shuffles import plan

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 10, 8)
NOW = dt.datetime(2024, 1, 12, 0, 30, tzinfo=UTC)
LATER = NOW + HOUR


@pytest.fixture
def store(spark):
    return TableStore(spark, new_run_dir(spark, "test-store"))


@pytest.fixture(scope="module")
def ports(spark):
    return spark.createDataFrame([("AAA", "Port A", 4), ("BBB", "Port B", 2)],
                                 "port_code string, port_name string, berth_count short")


def events(spark, *rows):
    """Raw events; each row is an id, hours after START, the load time and further columns."""
    made = [dict(zip(schemas.RAW_EVENTS.fieldNames(), raw_row(i, START + h * HOUR, **more))) | {"ingested_at": loaded}
            for i, h, loaded, more in rows]
    return spark.createDataFrame([tuple(r.values()) for r in made], schemas.RAW_EVENTS)


def same_rows(a, b, ignored=()):
    columns = [c for c in a.columns if c not in ignored]
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def folders(store, table):
    return {f for part in store.record()["tables"][table.name]["parts"].values() for f in part}


def test_models_are_built_straight_into_the_store(spark, store, ports):
    raw = events(spark, ("a", 0, START, {}), ("b", 1, START, {"event_type": "DEPARTURE"}), ("c", 30, START, {"imo_number": "IMO3"}))
    model = CongestionModel(spark, raw, ports, NOW)
    stored_models.build_models(store, raw, ports, NOW)
    for table, rows in ((stored_models.STAGED, model.staged), (stored_models.STAYS, model.stays), (stored_models.SCORES, model.scores)):
        assert same_rows(rows, store.read(table)) and not rows.isEmpty()
    assert stored_models.refresh(store, raw, ports, NOW).isEmpty()
    assert store.names_in(store.root) == ["_commits", "_work", "scores", "staged_events", "stays"]


def test_only_days_with_a_change_are_written(spark, store, ports):
    old = [("a", 0, START, {}), ("b", 1, START, {"imo_number": "IMO2", "port_code": "BBB"}), ("c", 30, START, {"imo_number": "IMO3"})]
    stored_models.store_models(store, CongestionModel(spark, events(spark, *old), ports, NOW))
    before = {t: folders(store, t) for t in (stored_models.STAGED, stored_models.STAYS)}
    new = ("d", 2, NOW + HOUR / 2, {"event_type": "DEPARTURE"})
    changes = {(r.table_name, str(r.day)): (r.inserted, r.updated) for r in
               stored_models.refresh(store, events(spark, *old, new), ports, LATER).collect() if r.table_name != "scores"}
    assert changes == {("staged_events", "2024-01-10"): (1, 0), ("stays", "2024-01-10"): (0, 1)}
    assert before[stored_models.STAGED] < folders(store, stored_models.STAGED)
    assert len(before[stored_models.STAYS] & folders(store, stored_models.STAYS)) == 1  # that of the other day
    staged = store.read(stored_models.STAGED)
    assert {r.staged_at for r in staged.collect()} == {LATER.replace(tzinfo=None)} and staged.count() == 4


@pytest.mark.parametrize("step", ["_pair_again", "_score_again"])
def test_a_stopped_refresh_changes_nothing(spark, store, ports, monkeypatch, step):
    old, new = ("a", 0, START, {}), ("d", 2, NOW + HOUR / 2, {"event_type": "DEPARTURE"})
    stored_models.store_models(store, CongestionModel(spark, events(spark, old), ports, NOW))
    record = store.record()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stored_models, step, stop)
        stored_models.refresh(store, events(spark, old, new), ports, LATER)
    assert store.record() == record
    stored_models.refresh(store, events(spark, old, new), ports, LATER)
    assert store.read(stored_models.STAYS).first().departed_at == START + 2 * HOUR


def test_a_broken_row_refuses_the_change(spark, store, ports):
    long = events(spark, ("a", 0, START, {"imo_number": "IMO" + "1" * 30}))
    with pytest.raises(BrokenRules, match="length:imo_number"):
        stored_models.refresh(store, long, ports, NOW, strict=True)
    assert store.record()["number"] == 0


def test_the_second_of_two_changes_at_once_fails(spark, store, ports):
    first, second = store.change(), store.change()
    first.commit()
    with pytest.raises(ConcurrentChange):
        second.commit()


def test_a_cycle_run_again_reports_its_alerts(spark, store, ports):
    # Two vessels for 2 berths, long waits and a surge of arrivals: port B is above any low threshold.
    rows = [(i, 39 + n / 9, START, {"port_code": "BBB", "imo_number": f"IMO{n}"}) for n, i in enumerate("abc")]
    first = stored_cycle.run_cycle(store, events(spark, *rows), ports, NOW, threshold=30).collect()
    assert [(r.events_staged, r.checks_failed, r.alerts_appended) for r in first] == [(3, 0, 1)]
    number = store.record()["number"]
    assert stored_cycle.run_cycle(store, events(spark, *rows), ports, NOW, threshold=30).collect() == first
    assert store.record()["number"] == number and store.read(stored_cycle.ALERTS).count() == 1
    soon = stored_cycle.run_cycle(store, events(spark, *rows), ports, NOW + HOUR / 4, threshold=30).first()
    assert (soon.events_staged, soon.alerts_appended) == (0, 0)


def test_a_failed_check_withholds_alerts_and_keeps_the_tables(spark, store, ports):
    rows = [("a", 39, START, {"port_code": "BBB"}), ("b", 39, START, {"port_code": "???"})]
    got = stored_cycle.run_cycle(store, events(spark, *rows), ports, NOW, threshold=0).first()
    assert got.events_staged == 2 and got.checks_failed > 0 and got.alerts_appended == 0
    assert store.read(stored_models.STAYS).count() == 2


def test_snapshots_leave_closed_versions_alone(spark, store):
    def scores(hour, score):
        row = ("id", "AAA", hour, 4, 1, 0, 0, None, None, None, score, "LOW", hour)
        return spark.createDataFrame([row], "score_id string, port_code string, score_hour timestamp, berth_capacity int, "
                                     "active_vessels int, arrivals_count int, departures_count int, avg_wait_hours string, "
                                     "max_wait_hours string, berth_utilisation_pct string, congestion_score int, "
                                     "congestion_level string, computed_at timestamp")
    at = [dt.datetime(2024, 1, 10, h, 5) for h in range(4)]
    for time, score in zip(at, (1, 1, 2, 3)):
        history = stored_cycle.snapshot_levels(store, scores(time.replace(minute=0), score), time)
    assert sorted((int(r.congestion_score), r.valid_from, r.valid_to) for r in history.collect()) == [
        (1, at[0], at[2]), (2, at[2], at[3]), (3, at[3], None)]
    again = stored_cycle.snapshot_levels(store, scores(at[3].replace(minute=0), 3), at[3])
    assert again.count() == 3


def test_another_process_reads_a_panel_without_building_anything(spark, store, ports, tmp_path):
    raw = events(spark, ("a", 0, START, {}))
    stored_models.store_models(store, CongestionModel(spark, raw, ports, NOW))
    script = f"""
import json
from berthwatch.plans import stored_models
from berthwatch.operators import dashboard
from berthwatch.session import build_session
from berthwatch.sources.store import TableStore
spark = build_session(master="local[1]", extra={{"spark.sql.shuffle.partitions": "1"}})
model = stored_models.StoredModel(TableStore(spark, {store.root!r}), None, None)
print(json.dumps([r.vessel_name for r in dashboard.vessels_in_port(model.stays, model.as_of).collect()]))
print(json.dumps([r.port_code for r in dashboard.current_scores(model.scores_by_date, model.as_of).collect()]))
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, check=True)
    vessels, codes = map(json.loads, done.stdout.strip().splitlines()[-2:])
    assert len(vessels) == 1 and sorted(codes) == ["AAA", "BBB"]


def test_keys_are_looked_up_without_moving_whole_rows(spark, store):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent to every task
    try:
        rows = spark.createDataFrame([(None, 0), *((str(i % 20), i) for i in range(30))], "key string, value int").localCheckpoint()
        other = spark.createDataFrame([(None,), *((str(i),) for i in range(15, 40))], "key string").localCheckpoint()
        change = store.change()
        left = change.without(rows, other, ["key"])
        once, again = plan(left).split("SortMergeJoin")
        assert "hashpartitioning" not in once and again.count("LeftSemi") == 2
        expected = [(None, 0), *((str(i % 20), i) for i in range(30) if i % 20 < 15)]
        for found in (left, change.without(rows, other, ["key"], most_shared=0)):
            assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ids_that_follow_from_other_columns_are_not_stored(spark, store, ports):
    stored_models.build_models(store, events(spark, ("a", 0, START, {})), ports, NOW)
    for table, column in ((stored_models.STAYS, "turnaround_id"), (stored_models.SCORES, "score_id")):
        assert column not in spark.read.parquet(f"{store.root}/{table.name}/*").columns
        assert store.read(table).where(F.col(column).isNull()).isEmpty()
