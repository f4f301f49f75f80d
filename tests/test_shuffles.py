"""What the models send over the network: no more than their results depend on."""

import datetime as dt
from contextlib import redirect_stdout
from io import StringIO

from berthwatch import schemas
from berthwatch.operators import ranking, staging, stays
from berthwatch.sources.tables import gathered
from tests.test_edge_cases import UTC, raw_row

START = dt.datetime(2024, 1, 10, 8)
AS_OF = dt.datetime(2024, 2, 1, tzinfo=UTC)


def plan(df) -> str:
    text = StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


def events(spark, visits=6):
    # Made-up events: two vessels call at two ports, the last visit of each stays open.
    rows = []
    for i in range(visits):
        at = START + dt.timedelta(hours=i // 2)
        call = dict(imo_number=f"IMO{i % 2}", port_code="AAA" if i % 3 else "BBB")
        rows.append(raw_row(f"a{i}", at, **call))
        if i < visits - 2:
            rows.append(raw_row(f"d{i}", at + dt.timedelta(minutes=50), event_type="DEPARTURE", **call))
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def test_stays_shuffle_events_once(spark):
    staged = staging.stage_events(events(spark), AS_OF).localCheckpoint()
    assert plan(stays.build_stays(staged, AS_OF)).count("Exchange hashpartitioning") == 1


def test_large_groups_are_numbered_as_small_ones(spark, monkeypatch):
    staged = staging.stage_events(events(spark, 40), AS_OF).localCheckpoint()
    whole = sorted(stays.build_stays(staged, AS_OF).collect())
    large = ranking.large_groups(staged, stays.VISIT_KEYS, most_rows=15)
    assert 0 < len(large) < 4
    monkeypatch.setattr(stays, "large_groups", lambda *_: large)
    assert sorted(stays.build_stays(staged, AS_OF).collect()) == whole
    assert len(whole) == 40 and sum(r.departed_at is None for r in whole) == 2


def test_only_repeated_ids_are_shuffled_whole(spark):
    again = [raw_row("a1", START, ingested_at=START + dt.timedelta(days=1), berth_id=9)]
    raw = events(spark).unionByName(spark.createDataFrame(again, schemas.RAW_EVENTS))
    kept = staging.one_copy_each(raw, "event_id", "ingested_at")
    once = plan(kept).split("SortAggregate")[0]
    assert "LeftAnti" in once and "Exchange hashpartitioning" not in once
    rows = sorted(kept.collect(), key=lambda r: r.event_id)
    assert rows == sorted(staging.one_copy_each(raw, "event_id", "ingested_at", most_repeated=0).collect(),
                          key=lambda r: r.event_id)
    assert [r.berth_id for r in rows] == [1] * 10


def test_large_tables_are_dated_without_a_shuffle(spark):
    staged = staging.stage_events(events(spark, 40), AS_OF).localCheckpoint()
    assert "Exchange" not in plan(gathered(staged, "event_date", least_rows=1))
    assert "REBALANCE" in plan(gathered(staged, "event_date", least_rows=1000))
    assert gathered(staged, "event_date", least_rows=1).count() == staged.count()
