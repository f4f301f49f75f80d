"""Cycles that stop half-way or meet corrected events, on a few rows built here."""

import datetime as dt

from berthwatch import schemas
from berthwatch.operators import monitoring, scoring
from berthwatch.plans import cycle
from berthwatch.session import new_run_dir
from berthwatch.sources.ingest import resolve_batches
from berthwatch.sources.tables import Warehouse

from .test_edge_cases import raw_row

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 10, 8)
NOW = dt.datetime(2024, 1, 12, tzinfo=UTC)


def table(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def test_a_cycle_that_stopped_after_staging_is_made_up_for(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-recovery"))
    arrival = raw_row("a", START)
    staged, new, _ = cycle.stage_step(wh, table(spark, [arrival]), NOW)
    assert cycle.stays_step(wh, staged, new, NOW).first().departed_at is None
    both = table(spark, [arrival, raw_row("d", START + HOUR, event_type="DEPARTURE")])
    cycle.stage_step(wh, both, NOW)  # the run stops here, before stays are paired
    staged, new, _ = cycle.stage_step(wh, both, NOW)
    assert new.count() == 0
    assert [r.departed_at for r in cycle.stays_step(wh, staged, new, NOW).collect()] == [START + HOUR]


def test_an_event_moved_to_another_port_leaves_no_stay_behind(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-recovery"))
    staged, new, _ = cycle.stage_step(wh, table(spark, [raw_row("a", START)]), NOW)
    cycle.stays_step(wh, staged, new, NOW)
    moved = table(spark, [raw_row("a", START + HOUR, port_code="BBB")])
    staged, new, _ = cycle.stage_step(wh, moved, NOW)
    assert [r.port_code for r in cycle.stays_step(wh, staged, new, NOW).collect()] == ["BBB"]


def test_a_long_chain_of_batches_is_decided_to_its_end(spark):
    # Each batch shares an id with the one before, so every second one is refused.
    rows = [(i, *raw_row(f"e{j}", START)) for i in range(7) for j in (i, i + 1)]
    fields = ["window_start int", *(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_EVENTS.fields)]
    ports = spark.createDataFrame([("AAA", 4)], "port_code string, berth_count short")
    found = resolve_batches(spark.createDataFrame(rows, ", ".join(fields)), ports)
    assert [r.accepted for r in found.orderBy("window_start").collect()] == [i % 2 == 0 for i in range(7)]


def test_nothing_staged_gives_no_score_hours(spark):
    from pyspark.sql import functions as F
    ports = spark.createDataFrame([("AAA", 4)], "port_code string, berth_count short")
    none = scoring.score_inputs(spark.createDataFrame([], schemas.STAGED_EVENTS), spark.createDataFrame([], schemas.STAYS),
                                ports, NOW, first_hour=F.lit(NOW - HOUR))
    assert none.count() == 0


def test_a_swap_of_vessels_does_not_end_an_overlap(spark):
    at = lambda h: START + h * HOUR
    stays = spark.createDataFrame(
        [("1", at(0), at(4)), ("2", at(1), at(2)), ("3", at(2), at(3))], "arrival_event_id string, arrived_at timestamp, "
        "departed_at timestamp").selectExpr("*", "'AAA' port_code", "1 berth_id")
    got = [(r.overlap_start, r.overlap_end, r.vessels) for r in monitoring.berth_overlaps(stays, NOW).collect()]
    assert got == [(at(1), at(3), 2)]
