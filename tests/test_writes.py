"""Write paths: empty inputs, upsert replays, refused writes and repeated refreshes."""

import os
import tempfile

from berthwatch import schemas
from berthwatch.plans import jobs
from berthwatch.plans.models import forget_stored_models


def _write_empty_source(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], schemas.RAW_EVENTS).write.parquet(os.path.join(folder, "vessel_events.parquet"))
    spark.read.parquet(os.path.join(data_root, "sf0.001", "ports.parquet")).write.parquet(
        os.path.join(folder, "ports.parquet"))
    return folder


def test_full_refresh_of_empty_raw_table_writes_empty_tables(spark, data_root):
    source = _write_empty_source(spark, data_root)
    rows = {r.table_name: r.rows for r in jobs.full_refresh_run(spark, source).collect()}
    assert rows == {"staged_events": 0, "stays": 0, "scores": 0}


def test_full_refresh_twice_gives_the_same_tables(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    first = jobs.build_congestion_scores_full(spark, source).collect()
    forget_stored_models()
    second = jobs.build_congestion_scores_full(spark, source).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_broken_write_is_refused_whole(spark, data_root):
    source = os.path.join(data_root, "odd")
    violations = jobs.constraint_violations(spark, source)
    assert violations.count() > 0
    from berthwatch.plans.jobs import _model
    m = _model(spark, source, jobs.AS_OF)
    assert m.warehouse.read_appended("raw_events", schemas.RAW_EVENTS).count() == 0


def test_models_stored_by_another_process_are_read(spark, data_root, monkeypatch):
    from berthwatch.operators import staging
    from berthwatch.plans import models
    source = os.path.join(data_root, "sf0.001")
    first = jobs.visit_ranks(spark, source).count()
    monkeypatch.setattr(models, "_OPENED", {})  # as in a process that has just started

    def fail(*args):
        raise AssertionError("built again")

    monkeypatch.setattr(staging, "stage_events", fail)
    assert jobs.visit_ranks(spark, source).count() == first
