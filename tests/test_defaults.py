"""Defaults of every stored table, and the refusal of a bad port load."""

import datetime as dt

from pyspark.sql import functions as F

from berthwatch import schemas
from berthwatch.functions import time as tfn
from berthwatch.session import new_run_dir
from berthwatch.sources.defaults import apply_defaults
from berthwatch.sources.ports import load_ports
from berthwatch.sources.tables import Warehouse

NOW = dt.datetime(2024, 1, 10, 8, tzinfo=dt.timezone.utc)
PLAIN = NOW.replace(tzinfo=None)


def filled(spark, table, values, columns):
    rows = apply_defaults(spark.createDataFrame([values], columns), table, tfn.ts_lit(NOW))
    return rows.first().asDict()


def test_missing_and_null_columns_are_filled(spark):
    assert filled(spark, "raw_events", ("a", None), "event_id string, source string") == {
        "event_id": "a", "source": "synthetic", "ingested_at": PLAIN}
    assert filled(spark, "ports", ("AAA", False), "port_code string, is_active boolean") == {
        "port_code": "AAA", "is_active": False, "updated_at": PLAIN}
    score = filled(spark, "scores", ("AAA", PLAIN, 3), "port_code string, score_hour timestamp, arrivals_count int")
    assert (score["active_vessels"], score["arrivals_count"], score["congestion_level"]) == (0, 3, "LOW")
    alert = [filled(spark, "alert_log", ("AAA", "CONGESTION_HIGH"), "port_code string, alert_type string") for _ in "ab"]
    assert alert[0] == alert[1] and alert[0]["notified"] is False and alert[0]["triggered_at"] == PLAIN


def test_one_bad_port_refuses_the_whole_load(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "test-ports"))
    good = [("AAA", "Port A", None, 4), ("BBB", "Port B", None, 2)]
    columns = "port_code string, port_name string, region string, berth_count short"

    def load(rows):
        ports = spark.createDataFrame(rows, columns)
        missing = {f.name: F.lit(None).cast(f.dataType) for f in schemas.PORTS if f.name not in ports.columns}
        return load_ports(warehouse, ports.withColumns(missing), NOW).count()

    assert load([*good, ("CCC", "Port C", None, 0)]) == 0
    assert load([*good, good[0]]) == 0 and not warehouse.exists("ports")
    assert load(good) == 2
    assert {r.is_active for r in warehouse.read("ports", schemas.PORTS).collect()} == {True}
