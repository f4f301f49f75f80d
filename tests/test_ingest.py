"""Batch ingestion decides like applying the batches one by one, oldest first."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthwatch import schemas
from berthwatch.session import new_run_dir
from berthwatch.sources.ingest import ingest_batches, resolve_batches
from berthwatch.sources.tables import Warehouse

T0 = dt.datetime(2025, 6, 2, 0, 0)
CARGO = ["CONTAINER", "RORO", "BULK", "TANKER", "PASSENGER", "GENERAL"]


def event(eid, window, port="AAAAA", etype="ARRIVAL", tonnage=1000, name="MV Test"):
    # Made-up vessel events for the test.
    return {
        "event_id": eid, "vessel_name": name, "imo_number": "IMO1234567", "port_code": port,
        "berth_id": 1, "event_type": etype, "cargo_type": "BULK", "shipping_line": None,
        "gross_tonnage": tonnage, "draft_meters": Decimal("5.0"), "expected_duration_hrs": Decimal("10.0"),
        "event_timestamp": T0, "window_start": T0 + dt.timedelta(minutes=15 * window),
        "window_end": T0 + dt.timedelta(minutes=15 * (window + 1)),
    }


def brute_force(rows, ports):
    """Apply batches oldest first, exactly as the rules read."""
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["window_start"], []).append(r)
    accepted_ids, out = set(), {}
    for w in sorted(by_batch):
        batch = by_batch[w]
        ids = [r["event_id"] for r in batch]
        ok = all(
            all(r[c] is not None for c in r if c not in ("shipping_line",))
            and r["event_type"] in ("ARRIVAL", "DEPARTURE") and r["cargo_type"] in CARGO
            and r["gross_tonnage"] > 0 and r["draft_meters"] > 0 and r["expected_duration_hrs"] > 0
            and len(r["vessel_name"]) <= 120 and r["port_code"] in ports
            for r in batch)
        ok = ok and len(set(ids)) == len(ids) and not (set(ids) & accepted_ids)
        if ok:
            accepted_ids |= set(ids)
        out[w] = ok
    return out


def frame(spark, rows):
    schema = T.StructType(list(schemas.EVENT_BATCH.fields)
                          + [T.StructField(c, T.TimestampType()) for c in ("window_start", "window_end")])
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def ports_frame(spark, codes):
    return spark.createDataFrame([(c,) for c in codes], "port_code string")


def test_chains_of_shared_ids(spark):
    rows = [
        event("a", 0), event("b", 0),
        event("a", 1), event("c", 1),          # repeats an accepted id: refused
        event("c", 2), event("d", 2),          # c was only in a refused batch: accepted
        event("d", 3),                          # refused
        event("e", 4, tonnage=0),               # breaks a rule: refused
        event("e", 5),                          # accepted, e never got in
        event("f", 6), event("f", 6),           # repeated within the batch: refused
        event("g", 7, port="ZZZZZ"),            # unknown port: refused
        event("h", 8, name="x" * 121),          # name too long: refused
        event("i", 9, name=""),                 # empty name is allowed
    ]
    got = {r.window_start: r.accepted for r in resolve_batches(frame(spark, rows), ports_frame(spark, ["AAAAA"])).collect()}
    assert got == brute_force(rows, {"AAAAA"})


def test_random_batches_match_sequential_application(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        w = rng.randrange(60)
        rows.append(event(f"id{rng.randrange(150)}", w, tonnage=rng.choice([1000] * 30 + [0])))
    got = {r.window_start: r.accepted for r in resolve_batches(frame(spark, rows), ports_frame(spark, ["AAAAA"])).collect()}
    assert got == brute_force(rows, {"AAAAA"})


def test_accepted_batches_are_appended_with_defaults(spark):
    rows = [event("a", 0), event("a", 1), event("b", 2)]
    wh = Warehouse(spark, new_run_dir(spark, "test-ingest"))
    ingest_batches(wh, frame(spark, rows), ports_frame(spark, ["AAAAA"]))
    stored = wh.read_appended("raw_events", schemas.RAW_EVENTS)
    got = sorted((r.event_id, r.source, r.ingested_at) for r in stored.collect())
    assert got == [("a", "synthetic", T0 + dt.timedelta(minutes=15)), ("b", "synthetic", T0 + dt.timedelta(minutes=45))]
    # A second run sees the stored ids: both batches now clash and nothing is added.
    again = ingest_batches(wh, frame(spark, rows), ports_frame(spark, ["AAAAA"]))
    assert again.filter(F.col("accepted")).count() == 0
    assert wh.read_appended("raw_events", schemas.RAW_EVENTS).count() == 2
