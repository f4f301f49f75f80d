"""Hourly counts of a stream keep their sums when batches are summed into a base."""

import datetime as dt

from berthwatch.session import new_run_dir
from berthwatch.streaming.counts import CountsHook

HOUR = dt.datetime(2024, 1, 10, 8)


def test_bases_bound_the_folders_and_keep_the_sums(spark):
    hook = CountsHook(spark, new_run_dir(spark, "test-counts"), batches_per_base=3)
    for batch in range(8):
        rows = spark.createDataFrame([("AAA", HOUR, "ARRIVAL"), ("BBB", HOUR + dt.timedelta(hours=batch), "DEPARTURE")],
                                     "port_code string, event_timestamp timestamp, event_type string")
        hook(rows, batch)
        hook(rows, batch)  # a replayed batch counts once
    assert [b for b, _ in hook.bases.batches()] == [3, 6]
    assert len(hook._summed().inputFiles()) < 12
    got = {(r.port_code, r.window_start): (r.arrivals, r.departures) for r in hook.table().collect()}
    assert got == {("AAA", HOUR): (8, 0)} | {("BBB", HOUR + dt.timedelta(hours=b)): (0, 1) for b in range(8)}
