"""Sketch-based estimates stay within their stated error of the exact answers."""

import math
import os

import pytest

from berthwatch.plans import jobs, reference_sql as R

from .oracle import duckdb_frame

EXACT_DAILY = R._with(R.STAYS_CTE, """
SELECT port_code, CAST(event_timestamp AS DATE) AS event_day, count(DISTINCT imo_number) AS exact
FROM staged GROUP BY 1, 2""")

CLOSED_DURATIONS = R._with(R.STAYS_CTE, """
SELECT port_code, CAST(actual_duration_hrs AS DOUBLE) AS d FROM stays WHERE departed_at IS NOT NULL""")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_vessels_within_five_percent(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    got = {(r.port_code, r.event_day): r.vessels_estimate
           for r in jobs.approx_daily_vessels(spark, source).collect()}
    exact = {(r.port_code, r.event_day.date()): r.exact for r in duckdb_frame(source, EXACT_DAILY).itertuples()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 20:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stay_quantiles_within_rank_bound(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    durations = duckdb_frame(source, CLOSED_DURATIONS)
    by_port = {p: sorted(g.d) for p, g in durations.groupby("port_code")}
    rows = jobs.approx_stay_quantiles(spark, source).collect()
    assert {r.port_code for r in rows} == set(by_port)
    for r in rows:
        values = by_port[r.port_code]
        n = len(values)
        assert r.closed_stays == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50_hrs), (0.9, r.p90_hrs)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank the value occupies lies within the bound of q * n.
            assert lo - slack <= q * n <= hi + slack, (r.port_code, q, v)
            assert not math.isnan(v)
