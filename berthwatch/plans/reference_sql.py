"""Reference SQL for DuckDB, stating what each job returns at the default run time.

The tests run these over the same Parquet tables, registered as views under
their file names, and compare the results with the Spark jobs.  They are
written from the definitions, not from the Spark plans: the occupancy
count, for instance, is a plain inequality join of stays to hours.
"""

from __future__ import annotations

# Run time and derived instants of the default run.
A = "TIMESTAMPTZ '2025-06-29 18:30:00+00'"
H = "TIMESTAMPTZ '2025-06-29 18:00:00+00'"
TODAY = "TIMESTAMPTZ '2025-06-29 00:00:00+00'"

_GATE = """
    vessel_name IS NOT NULL AND imo_number IS NOT NULL AND port_code IS NOT NULL
    AND berth_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND event_type IN ('ARRIVAL', 'DEPARTURE')
    AND cargo_type IN ('CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL')
    AND gross_tonnage > 0 AND draft_meters > 0 AND expected_duration_hrs > 0
"""


def _round_half_away(num: str, den: str) -> str:
    """Integer SQL for round(num / den) half away from zero (den > 0)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _uuid(key: str) -> str:
    """UUID-shaped md5 of a text key, the engine's surrogate id format."""
    h = f"md5({key})"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
            f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


def _hundredths_to_decimal(q: str, precision: int = 12) -> str:
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL({precision},2))"


RAW_CTE = f"raw AS (SELECT * FROM vessel_events WHERE ingested_at <= {A})"

STAGED_CTE = RAW_CTE + f""",
first_copies AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS copy_no
    FROM raw WHERE {_GATE}
),
staged AS (
    SELECT event_id, trim(vessel_name, ' ') AS vessel_name, trim(imo_number, ' ') AS imo_number,
           port_code, berth_id, event_type, cargo_type, shipping_line, gross_tonnage, draft_meters,
           expected_duration_hrs, event_timestamp, ingested_at,
           CAST(timezone('Asia/Manila', event_timestamp) AS DATE) AS event_date,
           CAST(hour(timezone('Asia/Manila', event_timestamp)) AS SMALLINT) AS event_hour,
           hour(timezone('Asia/Manila', event_timestamp)) BETWEEN 6 AND 20 AS is_peak_hour,
           {A} AS staged_at
    FROM first_copies WHERE copy_no = 1
)"""

RANKS_CTE = STAGED_CTE + """,
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY imo_number, port_code, event_type
                                      ORDER BY event_timestamp, event_id) AS INTEGER) AS visit_rank
    FROM staged
)"""

_DIFF = "(epoch_us(d.event_timestamp) - epoch_us(a.event_timestamp))"
_EXPECTED_US = "(CAST(a.expected_duration_hrs * 10 AS BIGINT) * 360000000)"

STAYS_CTE = RANKS_CTE + f""",
stays AS (
    SELECT {_uuid('a.event_id')} AS turnaround_id, a.event_id AS arrival_event_id, a.imo_number, a.vessel_name,
           a.port_code, a.berth_id, a.cargo_type, a.shipping_line, a.expected_duration_hrs,
           a.event_timestamp AS arrived_at, d.event_timestamp AS departed_at,
           CASE WHEN d.event_id IS NOT NULL THEN
               {_hundredths_to_decimal(_round_half_away(_DIFF, "36000000"))} END AS actual_duration_hrs,
           CASE WHEN d.event_id IS NOT NULL THEN
               {_hundredths_to_decimal(_round_half_away(f"({_DIFF} - {_EXPECTED_US})", "36000000"))} END AS delay_hrs,
           CASE WHEN d.event_id IS NOT NULL THEN {_DIFF} > {_EXPECTED_US} END AS is_delayed,
           {A} AS computed_at
    FROM ranked a
    LEFT JOIN ranked d
      ON d.event_type = 'DEPARTURE' AND d.imo_number = a.imo_number AND d.port_code = a.port_code
     AND d.visit_rank = a.visit_rank
    WHERE a.event_type = 'ARRIVAL'
)"""

COUNTS_CTE = STAYS_CTE + """,
counts AS (
    SELECT port_code, date_trunc('hour', event_timestamp) AS hour_start,
           count(*) FILTER (WHERE event_type = 'ARRIVAL') AS arrivals,
           count(*) FILTER (WHERE event_type = 'DEPARTURE') AS departures
    FROM staged GROUP BY 1, 2
)"""

_WAIT_H = ("CASE WHEN departed_at IS NOT NULL THEN CAST(actual_duration_hrs * 100 AS BIGINT) "
           "ELSE CAST(expected_duration_hrs * 100 AS BIGINT) END")

SCORES_CTE = COUNTS_CTE + f""",
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(event_timestamp)), {H}, INTERVAL 1 HOUR)) AS score_hour
    FROM staged HAVING min(event_timestamp) IS NOT NULL AND date_trunc('hour', min(event_timestamp)) <= {H}
),
grid AS (
    SELECT p.port_code, p.berth_count AS c, h.score_hour FROM ports p, hours h
),
active AS (
    SELECT g.port_code, g.score_hour, count(s.arrival_event_id) AS a
    FROM grid g LEFT JOIN stays s
      ON s.port_code = g.port_code AND s.arrived_at <= g.score_hour + INTERVAL 1 HOUR
     AND (s.departed_at IS NULL OR s.departed_at > g.score_hour)
    GROUP BY 1, 2
),
waits AS (
    SELECT port_code, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS stays,
           sum({_WAIT_H}) AS wait_sum, max({_WAIT_H}) AS wait_max
    FROM stays GROUP BY 1, 2
),
baseline AS (
    SELECT port_code, count(*) AS k, sum(arrivals) AS s
    FROM counts WHERE hour_start >= {A} - INTERVAL 7 DAY GROUP BY 1
),
inputs AS (
    SELECT g.port_code, g.score_hour, g.c, act.a,
           coalesce(cn.arrivals, 0) AS n, coalesce(cn.departures, 0) AS dep,
           CASE WHEN w.stays > 0 THEN {_round_half_away("w.wait_sum", "w.stays")} ELSE 0 END AS wh,
           coalesce(w.wait_max, 0) AS wmax,
           coalesce(b.k, 0) AS k, coalesce(b.s, 0) AS s
    FROM grid g
    JOIN active act ON act.port_code = g.port_code AND act.score_hour = g.score_hour
    LEFT JOIN counts cn ON cn.port_code = g.port_code AND cn.hour_start = g.score_hour
    LEFT JOIN waits w ON w.port_code = g.port_code AND w.arrival_hour = g.score_hour
    LEFT JOIN baseline b ON b.port_code = g.port_code
),
fractions AS (
    SELECT *,
           CAST(CASE WHEN k > 0 THEN k ELSE 1 END AS HUGEINT) AS kk,
           CAST(CASE WHEN k > 0 THEN greatest(s, k) ELSE 1 END AS HUGEINT) AS rr
    FROM inputs
),
scored AS (
    SELECT *,
           {_round_half_away(
               "(96000::HUGEINT * least(a, c) * rr + 35::HUGEINT * least(wh, 2400) * c * rr"
               " + 60000::HUGEINT * least(n * kk, rr) * c)",
               "24::HUGEINT * c * rr")} AS score_h
    FROM fractions
),
scores AS (
    SELECT {_uuid("port_code || chr(31) || CAST(epoch_us(score_hour) AS VARCHAR)")} AS score_id, port_code, score_hour,
           CAST(c AS SMALLINT) AS berth_capacity, CAST(a AS INTEGER) AS active_vessels,
           CAST(n AS INTEGER) AS arrivals_count, CAST(dep AS INTEGER) AS departures_count,
           {_hundredths_to_decimal("wh")} AS avg_wait_hours,
           {_hundredths_to_decimal("wmax")} AS max_wait_hours,
           {_hundredths_to_decimal(_round_half_away("10000 * a", "c"))} AS berth_utilisation_pct,
           {_hundredths_to_decimal("score_h")} AS congestion_score,
           CASE WHEN score_h >= 8000 THEN 'CRITICAL' WHEN score_h >= 6000 THEN 'HIGH'
                WHEN score_h >= 4000 THEN 'MODERATE' ELSE 'LOW' END AS congestion_level,
           {A} AS computed_at,
           rr, kk, s, k, wh, n, c, a
    FROM scored
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


STAGE_EVENTS_FULL = _with(STAGED_CTE, "SELECT * FROM staged")

VISIT_RANKS = _with(RANKS_CTE, """
SELECT event_id, imo_number, port_code, event_type, event_timestamp, visit_rank FROM ranked""")

BUILD_TURNAROUND_FULL = _with(STAYS_CTE, "SELECT * FROM stays")

HOURLY_EVENT_COUNTS = _with(COUNTS_CTE, "SELECT * FROM counts")

ACTIVE_VESSELS_PER_HOUR = _with(SCORES_CTE, """
SELECT port_code, score_hour, CAST(a AS INTEGER) AS active_vessels FROM active""")

STAYS_IN_PORT_HOUR = _with(SCORES_CTE, """
SELECT s.arrival_event_id, s.imo_number, s.arrived_at, s.departed_at, g.port_code, g.score_hour
FROM grid g JOIN stays s
  ON s.port_code = g.port_code AND s.arrived_at <= g.score_hour + INTERVAL 1 HOUR
 AND (s.departed_at IS NULL OR s.departed_at > g.score_hour)""")

HOURLY_WAIT_STATS = _with(SCORES_CTE, f"""
SELECT port_code, arrival_hour, stays,
       {_hundredths_to_decimal(_round_half_away("wait_sum", "stays"))} AS avg_wait_hours,
       {_hundredths_to_decimal("wait_max")} AS max_wait_hours
FROM waits""")

ARRIVAL_BASELINE = _with(SCORES_CTE, """
SELECT p.port_code, CAST(coalesce(b.k, 0) AS INTEGER) AS baseline_hours,
       CAST(coalesce(b.s, 0) AS BIGINT) AS baseline_arrivals,
       CASE WHEN coalesce(b.k, 0) > 0 THEN greatest(b.s / b.k, 1.0) ELSE 1.0 END AS rate
FROM ports p LEFT JOIN baseline b ON b.port_code = p.port_code""")

_SCORE_COLUMNS = """score_id, port_code, score_hour, berth_capacity, active_vessels, arrivals_count,
       departures_count, avg_wait_hours, max_wait_hours, berth_utilisation_pct, congestion_score,
       congestion_level, computed_at"""

BUILD_CONGESTION_SCORES_FULL = _with(SCORES_CTE, f"SELECT {_SCORE_COLUMNS} FROM scores")

SCORE_COMPONENTS = _with(SCORES_CTE, """
SELECT port_code, score_hour,
       least(a / c, 1.0) AS berth_fill,
       least((wh / 100.0) / 24.0, 1.0) AS wait_factor,
       least(n / (CASE WHEN k > 0 THEN greatest(s / k, 1.0) ELSE 1.0 END), 1.0) AS surge_factor,
       40 * least(a / c, 1.0) + 35 * least((wh / 100.0) / 24.0, 1.0)
         + 25 * least(n / (CASE WHEN k > 0 THEN greatest(s / k, 1.0) ELSE 1.0 END), 1.0) AS weighted_total
FROM scores""")

MOST_CONGESTED_7D = _with(SCORES_CTE, f"""
SELECT p.port_name,
       {_hundredths_to_decimal(_round_half_away("sum(CAST(sc.congestion_score * 100 AS BIGINT))", "count(*)"))} AS avg_score_7d,
       max(sc.congestion_score) AS peak_score_7d
FROM scores sc JOIN ports p ON p.port_code = sc.port_code
WHERE sc.score_hour >= {A} - INTERVAL 7 DAY
GROUP BY p.port_name
ORDER BY avg_score_7d DESC, p.port_name""")

CURRENT_SCORES = _with(SCORES_CTE, f"""
SELECT port_code, congestion_score, congestion_level FROM scores WHERE score_hour = {H}
ORDER BY congestion_score DESC, port_code""")

CURRENT_UTILISATION = _with(SCORES_CTE, f"""
SELECT sc.port_code, p.port_name, sc.berth_utilisation_pct
FROM scores sc JOIN ports p ON p.port_code = sc.port_code WHERE sc.score_hour = {H}
ORDER BY sc.berth_utilisation_pct DESC NULLS FIRST, sc.port_code""")

_SO_FAR = f"(epoch_us({A}) - epoch_us(arrived_at))"
_EXP_US = "(CAST(expected_duration_hrs * 10 AS BIGINT) * 360000000)"


def _tenths_to_decimal(q: str, precision: int = 12) -> str:
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.1 AS DECIMAL({precision},1))"


VESSELS_IN_PORT = _with(STAYS_CTE, f"""
SELECT arrival_event_id, port_code, vessel_name, berth_id, cargo_type,
       {_tenths_to_decimal(_round_half_away(_SO_FAR, "360000000"))} AS hours_in_port,
       expected_duration_hrs,
       {_tenths_to_decimal(_round_half_away(f"({_SO_FAR} - {_EXP_US})", "360000000"))} AS delay_hrs
FROM stays WHERE departed_at IS NULL
ORDER BY arrived_at, arrival_event_id LIMIT 20""")

AVG_SCORE_TODAY = _with(SCORES_CTE, f"""
SELECT CASE WHEN count(*) > 0 THEN CAST(CAST({_round_half_away("sum(CAST(congestion_score * 100 AS BIGINT))", "10 * count(*)")}
       AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) END AS avg_congestion_score
FROM scores WHERE score_hour >= {TODAY}""")

MOVEMENTS_TODAY = _with(RAW_CTE, f"""
SELECT count(*) AS total_movements FROM raw WHERE event_timestamp >= {TODAY}""")

AVG_DELAY_TODAY = _with(STAYS_CTE, f"""
SELECT CASE WHEN count(*) > 0 THEN {_hundredths_to_decimal(_round_half_away("sum(CAST(delay_hrs * 100 AS BIGINT))", "count(*)"))} END
       AS avg_delay_hrs
FROM stays WHERE arrived_at >= {TODAY} AND departed_at IS NOT NULL AND is_delayed""")

DELAY_RATE_TODAY = _with(STAYS_CTE, f"""
SELECT CASE WHEN count(*) > 0 THEN
       CAST(CAST({_round_half_away("1000 * count(*) FILTER (WHERE is_delayed)", "count(*)")} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(4,1))
       END AS delay_rate_pct
FROM stays WHERE arrived_at >= {TODAY} AND departed_at IS NOT NULL""")

SCORE_TREND_24H = _with(SCORES_CTE, f"""
SELECT score_hour AS time, port_code AS metric, congestion_score AS value
FROM scores WHERE score_hour >= {A} - INTERVAL 24 HOUR ORDER BY time, metric""")

HOURLY_TRAFFIC_TODAY = _with(RAW_CTE, f"""
SELECT lpad(CAST(hour(event_timestamp) AS VARCHAR), 2, '0') || ':00' AS hour_of_day,
       count(*) FILTER (WHERE event_type = 'ARRIVAL') AS arrivals,
       count(*) FILTER (WHERE event_type = 'DEPARTURE') AS departures
FROM raw WHERE event_timestamp >= {TODAY} GROUP BY 1 ORDER BY 1""")

WORST_DELAYS_7D = _with(STAYS_CTE, f"""
SELECT arrival_event_id, vessel_name, port_code, cargo_type,
       CAST(round(actual_duration_hrs, 1) AS DECIMAL(12,1)) AS actual_hrs,
       expected_duration_hrs AS expected_hrs,
       CAST(round(delay_hrs, 1) AS DECIMAL(12,1)) AS delay_hrs,
       CAST(arrived_at AS DATE) AS arrival_date
FROM stays WHERE arrived_at >= {A} - INTERVAL 7 DAY AND is_delayed AND departed_at IS NOT NULL
ORDER BY stays.delay_hrs DESC, arrival_event_id LIMIT 15""")

EVENT_FEED = _with(RAW_CTE, """
SELECT event_id, ingested_at, event_timestamp, port_code, vessel_name, event_type, cargo_type, berth_id,
       gross_tonnage, expected_duration_hrs
FROM raw ORDER BY event_timestamp DESC NULLS FIRST, event_id DESC, ingested_at DESC LIMIT 50""")

PORT_CODES = """
SELECT DISTINCT port_code FROM ports WHERE port_code IS NOT NULL ORDER BY port_code"""

TREND_SUMMARY = _with(SCORES_CTE, f"""
SELECT port_code AS metric, avg(CAST(congestion_score AS DOUBLE)) AS mean_value, max(congestion_score) AS max_value
FROM scores WHERE score_hour >= {A} - INTERVAL 24 HOUR GROUP BY 1 ORDER BY 1""")

UNRESOLVED_ALERTS = """
SELECT count(*) FILTER (WHERE notified = false) AS unresolved_alerts FROM alert_log"""


def _band(value: str, steps: list[tuple[int, str]], base: str = "green") -> str:
    branches = " ".join(f"WHEN {value} >= {b} THEN '{c}'" for b, c in reversed(steps))
    return f"CASE WHEN {value} IS NULL THEN NULL {branches} ELSE '{base}' END"


STATUS_BANDS = _with(SCORES_CTE + f""",
today AS (
    SELECT CASE WHEN count(*) > 0 THEN CAST(CAST({_round_half_away("sum(CAST(congestion_score * 100 AS BIGINT))", "10 * count(*)")}
           AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) END AS v
    FROM scores WHERE score_hour >= {TODAY}
),
rate AS (
    SELECT CASE WHEN count(*) > 0 THEN
           CAST(CAST({_round_half_away("1000 * count(*) FILTER (WHERE is_delayed)", "count(*)")} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(4,1))
           END AS v
    FROM stays WHERE arrived_at >= {TODAY} AND departed_at IS NOT NULL
),
vals AS (
    SELECT 'score' AS panel, port_code AS item, CAST(congestion_score AS DOUBLE) AS value FROM scores WHERE score_hour = {H}
    UNION ALL
    SELECT 'utilisation', sc.port_code, CAST(berth_utilisation_pct AS DOUBLE)
    FROM scores sc JOIN ports p ON p.port_code = sc.port_code WHERE score_hour = {H}
    UNION ALL
    SELECT 'alerts', NULL, CAST(count(*) FILTER (WHERE notified = false) AS DOUBLE) FROM alert_log
    UNION ALL
    SELECT 'avg_score', NULL, CAST(v AS DOUBLE) FROM today
    UNION ALL
    SELECT 'delay_rate', NULL, CAST(v AS DOUBLE) FROM rate
)""", f"""
SELECT panel, item, value,
       CASE panel
         WHEN 'score' THEN {_band("value", [(40, "yellow"), (60, "orange"), (80, "red")])}
         WHEN 'utilisation' THEN {_band("value", [(70, "yellow"), (90, "red")])}
         WHEN 'alerts' THEN {_band("value", [(1, "red")])}
         WHEN 'avg_score' THEN {_band("value", [(40, "yellow"), (70, "red")])}
         ELSE {_band("value", [(30, "yellow"), (60, "red")])}
       END AS band
FROM vals""")

DUPLICATE_EVENT_IDS = _with(RAW_CTE, """
SELECT event_id, count(*) AS copies FROM raw WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1""")

UNKNOWN_PORT_EVENTS = _with(RAW_CTE, """
SELECT r.event_id, r.ingested_at, r.port_code FROM raw r
WHERE r.port_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ports p WHERE p.port_code = r.port_code)""")

UNACCEPTED_VALUES = _with(RAW_CTE, """
SELECT event_id, ingested_at, 'event_type' AS column_name, event_type AS value FROM raw
WHERE event_type IS NOT NULL AND event_type NOT IN ('ARRIVAL', 'DEPARTURE')
UNION ALL
SELECT event_id, ingested_at, 'cargo_type', cargo_type FROM raw
WHERE cargo_type IS NOT NULL AND cargo_type NOT IN ('CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL')""")

SCORE_RANGE_VIOLATIONS = _with(SCORES_CTE, """
SELECT port_code, score_hour, congestion_score, avg_wait_hours FROM scores
WHERE congestion_score < 0 OR congestion_score > 100""")

NON_POSITIVE_STAYS = _with(STAYS_CTE, """
SELECT arrival_event_id, imo_number, port_code, arrived_at, departed_at, actual_duration_hrs FROM stays
WHERE departed_at IS NOT NULL AND actual_duration_hrs <= 0""")

_GATE_REASONS = [
    ("null_vessel_name", "vessel_name IS NULL"),
    ("null_imo_number", "imo_number IS NULL"),
    ("null_port_code", "port_code IS NULL"),
    ("null_berth_id", "berth_id IS NULL"),
    ("null_event_timestamp", "event_timestamp IS NULL"),
    ("bad_event_type", "event_type IS NULL OR event_type NOT IN ('ARRIVAL', 'DEPARTURE')"),
    ("bad_cargo_type", "cargo_type IS NULL OR cargo_type NOT IN "
                       "('CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL')"),
    ("bad_gross_tonnage", "gross_tonnage IS NULL OR gross_tonnage <= 0"),
    ("bad_draft_meters", "draft_meters IS NULL OR draft_meters <= 0"),
    ("bad_expected_duration_hrs", "expected_duration_hrs IS NULL OR expected_duration_hrs <= 0"),
]

QUALITY_GATE_REJECTS = _with(RAW_CTE, f"""
SELECT event_id, ingested_at, source,
       list_filter([{", ".join(f"CASE WHEN {c} THEN '{n}' END" for n, c in _GATE_REASONS)}], lambda x: x IS NOT NULL) AS reasons
FROM raw WHERE NOT coalesce(({_GATE}), false)""")

_LENGTHS = [("vessel_name", 120), ("imo_number", 20), ("port_code", 5), ("event_type", 15),
            ("cargo_type", 20), ("shipping_line", 80), ("source", 20)]
_NOT_NULL = ["event_id", "vessel_name", "imo_number", "port_code", "berth_id", "event_type", "cargo_type",
             "gross_tonnage", "draft_meters", "expected_duration_hrs", "event_timestamp", "source", "ingested_at"]

CONSTRAINT_VIOLATIONS = _with(RAW_CTE + """,
dup AS (SELECT event_id FROM raw WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)""", "\nUNION ALL\n".join(
    [f"SELECT event_id, ingested_at, 'not_null:{c}' AS rule FROM raw WHERE {c} IS NULL" for c in _NOT_NULL]
    + ["SELECT event_id, ingested_at, 'accepted:event_type' FROM raw "
       "WHERE event_type IS NOT NULL AND event_type NOT IN ('ARRIVAL', 'DEPARTURE')",
       "SELECT event_id, ingested_at, 'accepted:cargo_type' FROM raw WHERE cargo_type IS NOT NULL AND cargo_type "
       "NOT IN ('CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL')"]
    + [f"SELECT event_id, ingested_at, 'positive:{c}' FROM raw WHERE {c} <= 0"
       for c in ("gross_tonnage", "draft_meters", "expected_duration_hrs")]
    + [f"SELECT event_id, ingested_at, 'length:{c}' FROM raw WHERE length({c}) > {n}" for c, n in _LENGTHS]
    + ["SELECT event_id, ingested_at, 'unique:event_id' FROM raw WHERE event_id IN (SELECT event_id FROM dup)",
       "SELECT event_id, ingested_at, 'foreign_key:port_code' FROM raw r WHERE port_code IS NOT NULL "
       "AND NOT EXISTS (SELECT 1 FROM ports p WHERE p.port_code = r.port_code)"]))

_CHECK_ROWS = [
    ("unique:raw.event_id", "SELECT count(*) FROM (SELECT event_id FROM raw WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("unique:ports.port_code", "SELECT count(*) FROM (SELECT port_code FROM ports WHERE port_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("unique:staged.event_id", "SELECT count(*) FROM (SELECT event_id FROM staged WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("unique:stays.turnaround_id", "SELECT count(*) FROM (SELECT turnaround_id FROM stays WHERE turnaround_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("unique:scores.score_id", "SELECT count(*) FROM (SELECT score_id FROM scores WHERE score_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
] + [(f"not_null:{t}.{c}", f"SELECT count(*) FROM {t} WHERE {c} IS NULL") for t, c in [
    ("raw", "event_id"), ("raw", "port_code"), ("ports", "port_code"), ("staged", "event_id"),
    ("staged", "port_code"), ("staged", "event_type"), ("staged", "cargo_type"), ("staged", "event_hour"),
    ("staged", "is_peak_hour"), ("staged", "gross_tonnage"), ("staged", "expected_duration_hrs"),
    ("stays", "turnaround_id"), ("stays", "port_code"), ("stays", "imo_number"), ("stays", "arrived_at"),
    ("scores", "score_id"), ("scores", "port_code"), ("scores", "congestion_score")]
] + [(f"accepted:{t}.{c}", f"SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})") for t, c, vals in [
    ("raw", "event_type", "'ARRIVAL', 'DEPARTURE'"),
    ("raw", "cargo_type", "'CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL'"),
    ("staged", "event_type", "'ARRIVAL', 'DEPARTURE'"),
    ("staged", "cargo_type", "'CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL'"),
    ("scores", "congestion_level", "'LOW', 'MODERATE', 'HIGH', 'CRITICAL'")]
] + [(f"relationships:{t}.port_code", f"SELECT count(*) FROM {t} x WHERE x.port_code IS NOT NULL "
      "AND NOT EXISTS (SELECT 1 FROM ports p WHERE p.port_code = x.port_code)") for t in ("raw", "staged", "stays")
] + [
    ("positive_turnaround:stays.actual_duration_hrs",
     "SELECT count(*) FROM stays WHERE departed_at IS NOT NULL AND actual_duration_hrs <= 0"),
    ("score_range:scores.congestion_score",
     "SELECT count(*) FROM scores WHERE congestion_score < 0 OR congestion_score > 100"),
]

RUN_DATA_CHECKS = _with(SCORES_CTE + ",\nsuite AS (\n" + "\nUNION ALL\n".join(
    f"    SELECT '{name}' AS check_name, ({q}) AS failures" for name, q in _CHECK_ROWS) + "\n)", """
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM suite""")

SCORE_DISTRIBUTION = _with(SCORES_CTE + """,
buckets AS (
    SELECT CASE WHEN congestion_score < 0 THEN 0 WHEN congestion_score >= 100 THEN 11
                ELSE CAST(floor(congestion_score / 10) AS INTEGER) + 1 END AS b
    FROM scores
),
counted AS (SELECT b, count(*) AS observations FROM buckets GROUP BY b)""", f"""
SELECT CAST(10 * b - 10 AS INTEGER) AS bucket_start, CAST(10 * b AS INTEGER) AS bucket_end, observations,
       CAST(CAST({_round_half_away("1000 * observations", "(SELECT sum(observations) FROM counted)")} AS DECIMAL(38,0)) * 0.1
            AS DECIMAL(4,1)) AS share_pct
FROM counted ORDER BY bucket_start""")

HISTORY_CTE = SCORES_CTE + """,
runs AS (
    SELECT *, lag(congestion_score) OVER w AS prev_score, lag(congestion_level) OVER w AS prev_level,
           lag(score_hour) OVER w AS prev_hour
    FROM scores WINDOW w AS (PARTITION BY port_code ORDER BY score_hour)
),
opens AS (
    SELECT * FROM runs
    WHERE prev_hour IS NULL OR congestion_score IS DISTINCT FROM prev_score
       OR congestion_level IS DISTINCT FROM prev_level
),
versions AS (
    SELECT port_code, score_hour, congestion_score, congestion_level, berth_utilisation_pct, active_vessels,
           computed_at, score_hour AS version_updated_at, score_hour AS valid_from,
           lead(score_hour) OVER (PARTITION BY port_code ORDER BY score_hour) AS valid_to
    FROM opens
)"""

SNAPSHOT_LEVEL_HISTORY = _with(HISTORY_CTE, f"""
SELECT {_uuid("port_code || chr(31) || CAST(epoch_us(valid_from) AS VARCHAR)")} AS version_id, * FROM versions""")

LEVEL_DWELL_HOURS = _with(HISTORY_CTE + f""",
spans AS (
    SELECT port_code, congestion_level,
           epoch_us(least(coalesce(valid_to, {A}), {A})) - epoch_us(greatest(valid_from, {A} - INTERVAL 7 DAY)) AS us
    FROM versions
)""", f"""
SELECT port_code, congestion_level, {_hundredths_to_decimal(_round_half_away("sum(us)", "36000000"))} AS hours,
       count(*) AS versions
FROM spans WHERE us > 0 GROUP BY 1, 2""")

BREACHES_CTE = SCORES_CTE + f""",
breaches AS (
    SELECT sc.port_code, p.port_name, sc.congestion_score, sc.congestion_level, sc.berth_utilisation_pct,
           sc.avg_wait_hours, sc.active_vessels, sc.berth_capacity,
           'CONGESTION_' || sc.congestion_level AS alert_type
    FROM scores sc JOIN ports p ON p.port_code = sc.port_code
    WHERE sc.score_hour = {H} AND sc.congestion_score >= 75
),
fresh AS (
    SELECT * FROM breaches b WHERE NOT EXISTS (
        SELECT 1 FROM alert_log l WHERE l.port_code = b.port_code AND l.alert_type = b.alert_type
          AND l.triggered_at >= {H})
),
messages AS (
    SELECT *, CASE congestion_level WHEN 'LOW' THEN '\U0001F7E2' WHEN 'MODERATE' THEN '\U0001F7E1'
                   WHEN 'HIGH' THEN '\U0001F7E0' WHEN 'CRITICAL' THEN '\U0001F534' ELSE '⚠️' END
              || ' PORT CONGESTION ALERT — ' || port_name || ' (' || port_code || ')' || chr(10)
              || 'Level: ' || congestion_level || ' | Score: ' || CAST(round_even(congestion_score, 1) AS VARCHAR) || '/100' || chr(10)
              || 'Berth utilisation: ' || CAST(round_even(berth_utilisation_pct, 1) AS VARCHAR) || '% ('
              || CAST(active_vessels AS VARCHAR) || '/' || CAST(berth_capacity AS VARCHAR) || ' berths)' || chr(10)
              || 'Avg wait time: ' || CAST(round_even(avg_wait_hours, 1) AS VARCHAR) || ' hrs' || chr(10)
              || 'Threshold: 75.0' AS message
    FROM fresh
)"""

DETECT_BREACHES = _with(BREACHES_CTE, """
SELECT port_code, port_name, congestion_score, congestion_level, berth_utilisation_pct, avg_wait_hours,
       active_vessels, berth_capacity
FROM breaches ORDER BY congestion_score DESC, port_code""")

SUPPRESS_REPEAT_ALERTS = _with(BREACHES_CTE, """
SELECT port_code, port_name, alert_type, congestion_score, congestion_level, berth_utilisation_pct,
       avg_wait_hours, active_vessels, berth_capacity
FROM fresh ORDER BY congestion_score DESC, port_code""")

ALERT_MESSAGES = _with(BREACHES_CTE, "SELECT port_code, message FROM messages")

ALERT_CHECK_RUN = _with(BREACHES_CTE, f"""
SELECT {_uuid(f"port_code || chr(31) || alert_type || chr(31) || CAST(epoch_us({A}) AS VARCHAR)")} AS alert_id,
       port_code, alert_type, congestion_score, CAST(75 AS DECIMAL(5,2)) AS threshold_value, message,
       false AS notified, CAST(NULL AS TIMESTAMPTZ) AS notified_at, {A} AS triggered_at
FROM messages""")

ALERT_OUTBOX = """
WITH pending AS (
    SELECT l.*, p.port_name FROM alert_log l LEFT JOIN ports p ON p.port_code = l.port_code
    WHERE l.notified = false
)
SELECT alert_id, 'webhook' AS channel, 1 AS priority, CAST(NULL AS VARCHAR) AS subject,
       to_json({'text': message})::VARCHAR AS body FROM pending
UNION ALL
SELECT alert_id, 'email', 2, '[PORT ALERT] Congestion at ' || coalesce(port_name, port_code), message FROM pending"""

MARK_ALERTS_NOTIFIED = f"""
WITH delivered AS (
    SELECT DISTINCT alert_id FROM delivery_receipts WHERE attempted_at <= {A} AND status = 'delivered'
)
SELECT l.alert_id, l.port_code, l.alert_type, l.congestion_score, l.threshold_value, l.message,
       CASE WHEN l.notified = false AND d.alert_id IS NOT NULL THEN true ELSE l.notified END AS notified,
       CASE WHEN l.notified = false AND d.alert_id IS NOT NULL THEN {A} ELSE l.notified_at END AS notified_at,
       l.triggered_at
FROM alert_log l LEFT JOIN delivered d ON d.alert_id = l.alert_id"""

FULL_REFRESH_RUN = _with(SCORES_CTE, """
SELECT 'staged_events' AS table_name, (SELECT count(*) FROM staged) AS rows
UNION ALL SELECT 'stays', (SELECT count(*) FROM stays)
UNION ALL SELECT 'scores', (SELECT count(*) FROM scores)""")

LOAD_PORT_DIMENSION = """
WITH bad AS (
    SELECT count(*) AS n FROM ports
    WHERE port_code IS NULL OR port_name IS NULL OR berth_count IS NULL OR berth_count <= 0
       OR length(port_code) > 5 OR length(port_name) > 120 OR length(operator) > 120 OR length(region) > 80
       OR port_code IN (SELECT port_code FROM ports GROUP BY 1 HAVING count(*) > 1)
)
SELECT port_code, port_name, region, berth_count, operator, latitude, longitude,
       coalesce(is_active, true) AS is_active, updated_at
FROM ports WHERE (SELECT n FROM bad) = 0"""

LATE_ARRIVAL_PROFILE = f"""
WITH loaded AS (
    SELECT port_code, epoch_us(ingested_at) - epoch_us(event_timestamp) AS lag
    FROM vessel_events WHERE ingested_at <= {A} AND event_timestamp IS NOT NULL
),
per_port AS (
    SELECT port_code, count(*) AS events, count(*) FILTER (WHERE lag > 3600000000) AS late_events,
           max(lag) AS max_lag
    FROM loaded GROUP BY port_code
)
SELECT port_code, events, late_events,
       CAST(CAST({_round_half_away("1000 * late_events", "events")} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(4,1)) AS late_share_pct,
       {_hundredths_to_decimal(_round_half_away("max_lag", "36000000"))} AS max_lag_hours
FROM per_port"""

DELIVERY_CHANNEL_STATS = f"""
WITH seen AS (SELECT * FROM delivery_receipts WHERE attempted_at <= {A}),
agg AS (
    SELECT channel, count(*) AS attempts,
           count(*) FILTER (WHERE status = 'delivered') AS delivered,
           count(*) FILTER (WHERE status = 'failed') AS failed,
           count(*) FILTER (WHERE status = 'timeout') AS timed_out,
           count(*) FILTER (WHERE status IS NULL) AS no_status,
           count(DISTINCT alert_id) AS alerts
    FROM seen GROUP BY channel
)
SELECT *, CAST(CAST({_round_half_away("1000 * delivered", "attempts")} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(4,1)) AS delivered_pct
FROM agg"""

BERTH_OVERLAPS = _with(STAYS_CTE + f""",
held AS (SELECT * FROM stays WHERE coalesce(departed_at, {A}) > arrived_at),
edges AS (
    SELECT port_code, berth_id, arrived_at AS t, 1 AS d FROM held
    UNION ALL
    SELECT port_code, berth_id, coalesce(departed_at, {A}), -1 FROM held
),
steps AS (SELECT port_code, berth_id, t, sum(d) AS d FROM edges GROUP BY ALL HAVING sum(d) <> 0),
swept AS (
    SELECT *, sum(d) OVER (PARTITION BY port_code, berth_id ORDER BY t
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vessels,
           lead(t) OVER (PARTITION BY port_code, berth_id ORDER BY t) AS t_next
    FROM steps
)""", """
SELECT port_code, berth_id, t AS overlap_start, t_next AS overlap_end, CAST(vessels AS INTEGER) AS vessels
FROM swept WHERE vessels >= 2 AND t_next > t""")


STORED_TABLE_VIOLATIONS = _with(SCORES_CTE, " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {row_id} AS row_id, '{rule}' AS rule FROM {table} t WHERE {broken}"
    for table, name, row_id, columns in (
        ("staged", "staged_events", "event_id",
         "event_id vessel_name imo_number port_code berth_id event_type cargo_type gross_tonnage draft_meters "
         "expected_duration_hrs event_timestamp ingested_at event_date event_hour is_peak_hour staged_at"),
        ("stays", "stays", "arrival_event_id",
         "turnaround_id arrival_event_id imo_number vessel_name port_code berth_id cargo_type expected_duration_hrs "
         "arrived_at computed_at"),
        ("scores", "scores", "port_code || ' ' || strftime(score_hour, '%Y-%m-%d %H')",
         "port_code score_hour congestion_score congestion_level"))
    for rule, broken in [(f"not_null:{c}", f"{c} IS NULL") for c in columns.split()]
    + [(f"length:{c}", f"length({c}) > {n}") for c, n in (
        ("vessel_name", 120), ("imo_number", 20), ("port_code", 5), ("event_type", 15), ("cargo_type", 20))
       if c in columns.split()]
    + [(f"length:{c}", f"length({c}) > {n}") for c, n in (("shipping_line", 80),) if table != "scores"]
    + [("foreign_key:port_code", "port_code IS NOT NULL AND port_code NOT IN (SELECT port_code FROM ports)")]
    + ([("range:congestion_score", "congestion_score NOT BETWEEN 0 AND 100")] if table == "scores" else [])
).replace("'staged' AS table_name", "'staged_events' AS table_name"))

CONGESTION_INCIDENTS = _with(SCORES_CTE, f"""
SELECT port_code, started_at, CASE WHEN last_end <= {H} THEN last_end END AS ended_at, hours, peak_score,
       (SELECT count(*) FROM alert_log l WHERE l.port_code = i.port_code AND l.triggered_at >= started_at
        AND l.triggered_at < last_end AND l.triggered_at <= {A}) AS alerts,
       (SELECT min(triggered_at) FROM alert_log l WHERE l.port_code = i.port_code AND l.triggered_at >= started_at
        AND l.triggered_at < last_end AND l.triggered_at <= {A}) AS first_alert_at,
       (SELECT min(attempted_at) FROM alert_log l JOIN delivery_receipts r ON r.alert_id = l.alert_id
        WHERE l.port_code = i.port_code AND l.triggered_at >= started_at AND l.triggered_at < last_end
          AND l.triggered_at <= {A} AND r.status = 'delivered' AND r.attempted_at <= {A}) AS delivered_at
FROM (SELECT port_code, min(score_hour) AS started_at, max(score_hour) + INTERVAL 1 HOUR AS last_end,
             count(*) AS hours, max(congestion_score) AS peak_score
      FROM (SELECT *, sum(CASE WHEN before = score_hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END)
                      OVER (PARTITION BY port_code ORDER BY score_hour) AS run
            FROM (SELECT *, lag(score_hour) OVER (PARTITION BY port_code ORDER BY score_hour) AS before
                  FROM scores WHERE congestion_score >= 75))
      GROUP BY port_code, run) i""")

WEEKLY_PORT_REPORT = _with(SCORES_CTE, f"""
SELECT w.port_code, CAST(w.week AS DATE) AS week_start, arrivals, departures, coalesce(closed, 0) AS closed_stays,
       CAST(CAST({_round_half_away("1000 * delayed", "closed")} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS delay_rate_pct,
       mean_score, mean_score - lag(mean_score) OVER (PARTITION BY w.port_code ORDER BY w.week) AS score_change, high_hours
FROM (SELECT port_code, date_trunc('week', score_hour) AS week, sum(arrivals_count) AS arrivals,
             sum(departures_count) AS departures, count(*) FILTER (WHERE congestion_score >= 60) AS high_hours,
             {_hundredths_to_decimal(_round_half_away("sum(CAST(congestion_score * 100 AS BIGINT))", "count(*)"))} AS mean_score
      FROM scores GROUP BY 1, 2) w
LEFT JOIN (SELECT port_code, date_trunc('week', arrived_at) AS week, count(*) AS closed,
                  count(*) FILTER (WHERE is_delayed) AS delayed
           FROM stays WHERE departed_at IS NOT NULL AND arrived_at < {H} + INTERVAL 1 HOUR GROUP BY 1, 2) s
  ON s.port_code = w.port_code AND s.week = w.week""")

PORT_TO_PORT_TRAFFIC = _with(STAYS_CTE, f"""
SELECT from_port, to_port, count(*) AS voyages, count(DISTINCT imo_number) AS vessels,
       {_hundredths_to_decimal(_round_half_away("sum(us)", "count(*) * 36000000"))} AS mean_hours,
       {_hundredths_to_decimal(_round_half_away(
           "CAST(list_sort(list(us))[(count(*) + 1) // 2] + list_sort(list(us))[count(*) // 2 + 1] AS BIGINT)",
           "72000000"))} AS median_hours
FROM (SELECT imo_number, port_code AS from_port, lead(port_code) OVER v AS to_port, departed_at,
             lead(arrived_at) OVER v AS next_at, epoch_us(lead(arrived_at) OVER v) - epoch_us(departed_at) AS us
      FROM stays WINDOW v AS (PARTITION BY imo_number ORDER BY arrived_at, arrival_event_id))
WHERE to_port <> from_port AND departed_at <= next_at GROUP BY 1, 2""")

DELAY_BREAKDOWN = _with(STAYS_CTE, " UNION ALL ".join(f"""
SELECT '{"+".join(by) or "all"}' AS grouped_by,
       {", ".join((c if c in by else "NULL") + f" AS {c}" for c in ("port_code", "cargo_type", "shipping_line"))},
       count(*) AS closed_stays, count(*) FILTER (WHERE is_delayed) AS delayed_stays,
       CAST(CAST({_round_half_away("1000 * count(*) FILTER (WHERE is_delayed)", "count(*)")} AS DECIMAL(38,0)) * 0.1
            AS DECIMAL(5,1)) AS delay_rate_pct,
       CAST(coalesce(sum(delay_hrs) FILTER (WHERE is_delayed), 0) AS DECIMAL(18,2)) AS total_delay_hrs
FROM stays WHERE departed_at IS NOT NULL {"GROUP BY " + ", ".join(by) if by else "HAVING count(*) > 0"}"""
    for by in ([c for c, used in zip(("port_code", "cargo_type", "shipping_line"), flags) if used]
               for flags in ((a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)))))

MISSING_MOVEMENTS = _with(STAGED_CTE, """
, pairs AS (
    SELECT a.*, lead(event_id) OVER v AS id2, lead(event_type) OVER v AS type2, lead(port_code) OVER v AS port2,
           lead(event_timestamp) OVER v AS time2
    FROM staged a WINDOW v AS (PARTITION BY imo_number ORDER BY event_timestamp, event_id))
SELECT imo_number, port_code, 'DEPARTURE' AS event_type, event_id AS after_event_id, event_timestamp AS after_time,
       id2 AS before_event_id, time2 AS before_time
FROM pairs WHERE id2 IS NOT NULL AND event_type = 'ARRIVAL' AND NOT (type2 = 'DEPARTURE' AND port2 = port_code)
UNION ALL
SELECT imo_number, port2, 'ARRIVAL', event_id, event_timestamp, id2, time2
FROM pairs WHERE type2 = 'DEPARTURE' AND NOT (event_type = 'ARRIVAL' AND port2 = port_code)""")
