"""The scheduled cycle and the level history on a shared table store.

A cycle takes in newly loaded events, updates stays and scores, runs the data checks
and, only if all pass, raises alerts.  Tables, alerts and the cycle's own report become
current in one commit: a cycle that stops at any step changes nothing, and one that is
run again after its commit returns its report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config, schemas
from ..functions import time as tfn
from ..operators import alerts, history, quality, staging
from ..sources.store import PART, StoredTable, TableStore
from .stored_models import SCORES, STAGED, STAYS, apply_events, newly_loaded

REPORT = T.StructType([
    T.StructField("run_time", T.TimestampType()), T.StructField("events_staged", T.LongType()),
    T.StructField("checks_failed", T.LongType()), T.StructField("alerts_appended", T.LongType())])
CHECKED = T.StructType([
    T.StructField("run_time", T.TimestampType()), T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType())])

ALERTS = StoredTable("alert_log", schemas.ALERT_LOG, lambda: tfn.utc_date(F.col("triggered_at")))
CYCLES = StoredTable("cycles", REPORT, lambda: tfn.utc_date(F.col("run_time")))
CHECKS = StoredTable("check_results", CHECKED, lambda: tfn.utc_date(F.col("run_time")))
#: Open versions form one part, closed ones a part for each day on which they closed.
HISTORY = StoredTable("level_history", schemas.LEVEL_HISTORY,
                      lambda: F.coalesce(tfn.utc_date(F.col("valid_to")).cast("string"), F.lit("open")))


def run_cycle(store: TableStore, raw: DataFrame, ports: DataFrame, as_of: datetime,
              threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """One cycle at `as_of`: its run time, staged events, failed checks and new alerts."""
    now = tfn.ts_lit(as_of)
    change = store.change()
    own = F.col("run_time") == now
    if not change.read(CYCLES).where(own).isEmpty():
        return store.read(CYCLES).where(own)
    changes = apply_events(change, newly_loaded(change, raw, as_of), ports, as_of)
    scores = change.read(SCORES, with_part=True).withColumn("score_date", F.col(PART).cast("date"))
    checks = change.keep(quality.run_checks(
        staging.loaded_by(raw, as_of), ports, change.read(STAGED), change.read(STAYS), scores), "checks")
    change.append(CHECKS, checks.withColumn("run_time", now))
    failed = checks.where("failures > 0").count()
    raised = 0
    if not failed:
        breaches = alerts.detect_breaches(scores, ports, as_of, threshold)
        fresh = alerts.suppress_repeats(breaches, change.read(ALERTS), as_of)
        logged = change.keep(alerts.new_alerts(fresh, as_of, threshold), "alerts")
        raised = logged.count()
        change.append(ALERTS, logged)
    staged = F.coalesce(F.sum("inserted"), F.lit(0))
    report = changes.where(F.col("table_name") == STAGED.name).agg(
        now.alias("run_time"), staged.alias("events_staged"), F.lit(failed).alias("checks_failed"),
        F.lit(raised).alias("alerts_appended"))
    change.append(CYCLES, report)
    change.commit(as_of=tfn.as_utc(as_of).isoformat())
    return store.read(CYCLES).where(own)


def snapshot_levels(store: TableStore, scores: DataFrame, as_of: datetime) -> DataFrame:
    """Apply one snapshot run over the scores of the run hour to the stored level history.

    Reads and rewrites the open versions only; those that close now are added to the
    closed ones, which stay as they are.  Returns the whole history.
    """
    hour = tfn.hour_start(as_of)
    run = tfn.prune_dates(scores, hour, hour).where(F.col("score_hour") == tfn.ts_lit(hour))
    change = store.change()
    is_open = F.col("valid_to").isNull()
    present = change.read(HISTORY, with_part=True).where(F.col(PART) == "open").drop(PART)
    after = change.keep(history.snapshot(present, run, as_of), "levels")
    change.replace(HISTORY, after.where(is_open), ["open"])
    change.append(HISTORY, after.where(~is_open))
    change.commit()
    return store.read(HISTORY)
