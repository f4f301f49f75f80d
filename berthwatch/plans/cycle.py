"""The scheduled cycle over a warehouse of stored models.

Every fifteen minutes a cycle stages the newly loaded events, re-pairs the
touched stays, refreshes the recent score hours, runs the data checks and,
only if every check passes, raises alerts.  Each step reads the version its
predecessor wrote, so a failed cycle leaves the previous versions current
and can simply be run again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config, schemas
from ..functions import time as tfn
from ..operators import quality
from ..operators.stays import VISIT_KEYS
from ..sources.tables import Warehouse
from . import incremental
from .alert_store import AlertLog, run_alert_check
from .models import SCORES, STAGED, STAYS, write_scores, write_staged, write_stays

LATE = "late_events"
CHECKS = "check_results"
UNPAIRED = "unpaired_events"

CYCLE_SCHEMA = T.StructType([
    T.StructField("events_staged", T.LongType()),
    T.StructField("late_events", T.LongType()),
    T.StructField("checks_failed", T.IntegerType()),
    T.StructField("alerts_appended", T.IntegerType()),
])


def stage_step(wh: Warehouse, raw: DataFrame, as_of: datetime, cursor: str = "event_timestamp"):
    """Incremental staging against the stored staged table; writes it and the late rows.

    Events whose vessel and port have yet to be paired anew are noted before
    the staged table changes: the new ones, the stored ones that they replace,
    and what a cycle that stopped half-way left behind.
    """
    stored = wh.read_or_empty(STAGED, schemas.STAGED_EVENTS)
    run = incremental.incremental_staging(raw, stored, as_of, cursor)
    candidates = wh.write(run.candidates, "staged_candidates", schema=schemas.STAGED_EVENTS)
    replaced = stored.join(candidates.select("event_id"), "event_id", "left_semi").select(*candidates.columns)
    left = wh.read_or_empty(UNPAIRED, schemas.STAGED_EVENTS)
    wh.write(left.unionByName(candidates).unionByName(replaced), UNPAIRED, schema=schemas.STAGED_EVENTS)
    late = wh.append(run.late.withColumn("found_at", tfn.ts_lit(as_of)), LATE)
    staged = write_staged(wh, run.staged)
    return staged, candidates, late


def stays_step(wh: Warehouse, staged: DataFrame, new_events: DataFrame, as_of: datetime) -> DataFrame:
    """Re-pair the touched vessel-port pairs and write the stays table."""
    stored = wh.read_or_empty(STAYS, schemas.STAYS)
    unpaired = wh.read_or_empty(UNPAIRED, schemas.STAGED_EVENTS)
    touched = new_events.select(*VISIT_KEYS).unionByName(unpaired.select(*VISIT_KEYS))
    written = write_stays(wh, incremental.incremental_stays(stored, staged, touched, as_of))
    wh.write(unpaired.limit(0), UNPAIRED, schema=schemas.STAGED_EVENTS)
    return written


def scores_step(wh: Warehouse, staged: DataFrame, stays_df: DataFrame, ports: DataFrame,
                as_of: datetime) -> DataFrame:
    """Refresh the score hours from the latest stored one and write the scores table."""
    stored = wh.read_or_empty(SCORES, schemas.SCORES)
    return write_scores(wh, incremental.incremental_scores(stored, staged, stays_df, ports, as_of))


def run_cycle(spark: SparkSession, wh: Warehouse, raw: DataFrame, ports: DataFrame,
              alert_log: AlertLog, as_of: datetime, threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """One cycle at `as_of`; returns events staged, late events, failed checks and alerts appended."""
    as_of = tfn.as_utc(as_of)
    staged, candidates, late = stage_step(wh, raw, as_of)
    stays_df = stays_step(wh, staged, candidates, as_of)
    scores = scores_step(wh, staged, stays_df, ports, as_of)
    checks = quality.run_checks(staging_loaded(raw, as_of), ports, staged, stays_df, scores)
    checks = wh.append(checks.withColumn("checked_at", tfn.ts_lit(as_of)), CHECKS)
    failed = checks.filter(F.col("failures") > 0).count()
    appended = 0
    if failed == 0:
        appended = run_alert_check(alert_log, scores, ports, as_of, threshold).count()
    row = (candidates.count(), late.count(), int(failed), int(appended))
    return spark.createDataFrame([row], CYCLE_SCHEMA)


def staging_loaded(raw: DataFrame, as_of: datetime) -> DataFrame:
    return raw.filter(F.col("ingested_at") <= tfn.ts_lit(as_of))
