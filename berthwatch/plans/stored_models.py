"""The three models in a shared table store, and their refresh with new events.

A refresh brings all tables up to date in one change: it stages the newly loaded
events, pairs the vessels and ports they concern anew, and scores the hours from the
latest stored one on.  It writes only the days that change and returns what changed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config, schemas
from ..functions import time as tfn
from ..operators import scoring, staging, stays
from ..operators.constraints import stored_violations
from ..sources.store import PART, Change, StoredTable, TableStore
from . import incremental
from .models import CongestionModel


def _table(name: str, part, **options) -> StoredTable:
    return StoredTable(name, schemas.STORED_TABLES[name], part, violations=lambda rows: stored_violations(rows, name), **options)


STAGED = _table("staged_events", lambda: F.col("event_date"), stamped=("staged_at",))
STAYS = _table("stays", lambda: tfn.utc_date(F.col("arrived_at")), derived=lambda: {"turnaround_id": stays.stay_id()})
SCORES = _table("scores", lambda: tfn.utc_date(F.col("score_hour")), derived=lambda: {"score_id": scoring.score_id()})
RAW = StoredTable("raw_events", schemas.RAW_EVENTS, lambda: tfn.utc_date(F.col("ingested_at")))
LATE = StoredTable("late_events", T.StructType([*schemas.RAW_EVENTS.fields, T.StructField("found_at", T.TimestampType())]),
                   lambda: tfn.utc_date(F.col("found_at")))

def store_models(store: TableStore, model: CongestionModel, strict: bool = False,
                 tables: Iterable[str] = ("staged", "stays", "scores")) -> dict:
    """Put fully built models in place of whatever the store holds; one commit."""
    change = store.change()
    for name in tables:
        change.replace({"staged": STAGED, "stays": STAYS, "scores": SCORES}[name], getattr(model, name), strict=strict)
    change.stamp(STAGED, staged_at=model.as_of)
    return change.commit(as_of=model.as_of.isoformat())


def build_models(store: TableStore, raw: DataFrame, ports: DataFrame, as_of: datetime, tz: str = config.LOCAL_TZ,
                 tables: Iterable[str] = ("staged", "stays", "scores")) -> dict:
    """Build models in full, each straight into the store and from the ones before it; one commit."""
    as_of = tfn.as_utc(as_of)
    change = store.change()
    steps = {"staged": (STAGED, lambda: staging.stage_events(raw, as_of, tz)),
             "stays": (STAYS, lambda: stays.build_stays(change.read(STAGED), as_of)),
             "scores": (SCORES, lambda: scoring.congestion_scores(change.read(STAGED), change.read(STAYS), ports, as_of))}
    for name in tables:
        table, rows = steps[name]
        change.replace(table, rows(), scanned=name == "staged")
    change.stamp(STAGED, staged_at=as_of)
    return change.commit(as_of=as_of.isoformat())


def last_run(record: dict) -> datetime | None:
    """Run time of the change that a commit record stems from."""
    return datetime.fromisoformat(record["notes"]["as_of"]) if "as_of" in record["notes"] else None


class StoredModel(CongestionModel):
    """The stored models as they are, for reads that must not build anything.

    Serves every dashboard panel, check and alert job that takes a model.
    """

    def __init__(self, store: TableStore, raw: DataFrame, ports: DataFrame, tz: str = config.LOCAL_TZ):
        record = store.record()
        if last_run(record) is None:
            raise FileNotFoundError(f"no models are stored below {store.root}")
        super().__init__(store.spark, raw, ports, last_run(record), tz=tz)
        scores = store.read_from(record, SCORES, with_part=True)
        # Set once, these take the place of the properties that build models.
        self.staged = store.read_from(record, STAGED)
        self.stays = store.read_from(record, STAYS)
        self.scores = scores.drop(PART)
        self.scores_by_date = scores.withColumn("score_date", F.col(PART).cast("date")).drop(PART)


def differs(new: str, old: str, schema: T.StructType, ignored: tuple[str, ...]) -> Column:
    """Whether any column of two aliased rows differs; two NULLs are equal."""
    compared = [c for c in schema.fieldNames() if c not in ignored]
    return ~F.struct(*[F.col(f"{new}.{c}") for c in compared]).eqNullSafe(F.struct(*[F.col(f"{old}.{c}") for c in compared]))


def refresh(store: TableStore, raw: DataFrame, ports: DataFrame, as_of: datetime, **options) -> DataFrame:
    """Bring the stored models up to a run time; returns the changed rows of each table and day.

    Staged events and stays end as a full build at `as_of` has them; score hours
    before the latest stored one stay as they were.  Run again, also after a stop at
    any point, it ends in the same tables.  Takes the options of `apply_events`.
    """
    change = store.change()
    found = apply_events(change, newly_loaded(change, raw, as_of), ports, as_of, **options)
    change.commit(as_of=tfn.as_utc(as_of).isoformat())
    return found


def stage_past_mark(store: TableStore, raw: DataFrame, as_of: datetime, cursor: str = "event_timestamp",
                    tz: str = config.LOCAL_TZ) -> DataFrame:
    """Stage raw rows past the stored table's high-water mark; returns the staged table.

    The mark is the greatest stored value of `cursor`, event or load time.  Rows that
    an event-time mark skips are added to the late events.  Days that hold a replaced
    event are written anew; every other day keeps its files.
    """
    change = store.change()
    run = incremental.incremental_staging(raw, change.read(STAGED), as_of, cursor, tz)
    change.upsert(STAGED, change.keep(run.candidates, "candidates"), ["event_id"])
    change.append(LATE, run.late.withColumn("found_at", tfn.ts_lit(as_of)))
    change.stamp(STAGED, staged_at=tfn.as_utc(as_of))
    change.commit(as_of=tfn.as_utc(as_of).isoformat())
    return store.read(STAGED)


def newly_loaded(change: Change, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Raw rows loaded since the run that the stored tables stem from."""
    done, loaded = last_run(change.base), staging.loaded_by(raw, as_of)
    return loaded if done is None else loaded.where(F.col("ingested_at") > tfn.ts_lit(done))


def apply_events(change: Change, loaded: DataFrame, ports: DataFrame, as_of: datetime, tz: str = config.LOCAL_TZ,
                 days: int = config.BASELINE_DAYS, strict: bool = False, restamp: bool = False) -> DataFrame:
    """Stage new raw rows and update the stays and scores that depend on them, without a commit.

    With `strict`, rows that break a rule of their table refuse the whole change.  With
    `restamp`, rows that were computed again but came out the same are stored and
    counted as well, with the new run time.
    """
    as_of = tfn.as_utc(as_of)
    fresh = _stage_new(change, loaded, as_of, tz, strict)
    moved = _pair_again(change, fresh, as_of, strict, restamp)
    scored = _score_again(change, ports, moved, as_of, days, strict, restamp)
    change.stamp(STAGED, staged_at=as_of)
    found = None
    for table, rows in ((STAGED, fresh.withColumn("stored", F.lit(False))), (STAYS, moved), (SCORES, scored)):
        counted = rows.groupBy(F.lit(table.name).alias("table_name"), table.part().alias("day")).agg(
            F.count_if(~F.col("stored")).alias("inserted"), F.count_if("stored").alias("updated"))
        found = counted if found is None else found.unionByName(counted)
    return change.keep(found, "changes")


def _stage_new(change: Change, loaded: DataFrame, as_of: datetime, tz: str, strict: bool) -> DataFrame:
    """Add the events that are not stored yet; those that are keep their stored copy."""
    staged = staging.stamp(staging.stage_candidates(loaded, tz), as_of).select(*schemas.STAGED_EVENTS.fieldNames())
    fresh = change.keep(change.without(staged, change.read(STAGED), ["event_id"]), "fresh-events")
    change.append(STAGED, fresh, strict, scanned=True)
    return fresh


def _pair_again(change: Change, fresh: DataFrame, as_of: datetime, strict: bool, restamp: bool) -> DataFrame:
    """Rebuild the stays of every vessel and port with a new event, and store those that changed.

    Returns the changed stays, each with `stored` (whether it existed) and the
    departure it had before.
    """
    touched = fresh.select(*stays.VISIT_KEYS).distinct()
    keys = list(stays.VISIT_KEYS)
    staged = change.read(STAGED)
    rebuilt = stays.build_stays(stays.pairing_columns(staged).join(touched, keys, "left_semi"), as_of, within=staged)
    before = change.read(STAYS).join(touched, keys, "left_semi")
    joined = rebuilt.alias("new").join(before.alias("old"), F.col("new.arrival_event_id") == F.col("old.arrival_event_id"), "left")
    stored = F.col("old.arrival_event_id").isNotNull()
    moved = change.keep(
        joined.where(F.lit(restamp) | ~stored | differs("new", "old", schemas.STAYS, ("turnaround_id", "computed_at")))
        .select("new.*", stored.alias("stored"), F.col("old.departed_at").alias("departed_before")), "changed-stays")
    change.upsert(STAYS, moved.select(*schemas.STAYS.fieldNames()), ["arrival_event_id"], strict)
    return moved


def _score_again(change: Change, ports: DataFrame, moved: DataFrame, as_of: datetime, days: int, strict: bool,
                 restamp: bool) -> DataFrame:
    """Score the hours from the latest stored one through the run hour, and store the changed rows.

    Reads only recent events and stays: the vessels in port at the first hour are
    those stored for it, corrected by the stays that changed since.
    """
    scores, parts = change.read(SCORES, with_part=True), change.parts(SCORES)
    if not parts:  # nothing was scored before
        inputs = scoring.score_inputs(change.read(STAGED), change.read(STAYS), ports, as_of, days,
                                      first_hour=tfn.ts_lit(tfn.hour_start(as_of) - timedelta(hours=1)))
        last = scores.limit(0)
    else:
        last = scores.where(F.col(PART) == parts[-1])
        micros = last.select(F.unix_micros(F.max("score_hour"))).first()[0]
        first = datetime.fromtimestamp(micros // 1_000_000, tfn.as_utc(as_of).tzinfo)
        last = last.where(F.col("score_hour") == tfn.ts_lit(first))
        inputs = scoring.recent_score_inputs(
            recent_events(change, first, as_of, days), recent_stays(change, first), ports,
            occupancy_at(change, last, moved, ports, first), first, as_of, days)
    rows = scoring.scores_from_inputs(inputs, as_of)
    keys = (F.col("new.port_code") == F.col("old.port_code")) & (F.col("new.score_hour") == F.col("old.score_hour"))
    stored = F.col("old.port_code").isNotNull()
    scored = change.keep(
        rows.alias("new").join(last.alias("old"), keys, "left")
        .where(F.lit(restamp) | ~stored | differs("new", "old", schemas.SCORES, ("score_id", "computed_at")))
        .select("new.*", stored.alias("stored")), "changed-scores")
    change.upsert(SCORES, scored.select(*schemas.SCORES.fieldNames()), ["port_code", "score_hour"], strict)
    return scored


def recent_events(change: Change, first: datetime, as_of: datetime, days: int) -> DataFrame:
    """Staged events that scores from an hour on depend on, traffic baseline included."""
    since = min(first, tfn.days_before(as_of, days))
    day = str((since - timedelta(days=1)).date())  # parts are local days
    return (change.read(STAGED, with_part=True).where((F.col(PART) >= day) & (F.col("event_timestamp") >= tfn.ts_lit(since)))
            .drop(PART))


def recent_stays(change: Change, first: datetime) -> DataFrame:
    """Stays that begin in or end after an hour."""
    began = (F.col(PART) >= str(first.date())) & (F.col("arrived_at") >= tfn.ts_lit(first))
    return change.read(STAYS, with_part=True).where(began | (F.col("departed_at") > tfn.ts_lit(first))).drop(PART)


def occupancy_at(change: Change, last: DataFrame, moved: DataFrame, ports: DataFrame, first: datetime) -> DataFrame:
    """Active vessels of each port in the latest stored hour, after the latest changes of stays."""
    def active(rows: DataFrame, count: int) -> DataFrame:
        hour = tfn.ts_lit(first)
        bounds = scoring.active_hour_bounds(rows)
        inside = (F.col("first_hour") <= hour) & (F.col("last_hour").isNull() | (F.col("last_hour") >= hour))
        return bounds.where(inside).select("port_code", F.lit(count).alias("active_vessels"))

    before = moved.where("stored").withColumn("departed_at", F.col("departed_before"))
    parts = [last.select("port_code", "active_vessels"), active(moved, 1), active(before, -1)]
    new_ports = ports.select("port_code").join(last.select("port_code"), "port_code", "left_anti")
    if not new_ports.isEmpty():  # ports that were not scored in that hour are counted in full
        known = moved.select("arrival_event_id")
        parts.append(active(change.read(STAYS).join(new_ports, "port_code", "left_semi")
                            .join(known, "arrival_event_id", "left_anti"), 1))
        parts.append(active(before.join(new_ports, "port_code", "left_semi"), 1))  # they were never in `last`
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("port_code").agg(F.sum("active_vessels").alias("active_vessels"))
