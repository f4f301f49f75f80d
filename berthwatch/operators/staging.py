"""Staging: gate, clean, de-duplicate and localise raw vessel events.

All of it is narrow per-row work except the repeat rule, which keeps the
earliest-loaded copy of each event id through a grouped `min` of a struct.
That aggregate runs partially on the map side, so an id with very many
copies collapses before the shuffle instead of landing whole in one task.
Ids that occur more than once are found first, from their hashes alone, and
only rows with such an id are shuffled whole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions import time as tfn
from ..session import new_run_dir

#: Repeated keys up to which their 64-bit hashes are sent to every executor.
MOST_REPEATED = 4_000_000


# Gate conditions in reporting order: (name, column that is true when the row fails).
def gate_failures() -> list[tuple[str, Column]]:
    def bad_positive(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) <= 0)

    return [
        ("null_vessel_name", F.col("vessel_name").isNull()),
        ("null_imo_number", F.col("imo_number").isNull()),
        ("null_port_code", F.col("port_code").isNull()),
        ("null_berth_id", F.col("berth_id").isNull()),
        ("null_event_timestamp", F.col("event_timestamp").isNull()),
        ("bad_event_type", ~F.coalesce(F.col("event_type").isin(*config.EVENT_TYPES), F.lit(False))),
        ("bad_cargo_type", ~F.coalesce(F.col("cargo_type").isin(*config.CARGO_TYPES), F.lit(False))),
        ("bad_gross_tonnage", bad_positive("gross_tonnage")),
        ("bad_draft_meters", bad_positive("draft_meters")),
        ("bad_expected_duration_hrs", bad_positive("expected_duration_hrs")),
    ]


def passes_gate() -> Column:
    """True when a raw row meets every staging condition (a blank name passes)."""
    cond = None
    for _, failed in gate_failures():
        cond = ~failed if cond is None else cond & ~failed
    return cond


def quality_gate(raw: DataFrame) -> DataFrame:
    return raw.filter(passes_gate())


def quality_gate_rejects(raw: DataFrame) -> DataFrame:
    """Rows the gate drops, each with the names of the conditions it fails, in order."""
    reasons = F.filter(
        F.array(*[F.when(failed, F.lit(name)) for name, failed in gate_failures()]),
        lambda x: x.isNotNull(),
    )
    return (raw.filter(~passes_gate())
            .select("event_id", "ingested_at", "source", reasons.alias("reasons")))


def clean_events(df: DataFrame) -> DataFrame:
    """Trim spaces (not tabs) around vessel name and IMO number; drop the feed tag."""
    return df.withColumns({
        "vessel_name": F.trim(F.col("vessel_name")),
        "imo_number": F.trim(F.col("imo_number")),
    }).drop("source")


def first_copy(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the copy with the smallest order_col, ties broken by content.

    A grouped min of a struct keeps the choice deterministic across retries
    and is computed partially before the shuffle.
    """
    rest = [c for c in df.columns if c not in (key, order_col)]
    packed = df.groupBy(key).agg(F.min(F.struct(order_col, *rest)).alias("_first"))
    return packed.select(key, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *rest]]).select(*df.columns)


def one_copy_each(df: DataFrame, key: str, order_col: str, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """`first_copy`, with only those rows shuffled whole whose key occurs more than once.

    Keys with equal hashes count as repeated, which costs a little and changes nothing.
    """
    spark = df.sparkSession
    hashed = df.withColumn("_hash", F.xxhash64(key))
    path = new_run_dir(spark, "repeated")
    (hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select("_hash")
     .write.parquet(path))
    repeated = spark.read.schema("_hash long").parquet(path)
    if repeated.count() > most_repeated:
        return first_copy(df, key, order_col)
    once = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*df.columns)
    again = hashed.join(F.broadcast(repeated), "_hash", "left_semi").select(*df.columns)
    return once.unionByName(first_copy(again, key, order_col))


def local_time_fields(df: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    hour = tfn.local_hour(F.col("event_timestamp"), tz)
    return df.withColumns({
        "event_date": tfn.local_date(F.col("event_timestamp"), tz),
        "event_hour": hour.cast("short"),
        "is_peak_hour": tfn.peak_hour_flag(hour),
    })


def stage_candidates(raw: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Gate, clean, de-duplicate and localise raw rows, without the run stamp."""
    cleaned = clean_events(quality_gate(raw))
    deduped = one_copy_each(cleaned, "event_id", "ingested_at")
    return local_time_fields(deduped, tz)


def stamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Stamp every staged row with the run time."""
    return df.withColumn("staged_at", tfn.ts_lit(as_of))


def loaded_by(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Raw rows loaded at or before the run time."""
    return raw.filter(F.col("ingested_at") <= tfn.ts_lit(as_of))


def stage_events(raw: DataFrame, as_of: datetime = config.DEFAULT_AS_OF,
                 tz: str = config.LOCAL_TZ) -> DataFrame:
    """The staged event table as a full rebuild at the run time computes it."""
    staged = stamp(stage_candidates(loaded_by(raw, as_of), tz), as_of)
    return staged.select(*schemas.STAGED_EVENTS.fieldNames())


EPOCH = datetime(1970, 1, 1)


def high_water_mark(stored: DataFrame, column: str) -> Column:
    """The stored table's greatest value of a column, or the epoch when empty.

    Returned as a scalar subquery, so it is computed once and inlined into
    the filters that use it.
    """
    return stored.select(F.coalesce(F.max(column), tfn.ts_lit(EPOCH)).alias("mark")).scalar()
