"""Write-time rules of the raw and stored tables, checked as DataFrame predicates.

Parquet tables enforce no constraints, so a write is validated first: every
broken (row, rule) pair is reported, and any violation refuses the write.
Row rules run in one pass; the duplicate-id rule pre-aggregates ids before
joining them back, and the port rule is an anti join to the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config, schemas
from .quality import LEVELS, not_accepted

NOT_NULL_COLUMNS = ("event_id", "vessel_name", "imo_number", "port_code", "berth_id", "event_type",
                    "cargo_type", "gross_tonnage", "draft_meters", "expected_duration_hrs",
                    "event_timestamp", "source", "ingested_at")
POSITIVE_COLUMNS = ("gross_tonnage", "draft_meters", "expected_duration_hrs")


def row_rules(lengths=config.RAW_EVENT_LENGTHS, not_null=NOT_NULL_COLUMNS) -> list[tuple[str, Column]]:
    """(rule name, column true when a row breaks it) for the per-row rules."""
    rules: list[tuple[str, Column]] = [(f"not_null:{c}", F.col(c).isNull()) for c in not_null]
    rules += [
        ("accepted:event_type", F.col("event_type").isNotNull() & ~F.col("event_type").isin(*config.EVENT_TYPES)),
        ("accepted:cargo_type", F.col("cargo_type").isNotNull() & ~F.col("cargo_type").isin(*config.CARGO_TYPES)),
    ]
    rules += [(f"positive:{c}", F.col(c).isNotNull() & (F.col(c) <= 0)) for c in POSITIVE_COLUMNS]
    rules += [(f"length:{c}", F.coalesce(F.length(F.col(c)) > n, F.lit(False))) for c, n in lengths]
    return rules


def raw_event_violations(rows: DataFrame, ports: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(event_id, ingested_at, rule) for every row and rule a write of `rows` breaks.

    `existing` is the table being written to; an id already stored there
    also breaks uniqueness.
    """
    rules = row_rules(not_null=[c for c in NOT_NULL_COLUMNS if c in rows.columns])
    rules = [(n, c) for n, c in rules if n.split(":")[1] in rows.columns]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    per_row = rows.select("event_id", "ingested_at", F.explode(broken).alias("rule"))

    ids = rows.filter(F.col("event_id").isNotNull()).select("event_id")
    if existing is not None:
        ids = ids.unionByName(existing.select("event_id"))
    dup_ids = ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("event_id")
    dups = rows.join(dup_ids, "event_id", "left_semi").select("event_id", "ingested_at",
                                                              F.lit("unique:event_id").alias("rule"))
    known = ports.select("port_code").filter(F.col("port_code").isNotNull())
    orphans = (rows.filter(F.col("port_code").isNotNull()).join(known, "port_code", "left_anti")
               .select("event_id", "ingested_at", F.lit("foreign_key:port_code").alias("rule")))
    return per_row.unionByName(dups).unionByName(orphans)


# Columns of the staged, stay and score tables that may be null.
OPTIONAL_COLUMNS = ("shipping_line", "departed_at", "actual_duration_hrs", "delay_hrs", "is_delayed",
                    "avg_wait_hours", "max_wait_hours", "berth_utilisation_pct")
# Maximum lengths of their strings, in characters.
STORED_LENGTHS = tuple((c, n) for c, n in config.RAW_EVENT_LENGTHS if c != "source")

def row_id(table_name: str) -> Column:
    """What identifies a row of a stored table: its event, or its port and UTC hour."""
    if table_name == "scores":
        return F.concat_ws(" ", "port_code", F.date_format("score_hour", "yyyy-MM-dd HH"))
    return F.col("event_id" if table_name == "staged_events" else "arrival_event_id")


def stored_violations(rows: DataFrame, table_name: str, ports: DataFrame | None = None) -> DataFrame:
    """(table_name, row_id, rule) for every rule of a stored table that `rows` break.

    NULL breaks only the not-null rules.  Port codes are looked up in `ports`, if given.
    """
    columns = [c for c in rows.columns if c in schemas.STORED_TABLES[table_name].fieldNames()]
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in columns if c not in OPTIONAL_COLUMNS]
    rules += [(f"length:{c}", F.coalesce(F.length(c) > n, F.lit(False))) for c, n in STORED_LENGTHS if c in columns]
    if "congestion_score" in columns:
        score = F.col("congestion_score")
        rules += [("range:congestion_score", F.coalesce((score < 0) | (score > 100), F.lit(False))),
                  ("accepted:congestion_level", not_accepted("congestion_level", LEVELS))]
    named = rows.withColumn("row_id", row_id(table_name))
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    found = named.select("row_id", F.explode(broken).alias("rule"))
    repeated = named.groupBy("row_id").count().where(F.col("row_id").isNotNull() & (F.col("count") > 1))
    found = found.unionByName(repeated.select("row_id", F.lit("unique:row_id").alias("rule")))
    if ports is not None:
        known = ports.select("port_code").where(F.col("port_code").isNotNull())
        orphans = named.where(F.col("port_code").isNotNull()).join(known, "port_code", "left_anti")
        found = found.unionByName(orphans.select("row_id", F.lit("foreign_key:port_code").alias("rule")))
    return found.distinct().select(F.lit(table_name).alias("table_name"), "row_id", "rule")
