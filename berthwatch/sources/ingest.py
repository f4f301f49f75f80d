"""All-or-nothing ingestion of event batches into the raw event table.

A batch is accepted only if every row meets the raw table's rules and its
event ids appear neither twice in the batch nor among the rows of batches
accepted before it (or already stored).  Applied one batch at a time that is
a sequential process; here it is resolved for all batches at once:

* rule breaks and in-batch repeats are found with row predicates and grouped
  counts, refusing batches outright;
* the id rule is settled in rounds.  In each round every event id reports
  the earliest accepted and the earliest still-open batch that carries it
  (grouped minima, combined before the shuffle); an open batch carrying an
  id first accepted earlier is refused, and one that is the earliest open
  carrier of all its ids is accepted.  Rounds follow chains of batches
  sharing ids, which are short, and never pair batches up with each other.
  Only ids that several batches carry take part; a batch without such ids is
  accepted at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config, schemas
from ..operators.constraints import row_rules
from .defaults import apply_defaults
from .tables import Warehouse, conform

PAYLOAD_NOT_NULL = [f.name for f in schemas.EVENT_BATCH.fields if f.name != "shipping_line"]
PAYLOAD_LENGTHS = tuple((c, n) for c, n in config.RAW_EVENT_LENGTHS if c != "source")
RAW_EVENTS = "raw_events"


def batch_rule_failures(batches: DataFrame, ports: DataFrame, batch_col: str) -> DataFrame:
    """Batches with at least one row that breaks a row rule, an unknown port or a repeated id."""
    rules = row_rules(PAYLOAD_LENGTHS, PAYLOAD_NOT_NULL)
    broken = None
    for _, cond in rules:
        broken = cond if broken is None else broken | cond
    by_rules = batches.filter(broken).select(batch_col)
    known = ports.select("port_code").filter(F.col("port_code").isNotNull())
    by_port = batches.filter(F.col("port_code").isNotNull()).join(known, "port_code", "left_anti").select(batch_col)
    by_repeat = (batches.filter(F.col("event_id").isNotNull()).groupBy(batch_col, "event_id").count()
                 .filter(F.col("count") > 1).select(batch_col))
    return by_rules.unionByName(by_port).unionByName(by_repeat).distinct()


def resolve_batches(batches: DataFrame, ports: DataFrame, batch_col: str = "window_start",
                    stored_ids: DataFrame | None = None) -> DataFrame:
    """(batch, rows, accepted) for every batch, as applying them oldest first would decide.

    Every round decides at least the oldest open batch, however long the chain
    of batches that share ids.
    """
    spark = batches.sparkSession
    sizes = batches.groupBy(batch_col).agg(F.count(F.lit(1)).cast("int").alias("rows"))
    refused = batch_rule_failures(batches, ports, batch_col)
    if stored_ids is not None:
        clash = batches.join(stored_ids.select("event_id").distinct(), "event_id", "left_semi").select(batch_col)
        refused = refused.unionByName(clash).distinct()
    open_ids = batches.join(refused, batch_col, "left_anti").select("event_id", batch_col).distinct()
    shared = (open_ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("_batches"))
              .filter(F.col("_batches") > 1).select("event_id"))
    carriers = open_ids.join(shared, "event_id", "left_semi").checkpoint(eager=True)
    status = (sizes.join(refused.withColumn("_refused", F.lit(True)), batch_col, "left")
              .join(carriers.select(batch_col).distinct().withColumn("_shares", F.lit(True)), batch_col, "left")
              .select(batch_col, F.when(F.col("_refused"), F.lit("refused")).when(F.col("_shares"), F.lit("open"))
                      .otherwise(F.lit("accepted")).alias("status")))
    status = status.checkpoint(eager=True)
    left = status.filter(F.col("status") == "open").count()
    while left:
        marked = carriers.join(status, batch_col)
        per_id = marked.groupBy("event_id").agg(
            F.min(F.when(F.col("status") == "accepted", F.col(batch_col))).alias("_first_accepted"),
            F.min(F.when(F.col("status") != "refused", F.col(batch_col))).alias("_first_open"))
        open_rows = marked.filter(F.col("status") == "open").join(per_id, "event_id")
        per_batch = open_rows.groupBy(batch_col).agg(
            F.max(F.coalesce(F.col("_first_accepted") < F.col(batch_col), F.lit(False))).alias("_blocked"),
            F.min(F.col("_first_open") == F.col(batch_col)).alias("_first_everywhere"))
        decided = per_batch.select(batch_col, F.when(F.col("_blocked"), F.lit("refused"))
                                 .when(F.col("_first_everywhere"), F.lit("accepted")).alias("_new"))
        status = (status.join(decided, batch_col, "left")
                  .select(batch_col, F.coalesce(F.col("_new"), F.col("status")).alias("status"))
                  .checkpoint(eager=True))
        before, left = left, status.filter(F.col("status") == "open").count()
        if left == before:
            raise RuntimeError(f"{left} batches could not be decided")
    return (status.join(sizes, batch_col)
            .select(batch_col, "rows", (F.col("status") == "accepted").alias("accepted")))


def ingest_batches(warehouse: Warehouse, batches: DataFrame, ports: DataFrame,
                   batch_col: str = "window_start", load_time_col: str = "window_end",
                   source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """Append every accepted batch to the raw event table; returns (batch, rows, accepted).

    Accepted rows get the default source tag and their batch's load time;
    rows of refused batches are not written.
    """
    stored = warehouse.read_appended(RAW_EVENTS, schemas.RAW_EVENTS)
    outcome = resolve_batches(batches, ports, batch_col, stored_ids=stored)
    accepted = outcome.filter(F.col("accepted")).select(batch_col)
    rows = apply_defaults(batches.join(accepted, batch_col, "left_semi"), RAW_EVENTS,
                          F.col(load_time_col), source=F.lit(source))
    warehouse.append(conform(rows, schemas.RAW_EVENTS), RAW_EVENTS, schemas.RAW_EVENTS)
    return outcome
