"""The three stored models — staged events, stays and hourly scores — built in
dependency order, each written to the warehouse before the next reads it.

Writing each layer cuts the lineage (a lost executor recomputes from the
stored table, not from raw events) and lets every later step scan only the
columns and partitions it needs.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__, config, schemas
from ..functions import time as tfn
from ..operators import scoring, staging, stays
from ..session import configure, new_run_dir, shared_dir
from ..sources.tables import Warehouse, gathered, scan_table, source_path

STAGED = "staged_events"
STAYS = "stays"
SCORES = "scores"


def write_staged(wh: Warehouse, staged: DataFrame) -> DataFrame:
    # Small tables are shuffled, so that not every task writes a small file into every
    # date.  Large ones are not: their files are large enough without it.
    return wh.write(gathered(staged, "event_date"), STAGED, partition_by=["event_date"],
                    schema=schemas.STAGED_EVENTS)


def write_stays(wh: Warehouse, stays_df: DataFrame) -> DataFrame:
    return wh.write(stays_df, STAYS, schema=schemas.STAYS)


def write_scores(wh: Warehouse, scores: DataFrame) -> DataFrame:
    dated = scores.withColumn("score_date", tfn.utc_date(F.col("score_hour"))).drop("score_id").hint("rebalance", "score_date")
    return wh.write(dated.withColumn("score_id", scoring.score_id()), SCORES, partition_by=["score_date"], schema=schemas.SCORES)


class CongestionModel:
    """Raw events and ports at one run time, with their models built on demand."""

    def __init__(self, spark: SparkSession, raw: DataFrame, ports: DataFrame,
                 as_of: datetime = config.DEFAULT_AS_OF, warehouse: Warehouse | None = None,
                 tz: str = config.LOCAL_TZ, shared: Warehouse | None = None):
        """The models go to `warehouse`, unless `shared` is given: what that holds is read, not built."""
        configure(spark)
        self.spark = spark
        self.raw = raw
        self.ports = ports
        self.as_of = tfn.as_utc(as_of)
        self.tz = tz
        self.warehouse = warehouse or Warehouse(spark, new_run_dir(spark, "models"))
        self.tables = shared or self.warehouse
        self.reuse = shared is not None

    def _stored(self, name: str, schema: T.StructType) -> DataFrame | None:
        return self.tables.read(name, schema) if self.reuse and self.tables.exists(name) else None

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str,
                    as_of: datetime = config.DEFAULT_AS_OF, **kwargs) -> "CongestionModel":
        configure(spark)
        return cls(spark, scan_table(spark, source_dir, "vessel_events"),
                   scan_table(spark, source_dir, "ports"), as_of, **kwargs)

    @cached_property
    def loaded_raw(self) -> DataFrame:
        """Raw rows loaded by the run time."""
        return staging.loaded_by(self.raw, self.as_of)

    @cached_property
    def staged(self) -> DataFrame:
        found = self._stored(STAGED, schemas.STAGED_EVENTS)
        return found if found is not None else write_staged(self.tables, staging.stage_events(self.raw, self.as_of, self.tz))

    @cached_property
    def stays(self) -> DataFrame:
        found = self._stored(STAYS, schemas.STAYS)
        return found if found is not None else write_stays(self.tables, stays.build_stays(self.staged, self.as_of))

    @cached_property
    def score_inputs(self) -> DataFrame:
        return scoring.score_inputs(self.staged, self.stays, self.ports, self.as_of)

    @cached_property
    def scores(self) -> DataFrame:
        found = self._stored(SCORES, schemas.SCORES)
        if found is not None:
            return found
        return write_scores(self.tables, scoring.scores_from_inputs(self.score_inputs, self.as_of))

    @cached_property
    def scores_by_date(self) -> DataFrame:
        """The stored scores with their date partition column, for pruned time-sliced reads."""
        self.scores
        return self.tables.read(SCORES, schemas.SCORES, keep=[T.StructField("score_date", T.DateType())])

    @cached_property
    def grid_start(self):
        return scoring.grid_start(self.staged)

    @cached_property
    def grid(self) -> DataFrame:
        return scoring.score_grid(self.ports, self.grid_start, self.as_of)


# Models opened by this process, by session, folder of stored tables and run time.
_OPENED: dict[tuple, CongestionModel] = {}
# Part of the folder names; a new one makes every job build its models anew.
_generation = ""


def _fingerprint(spark: SparkSession, source_dir: str) -> list[tuple]:
    """What tells one state of the source tables from another: size, number of files and time of each."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in ("vessel_events", "ports"):
        path = jvm.org.apache.hadoop.fs.Path(source_path(source_dir, name))
        fs = path.getFileSystem(conf)
        whole = fs.getContentSummary(path)
        parts.append((str(path), whole.getLength(), whole.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return parts


def models_for(spark: SparkSession, source_dir: str, as_of: datetime = config.DEFAULT_AS_OF,
               rebuild: bool = False) -> CongestionModel:
    """Models of a source folder at a run time.

    Their tables lie in a folder of the shared folder that is named for the state of
    the source tables and the run time, so any process with the same shared folder
    reads what an earlier one stored, the way a dashboard uses the tables of the last
    refresh.  `rebuild` builds and stores them anew.
    """
    configure(spark)
    as_of = tfn.as_utc(as_of)
    state = repr((_fingerprint(spark, source_dir), as_of, __version__, _generation))
    root = f"{shared_dir(spark)}/berthwatch/models-{hashlib.sha256(state.encode()).hexdigest()[:24]}"
    key = (id(spark), root)
    if rebuild or key not in _OPENED:
        _OPENED[key] = CongestionModel.from_source(spark, source_dir, as_of, shared=Warehouse(spark, root))
        _OPENED[key].reuse = not rebuild
    return _OPENED[key]


def forget_stored_models() -> None:
    """Make this process build the models of its next jobs anew."""
    global _generation
    _OPENED.clear()
    _generation = uuid.uuid4().hex
