"""Streaming tumbling one-hour arrival and departure counts per port.

The counts hang off the staging stream: each micro-batch's newly staged rows
(the first passing copy of each event id, so repeats never count twice) are
counted per port and UTC hour, and those per-batch counts are stored under
the batch id, so a replayed batch replaces its own counts.  The table is the
sum over batches, so an event counts however late it comes.  From time to time
the counts of all finished batches are summed into one base, so the number of
folders that a reader opens stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import time as tfn
from ..sources.tables import empty
from .sinks import BatchFolders

COUNTS_SCHEMA = T.StructType([
    T.StructField("port_code", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("arrivals", T.LongType()),
    T.StructField("departures", T.LongType()),
])


#: Batches after which their counts are summed into a new base.
BATCHES_PER_BASE = 16


class CountsHook:
    """after_write hook of a StagedSink that keeps per-batch hourly counts."""

    def __init__(self, spark: SparkSession, root: str, batches_per_base: int = BATCHES_PER_BASE):
        self.spark = spark
        self.batches_per_base = batches_per_base
        self.folders = BatchFolders(spark, root)
        # A base is stored under the first batch that it does not hold.
        self.bases = BatchFolders(spark, f"{root.rstrip('/')}/bases")

    def __call__(self, new_rows: DataFrame, batch_id: int) -> None:
        # The stream moves on only when a batch is finished, so all earlier ones are.
        if batch_id - self._base()[0] >= self.batches_per_base:
            self.bases.write(self._summed(batch_id), batch_id)
        counts = (new_rows.groupBy("port_code", tfn.utc_hour_floor(F.col("event_timestamp")).alias("window_start"))
                  .agg(F.count_if(F.col("event_type") == "ARRIVAL").alias("arrivals"),
                       F.count_if(F.col("event_type") == "DEPARTURE").alias("departures")))
        self.folders.write(counts, batch_id)

    def _base(self) -> tuple[int, str | None]:
        """The first batch that the newest base does not hold, and its folder."""
        return max(self.bases.batches(), default=(0, None))

    def _summed(self, until: int | None = None) -> DataFrame:
        """Counts of the batches before `until`, or of all."""
        first, base = self._base()
        paths = [path for batch, path in self.folders.batches(first) if until is None or batch < until]
        paths += [base] if base else []
        rows = self.spark.read.schema(COUNTS_SCHEMA).parquet(*paths) if paths else empty(self.spark, COUNTS_SCHEMA)
        return (rows.groupBy("port_code", "window_start")
                .agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")))

    def table(self) -> DataFrame:
        return self._summed().filter((F.col("arrivals") + F.col("departures")) > 0)
