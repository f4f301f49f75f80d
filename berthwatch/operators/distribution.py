"""Score histogram in ten-point buckets with each bucket's share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact


def score_bucket(score, low: int = 0, high: int = 100, buckets: int = 10):
    """Bucket 0 below `low`, 1..buckets inside, buckets + 1 at or above `high`."""
    width = (high - low) // buckets
    return (F.when(score < low, F.lit(0))
            .when(score >= high, F.lit(buckets + 1))
            .otherwise(F.floor((score - F.lit(low)) / F.lit(width)).cast("int") + 1))


def score_distribution(scores: DataFrame, low: int = 0, high: int = 100, buckets: int = 10) -> DataFrame:
    """One row per non-empty bucket: bounds, observations and share in percent.

    The share's denominator is a window over the aggregated buckets, which
    are at most buckets + 2 rows.
    """
    width = (high - low) // buckets
    counts = (scores.groupBy(score_bucket(F.col("congestion_score"), low, high, buckets).alias("b"))
              .agg(F.count(F.lit(1)).alias("observations")))
    total = F.sum("observations").over(Window.partitionBy())
    return (counts.select(
                (F.col("b") * width - width + low).cast("int").alias("bucket_start"),
                (F.col("b") * width + low).cast("int").alias("bucket_end"),
                "observations",
                exact.scaled(exact.round_div(F.col("observations") * 1000, total), 1, 4).alias("share_pct"))
            .orderBy("bucket_start"))
