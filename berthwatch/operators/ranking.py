"""Row numbers within groups that stay balanced when one group is huge.

A plain `row_number()` window sends each group to a single task, so one
vessel-port pair holding a large share of all events would serialise the
job on one core.  Groups that may be that large are found first, by counting
rows per hash value.  Each of them is split into buckets of its ordering
column (for events, the hour of the event), rows are numbered within
(group, bucket), and every bucket is shifted by the sizes of the group's
earlier buckets.  The only window over a whole group runs on one row per
(group, bucket) — at most one per hour of history — and the bucketed window
and the join back share one hash partitioning on (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Hash values that groups are counted by, and rows of one value that a task takes whole.
HASH_VALUES, MOST_ROWS = 16_384, 1_000_000


def hash_value(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_VALUES)).cast("int")


def large_groups(df: DataFrame, keys: Sequence[str], most_rows: int = MOST_ROWS) -> list[int]:
    """Hash values of the groups that may hold more than `most_rows` rows."""
    counts = df.groupBy(hash_value(keys).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return [r[0] for r in counts.where(F.col("rows") > most_rows).select("value").collect()]


def group_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str,
                     together: Sequence[str] | None = None, large: list[int] | None = None) -> DataFrame:
    """Add `out`: 1, 2, ... within each group of `keys` by `order`.

    `bucket` must be non-decreasing in `order` within a group (for example
    the hour of a timestamp that leads `order`), and `order` must be a total
    order within a group, ending with a unique column.  Keys must be non-null.

    Rows are shuffled by `together`, some of the keys, so that grouping the result
    by these and more columns needs no second shuffle.  `large` holds the
    `large_groups` of `together`, if they are known already.
    """
    together = together or keys
    large = large_groups(df, together) if large is None else large
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).alias(out)
    if not large:
        return df.repartition(*together).select("*", number)
    is_large = hash_value(together).isin(large)
    split = _split_row_number(df.where(is_large), keys, order, bucket, out)
    return df.where(~is_large).repartition(*together).select("*", number).unionByName(split.select(*df.columns, out))


def _split_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str) -> DataFrame:
    """`group_row_number` by buckets, for groups of any size."""
    keyed = df.withColumn("_bucket", bucket)
    part = [*keys, "_bucket"]
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    sizes = keyed.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, part)
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_bucket", "_local", "_offset"))


def group_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                      value: str, out: str, next_col: str | None = None, next_of: str | None = None) -> DataFrame:
    """Add `out`: the running sum of `value` within each group of `keys` by `order`.

    Split like `group_row_number`: sums run within (group, bucket) and are
    shifted by the totals of the group's earlier buckets.  With `next_col`,
    also add the following row's `next_of` within the group (NULL on the
    group's last row), taking it from the next non-empty bucket where needed.
    """
    keyed = df.withColumn("_bucket", bucket)
    part = [*keys, "_bucket"]
    local_w = Window.partitionBy(*part).orderBy(*order)
    local = keyed.withColumn("_local", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, 0)))
    if next_col is not None:
        local = local.withColumn("_next_local", F.lead(next_of).over(local_w))
    totals = keyed.groupBy(*part).agg(F.sum(value).alias("_total"), F.min(next_of or value).alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = totals.select(
        *part,
        F.coalesce(F.sum("_total").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(by_bucket).alias("_next_bucket_first"))
    joined = local.join(offsets, part).withColumn(out, F.col("_local") + F.col("_offset"))
    if next_col is not None:
        joined = joined.withColumn(next_col, F.coalesce(F.col("_next_local"), F.col("_next_bucket_first")))
    return joined.drop("_bucket", "_local", "_offset", "_next_local", "_next_bucket_first")


def group_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               carried: Sequence[str], out: str) -> DataFrame:
    """Add `out`: a struct of the following row's `order` and `carried` columns within each group.

    Split like `group_row_number`: the last row of a bucket takes the first row of the
    group's next bucket.  NULL on a group's last row.
    """
    keyed = df.withColumns({"_bucket": bucket, "_row": F.struct(*order, *carried)})
    part = [*keys, "_bucket"]
    local = keyed.withColumn("_next", F.lead("_row").over(Window.partitionBy(*part).orderBy(*order)))
    firsts = keyed.groupBy(*part).agg(F.min("_row").alias("_first"))
    later = firsts.select(*part, F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_later"))
    return (local.join(later, part).withColumn(out, F.coalesce("_next", "_later"))
            .drop("_bucket", "_row", "_next", "_later"))
