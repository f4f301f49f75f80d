"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Rows that one task numbers, on average.
ROWS_PER_PART = 200_000


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str, count: int) -> DataFrame:
    """Number the rows of each group from 0, in a fixed but arbitrary order.

    A group is split into parts by a hash of the `order` columns; each part is
    numbered by itself and shifted by the sizes of the parts before it, so no
    task sees a whole group.  `count` is the number of rows.  Reads `rows`
    twice, so it should be a stored table.
    """
    parts = -(-count // ROWS_PER_PART) or 1
    rows = rows.withColumn("part_", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = rows.groupBy(*group, "part_").count()
    before = Window.partitionBy(*group).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*group, "part_", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift_"))
    own = F.row_number().over(Window.partitionBy(*group, "part_").orderBy(*order)) - 1
    return (rows.withColumn(name, own).join(shifts, [*group, "part_"])
            .withColumn(name, F.col(name) + F.col("shift_")).drop("part_", "shift_"))
