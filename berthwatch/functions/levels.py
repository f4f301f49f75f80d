"""Congestion levels, dashboard colour bands and their SQL registrations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .. import config


def score_to_level(score: Column, cuts: Sequence[tuple[str, float]] = config.LEVEL_CUTS,
                   lowest: str = config.LOWEST_LEVEL) -> Column:
    """CRITICAL from 80, HIGH from 60, MODERATE from 40, else LOW; NULL gives LOW."""
    expr = None
    for level, bound in cuts:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(lowest))


# Dashboard colour steps per status panel: base colour, then (lower bound, colour).
STATUS_STEPS = {
    "score": ("green", ((40, "yellow"), (60, "orange"), (80, "red"))),
    "utilisation": ("green", ((70, "yellow"), (90, "red"))),
    "alerts": ("green", ((1, "red"),)),
    "avg_score": ("green", ((40, "yellow"), (70, "red"))),
    "delay_rate": ("green", ((30, "yellow"), (60, "red"))),
}


def status_band(value: Column, panel: str) -> Column:
    """Colour of the highest step the value reaches, steps inclusive; NULL stays NULL."""
    base, steps = STATUS_STEPS[panel]
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, colour in reversed(steps):
        expr = expr.when(value >= F.lit(bound), F.lit(colour))
    return expr.otherwise(F.lit(base))


def register_functions(spark: SparkSession) -> None:
    """Make score_to_level callable from Spark SQL as a temporary SQL function."""
    branches = " ".join(f"WHEN score >= {bound} THEN '{level}'" for level, bound in config.LEVEL_CUTS)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION score_to_level(score DECIMAL(12,2)) "
        f"RETURNS STRING RETURN CASE {branches} ELSE '{config.LOWEST_LEVEL}' END"
    )
