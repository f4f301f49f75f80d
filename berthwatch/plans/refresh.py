"""Full refresh: rebuild the three models from scratch at one run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .models import CongestionModel

REFRESH_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def full_refresh(model: CongestionModel) -> DataFrame:
    """Write staged events, then stays, then scores; report the rows of each.

    Each model is written before the next one reads it, so the order of the
    writes is the order of the dependencies.
    """
    counts = []
    for name, table in (("staged_events", lambda: model.staged), ("stays", lambda: model.stays),
                        ("scores", lambda: model.scores)):
        counts.append((name, table().count()))
    return model.spark.createDataFrame(counts, REFRESH_SCHEMA)
