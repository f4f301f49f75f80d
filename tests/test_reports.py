"""The forecast is closer to what came than a plain mean of the last week."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from berthwatch.functions import time as tfn
from berthwatch.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_of_the_last_week(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    then = jobs.AS_OF - dt.timedelta(days=1)
    forecast = jobs.occupancy_forecast(spark, source)
    ports = spark.read.parquet(f"{source}/ports.parquet").count()
    assert forecast.count() == 24 * ports and forecast.where("expected_vessels is null or expected_vessels < 0").isEmpty()
    known = jobs.active_vessels_per_hour(spark, source, then)
    plain = (known.where(F.col("score_hour") >= tfn.ts_lit(then - dt.timedelta(days=7)))
             .groupBy("port_code").agg(F.avg("active_vessels").alias("plain")))
    came = jobs.active_vessels_per_hour(spark, source)
    row = (forecast.join(came, ["port_code", "score_hour"]).join(plain, "port_code")
           .agg(F.count(F.lit(1)), F.avg(F.abs(F.col("active_vessels") - F.col("expected_vessels"))),
                F.avg(F.abs(F.col("active_vessels") - F.col("plain")))).first())
    assert row[0] == 24 * ports and row[1] < 0.7 * row[2]
