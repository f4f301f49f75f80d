"""Loading the port dimension: defaults, rules and an all-or-nothing write."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions import time as tfn
from .defaults import apply_defaults
from .tables import Warehouse, conform, empty


def port_violations(ports: DataFrame) -> DataFrame:
    """(port_code, rule) for every broken rule of the dimension."""
    rules = [(f"not_null:{c}", F.col(c).isNull())
             for c in ("port_code", "port_name", "berth_count", "is_active", "updated_at")]
    rules.append(("positive:berth_count", F.col("berth_count").isNotNull() & (F.col("berth_count") <= 0)))
    rules += [(f"length:{c}", F.coalesce(F.length(F.col(c)) > n, F.lit(False))) for c, n in config.PORT_LENGTHS]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    per_row = ports.select("port_code", F.explode(broken).alias("rule"))
    dups = (ports.filter(F.col("port_code").isNotNull()).groupBy("port_code").count()
            .filter(F.col("count") > 1).select("port_code", F.lit("unique:port_code").alias("rule")))
    return per_row.unionByName(dups)


def load_ports(warehouse: Warehouse, ports: DataFrame, load_time: datetime) -> DataFrame:
    """Store the dimension if every row meets its rules; otherwise store nothing."""
    filled = conform(apply_defaults(ports, "ports", tfn.ts_lit(load_time)), schemas.PORTS)
    if port_violations(filled).limit(1).count() > 0:
        return empty(ports.sparkSession, schemas.PORTS)
    return warehouse.write(filled, "ports", schema=schemas.PORTS)
