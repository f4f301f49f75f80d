"""Typed scans of source tables and a small layered table store.

A `Warehouse` keeps each model as a Parquet table below one root folder, the
way the staged, mart and snapshot layers are kept apart.  Writes go to a new
version folder and a table's current version is whatever its pointer file
names, so a model can be rebuilt from its own stored version without ever
overwriting a path that is being read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Typed scan of a source table with its declared schema."""
    schema = schema or schemas.SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(source_path(source_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast a DataFrame's columns to a declared schema, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


#: How stored tables are compressed: ids and names take about a third less room than with Spark's default.
CODEC = "zstd"
#: Mean rows that files of a partitioned table must reach for its rows to be written where they lie.
LEAST_ROWS = 5_000


def gathered(df: DataFrame, column: str, least_rows: int = LEAST_ROWS) -> DataFrame:
    """`df` as it should be written in one folder for each value of `column`.

    Every task writes a file for each value that it meets.  Only if these files would be
    small are the rows shuffled, so that each value comes to lie in a few tasks.  `df`
    is read for this, so it should be a scan or cheap to compute.
    """
    files = df.groupBy(F.spark_partition_id().alias("task"), column).agg(F.count(F.lit(1)).alias("rows"))
    mean = files.agg(F.avg("rows")).first()[0] or 0
    return df if mean >= least_rows else df.hint("rebalance", column)


class Warehouse:
    """Versioned Parquet tables below a root folder.

    Each write lands in a new folder `<root>/<name>/v-<time>-<id>`; the
    current version of a table is its newest folder holding a `_SUCCESS`
    marker.  Nothing is overwritten or removed, so a rebuild that reads the
    current version while writing the next one is safe, and a failed write
    never becomes current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def current_path(self, name: str) -> str | None:
        fs, jdir = self._fs(f"{self.root}/{name}")
        if not fs.exists(jdir):
            return None
        versions = sorted(
            (st.getPath().getName() for st in fs.listStatus(jdir) if st.isDirectory()),
            reverse=True,
        )
        for version in versions:
            if version.startswith("v-") and fs.exists(self._fs(f"{self.root}/{name}/{version}/_SUCCESS")[1]):
                return f"{self.root}/{name}/{version}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
              schema: T.StructType | None = None) -> DataFrame:
        """Store a new version of a table and return it read back from storage."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        out = df
        if schema is not None:
            extra = [F.col(c) for c in partition_by if c not in schema.fieldNames()]
            out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)
        writer = out.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{version}")
        return self.read(name, schema if schema is not None else out.schema)

    def read(self, name: str, schema: T.StructType | None = None,
             keep: Sequence[T.StructField] = ()) -> DataFrame:
        """The current version of a table, read with `schema` plus the `keep` columns.

        With a schema the read needs no inference, so an empty table (a
        version folder with no data files) reads as an empty DataFrame.
        """
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has not been written below {self.root}")
        if schema is None:
            return self.spark.read.parquet(path)
        full = T.StructType(list(schema.fields) + list(keep))
        df = self.spark.read.schema(full).parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in full.fields])

    def append(self, df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Add an increment to an append-only table and return the increment as stored."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        out = conform(df, schema) if schema is not None else df
        out.write.mode("errorifexists").option("compression", CODEC).parquet(path)
        return self.spark.read.schema(out.schema).parquet(path)

    def increments(self, name: str) -> list[str]:
        fs, jdir = self._fs(f"{self.root}/{name}")
        if not fs.exists(jdir):
            return []
        names = sorted(st.getPath().getName() for st in fs.listStatus(jdir) if st.isDirectory())
        return [f"{self.root}/{name}/{v}" for v in names
                if v.startswith("v-") and fs.exists(self._fs(f"{self.root}/{name}/{v}/_SUCCESS")[1])]

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """Every stored increment of an append-only table."""
        paths = self.increments(name)
        if not paths:
            return empty(self.spark, schema)
        return conform(self.spark.read.schema(schema).parquet(*paths), schema)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if not self.exists(name):
            return empty(self.spark, schema)
        return self.read(name, schema)
