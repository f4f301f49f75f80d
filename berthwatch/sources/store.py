"""Named tables that any process can open, changed together or not at all.

A store is one folder.  Each table is cut into parts (by day, for most tables), and
the newest commit record names the folders that make up each part of every table.  A
change writes new folders for the parts that it touches and then one new record, so

* other processes open the tables by name, without building anything;
* parts without a change are never written again;
* a change that stops half-way leaves the old tables current, whatever it wrote; and
* all tables always stem from the same change.

The parts are partitions to Spark: a filter on a table's `part` column skips folders.
One process changes a store at a time; a second one fails at its commit.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import CODEC, conform, empty, gathered

PART = "part"
#: Folders of one part after which they are written anew as one.
MOST_FOLDERS = 8
#: Keys that two tables share up to which their 64-bit hashes are sent to every executor.
MOST_SHARED = 4_000_000


@dataclass(frozen=True)
class StoredTable:
    """A table's name, columns and the part that each row belongs to.

    Columns in `stamped` hold the same value in every row.  It is kept in the commit
    record and filled in on reading, so a new stamp rewrites no row.  Columns in
    `derived` follow from the others; they are computed on reading and never stored.
    `violations` lists the rules that given rows break; a write of such rows can be refused.
    """

    name: str
    schema: T.StructType
    part: Callable[[], Column]
    stamped: tuple[str, ...] = ()
    derived: Callable[[], dict[str, Column]] = field(default=dict, compare=False)
    violations: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)

    def part_of_row(self) -> Column:
        return F.coalesce(self.part().cast("string"), F.lit("none"))


class BrokenRules(ValueError):
    """Rows that break a rule of their table."""


class ConcurrentChange(RuntimeError):
    """Another process committed first."""


class TableStore:
    """Tables below one root folder, as the newest commit record names them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def names_in(self, path: str) -> list[str]:
        folder = self._path(path)
        fs = folder.getFileSystem(self._conf)
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def record(self) -> dict:
        """The newest commit: its number, notes, and the parts and stamps of each table."""
        commits = [n for n in self.names_in(f"{self.root}/_commits") if n.endswith(".json") and not n.startswith(".")]
        if not commits:
            return {"number": 0, "notes": {}, "tables": {}}
        path = self._path(f"{self.root}/_commits/{commits[-1]}")
        stream = path.getFileSystem(self._conf).open(path)
        try:
            return json.loads(bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)))
        finally:
            stream.close()

    def publish(self, record: dict) -> None:
        """Make a record the newest one; fails if its number is taken."""
        name = f"{record['number']:012d}.json"
        draft, final = (self._path(f"{self.root}/_commits/{n}") for n in (f".{name}-{uuid.uuid4().hex}", name))
        stream = draft.getFileSystem(self._conf).create(draft, False)
        stream.write(json.dumps(record).encode())
        stream.close()
        if name in self.names_in(f"{self.root}/_commits"):
            raise ConcurrentChange(f"commit {record['number']} exists")
        if not draft.getFileSystem(self._conf).rename(draft, final):
            raise ConcurrentChange(f"commit {record['number']} could not be published")

    def exists(self, table: StoredTable) -> bool:
        return table.name in self.record()["tables"]

    def read(self, table: StoredTable, with_part: bool = False) -> DataFrame:
        """A table as the newest commit has it; empty if it was never written."""
        return self.read_from(self.record(), table, with_part)

    def read_from(self, record: dict, table: StoredTable, with_part: bool = False) -> DataFrame:
        """A table as a given commit has it."""
        entry = record["tables"].get(table.name, {"parts": {}, "stamps": {}})
        folders = [f"{self.root}/{table.name}/{folder}" for part in entry["parts"].values() for folder in part]
        schema = T.StructType([*table.schema.fields, T.StructField(PART, T.StringType())])
        if not folders:
            rows = empty(self.spark, schema)
        else:
            rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table.name}").parquet(*folders)
        stamps = {c: F.lit(entry["stamps"].get(c)).cast(table.schema[c].dataType) for c in table.stamped}
        return rows.withColumns(stamps | table.derived()).select(*table.schema.fieldNames(), *[PART] * with_part)

    def change(self) -> "Change":
        return Change(self)


class Change:
    """New parts of some tables, invisible to others until `commit`."""

    def __init__(self, store: TableStore):
        self.store = store
        self.base = store.record()
        self.record = copy.deepcopy(self.base)
        self.run = uuid.uuid4().hex[:12]
        self._writes = 0

    def read(self, table: StoredTable, with_part: bool = False) -> DataFrame:
        """A table with what this change has written so far."""
        return self.store.read_from(self.record, table, with_part)

    def parts(self, table: StoredTable) -> list[str]:
        """The parts that a table has, in order."""
        return sorted(self.record["tables"].get(table.name, {"parts": {}})["parts"])

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result, so that it is computed once, and read it back."""
        self._writes += 1
        path = f"{self.store.root}/_work/{self.run}-{self._writes}-{label}"
        rows.write.option("compression", CODEC).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def without(self, rows: DataFrame, other: DataFrame, keys: list[str], shared: DataFrame | None = None,
                most_shared: int = MOST_SHARED) -> DataFrame:
        """Rows whose key `other` does not hold.

        Keys are compared by their hashes first, and only rows whose hash occurs on both
        sides are shuffled whole.  `shared` holds these hashes, if they are known already.
        Both tables are read several times, so they should be scans or cheap to compute.
        """
        hashed, others = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (rows, other.select(*keys)))
        if shared is None:
            shared = self.keep(hashed.select("_hash").join(others.select("_hash"), "_hash", "left_semi").distinct(), "shared-keys")
        if shared.count() > most_shared:
            return rows.join(other.select(*keys), keys, "left_anti").select(*rows.columns)
        shared = F.broadcast(shared)
        alone = hashed.join(shared, "_hash", "left_anti").select(*rows.columns)
        met = hashed.join(shared, "_hash", "left_semi").join(others.join(shared, "_hash", "left_semi"), keys, "left_anti")
        return alone.unionByName(met.select(*rows.columns))

    def _write(self, table: StoredTable, rows: DataFrame, strict: bool, scanned: bool = False) -> dict[str, str]:
        """Write rows to a new folder; returns the folder of each part.

        `scanned` rows are cheap to read twice, and are shuffled only if their files would be small.
        """
        self._writes += 1
        folder = f"run={self.run}-{self._writes}"
        path = f"{self.store.root}/{table.name}/{folder}"
        dated = conform(rows, table.schema).withColumn(PART, table.part_of_row()).drop(*table.stamped, *table.derived())
        dealt = gathered(dated, PART) if scanned else dated.hint("rebalance", PART)
        dealt.write.option("compression", CODEC).partitionBy(PART).parquet(path)
        if strict and table.violations is not None:
            written = conform(dated.sparkSession.read.schema(table.schema).parquet(path).withColumns(
                {c: F.lit(0).cast("timestamp") for c in table.stamped} | table.derived()), table.schema)
            broken = table.violations(written).take(3)
            if broken:
                raise BrokenRules(f"{table.name} is left as it was: {', '.join(map(str, broken))}")
        return {name.split("=", 1)[1]: f"{folder}/{name}" for name in self.store.names_in(path) if name.startswith(f"{PART}=")}

    def _entry(self, table: StoredTable) -> dict:
        return self.record["tables"].setdefault(table.name, {"parts": {}, "stamps": {}})

    def stamp(self, table: StoredTable, **stamps) -> None:
        """Give every row of a table the same value in its stamped columns."""
        self._entry(table)["stamps"] |= {c: str(v) for c, v in stamps.items()}

    def append(self, table: StoredTable, rows: DataFrame, strict: bool = False, scanned: bool = False) -> None:
        """Add rows; their parts keep their present folders unless these have become many."""
        parts = self._entry(table)["parts"]
        for part, folder in self._write(table, rows, strict, scanned).items():
            parts.setdefault(part, []).append(folder)
        crowded = [part for part, folders in parts.items() if len(folders) > MOST_FOLDERS]
        if crowded:
            self.replace(table, self.read(table, with_part=True).where(F.col(PART).isin(crowded)), crowded)

    def replace(self, table: StoredTable, rows: DataFrame, only: Iterable[str] | None = None, strict: bool = False,
                scanned: bool = False) -> None:
        """Put rows in place of the parts in `only`, or of the whole table."""
        parts = self._entry(table)["parts"]
        written = self._write(table, rows, strict, scanned)
        for part in list(parts) if only is None else only:
            parts.pop(part, None)
        parts |= {part: [folder] for part, folder in written.items()}

    def upsert(self, table: StoredTable, rows: DataFrame, keys: list[str], strict: bool = False) -> None:
        """Replace the stored rows that share a key with `rows`, and add the others.

        `rows` is read several times, so it should be a stored table.  Only parts
        that hold a replaced row are written anew; the rest of `rows` is appended.
        """
        stored = self.read(table, with_part=True)
        found = self.keep(stored.select(F.xxhash64(*keys).alias("_hash"), PART)
                          .join(rows.select(F.xxhash64(*keys).alias("_hash")), "_hash", "left_semi").distinct(), "replaced")
        old = [r[0] for r in found.select(PART).distinct().collect()]
        own = table.part_of_row()
        if old:
            kept = self.without(stored.where(F.col(PART).isin(old)).drop(PART), rows, keys, found.select("_hash").distinct())
            self.replace(table, kept.unionByName(rows.where(own.isin(old)).select(*kept.columns)), old, strict,
                         scanned=found.count() <= MOST_SHARED)
        rest = rows.where(~own.isin(old)) if old else rows
        self.append(table, rest, strict, scanned=True)

    def commit(self, **notes) -> dict:
        """Make everything written the current state of all tables, with notes about the change."""
        self.record |= {"number": self.base["number"] + 1, "notes": self.base["notes"] | notes}
        self.store.publish(self.record)
        return self.record
