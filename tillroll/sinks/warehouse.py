"""A folder of Parquet tables with count-verified replaces, staged versions and
partition-scoped overwrites.

Each table lives under ``<root>/<name>``.  A plain replace overwrites the
folder; a versioned write makes a new version folder
(``<root>/<name>/v=<n>``) and readers take the newest complete one, so a
stopped write never leaves a half-written current table.  Overwrites of a
plain table are not atomic: a stopped replace leaves the folder to be
replaced by the rerun.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import LoadVerificationError

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_VERSION = re.compile(r"^v=(\d+)$")
# Files of bounded length can be shared out evenly among the tasks that read them.
ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class TableStats:
    table_name: str
    row_count: int
    columns: list[str]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none when it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``; none when it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()] if fs.exists(jpath) else []


def make_file(spark: SparkSession, path: str) -> None:
    """An empty file, whose name is the record."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, True).close()


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


class Warehouse:
    """Named Parquet tables under one root folder (a shared file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        # Current version folder and schema of tables versioned by this object.
        self._current: dict[str, tuple[str, object]] = {}

    # Paths -----------------------------------------------------------------

    def path(self, name: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"invalid table name: {name!r}")
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._current_path(name) is not None

    def _versions(self, name: str) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.path(name)):
            m = _VERSION.match(d)
            if m and _exists(self.spark, f"{self.path(name)}/{d}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _current_path(self, name: str) -> str | None:
        if name in self._current:
            return self._current[name][0]
        versions = self._versions(name)
        if versions:
            return f"{self.path(name)}/v={versions[-1]:09d}"
        if _exists(self.spark, f"{self.path(name)}/_SUCCESS"):
            return self.path(name)
        return None

    # Reads -----------------------------------------------------------------

    def read(self, name: str) -> DataFrame:
        if name in self._current:
            path, schema = self._current[name]
            return self.spark.read.schema(schema).parquet(path)
        current = self._current_path(name)
        if current is None:
            raise FileNotFoundError(f"table {name!r} has no stored rows under {self.root}")
        return self.spark.read.parquet(current)

    def stats(self, name: str) -> TableStats:
        df = self.read(name)
        return TableStats(name, df.count(), list(df.columns))

    # Writes ----------------------------------------------------------------

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Replace a table's rows and schema; return the stored row count.

        The written rows are counted while they are written and the stored
        table is counted again from storage; a difference raises
        LoadVerificationError.
        """
        obs = Observation(f"write_{name}")
        writer = (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
                  .option("maxRecordsPerFile", ROWS_PER_FILE))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._current.pop(name, None)  # the overwrite removed its versions
        expected = obs.get["rows"]
        stored = self.spark.read.parquet(self.path(name)).count()
        if stored != expected:
            raise LoadVerificationError(
                f"{name}: row_count is {stored}, written {expected}")
        return stored

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: str,
                             values: list | None = None) -> int:
        """Replace the partitions present in ``df``; others stay untouched.

        A stored partition of ``values`` for which ``df`` has no row is overwritten with no rows.
        Returns the number of rows written.
        """
        values = values or []
        obs = Observation(f"partitions_{name}")
        per_value = [F.count_if(F.col(partition_by) == F.lit(v)).alias(f"rows_{i}")
                     for i, v in enumerate(values)]
        (df.observe(obs, F.count(F.lit(1)).alias("rows"), *per_value).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
           .parquet(self.path(name)))
        written = obs.get
        stored = set(list_dirs(self.spark, self.path(name)))
        for i, value in enumerate(values):
            if written[f"rows_{i}"] == 0 and f"{partition_by}={value}" in stored:
                (df.drop(partition_by).limit(0).write.mode("overwrite")
                 .parquet(f"{self.path(name)}/{partition_by}={value}"))
        return written["rows"]

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def latest_version(self, name: str) -> int | None:
        """Number of the table's current version folder, None when it has none."""
        current = self._current_path(name)
        m = _VERSION.match(current.rsplit("/", 1)[-1]) if current else None
        return int(m.group(1)) if m else None

    def write_version(self, name: str, df: DataFrame, verify: bool = True,
                      version: int | None = None) -> int:
        """Write ``df`` as the table's next version (or as ``version``); earlier
        versions made by this object are then removed.  Returns the written (and,
        with ``verify``, re-counted) row count."""
        previous = self._current_path(name)
        if version is not None:
            nxt = version
        else:
            latest = self.latest_version(name)
            nxt = (latest + 1) if latest is not None else 1
        target = f"{self.path(name)}/v={nxt:09d}"
        obs = Observation(f"version_{name}_{nxt}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
        self._made.add(target)
        self._current[name] = (target, df.schema)
        expected = obs.get["rows"]
        stored = self.read(name).count() if verify else expected
        if stored != expected:
            raise LoadVerificationError(
                f"{name}: row_count is {stored}, written {expected}")
        if previous and previous in self._made and previous != target:
            _delete(self.spark, previous)
            self._made.discard(previous)
        return stored
