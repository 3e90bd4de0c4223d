"""Atomic commits of Parquet folders on any Hadoop-compatible file system.

Spark writes a folder's files task by task, so a job that dies half-way leaves a partial folder.
Both helpers here write into a hidden staging folder (names starting with ``_`` are skipped by
Spark's file listing) and make it visible with one folder rename, which is atomic on HDFS and
local file systems. A reader therefore sees a batch or version completely or not at all.

* ``BatchStore``: a table that grows by committed batches (``<path>/batch=<name>/``). Appending
  never rewrites what is stored, so a plan can read the table while new batches are added.
* ``VersionedTables``: a set of tables replaced together; each publish commits a new version
  folder holding all of them, and readers take the highest committed version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible entries of a folder (hidden ``_``/``.`` names excluded)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def commit_folder(spark: SparkSession, df: DataFrame, target: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as Parquet to ``target`` atomically; False if ``target`` already exists.

    A failed rename raises, so that callers never take a lost batch for a committed one.
    """
    parent = target.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs, hstaging = _fs(spark, staging)
    _, htarget = _fs(spark, target)
    if fs.exists(htarget):
        fs.delete(hstaging, True)
        return False
    if not fs.rename(hstaging, htarget):
        fs.delete(hstaging, True)
        if not fs.exists(htarget):
            raise OSError(f"could not rename {staging} to {target}")
        return False
    return True


class BatchStore:
    """A table of atomically committed batches under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batches(self) -> list[str]:
        return [n.split("=", 1)[1] for n in list_names(self.spark, self.path) if n.startswith("batch=")]

    def read(self, names: list[str] | None = None) -> DataFrame:
        """Committed rows with the declared columns, of all batches or of the ``names`` given; an
        absent or empty store is an empty table."""
        names = self.batches() if names is None else names
        if not names:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/batch={n}" for n in names]
        df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return df.select(*self.schema.fieldNames())

    def commit(self, df: DataFrame, name: str) -> bool:
        """Commit ``df`` as batch ``name``; a batch already committed is left unchanged (False)."""
        return commit_folder(self.spark, df.select(*self.schema.fieldNames()), f"{self.path}/batch={name}")


class VersionedTables:
    """Tables replaced together by committing numbered version folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_names(self.spark, self.path) if n.startswith("v="))

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def location(self, name: str, version: int | None = None) -> str:
        version = self.current() if version is None else version
        if version is None:
            raise FileNotFoundError(f"nothing is published under {self.path}")
        return f"{self.path}/v={version:08d}/{name}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.location(name, version))

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write every table into a staging folder, then commit them as the next version."""
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{staging}/{name}")
        version = (self.current() or 0) + 1
        fs, hstaging = _fs(self.spark, staging)
        _, htarget = _fs(self.spark, f"{self.path}/v={version:08d}")
        if fs.exists(htarget) or not fs.rename(hstaging, htarget):
            fs.delete(hstaging, True)
            raise RuntimeError(f"version {version} of {self.path} was published concurrently")
        return version
