"""Writing and publishing lake tables as plain Parquet folders.

A lake is a root folder with one sub-folder per table. Month-partitioned
tables use ``source_month=yyyy-MM`` sub-folders and are rewritten with
dynamic partition overwrite, so a write touches only the months its rows
carry. Tables that must change in one step (a merged warehouse table, for
instance) are written as numbered versions and read through
:func:`read_current`.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from meterlake import workspace

_VERSION = re.compile(r"^v=(\d+)-[0-9a-f]+$")


class Lake:
    """Paths of one lake rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Lake":
        """A new, empty lake under the session's shared folder."""
        return cls(spark, workspace.new_dir(spark, name))

    @classmethod
    def open(cls, spark: SparkSession, name: str, root: str | None = None) -> "Lake":
        """The lake at ``root``, with what earlier runs left there, or a fresh one."""
        return cls(spark, root) if root else cls.fresh(spark, name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing whatever ``path`` held before."""
    df.write.mode("overwrite").parquet(path)


def gathered_by_month(df: DataFrame) -> DataFrame:
    """``df`` dealt so that few tasks hold rows of one month.

    A month then gets few files, however many shuffle partitions ``df`` had;
    adaptive execution splits a large month over several tasks.
    """
    return df.hint("rebalance", "source_month")


def write_partitioned(df: DataFrame, path: str, *columns: str) -> None:
    """Replace exactly the partitions (by ``source_month`` unless told) that ``df`` has rows for.

    An empty ``df`` writes nothing, so an earlier partition is never replaced
    by an empty one.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(columns or ["source_month"]))
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by a job, or an empty frame when nothing was written.

    A partitioned job whose every partition failed writes no folder at all.
    The schema binds column types, including the partition column's.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system, qualified path and JVM view for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = filesystem(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Complete versions of ``table`` as (number, folder name), oldest first."""
    fs, hpath, jvm = filesystem(spark, table)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m.group(1)), name))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> int | None:
    """The newest fully written version number of a versioned table, or None."""
    versions = _versions(spark, table)
    return versions[-1][0] if versions else None


def write_version(df: DataFrame, table: str, version: int | None = None) -> int:
    """Write ``df`` as the next (or the given) version of ``table`` and return its number.

    Each write goes to a folder of its own that did not exist before; a
    version becomes visible only once Spark's job commit has written its
    ``_SUCCESS`` marker. Readers therefore switch from the old contents to the
    new ones in one step and never see a half-written table, and a retried
    write never has to remove anything.
    """
    spark = df.sparkSession
    if version is None:
        latest = current_version(spark, table)
        version = 0 if latest is None else latest + 1
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/v={version}-{uuid.uuid4().hex[:8]}")
    return version


def current_path(spark: SparkSession, table: str) -> str:
    """Folder of the newest complete version of ``table``."""
    versions = _versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no complete version of {table}")
    return f"{table.rstrip('/')}/{versions[-1][1]}"


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Contents of the newest complete version of ``table``."""
    return read_parquet(spark, current_path(spark, table), schema)


def store_named(df: DataFrame, table: str, name: str) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and let the catalog's ``name`` point to it.

    A name that exists is moved to the new version in one step.
    """
    spark = df.sparkSession
    write_version(df, table)
    location = current_path(spark, table)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    return spark.table(name)
