"""Stored tables and published reports with swap-on-complete semantics.

A table lives under a root folder; every write goes to a new version folder
``v<millis>-<id>`` and becomes visible only once Spark has committed it
(its ``_SUCCESS`` marker exists). Readers take the newest committed version,
so a table changes only when its new version is complete, a failed write
leaves the previous version in place, and a job may read a table while
replacing it. Old versions are left for retention tooling to expire, unless
``remove_earlier`` takes away those that this process wrote.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hawkerlens.session import run_scoped_dir, shared_dir, warehouse_dir

_VERSION_PREFIX = "v"
_COMMIT_MARKER = "_SUCCESS"
# Quotes inside cells are doubled, as spreadsheets do; a backslash is plain text.
_REPORT_FORMAT = {"header": True, "escape": '"'}
# Table versions that this process wrote.
_written: list[str] = []
# Folders staged inside the current ``staged_until_done`` block.
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _COMMIT_MARKER)):
                out.append(status.getPath().toString())
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def replace_table(df: DataFrame, root: str, partitions: int | None = None) -> str:
    """Write ``df`` as the new version of the Parquet table at ``root``."""
    path = new_version_path(root)
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    _written.append(path)
    return path


def remove_earlier(spark: SparkSession, root: str) -> list[str]:
    """Remove the versions before the newest that this process wrote; returns those of other writers, which stay."""
    newest = latest_version(spark, root)
    for path in [p for p in _written if p.rsplit("/", 1)[0] == root.rstrip("/")]:
        if path.rsplit("/", 1)[1] != newest.rsplit("/", 1)[1]:
            _remove(spark, path)
            _written.remove(path)
    return committed_versions(spark, root)[:-1]


def _remove(spark: SparkSession, path: str) -> None:
    fs, folder = _fs(spark, path)
    if not fs.delete(folder, True):
        raise OSError(f"could not remove {path}")


def read_table(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """The newest committed version; an empty table of ``schema`` when none exists."""
    path = latest_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Replace the job table ``name`` in the session's warehouse and return its stored rows."""
    root = f"{warehouse_dir(df.sparkSession)}/{name}"
    replace_table(df, root)
    return read_table(df.sparkSession, root)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write rows that one run reads several times to the shared folder, and read them back."""
    path = run_scoped_dir(shared_dir(df.sparkSession), label)
    if (folders := _staged.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged_until_done(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what was staged inside the block; its results must be stored by then."""
    folders: list[str] = []
    outer = _staged.set(folders)
    try:
        yield
    finally:
        _staged.reset(outer)
        for path in folders:
            fs, folder = _fs(spark, path)
            if fs.exists(folder):
                _remove(spark, path)


def append_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's rows as ``batch=<id>`` under ``root``.

    Replaying the same batch id overwrites only that batch's folder, so a
    retried micro-batch never duplicates rows.
    """
    path = f"{root.rstrip('/')}/batch={int(batch_id):012d}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: StructType | str, after: int = -1) -> DataFrame:
    """The appended micro-batches of a table with ids above ``after`` (empty when there are none)."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*") \
        .filter(F.col("batch") > after).drop("batch")


def write_report(df: DataFrame, root: str) -> str:
    """Publish a report as CSV with a header row, replacing the whole report.

    Row order is kept: a globally sorted frame is written as ordered parts.
    An empty frame gives a report with the header only.
    """
    path = new_version_path(root)
    df.write.mode("errorifexists").options(**_REPORT_FORMAT).options(
        emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def read_report(spark: SparkSession, root: str, schema: StructType | str,
                blank_as_empty: bool = True) -> DataFrame:
    """Read the latest published report back as typed rows (empty if none).

    Like a spreadsheet, a report does not tell NULL from '': with
    ``blank_as_empty`` blank text cells read back as '' (other types as NULL).
    """
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).options(**_REPORT_FORMAT).option("multiLine", True).csv(path)
    if blank_as_empty:
        df = df.select(*[F.coalesce(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
                         if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
                         for f in df.schema.fields])
    return df
