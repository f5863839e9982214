"""Reading the landed input tables.

Every landed table is a Parquet dataset named after the table inside one data
folder. Readers select only the columns a job needs so the scan prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "crawl_lines", "news_landed", "news_history", "video_landed",
    "watch_channels", "trend_points", "vocab", "topic_seeds",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
