"""Loading the archive tables from a folder of Parquet files.

An archive folder holds one Parquet dataset per table, named
``<table>.parquet``. Only the columns a job selects are read: Parquet column
pruning and filter pushdown apply to every table loaded here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.session import ensure_utc

ARCHIVE_TABLES = (
    "search_collections",
    "page_log",
    "raw_posts",
    "raw_users",
    "raw_places",
    "raw_media",
    "raw_polls",
    "raw_included",
    "count_pages",
    "cohort_lists",
    "flat_exports",
    "flat_exports_late",
    "valence_lexicon",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one archive table."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


class Archive:
    """Lazy accessors for the tables of one archive folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = ensure_utc(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ARCHIVE_TABLES:
            return self.table(name)
        raise AttributeError(name)
