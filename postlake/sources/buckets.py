"""Tables in buckets, of which a merge rewrites only those that it touches.

A table's rows lie in one folder per bucket. A merge reads the buckets of its new
rows, writes them anew into a folder of its own, and then adds a line for each to
the table's list of files; the latest line of a bucket counts. So all other
buckets stay as they are, a merge that fails halfway changes nothing, and a
DataFrame read before a merge stays valid after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"
FILES = "step long, bucket string, folder string"


def id_bucket(key: str | Column = "id") -> Column:
    """Buckets of post ids by their length and first three digits. Ids grow with
    time, so newly fetched posts lie in few buckets; in ids of 19 digits, each
    spans about a month."""
    text = F.col(key) if isinstance(key, str) else key
    return F.when(text.rlike(r"^[0-9]+\z"), F.concat_ws("-", F.length(text).cast("string"), F.left(text, F.lit(3)))).otherwise("other")


class BucketedTable:
    """A table below ``path`` with rows of ``schema``. ``bucket`` computes a row's
    bucket, a text of letters, digits and '-'. An existing table is opened."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, bucket: Column):
        self.spark, self.path, self.schema, self.bucket = spark, path, schema, bucket
        spark.createDataFrame([], FILES).write.mode("ignore").parquet(f"{path}/files")

    def _listed(self) -> tuple[int, dict[str, str]]:
        """The last step and the folder that holds each bucket's current rows."""
        lines = self.spark.read.schema(FILES).parquet(f"{self.path}/files").groupBy("bucket").agg(F.max(F.struct("step", "folder")).alias("last")).collect()
        return max((line["last"]["step"] for line in lines), default=0), {line["bucket"]: line["last"]["folder"] for line in lines}

    def _rows(self, folders: dict[str, str]) -> DataFrame:
        paths = [f"{self.path}/{folder}/{BUCKET}={bucket}" for bucket, folder in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _touched(self, batch: DataFrame) -> list[str]:
        return [row[0] for row in batch.select(self.bucket).distinct().collect()]

    def files(self) -> dict[str, str]:
        """The folder of each bucket."""
        return self._listed()[1]

    def read(self) -> DataFrame:
        """All current rows."""
        return self._rows(self.files())

    def stored_beside(self, batch: DataFrame) -> DataFrame:
        """The current rows of all buckets that a batch touches."""
        touched = self._touched(batch)
        return self._rows({bucket: folder for bucket, folder in self.files().items() if bucket in touched})

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of the buckets that ``batch`` touches by
        ``combine(stored, batch)``, which must leave no bucket empty. One merge
        of a table runs at a time."""
        batch = batch.persist()
        (step, folders), touched = self._listed(), self._touched(batch)
        if touched:
            stored = self._rows({bucket: folder for bucket, folder in folders.items() if bucket in touched})
            merged = combine(stored, batch).select(*self.schema.names).withColumn(BUCKET, self.bucket)
            folder = f"rows-{uuid.uuid4().hex[:12]}"
            merged.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
            lines = self.spark.createDataFrame([(step + 1, bucket, folder) for bucket in touched], FILES)
            lines.coalesce(1).write.mode("append").parquet(f"{self.path}/files")
        batch.unpersist()
