"""Running vectorised Python over the rows of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_BATCH = "1000"


def bounded_batches(spark: SparkSession) -> SparkSession:
    """Send at most a thousand rows at once to a Python worker, so that long
    texts fit in its memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """``df.mapInArrow`` with bounded batches."""
    bounded_batches(df.sparkSession)
    return df.mapInArrow(function, schema)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]

