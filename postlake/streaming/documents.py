"""Wide post rows from whole page documents, as they arrive.

A downloader lands each response body under its page's id. Every document holds
all that its posts refer to, so a batch is turned into wide rows by itself: it
reads no other table and shuffles nothing. Throttled, broken and empty documents
are written beside the rows with their reason and body. Both outputs of a batch
have a folder of their own that a replay overwrites, and nothing is dropped for
its age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.documents import wide_posts
from postlake.sources.pages import STORED_DOCUMENTS, parse_documents
from postlake.streaming.ingest import page_stream, run, write_batch


def write_documents(documents: DataFrame, batch_id: int, sink: str) -> None:
    """The wide rows and the rejected documents of one batch."""
    pages = parse_documents(documents).persist()
    write_batch(wide_posts(pages.where("verdict = 'ok'")), f"{sink}/posts", batch_id)
    write_batch(pages.where("verdict != 'ok'").select("page_id", F.col("verdict").alias("reason"), "body"), f"{sink}/rejects", batch_id)
    pages.unpersist()


def ingest_documents(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = 1) -> StreamingQuery:
    """Turn every landed document not yet read into wide rows, one batch per
    ``max_files`` files. A restart with the same ``checkpoint`` goes on."""
    stream = page_stream(spark, source, STORED_DOCUMENTS, max_files)
    return run(stream.writeStream.foreachBatch(lambda batch, batch_id: write_documents(batch, batch_id, sink)), checkpoint)


def wide_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The wide rows of all batches."""
    return spark.read.parquet(f"{sink}/posts").drop("batch_id")


def rejected_documents(spark: SparkSession, sink: str) -> DataFrame:
    """Documents without rows (``page_id``, ``reason``, ``body``)."""
    return spark.read.parquet(f"{sink}/rejects").drop("batch_id")
