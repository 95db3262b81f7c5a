"""Incremental ingest of stored pages with Structured Streaming.

Pages land as files in a folder. A file-source stream picks up files not
yet seen (tracked in the query's checkpoint), and each micro-batch is
denormalised against the side rows of its own pages. Nothing here uses an
event-time watermark: pages arrive newest first and backfills run back in
time, so any lateness rule would drop real posts.

Every batch is written to its own ``batch_id=<n>`` folder with overwrite,
so a batch that is replayed after a failure replaces its earlier output
instead of adding to it. Readers reduce the batches to one row per key,
which makes the result independent of how input was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlake.functions.text import clean_text
from postlake.functions.time import post_time
from postlake.operators import flatten as fl
from postlake.operators.pages import join_authors, join_places, latest_in_page, with_place_id


def page_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of rows from Parquet files landing in ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def write_batch(df: DataFrame, sink: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace the output of one batch; replays leave one copy."""
    df.write.mode("overwrite").format(fmt).save(f"{sink}/batch_id={batch_id}")


def run(query_builder, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query (all available input, then stop) and wait for it."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def of_pages(side: DataFrame, posts: DataFrame) -> DataFrame:
    """Side rows of the posts' pages only. The page ids of a batch, a number for
    each page, go to every task, so that rows of other pages are never shuffled."""
    return side.join(F.broadcast(posts.select("page_id").distinct()), "page_id", "left_semi")


def denormalize_batch(posts: DataFrame, users: DataFrame, places: DataFrame) -> DataFrame:
    """A batch's posts joined to their own pages' author and place."""
    rows = with_place_id(latest_in_page(posts))
    users, places = of_pages(users, posts), of_pages(places, posts)
    rows = join_authors(rows, users, {"username": F.col("username")})
    rows = join_places(rows, places, {"country_code": F.col("country_code")})
    return rows.select("page_id", "id", "pos", "author_id", post_time("created_at").alias("created_ts"),
                       clean_text("text").alias("message"), "username", "country_code")


def ingest_pages(spark: SparkSession, source: str, schema: StructType, users: DataFrame, places: DataFrame,
                 sink: str, checkpoint: str, max_files: int | None = 1) -> StreamingQuery:
    """Denormalise every landed file not yet ingested, one batch per
    ``max_files`` files, into ``sink``."""
    stream = page_stream(spark, source, schema, max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(denormalize_batch(batch, users, places), sink, batch_id)

    return run(stream.writeStream.foreachBatch(each), checkpoint)


def ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested wide rows: one per (page_id, id), the largest pos."""
    rows = spark.read.parquet(sink).drop("batch_id")
    best = latest_in_page(rows)
    return best.select("page_id", "id", "author_id", "created_ts", "message", "username", "country_code")


def write_layers(batch: DataFrame, batch_id: int, side: dict[str, DataFrame], sink: str) -> None:
    """Raw, wide and flat layers of one batch, each replaced on replay."""
    batch = batch.persist()
    write_batch(batch, f"{sink}/raw", batch_id)
    side = {name: of_pages(df, batch) if "page_id" in df.columns else df for name, df in side.items()}
    wide = fl.denormalize(batch, side["users"], side["places"], side["media"], side["polls"],
                          side["included"], side["page_log"])
    write_batch(wide, f"{sink}/wide", batch_id)
    flat = fl.flatten(batch, side["users"], side["places"], side["media"], side["page_log"],
                      side["lexicon"])
    write_batch(flat, f"{sink}/flat", batch_id)
    batch.unpersist()


def stream_layers(spark: SparkSession, source: str, schema: StructType, side: dict[str, DataFrame],
                  sink: str, checkpoint: str, max_files: int | None = 1) -> StreamingQuery:
    stream = page_stream(spark, source, schema, max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_layers(batch, batch_id, side, sink)

    return run(stream.writeStream.foreachBatch(each), checkpoint)


def layer_summary(spark: SparkSession, sink: str) -> DataFrame:
    """Rows and batches written per layer."""
    parts = []
    for layer in ("raw", "wide", "flat"):
        df = spark.read.parquet(f"{sink}/{layer}")
        parts.append(df.agg(F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("rows"),
                            F.countDistinct("batch_id").alias("batches")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
