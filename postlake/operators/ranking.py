"""Ranks and running sums within groups, without placing a group in one task.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to
one task. When one collection, month or list holds a large share of all
rows, that task holds it all. Here the rows are instead range-partitioned
and sorted on (group, order) across many tasks, each row gets its position
inside its task, and a small table of per-(task, group) counts supplies the
offset of each task's block within its group.

The small table has at most one row per task and group boundary, so its
size is bounded by the number of tasks plus the number of groups; it is
joined back on (task, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.session import job_folder

_LOW_BITS = (1 << 33) - 1


def group_rank(df: DataFrame, group_cols: list[str], order: list[Column], rank_col: str = "rank",
               running: dict[str, str] | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based row_number within each group in ``order``)
    and, for each ``{out: value_col}`` in ``running``, the running sum of
    ``value_col`` from the group's first row to the current one.

    ``order`` should be total (end with a unique key) for reproducible
    ranks, as for any row_number."""
    running = running or {}
    group_order = [F.col(c).asc_nulls_first() for c in group_cols]
    keyed = (
        df.repartitionByRange(*group_order, *order)
        .sortWithinPartitions(*group_order, *order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    # Both uses below must see the same places: write them down once.
    places = job_folder(df.sparkSession, "ranks")
    keyed.write.parquet(places)
    keyed = df.sparkSession.read.schema(keyed.schema).parquet(places)
    # A group's rows are contiguous inside a task, so its block starts at
    # the smallest local index; the block sizes give the group offsets.
    blocks = keyed.groupBy("_task", *group_cols).agg(
        F.min("_local").alias("_block_start"),
        F.count(F.lit(1)).alias("_block_rows"),
        *[F.sum(v).alias(f"_block_{out}") for out, v in running.items()],
    )
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_task", *group_cols, "_block_start",
        F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_rows_before"),
        *[F.coalesce(F.sum(f"_block_{out}").over(before), F.lit(0)).alias(f"_before_{out}")
          for out in running],
    )
    blocks = blocks.withColumnsRenamed({c: f"_g_{c}" for c in ["_task", *group_cols]})
    cond = keyed["_task"] == blocks["_g__task"]
    for c in group_cols:
        cond = cond & keyed[c].eqNullSafe(blocks[f"_g_{c}"])
    joined = keyed.join(blocks, cond)
    out = joined.withColumn(
        rank_col, (F.col("_rows_before") + F.col("_local") - F.col("_block_start") + 1).cast("int")
    )
    if running:
        inside = Window.partitionBy("_task", *group_cols).orderBy("_local").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        for o, v in running.items():
            out = out.withColumn(o, F.col(f"_before_{o}") + F.sum(v).over(inside))
    drop = ["_task", "_local", "_block_start", "_rows_before", "_g__task",
            *[f"_g_{c}" for c in group_cols], *[f"_before_{o}" for o in running]]
    return out.drop(*drop)
