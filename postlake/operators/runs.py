"""Runs of consecutive equal values, such as the versions of a profile.

An account may have a snapshot on nearly every page, too many to order in one
task. Each day of a key is therefore reduced to its runs first. What is left
per key is one row a day, and one for each change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbours with equal values, within ``keys``."""
    ordered = Window.partitionBy(*keys).orderBy("first")
    starts = (~F.lag("value").over(ordered).eqNullSafe(F.col("value"))).cast("int")
    numbered = rows.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(ordered))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first").alias("first"), F.max("value").alias("value"), F.sum("rows").alias("rows")
    ).drop("_run")


def equal_runs(rows: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Longest runs of a key's rows, in ``order``, that agree in all
    ``values`` (null equals null).

    ``order`` starts with a timestamp and is unique within a key. Returns
    ``key``, ``first`` (a struct of the order columns of the run's first row),
    ``value`` (a struct of the values) and ``rows``, their number."""
    packed = rows.select(
        key, F.to_date(order[0]).alias("_day"), F.struct(*order).alias("first"), F.struct(*values).alias("value"),
        F.lit(1).cast("long").alias("rows"))
    return _joined(_joined(packed, [key, "_day"]).drop("_day"), [key])
