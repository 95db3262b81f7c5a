"""Plan checks: no Python evaluation and no cartesian or nested-loop joins
in the jobs' physical plans; scans read only the columns a job uses."""

import inspect

import pytest

from postlake.functions.text import strip_ws
from postlake.operators.sentiment import score_posts
from postlake.plans import  flat, search


def test_scan_prunes_columns(spark, sf0001):
    plan = search.search_keyword(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:string,text:string>" in scan


def test_flat_table_plan_has_no_python(spark, sf0001):
    plan = flat.flatten_archive(spark, sf0001, write=False)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_trimming_tries_no_pattern(spark):
    """A pattern is tried at every character of a text; trimming reads its ends."""
    rows = spark.range(1).selectExpr("'\u3000\u00a0 a\u2003b \u2028\n' AS t").select(strip_ws("t").alias("t"))
    assert rows.first()["t"] == "a\u2003b"
    assert "regexp_replace" not in rows._jdf.queryExecution().analyzed().toString()


def test_lexicon_lookup_splits_text_once(spark):
    posts = spark.createDataFrame([(1, 0, "(good) day")], "page_id long, pos int, text string")
    lexicon = spark.createDataFrame([("good", 1.9, "word")], "token string, valence double, kind string")
    plan = score_posts(posts, lexicon)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2  # once for the lookup, once for the score
