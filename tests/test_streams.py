"""Streams resume after a stop and a replayed batch changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from postlake.streaming import counts, ingest
from tests.oracle import assert_same


def _land_parts(spark, folder, table, parts):
    """Split a table into ``parts`` Parquet folders by page, to be moved
    into a landing folder one at a time."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    keyed = df.withColumn("_part", F.pmod(F.xxhash64("page_id"), F.lit(parts)))
    return df.schema, [keyed.filter(F.col("_part") == i).drop("_part") for i in range(parts)]


def _arrive(part, landing, i):
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"arrival-{i}"))


def _all_files(landing):
    return os.path.join(landing, "*")


@pytest.fixture
def folder(sf0001):
    return sf0001


def test_ingest_resumes_after_stop(spark, folder, tmp_path):
    schema, parts = _land_parts(spark, folder, "raw_posts", 3)
    users = spark.read.parquet(f"{folder}/raw_users.parquet")
    places = spark.read.parquet(f"{folder}/raw_places.parquet")
    landing, sink, ck = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ck")
    os.makedirs(landing)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"staged-{i}"))
        src = str(tmp_path / f"staged-{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.rename(os.path.join(src, name), os.path.join(landing, f"{i}-{name}"))
        ingest.ingest_pages(spark, landing, schema, users, places, sink, ck)
    got = ingest.ingested(spark, sink)
    want = ingest.denormalize_batch(spark.read.parquet(f"{folder}/raw_posts.parquet"), users, places).drop("pos")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    batches = spark.read.parquet(sink).select("batch_id").distinct().count()
    assert batches == 3


def test_replayed_batch_changes_nothing(spark, folder, tmp_path):
    schema = spark.read.parquet(f"{folder}/raw_posts.parquet").schema
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{folder}/raw_posts.parquet").repartition(3, "page_id").write.parquet(landing)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    counts.earliest_times(spark, landing, schema, sink, ck)
    before = sorted(map(tuple, counts.hourly_counts(spark, sink).collect()))
    files_before = sorted(os.listdir(sink))
    # Forget that the last batch committed, so that the restart runs it again.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    counts.earliest_times(spark, landing, schema, sink, ck)
    after = sorted(map(tuple, counts.hourly_counts(spark, sink).collect()))
    assert before == after
    assert sorted(os.listdir(sink)) == files_before


def test_hourly_counts_late_posts(spark, tmp_path):
    # Made-up posts: the same id arrives first with a later time, then, in a
    # later file, with an earlier one; the hour must move, not double count.
    schema = "page_id long, pos int, id string, created_at string"
    landing, sink, ck = str(tmp_path / "l"), str(tmp_path / "s"), str(tmp_path / "c")
    first = spark.createDataFrame([(2, 0, "a", "2021-06-01T12:30:00.000Z"), (2, 1, "b", "2021-06-01T12:10:00.000Z")],
                                  schema)
    later = spark.createDataFrame([(1, 0, "a", "2021-05-01T08:00:00.000Z"), (1, 1, "c", "2021-06-01")], schema)
    first.coalesce(1).write.parquet(landing + "/a")
    spark_schema = first.schema
    counts.earliest_times(spark, landing + "/a", spark_schema, sink, ck + "1")
    later.coalesce(1).write.parquet(landing + "/b")
    counts.earliest_times(spark, landing + "/b", spark_schema, sink + "b", ck + "2")
    import glob
    log = spark.read.parquet(*glob.glob(sink + "/batch_id=*"), *glob.glob(sink + "b/batch_id=*"))
    per_id = log.groupBy("id").agg(F.min("t").alias("t"))
    hours = sorted((r.h.isoformat(), r.n) for r in per_id.groupBy(F.date_trunc("hour", "t").alias("h"))
                   .agg(F.count(F.lit(1)).alias("n")).collect())
    assert hours == [("2021-05-01T08:00:00", 1), ("2021-06-01T12:00:00", 1)]


def test_dedupe_independent_of_arrival_order(spark, folder, tmp_path):
    posts = spark.read.parquet(f"{folder}/raw_posts.parquet")
    log = spark.read.parquet(f"{folder}/page_log.parquet")
    results = []
    for order, n in (("asc", 2), ("desc", 3)):
        landing = str(tmp_path / f"landing-{order}")
        sorted_posts = posts.orderBy(F.col("page_id").asc() if order == "asc" else F.col("page_id").desc())
        sorted_posts.repartitionByRange(n, F.col("page_id")).write.parquet(landing)
        sink, ck = str(tmp_path / f"sink-{order}"), str(tmp_path / f"ck-{order}")
        counts.first_copies(spark, landing, posts.schema, log, sink, ck)
        results.append(sorted(map(tuple, counts.deduplicated(spark, sink).collect())))
    assert results[0] == results[1]
    assert_same(counts.deduplicated(spark, sink), """
      SELECT p.id, p.page_id, p.pos, l.fetched_at FROM raw_posts p JOIN page_log l USING (page_id)
      QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY l.fetched_at, p.page_id, p.pos) = 1""", folder)


def test_layers_replay_leaves_every_layer_unchanged(spark, folder, tmp_path):
    posts = spark.read.parquet(f"{folder}/raw_posts.parquet")
    landing = str(tmp_path / "landing")
    posts.repartition(2, "page_id").write.parquet(landing)
    side = {name: spark.read.parquet(f"{folder}/{table}.parquet") for name, table in (
        ("users", "raw_users"), ("places", "raw_places"), ("media", "raw_media"), ("polls", "raw_polls"),
        ("included", "raw_included"), ("page_log", "page_log"), ("lexicon", "valence_lexicon"))}
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    ingest.stream_layers(spark, landing, posts.schema, side, sink, ck)

    def snapshot():
        return {layer: sorted(map(tuple, spark.read.parquet(f"{sink}/{layer}").select("batch_id").groupBy(
            "batch_id").count().collect())) for layer in ("raw", "wide", "flat")}

    before = snapshot()
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    ingest.stream_layers(spark, landing, posts.schema, side, sink, ck)
    assert snapshot() == before
    assert sum(n for _, n in before["raw"]) == posts.count()


def test_progress_reports_rates(spark, folder, tmp_path):
    log = spark.read.parquet(f"{folder}/page_log.parquet")
    posts = spark.read.parquet(f"{folder}/raw_posts.parquet")
    log_src, posts_src = str(tmp_path / "log"), str(tmp_path / "posts")
    log.repartition(2).write.parquet(log_src)
    posts.repartition(3, "page_id").write.parquet(posts_src)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    counts.progress_streams(spark, log_src, log.schema, posts_src, posts.schema, sink, ck)
    rates = spark.read.parquet(f"{sink}/rates")
    per_query = {r.query: r.rows for r in rates.groupBy("query").agg(F.sum("rows").alias("rows")).collect()}
    assert per_query == {"fetch_log": log.count(), "stored_rows": posts.count()}
    report = counts.progress_report(spark, sink)
    assert report.agg(F.sum("pages") + F.sum("throttled")).first()[0] <= log.count()


def test_running_totals_count_nothing_twice(spark, folder, tmp_path):
    posts = spark.read.parquet(f"{folder}/raw_posts.parquet")
    log = spark.read.parquet(f"{folder}/page_log.parquet")
    landing, sink, ck = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ck")
    posts.repartition(2, "page_id").write.parquet(landing)
    first = counts.collection_totals(spark, landing, posts.schema, log, sink, ck)
    assert sum(rows for rows, _ in counts.arrival_rates(first)) == posts.count()
    # The same rows land once more after a stop, with one that is new.
    again = posts.limit(50).union(posts.limit(1).withColumn("pos", F.lit(9999).cast(posts.schema["pos"].dataType)))
    again.coalesce(1).write.mode("append").parquet(landing)
    counts.collection_totals(spark, landing, posts.schema, log, sink, ck)
    stored = posts.select("page_id", "pos").distinct().join(log, "page_id")
    want = {r.collection_id: r["count"] for r in stored.groupBy("collection_id").count().collect()}
    got = {r.collection_id: r.posts for r in counts.latest_totals(spark, sink).collect()}
    assert sum(got.values()) == sum(want.values()) + 1 and all(0 <= got[c] - n <= 1 for c, n in want.items())


def test_side_rows_of_other_pages_are_not_shuffled(spark):
    posts, users = spark.range(3).toDF("page_id"), spark.range(9).toDF("page_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = ingest.of_pages(users, posts)
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert kept.count() == 3
