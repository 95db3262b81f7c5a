import duckdb
import pytest
from pyspark.sql import functions as F

from postlake.operators import dimensions
from postlake.plans import archive
from postlake.sources.buckets import BucketedTable, id_bucket
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (archive.merged_archive, archive.MERGED_ARCHIVE_SQL),
    (archive.partitioned_archive, archive.PARTITIONED_ARCHIVE_SQL),
    (archive.upsert_user_dimension, archive.UPSERT_USER_DIMENSION_SQL),
    (archive.archive_changes, archive.ARCHIVE_CHANGES_SQL),
], ids=["merged_archive", "partitioned_archive", "upsert_user_dimension", "archive_changes"])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), sql, folder)


def test_merge_order_does_not_matter(spark, odd):
    posts = spark.read.parquet(f"{odd}/raw_posts.parquet")
    log = spark.read.parquet(f"{odd}/page_log.parquet")
    parts = [dimensions.post_copies(posts, b) for b in archive.page_batches(log, 4)]

    def run(order):
        state = None
        for i in order:
            state = dimensions.merge_post_copies(state, parts[i])
        return sorted(map(tuple, dimensions.merged_view(state).collect()))

    forward = run([0, 1, 2, 3])
    assert forward == run([3, 1, 0, 2])
    assert forward == run([0, 1, 1, 2, 3, 3])


def test_period_read_prunes_partitions(spark, sf001, tmp_path):
    copies = dimensions.post_copies(spark.read.parquet(f"{sf001}/raw_posts.parquet"),
                                    spark.read.parquet(f"{sf001}/page_log.parquet"))
    merged = dimensions.merged_view(copies)
    path = str(tmp_path / "by_month")
    archive.write_by_month(merged, path)
    got = archive.read_period(spark, path, "2021-03-15T00:00:00Z", "2021-05-01T00:00:00Z")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    want = merged.filter((F.col("created_ts") >= F.lit("2021-03-15").cast("timestamp"))
                         & (F.col("created_ts") < F.lit("2021-05-01").cast("timestamp")))
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.collect())
    scan_filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "year" in scan_filters and "month" in scan_filters


def test_approx_distinct_authors(spark, sf001):
    got = {r.month: r.authors for r in archive.approx_distinct_authors_monthly(spark, sf001).collect()}
    con = duck(sf001)
    want = dict(con.sql(
        "SELECT strftime(timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)), '%Y-%m') AS m, count(DISTINCT author_id) "
        "FROM raw_posts WHERE length(created_at) > 10 AND try_cast(created_at AS TIMESTAMPTZ) IS NOT NULL GROUP BY m"
    ).fetchall())
    assert set(got) == set(want)
    for m, n in want.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_approx_top_hashtags(spark, sf001):
    got = {(r.month, r.tag): r.posts for r in archive.approx_top_hashtags(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.sql("""
      WITH p AS (SELECT id, min(timezone('UTC', try_cast(CASE WHEN length(created_at) > 10 THEN created_at END AS TIMESTAMPTZ))) AS t
                 FROM raw_posts GROUP BY id),
      g AS (SELECT DISTINCT id, lower(unnest(entities.hashtags).tag) AS tag FROM raw_posts),
      j AS (SELECT strftime(p.t, '%Y-%m') AS month, g.tag, g.id FROM g JOIN p USING (id)
            WHERE p.t IS NOT NULL AND g.tag IS NOT NULL AND g.tag <> ''),
      tot AS (SELECT month, count(DISTINCT id) AS n FROM j GROUP BY month)
      SELECT month, tag, count(DISTINCT id) AS posts, count(DISTINCT id) / any_value(tot.n) AS share
      FROM j JOIN tot USING (month) GROUP BY month, tag""").fetchall()
    for month, tag, posts, share in rows:
        if share >= 0.02:
            assert abs(got[(month, tag)] - posts) <= 0.1 * posts
        if share < 0.005:
            assert (month, tag) not in got


def test_approx_quantiles(spark, sf001):
    got = {r.collection_id: r for r in archive.approx_engagement_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    likes = con.sql("""
      SELECT l.collection_id, p.id, max(p.public_metrics.like_count) AS likes FROM raw_posts p JOIN page_log l USING (page_id)
      WHERE p.public_metrics.like_count IS NOT NULL GROUP BY ALL""").fetchall()
    by_c = {}
    for c, _, v in likes:
        by_c.setdefault(c, []).append(v)
    assert set(got) == set(by_c)
    for c, vals in by_c.items():
        n = len(vals)
        assert got[c].posts == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n
    assert duckdb is not None


def test_a_small_batch_leaves_most_files_alone(spark, sf001, tmp_path):
    posts, log = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("raw_posts", "page_log"))
    copies = dimensions.post_copies(posts, log)
    page = copies.where(F.col("page_id") == log.where("result_count > 50").agg(F.max("page_id")).first()[0])
    table = BucketedTable(spark, str(tmp_path / "posts"), copies.schema, id_bucket())
    assert table.read().count() == 0
    table.merge(copies, dimensions.merge_post_copies)
    before, rows, old = table.files(), sorted(map(tuple, table.read().collect())), table.read()
    table.merge(page, dimensions.merge_post_copies)
    after = table.files()
    rewritten = [b for b in after if after[b] != before[b]]
    assert len(before) > 10 and 0 < len(rewritten) <= len(before) / 4
    # A merged batch that comes again changes nothing, and old readers go on.
    assert sorted(map(tuple, table.read().collect())) == rows == sorted(map(tuple, old.collect()))
    again = BucketedTable(spark, str(tmp_path / "posts"), copies.schema, id_bucket())
    assert again.files() == after
    again.merge(page.limit(0), dimensions.merge_post_copies)
    assert again.files() == after


def test_a_day_applied_again_adds_no_changes(spark, tmp_path):
    """Made-up posts fetched on three days; the second day comes twice."""
    from postlake.operators import changes

    schema = "day date, id string, post struct<text: string, tags: array<string>, n: int>"
    days = {d: spark.sql(f"SELECT date'2021-01-0{d}' AS day, id, named_struct('text', t, 'tags', tags, 'n', n) AS post FROM VALUES {rows} AS v(id, t, tags, n)")
            for d, rows in {1: "('1', 'a', array('x'), 1), ('2', 'b', null, 1)", 2: "('1', 'a', array('y'), null), ('3', 'c', array(), 1)",
                            3: "('1', 'a', array('y'), null), ('2', 'b', null, 2)"}.items()}
    table = BucketedTable(spark, str(tmp_path / "t"), spark.createDataFrame([], schema).schema, id_bucket())
    found = []
    for d in (1, 2, 2, 3):
        rows = changes.changed_posts(table.stored_beside(days[d]), days[d]).collect()
        found.append(sorted((r.id, r.change, r.fields) for r in rows))
        table.merge(days[d], changes.latest_copies)
    assert found == [[("1", "new", []), ("2", "new", [])], [("1", "changed", ["n", "tags"]), ("3", "new", [])], [], [("2", "changed", ["n"])]]


def test_a_day_of_changes_rewrites_no_stored_post(spark, tmp_path, monkeypatch):
    """Made-up posts, fetched on three days: only new and altered ones are stored."""
    posts = "(1, 0, '10', 'a'), (1, 1, '11', 'b'), (2, 0, '10', 'a'), (2, 1, '12', 'c'), (3, 0, '11', 'B'), (3, 1, '12', 'c')"
    spark.sql(f"SELECT * FROM VALUES {posts} AS v(page_id, pos, id, text)").write.parquet(f"{tmp_path}/raw_posts.parquet")
    spark.sql("SELECT id AS page_id, timestamp_seconds(86400 * id) AS fetched_at FROM range(1, 4)").write.parquet(f"{tmp_path}/page_log.parquet")
    monkeypatch.setattr(archive, "job_folder", lambda spark, name: f"{tmp_path}/{name}")
    found = archive.archive_changes(spark, str(tmp_path)).collect()
    assert sorted((r.day.day, r.id, r.change, r.fields) for r in found) == [
        (2, "10", "new", []), (2, "11", "new", []), (3, "12", "new", []), (4, "11", "changed", ["text"])]
    stored = spark.read.parquet(f"{tmp_path}/archive-changes/posts")
    assert sorted((r.id, r.post.text) for r in stored.collect()) == [("10", "a"), ("11", "B"), ("11", "b"), ("12", "c")]


def test_rolling_authors_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        want = {(c, d): n for c, d, n in duck(folder).sql("""
          WITH r AS (SELECT DISTINCT collection_id, author_id, CAST(timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS DATE) AS day
                     FROM raw_posts JOIN page_log USING (page_id) WHERE length(created_at) > 10 AND try_cast(created_at AS TIMESTAMPTZ) IS NOT NULL),
          d AS (SELECT DISTINCT collection_id, day FROM r)
          SELECT d.collection_id, d.day, count(DISTINCT author_id) FROM d JOIN r ON r.collection_id = d.collection_id
            AND r.day BETWEEN d.day - INTERVAL 27 DAY AND d.day GROUP BY ALL""").fetchall()}
        got = {(r.collection_id, r.day): r.authors for r in archive.rolling_active_authors(spark, folder).collect()}
        assert set(got) == set(want) and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
