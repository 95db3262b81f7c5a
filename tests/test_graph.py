"""Iterative graph jobs against plain-Python versions."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from postlake.operators import graph


def _num(i):
    return Decimal(i) if i.isdigit() and len(i) <= 20 else None


def _order(x):
    n = _num(x)
    return (n is not None, n or 0, x)


def brute_roots(posts):
    parents = {}
    for r in posts:
        pid = r["id"]
        parents.setdefault(pid, None)
        for ref in r["referenced_tweets"] or []:
            if ref["type"] == "replied_to" and ref["id"] is not None:
                cur = parents[pid]
                if cur is None or _order(ref["id"]) < _order(cur):
                    parents[pid] = ref["id"]
    out = {}
    for pid in parents:
        seen, cur, depth = {pid}, pid, 0
        while parents[cur] is not None and parents[cur] in parents:
            cur = parents[cur]
            depth += 1
            if cur in seen:
                out[pid] = (None, None, None)
                break
            seen.add(cur)
        else:
            out[pid] = (cur, depth, parents[cur] is not None)
    return out


def test_thread_roots(spark, sf001):
    rows = pq.read_table(f"{sf001}/raw_posts.parquet", columns=["id", "referenced_tweets"]).to_pylist()
    want = brute_roots(rows)
    posts = spark.read.parquet(f"{sf001}/raw_posts.parquet")
    got = {r.id: (r.root_id, r.depth, r.root_missing) for r in graph.thread_roots(posts).collect()}
    assert got == want
    assert any(d and d > 1 for _, d, _ in want.values())


def test_thread_roots_cycle(spark):
    # Made-up reply chain with a cycle (c -> d -> c) and a chain into it.
    refs = {"a": None, "b": "a", "c": "d", "d": "c", "e": "c", "f": "zz"}
    rows = [(k, [("replied_to", v)] if v else None) for k, v in refs.items()]
    df = spark.createDataFrame(rows, "id string, referenced_tweets array<struct<type:string,id:string>>")
    got = {r.id: (r.root_id, r.depth, r.root_missing) for r in graph.thread_roots(df).collect()}
    assert got["a"] == ("a", 0, False)
    assert got["b"] == ("a", 1, False)
    assert got["f"] == ("f", 0, True)
    assert got["c"] == (None, None, None) and got["d"] == (None, None, None) and got["e"] == (None, None, None)


def brute_pagerank(edges, d=0.85, tol=1e-10):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    out = {}
    for s, t, w in edges:
        out.setdefault(s, {})
        out[s][t] = out[s].get(t, 0) + w
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    while True:
        dangling = sum(r[v] for v in nodes if v not in out)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, targets in out.items():
            total = sum(targets.values())
            for t, w in targets.items():
                new[t] += d * r[s] * w / total
        delta = sum(abs(new[v] - r[v]) for v in nodes)
        r = new
        if delta < tol:
            return r


@pytest.mark.parametrize("sub", ["sf0001", "odd"])
def test_influence_rank(spark, sf0001, odd, sub):
    folder = sf0001 if sub == "sf0001" else odd
    posts = spark.read.parquet(f"{folder}/raw_posts.parquet")
    users = spark.read.parquet(f"{folder}/raw_users.parquet")
    edges = [(r.src, r.dst, r.w) for r in graph.mention_graph(posts, users).collect()]
    want = brute_pagerank(edges)
    got = {r.handle: r.score for r in graph.influence_rank(posts, users).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for h, v in want.items():
        assert abs(got[h] - v) < 1e-9


def test_mention_graph_rules(spark):
    # Made-up accounts and posts: case-insensitive handles, self-mentions
    # dropped, repeated mentions in one post counted once.
    users = spark.createDataFrame([(1, "10", "Amy"), (2, "10", "amy2"), (1, "20", "Bob"), (1, "x1", "Ghost")],
                                  "page_id long, id string, username string")
    posts = spark.createDataFrame([
        ("p1", "10", [("BOB",), ("bob",)]), ("p2", "10", [("amy2",)]), ("p3", "20", [("Amy2",), ("carl",)]),
        ("p4", "30", [("bob",)]),
    ], "id string, author_id string, mentions array<struct<username:string>>")
    posts = posts.selectExpr("id", "author_id", "named_struct('mentions', mentions) AS entities")
    got = sorted((r.src, r.dst, r.w) for r in graph.mention_graph(posts, users).collect())
    assert got == [("amy2", "bob", 1.0), ("bob", "amy2", 1.0), ("bob", "carl", 1.0)]
