"""Reply and mention graphs: weighted edges, thread roots and influence.

Edges are grouped on (source, target) with partial aggregation. The
iterative jobs (thread roots, influence) run one join and one aggregation
per round over tables keyed by node, and cut the plan's lineage every few
rounds by checkpointing into the session's shared checkpoint folder, so a
lost executor recomputes at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.entities import lower_mentions
from postlake.functions.search import id_as_number
from postlake.functions.time import post_time
from postlake.operators.pages import valid_users

CHECKPOINT_EVERY = 4


def reply_edges(posts: DataFrame) -> DataFrame:
    """(author_id, in_reply_to_user_id) with distinct replying posts and
    the earliest reply time; self-replies included."""
    rows = posts.filter(F.col("in_reply_to_user_id").isNotNull())
    return rows.groupBy("author_id", "in_reply_to_user_id").agg(
        F.countDistinct("id").alias("replies"),
        F.min(post_time("created_at")).alias("first_reply"),
    )


def mention_pairs(posts: DataFrame) -> DataFrame:
    """Distinct (author_id, handle, id): a post mentioning a lower-cased
    handle, from any of its rows."""
    rows = posts.select("author_id", "id", F.explode(lower_mentions("entities")).alias("handle"))
    return rows.distinct()


def mention_edges(posts: DataFrame) -> DataFrame:
    """(author_id, handle) with the number of distinct mentioning posts."""
    return mention_pairs(posts).groupBy("author_id", "handle").agg(F.count(F.lit(1)).alias("posts"))


def reply_parents(posts: DataFrame) -> DataFrame:
    """(id, parent): the smallest (as an integer) replied-to id per post,
    null when the post replies to nothing."""
    refs = posts.select("id", F.explode_outer("referenced_tweets").alias("r"))
    parent = F.when(F.col("r.type") == "replied_to", F.col("r.id"))
    return refs.groupBy("id").agg(
        F.min(F.when(parent.isNotNull(), F.struct(id_as_number(parent).alias("n"), parent.alias("p"))))
        .alias("_m")).select("id", F.col("_m.p").alias("parent"))


def thread_roots(posts: DataFrame) -> DataFrame:
    """Each archived post's thread root and depth by pointer doubling.

    Every post points at its parent when that parent is archived. Each
    round replaces a pointer by its target's pointer and adds the target's
    distance, so a chain of length d resolves in about log2(d) rounds. A
    round that resolves no new post ends the loop: chains are contiguous,
    so anything left unresolved lies on or leads into a cycle, and gets
    null root and depth."""
    parents = reply_parents(posts)
    known = parents.select(F.col("id").alias("_pid"))
    # Only replies look for their parent: other posts have no key to join on.
    replies = parents.filter(F.col("parent").isNotNull()).join(known, F.col("parent") == F.col("_pid"), "left")
    found = F.col("_pid").isNotNull()
    nodes = replies.select(
        "id",
        F.when(found, F.col("parent")).otherwise(F.col("id")).alias("next"),
        F.when(found, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        (~found).alias("root_missing"),
    ).union(parents.filter(F.col("parent").isNull()).select("id", "id", F.lit(0), F.lit(False)))
    # A post that replies to itself is a cycle, not a root.
    nodes = nodes.withColumn("done", F.col("dist") == 0).checkpoint(eager=True)
    resolved = nodes.filter("done").count()
    while True:
        target = nodes.select(F.col("id").alias("_tid"), F.col("next").alias("_tnext"), F.col("dist").alias("_tdist"),
                              F.col("root_missing").alias("_tmissing"), F.col("done").alias("_tdone"))
        moved = nodes.filter(~F.col("done")).join(target, F.col("next") == F.col("_tid")).select(
            "id", F.col("_tnext").alias("next"), (F.col("dist") + F.col("_tdist")).alias("dist"),
            F.col("_tmissing").alias("root_missing"), F.col("_tdone").alias("done"))
        nodes = nodes.filter("done").unionByName(moved).checkpoint(eager=True)
        now = nodes.filter("done").count()
        if now == resolved:
            break
        resolved = now
    return nodes.select(
        "id",
        F.when(F.col("done"), F.col("next")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("root_missing")).alias("root_missing"),
    )


def author_handles(users: DataFrame) -> DataFrame:
    """(author_id, handle): lower-cased username of the author's valid user
    row with the largest page_id, then greatest username."""
    rows = valid_users(users).filter(F.col("username").isNotNull())
    best = rows.groupBy("id").agg(F.max(F.struct("page_id", "username")).alias("_b"))
    return best.select(F.col("id").alias("author_id"), F.lower(F.col("_b.username")).alias("handle"))


def mention_graph(posts: DataFrame, users: DataFrame) -> DataFrame:
    """(src, dst, w): distinct posts by the account with handle src that
    mention handle dst; self-mentions dropped."""
    pairs = mention_pairs(posts)
    handles = author_handles(users)
    edges = pairs.join(handles.withColumnRenamed("handle", "src"), "author_id")
    edges = edges.filter(F.col("src") != F.col("handle")).select("src", F.col("handle").alias("dst"), "id")
    return edges.distinct().groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def influence_rank(posts: DataFrame, users: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                   max_rounds: int = 500) -> DataFrame:
    """Damped random-walk (PageRank) score of each handle on the mention
    graph; nodes without outgoing edges spread their score evenly.

    The graph lives in two node-keyed tables; each round is one join of
    edges to current scores and one aggregation by target. The node count
    and the dangling mass are scalars read back per round."""
    edges = mention_graph(posts, users)
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    # Links and scores share a hash partitioning on the node, so each round
    # shuffles only the flow aggregated by target.
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("share")) \
        .repartition(parts, "src").checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("handle")).union(edges.select(F.col("dst").alias("handle"))).distinct()
    senders = out_w.select(F.col("src").alias("handle"), F.lit(True).alias("_sends"))
    ranks = nodes.join(senders, "handle", "left").select(
        "handle", F.coalesce("_sends", F.lit(False)).alias("sends")).repartition(parts, "handle") \
        .checkpoint(eager=True)
    n = ranks.count()
    if n == 0:
        return ranks.select("handle", F.lit(None).cast("double").alias("score"))
    ranks = ranks.withColumn("score", F.lit(1.0 / n))
    dangling = ranks.filter(~F.col("sends")).count() / n
    previous = None
    for round_no in range(1, max_rounds + 1):
        flow = links.join(ranks.select(F.col("handle").alias("src"), "score"), "src").groupBy("dst").agg(
            F.sum(F.col("share") * F.col("score")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(flow, ranks["handle"] == flow["dst"], "left").select(
            "handle", "sends",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"))
        new = new.checkpoint(eager=True) if round_no % CHECKPOINT_EVERY == 0 else new.persist()
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("sends"), F.col("score"))), F.lit(0.0)),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.drop("_old")
        if delta < tol:
            return ranks.select("handle", "score")
    raise RuntimeError(f"scores still change by {delta} after {max_rounds} rounds")
