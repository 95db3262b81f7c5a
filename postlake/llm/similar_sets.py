"""Groups of texts whose sets of word shingles are similar.

Two sets with a Jaccard similarity of ``SHARE`` or more have a shingle in
common among the first few of each, under any global order of shingles. So
under each of several orders, a document that shares none of its first
shingles drops out, and only documents that pass every order come to pairs.
In all orders, frequent shingles come last, so a passage that many documents
share brings few of them together.

Pairs are compared group by group: first each document with one partner only,
until that brings no more links. Then pairs that share a shingle and are not
connected yet are compared, so no link is lost, while large groups of copies,
long connected by then, never turn into pairs. Where many documents that are not
similar enough share a template, its shingles would still bring all of them
together. Such groups are split into bands of sizes. The sizes of both documents
then tell how much they must share: so little may differ that a template alone
rarely makes a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.batches import map_batches, texts_as_bytes
from postlake.llm.components import connected_components, saved
from postlake.llm.shingles import shingle_hashes

#: Least similarity of a link, in hundredths.
PERCENT = 75
#: Odd factors: each gives another order of the hashes.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: A shingle of so many documents is frequent. At most ``MAX_FREQUENT`` of
#: them, the most frequent, are put last. This decides about speed only.
FREQUENT_DOCUMENTS = 12
MAX_FREQUENT = 200_000
#: Groups that make more pairs than this for each of their documents are split by size.
FEW_PAIRS = 32
#: Least sizes of the bands that documents are split into. Small sizes have one each.
BANDS = np.concatenate([np.arange(1, 64), np.ceil(64 * 1.2 ** np.arange(140)).astype(np.int64)])
#: Bits of the filter by which a later pass skips documents that dropped out.
FILTER_BITS = 1 << 26


def shingle_set(text: bytes) -> np.ndarray:
    return np.unique(shingle_hashes(text))


def order_of(tokens: np.ndarray, factor: int, frequent: np.ndarray) -> np.ndarray:
    """Places of shingles in one order, frequent ones last."""
    rank = (tokens * np.uint64(factor)) >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        rank |= (frequent[at] == tokens).astype(np.uint64) << np.uint64(63)
    return rank


def prefix(tokens: np.ndarray, factor: int, frequent: np.ndarray) -> np.ndarray:
    """The first shingles of a set under one order, as many as similar sets
    can't all miss."""
    size = len(tokens) - -(-PERCENT * len(tokens) // 100) + 1
    return tokens[np.argpartition(order_of(tokens, factor, frequent), size - 1)[:size]] if size < len(tokens) else tokens


def sketch(tokens: np.ndarray) -> bytes:
    """Numbers of shingles in buckets of their hashes, about four in each. Two
    sets differ in at least as many shingles as these numbers in total."""
    bits = max(4, len(tokens).bit_length() - 2)
    counts = np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of shingles that two sets differ in at least, from their sketches."""
    x, y = (np.frombuffer(s, np.uint8).astype(np.int32) for s in (a, b))
    size = min(len(x), len(y))
    return int(np.abs(x.reshape(size, -1).sum(axis=1) - y.reshape(size, -1).sum(axis=1)).sum())


def survey(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each document (``doc``, ``n`` shingles, two hashes of the
    set and its ``sketch``), and rows with ``token`` and ``n`` for shingles that a task has seen
    in several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "n", "hash", "hash2", "sketch", "token"]
        pending, counted = [], [np.empty(0, np.uint64)]

        def repeated() -> tuple[np.ndarray, np.ndarray]:
            tokens, counts = np.unique(np.concatenate(counted), return_counts=True)
            return tokens[counts > 2], counts[counts > 2]

        def frequent_rows() -> pa.RecordBatch:
            tokens, counts = repeated()
            none = pa.nulls(len(tokens), pa.int64())
            sketches = pa.nulls(len(tokens), pa.binary())
            columns = [none, pa.array(counts), none, none, sketches, pa.array(tokens.view(np.int64))]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            sets = [shingle_set(value) for value in texts_as_bytes(batch.column(1))]
            counted += sets
            pending.append(sum(map(len, sets)))
            sums = [
                [int(np.bitwise_xor.reduce(s * np.uint64(factor) >> np.uint64(7)).view(np.int64)) if len(s) else 0 for s in sets]
                for factor in ORDERS
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(list(map(len, sets)), pa.int64()),
                 *[pa.array(s, pa.int64()) for s in sums], pa.array(map(sketch, sets), pa.binary()),
                 pa.nulls(len(sets), pa.int64())],
                names=names,
            )
            if sum(pending) > 8_000_000:
                yield frequent_rows()
                pending, counted = [], [np.empty(0, np.uint64)]
        yield frequent_rows()

    return map_batches(docs.select(key, text), run, "doc long, n long, hash long, hash2 long, sketch binary, token long")


def filter_of(docs: DataFrame) -> np.ndarray:
    """A bitmap of the hashed ids of documents. It never misses one, and its
    size does not depend on their number."""
    bit = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    rows = (
        docs.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    )
    bits = np.zeros((FILTER_BITS // 32768 + 2, 4096), np.uint8)
    for row in rows:
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def selected(docs: DataFrame, key: str, text: str, bits: np.ndarray, make: Callable, schema: str) -> DataFrame:
    """Rows that ``make`` makes of the ids and shingle sets of those documents
    that a filter lets through."""
    bit = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(FILTER_BITS))
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long"), text, F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, position = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            passed = (bits[bucket, position // 8] >> (position % 8).astype(np.uint8)) & 1
            batch = batch.filter(pa.array(passed.astype(bool)))
            sets = [shingle_set(value) for value in texts_as_bytes(batch.column(1))]
            if any(map(len, sets)):
                yield make(batch.column(0).to_numpy(), sets)

    return map_batches(rows, run, schema)


def shared_prefixes(docs: DataFrame, key: str, text: str, bits: np.ndarray, factor: int, frequent: np.ndarray) -> DataFrame:
    """Documents (``doc``) by each of their first shingles (``token``), where
    several documents have it."""

    def rows(ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        first = [prefix(tokens, factor, frequent) if len(tokens) else tokens for tokens in sets]
        columns = np.concatenate(first).view(np.int64), np.repeat(ids, list(map(len, first)))
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["token", "doc"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep rows whose neighbour has the same token; they are sorted."""
        last = None  # the row before, and whether it has been kept
        for batch in batches:
            token, doc = (batch.column(k).to_numpy() for k in (0, 1))
            if last is not None:
                token, doc = np.concatenate([last[0], token]), np.concatenate([last[1], doc])
            same = token[1:] == token[:-1]
            keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if last is not None:
                keep[0] = keep[0] and not last[2]
            if last is not None and len(token) == 1:
                continue
            known = bool(same[-1]) if len(same) else False
            last = token[-1:], doc[-1:], known
            yield pa.RecordBatch.from_arrays([pa.array(token[keep]), pa.array(doc[keep])], names=["token", "doc"])

    listed = selected(docs, key, text, bits, rows, "token long, doc long")
    ordered = listed.repartition("token").sortWithinPartitions("token", "doc")
    return ordered.mapInArrow(merged, "token long, doc long")


def first_by_band(tokens: np.ndarray, factor: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each band of sizes that a similar set can have: the set's first
    shingles under one order, as many as the two can't all miss. Returns the own
    band, the other one and the shingle."""
    size = len(tokens)
    own, last = (int(np.searchsorted(BANDS, n, "right")) - 1 for n in (size, 100 * size // PERCENT))
    first = int(np.searchsorted(BANDS, -(-PERCENT * size // 100), "right")) - 1
    others = np.arange(first, last + 1)
    # Similar sets of a and b shingles have 75 / 175 of a + b in common at least.
    common = -(-PERCENT * (size + np.maximum(BANDS[others], -(-PERCENT * size // 100))) // (100 + PERCENT))
    lengths = np.maximum(size - common + 1, 0)
    ordered = tokens[np.argsort(order_of(tokens, factor, frequent))]
    found = np.concatenate([ordered[:n] for n in lengths])
    return np.full(len(found), own), np.repeat(others, lengths), found


def banded_pairs(docs: DataFrame, key: str, text: str, bits: np.ndarray, frequent: np.ndarray, roots: DataFrame, folder: str) -> DataFrame:
    """Pairs (``a``, ``b``) of unconnected documents whose sizes allow a link and that
    share first shingles for these sizes under every order."""

    def rows(ids: np.ndarray, sets: list[np.ndarray], factor: int) -> pa.RecordBatch:
        parts = [first_by_band(tokens, factor, frequent) if len(tokens) else (tokens,) * 3 for tokens in sets]
        own, other, token = (np.concatenate(column) for column in zip(*parts))
        doc = np.repeat(ids, [len(part[2]) for part in parts])
        columns = own.astype(np.int32), other.astype(np.int32), token.view(np.int64), doc
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["own", "other", "token", "doc"])

    pairs = None
    for k, factor in enumerate(ORDERS):
        made = selected(docs, key, text, bits, lambda ids, sets, factor=factor: rows(ids, sets, factor), "own int, other int, token long, doc long")
        listed = saved(made.join(roots, F.col("doc") == F.col("node"), "left").select("own", "other", "token", "doc", F.coalesce("root", "doc").alias("root")), f"{folder}/bands-{k}")
        partner = listed.select(F.col("own").alias("other"), F.col("other").alias("own"), "token", F.col("doc").alias("b"), F.col("root").alias("root_b"))
        met = listed.withColumnRenamed("doc", "a").join(partner, ["own", "other", "token"])
        met = met.where("root != root_b AND (own < other OR own = other AND a < b)").select("a", "b").distinct()
        pairs = met if pairs is None else pairs.join(met, ["a", "b"], "left_semi")
    return pairs


def verified(pairs: DataFrame, sketches: DataFrame, sets_of: Callable[[np.ndarray], DataFrame], folder: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar. Only for pairs whose
    sketches allow it, the sets themselves are made and compared."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """With d of a + b shingles in one set only, the similarity is
        (a + b - d) / (a + b + d)."""
        for batch in batches:
            keep = []
            for n_a, n_b, s_a, s_b in zip(*(batch.column(k).to_pylist() for k in range(2, 6))):
                least = max(abs(n_a - n_b), least_difference(s_a, s_b))
                keep.append(100 * (n_a + n_b - least) >= PERCENT * (n_a + n_b + least))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    small = {k: sketches.select(F.col("doc").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(f"s_{k}")) for k in "ab"}
    joined = pairs.join(small["a"], "a").join(small["b"], "b").select("a", "b", "n_a", "n_b", "s_a", "s_b")
    likely = saved(map_batches(joined, possible, "a long, b long"), f"{folder}/likely")
    if likely.isEmpty():
        return likely
    ends = likely.select(F.col("a").alias("doc")).union(likely.select("b"))
    sets = saved(sets_of(filter_of(ends)), f"{folder}/sets")
    full = {k: sets.select(F.col("doc").alias(k), F.col("tokens").alias(f"t_{k}")) for k in "ab"}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(t.as_buffer(), np.uint64) for t in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= PERCENT * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = likely.join(full["a"], "a").join(full["b"], "b").select("a", "b", "t_a", "t_b")
    return saved(map_batches(joined, compare, "a long, b long"), f"{folder}/links")


def group_similar(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Connected groups of documents with similar sets of five-word shingles.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key of
    the document's group. A text of fewer than five words is one shingle. A
    null or empty text has none and is alone in its group. Rows that repeat a
    key are one node of the graph; a row without a key has no group. Other
    columns are left out. Intermediate tables go below ``folder``, which must
    be new and shared by all executors.
    """
    surveyed = saved(survey(docs, key, text), f"{folder}/survey")
    members = surveyed.where("token IS NULL")
    frequent_rows = (
        surveyed.where("token IS NOT NULL").groupBy("token").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT_DOCUMENTS).orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).select("token").toPandas()
    )
    frequent = np.sort(frequent_rows["token"].to_numpy(np.int64).view(np.uint64))

    # Documents with equal sets are represented by the smallest key.
    same_set = ["n", "hash", "hash2"]
    copies = members.where("n > 0 AND doc IS NOT NULL").groupBy(*same_set).agg(F.min("doc").alias("first"))
    remaining = copies.select(F.col("first").alias("doc"))
    for k, factor in enumerate(ORDERS):
        shared = saved(shared_prefixes(docs, key, text, filter_of(remaining), factor, frequent), f"{folder}/order-{k}")
        remaining = shared.select("doc")

    def sets_of(bits: np.ndarray) -> DataFrame:
        def rows(ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
            packed = pa.array([tokens.tobytes() for tokens in sets], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(ids), packed], names=["doc", "tokens"])

        return selected(docs, key, text, bits, rows, "doc long, tokens binary")

    sketches = members.where("n > 0").select("doc", "n", "sketch")
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    step = 0
    while True:
        placed = shared.join(roots, F.col("doc") == F.col("node"), "left").select("token", "doc", F.coalesce("root", "doc").alias("root"))
        # One document of each group that has the shingle, with that of the smallest group.
        heads = placed.groupBy("token", "root").agg(F.min("doc").alias("doc"))
        hubs = heads.groupBy("token").agg(F.min(F.struct("root", "doc")).alias("hub"))
        pairs = (
            heads.join(hubs, "token").where("root != hub.root").groupBy("root", F.col("hub.doc").alias("a"), F.col("doc").alias("b"))
            .agg(F.count("*").alias("n")).groupBy("root").agg(F.max_by(F.struct("a", "b"), F.struct("n", "a", "b")).alias("best"))
            .select("best.a", "best.b")
        )
        new = verified(pairs, sketches, sets_of, f"{folder}/step-{step}")
        if new.isEmpty():
            break
        links = links.union(new)
        roots = connected_components(links, f"{folder}/groups-{step}")
        step += 1
    # Pairs of different groups that each shingle would make.
    by_root = placed.groupBy("token", "root").agg(F.count("*").alias("n")).groupBy("token").agg(
        F.sum("n").alias("docs"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    open_groups = saved(by_root.where("pairs > 0").select("token", (F.col("pairs") > FEW_PAIRS * F.col("docs")).alias("large")), f"{folder}/open")
    small = placed.join(open_groups.where("NOT large"), "token", "left_semi")
    other = small.select("token", F.col("doc").alias("b"), F.col("root").alias("other"))
    rest = small.withColumnRenamed("doc", "a").join(other, "token").where("root < other").select("a", "b").distinct()
    crowded = saved(placed.join(open_groups.where("large"), "token", "left_semi").select("doc").distinct(), f"{folder}/crowded")
    if not crowded.isEmpty():
        rest = rest.union(banded_pairs(docs, key, text, filter_of(crowded), frequent, roots, folder)).distinct()
    rest = saved(rest, f"{folder}/pairs")
    links = links.union(verified(rest, sketches, sets_of, f"{folder}/rest"))
    roots = connected_components(links, f"{folder}/groups")

    first = members.join(copies, same_set, "left").select("doc", F.col("n"), F.coalesce("first", "doc").alias("first"))
    grouped = first.join(roots, F.col("first") == F.col("node"), "left").select("doc", "n", F.coalesce("root", "first").alias("root"))
    return grouped.select(
        F.col("doc").cast(docs.schema[key].dataType).alias(key), F.col("n").alias("n_shingles"), F.col("root").alias("component_id")
    )
