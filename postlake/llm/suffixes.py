"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes holds ``length - OPENING + 1`` shorter strings of
``OPENING`` bytes. The one with the smallest hash, its anchor, is the same
wherever the string occurs. So only suffixes that start at an anchor are sorted,
about one in 150 of all:

1. Every task sorts the openings of its anchored suffixes, drops repeats, and
   sends the run front-coded, in ranges of the order: of each suffix only what
   differs from the one before. A loser tree merges the runs of a range. It
   keeps the length of the prefix that each suffix shares with the last one
   written, and never compares those bytes again. An opening that shares all
   its bytes with the one before is repeated.
2. Around anchors with a repeated opening, the strings themselves are compared,
   each with those that have the same anchor. Where an anchor is so common that
   one task could not hold its surroundings, their strings are counted by hash.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.llm.batches import bounded_batches, map_batches, texts_as_bytes
from postlake.llm.components import saved
from postlake.llm.shingles import POWERS, TABLE, mix

LENGTH = 400
OPENING = 100
SUFFIXES_PER_RUN = 200_000
#: About so many documents, drawn from all that are long enough, and openings in
#: them set the bounds of the ranges. Bounds decide about balance only.
SAMPLED_DOCUMENTS = 1000
SAMPLED_OPENINGS = 20_000
#: Places from which on an anchor is common. At 2.4 KB each, their hashes fit in
#: the memory of a task.
COMMON_PLACES = 10_000
#: Bits of the filter for repeated openings; what it lets through is compared.
FILTER_BITS = 1 << 26


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all strings of ``size`` bytes, by their start."""
    up, down = POWERS.get(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(TABLE[data] * up[: len(data)])])
    return mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    count = len(values) - size + 1
    blocks = -(-len(values) // size)
    padded = np.full(blocks * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, size)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[size - 1 : size - 1 + count])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, the hashes of their openings, and the first
    and last start of the strings of ``length`` bytes that have each."""
    if len(text) < length:
        none = np.empty(0, np.int64)
        return none, none.view(np.uint64), none, none
    hashes = string_hashes(np.frombuffer(text, np.uint8), OPENING)
    # Among equal hashes, the first place: in all copies of a string, the same.
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    places = (sliding_minimum(keys, length - OPENING + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    last = np.concatenate([first[1:], [len(places)]]) - 1
    return places[first], hashes[places[first]], first, last


def common_prefix(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two strings of one length that share
    their first ``start`` bytes."""
    rest = len(a) - start
    differing = int.from_bytes(a[start:], "big") ^ int.from_bytes(b[start:], "big")
    return start + rest - (differing.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[bytes, bytes]:
    """For sorted, different strings of one length: the lengths of the prefix
    that each shares with the one before, and the rest of each."""
    shared, rest, before = bytearray(), [], None
    for suffix in suffixes:
        known = common_prefix(before, suffix, 0) if before is not None else 0
        shared.append(known)
        rest.append(suffix[known:])
        before = suffix
    return bytes(shared), b"".join(rest)


def decoded(shared: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run, with those lengths."""
    at, suffix = 0, b""
    for known in shared:
        end = at + OPENING - known
        suffix = suffix[:known] + rest[at:end]
        at = end
        yield suffix, known


def merged(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[bytes, int]]:
    """Merge sorted runs with a loser tree. Yields each string with the length
    of the prefix that it shares with the one before it in the merged order."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    end = (None, -1)
    heads = [next(run, end) for run in runs] + [end] * (size - len(runs))
    strings, shared = [head[0] for head in heads], [0 if head[0] is not None else -1 for head in heads]

    def winner(a: int, b: int) -> tuple[int, int]:
        """The run with the smaller string, and the other. The one that shares
        more with the last string written is smaller; only where both share as
        much, bytes after that are compared."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if strings[a] is None:
            return a, b
        common = common_prefix(strings[a], strings[b], shared[a])
        if strings[b] < strings[a]:
            a, b = b, a
        shared[b] = common
        return a, b

    losers = [0] * size
    level = list(range(size))
    while len(level) > 1:
        half = len(level) // 2
        nodes = [winner(level[2 * k], level[2 * k + 1]) for k in range(half)]
        losers[half : 2 * half] = [node[1] for node in nodes]
        level = [node[0] for node in nodes]
    best = level[0]
    while strings[best] is not None:
        yield strings[best], shared[best]
        strings[best], shared[best] = next(runs[best], end)
        node = (best + size) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2


def range_bounds(docs: DataFrame, length: int, ranges: int) -> list[bytes]:
    """Openings that divide the anchored suffixes of all documents evenly."""
    long = docs.where(F.octet_length("text") >= length).select("text")
    count, size = long.agg(F.count("*"), F.sum(F.octet_length("text").cast("long"))).first()
    if not count:
        return []
    drawn = min(1.0, SAMPLED_DOCUMENTS / count)
    # An anchor stands for half a window of openings.
    kept = min(1.0, SAMPLED_OPENINGS / (drawn * size / ((length - OPENING) / 2 + 1)))

    def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in texts_as_bytes(batch.column(0)):
                places, hashes, _, _ = anchors(value, length)
                places = places[(mix(hashes) >> np.uint64(32)) <= kept * 2**32]
                found += [value[place : place + OPENING] for place in places.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["opening"])

    sample = long.sample(drawn, seed=1) if drawn < 1 else long
    found = sorted({bytes(row[0]) for row in map_batches(sample, openings, "opening binary").collect()})
    return found[:: max(1, len(found) // ranges)][1:]


def repeated_openings(docs: DataFrame, length: int) -> DataFrame:
    """Hashes (``hash``) of anchored suffixes' openings that occur twice or more,
    and in how many places at most (``n``, up to twice too many)."""
    bounds = range_bounds(docs, length, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run_rows(found: list[bytes]) -> pa.RecordBatch:
            found.sort()
            parts: dict[int, tuple[list[bytes], list[int]]] = {}
            before = None
            for suffix in found:
                if suffix == before:
                    again[-1] += 1
                    continue
                before = suffix
                strings, again = parts.setdefault(bisect_right(bounds, suffix), ([], []))
                strings.append(suffix)
                again.append(0)
            coded = [front_coded(strings) for strings, _ in parts.values()]
            # Of the number of further copies, its length in bits.
            lengths = [bytes(map(int.bit_length, again)) for _, again in parts.values()]
            columns = [list(parts), [c[0] for c in coded], [c[1] for c in coded], lengths]
            types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["range", "shared", "rest", "again"])

        found: list[bytes] = []
        for batch in batches:
            for value in texts_as_bytes(batch.column(0)):
                found += [value[place : place + OPENING] for place in anchors(value, length)[0].tolist()]
                if len(found) > SUFFIXES_PER_RUN:
                    yield run_rows(found)
                    found = []
        yield run_rows(found)

    def merge(table: pa.Table) -> pa.Table:
        columns = [table.column(name).to_pylist() for name in ("shared", "rest", "again")]
        repeated, before = Counter(), None
        for shared, rest, again in zip(*columns):
            if any(again):
                for (suffix, _), bits in zip(decoded(shared, rest), again):
                    if bits:
                        repeated[suffix] += 1 << bits
        for suffix, known in merged([decoded(shared, rest) for shared, rest, _ in zip(*columns)]):
            if known == OPENING and before is not None:
                repeated[suffix] += 2
            before = suffix
        data = np.frombuffer(b"".join(repeated), np.uint8)
        hashes = string_hashes(data, OPENING)[::OPENING] if len(data) else np.empty(0, np.uint64)
        return pa.table({"hash": hashes.view(np.int64), "n": pa.array(list(repeated.values()), pa.int64())})

    runs = map_batches(docs.select("text"), sorted_runs, "range int, shared binary, rest binary, again binary")
    return runs.groupBy("range").applyInArrow(merge, "hash long, n long")


def bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the hashes' low bits; its size does not depend on their number."""
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # Spark counts from 1
    rows = (
        hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    )
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in rows:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return ((bits[low // 32768, low % 32768 // 8] >> (low % 8).astype(np.uint8)) & 1).astype(bool)


def common_spans(around: DataFrame, length: int, folder: str) -> DataFrame:
    """Parts of texts that repeated strings cover, from the surroundings of
    common anchors. Strings are counted by hash over all tasks."""
    around = saved(around, f"{folder}/common")

    def strings(wanted: Callable[[np.ndarray], np.ndarray] | None) -> DataFrame:
        """Hashes of all strings, or of the wanted ones with their places."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(k, 100) for k in range(0, len(batch), 100)):
                    hashes = [string_hashes(np.frombuffer(v.as_buffer(), np.uint8), length) for v in part.column(2)]
                    sizes, every = list(map(len, hashes)), np.concatenate(hashes)
                    columns = [every.view(np.int64)]
                    if wanted is not None:
                        keep = wanted(every)
                        first = np.repeat(part.column(1).to_numpy(), sizes)
                        places = first + np.concatenate([np.arange(size) for size in sizes])
                        columns = [c[keep] for c in (*columns, np.repeat(part.column(0).to_numpy(), sizes), first, places)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["hash", "row", "first", "place"][: len(columns)])

        schema = "hash long" if wanted is None else "hash long, row long, first long, place long"
        return map_batches(around.where("bytes IS NOT NULL").select("row", "start", "bytes"), run, schema)

    twice = saved(strings(None).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), f"{folder}/twice")
    bits = bitmap(twice)
    # All strings around one place contain the anchor, so together they cover one part.
    spans = (
        strings(lambda hashes: in_bitmap(bits, hashes)).join(twice, "hash").groupBy("row", "first")
        .agg(F.min("place").alias("start"), (F.max("place") + length).alias("end")).select("row", "start", "end")
    )
    return spans.union(around.where("bytes IS NULL").select("row", "start", "end"))


def repeated_spans(docs: DataFrame, openings: DataFrame, length: int, folder: str) -> DataFrame:
    """Parts (``row``, ``start``, ``end``) of texts that repeated strings cover."""
    names = ["row", "start", "end", "anchor", "bytes"]
    bits = bitmap(openings)
    common = openings.where(F.col("n") >= COMMON_PLACES).select("hash").toPandas()["hash"].to_numpy(np.int64).view(np.uint64)

    def surroundings(batches: Iterator[pa.RecordBatch], of_common: bool) -> Iterator[pa.RecordBatch]:
        """The bytes of all strings around each anchor with a repeated opening.

        A task sends equal surroundings twice at most. That shows all others
        that they are repeated; further copies are known to be, and go without
        their bytes. So a large group of copies costs as little as a small one.
        """
        seen: dict[int, int] = {}
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for row, value in zip(batch.column(0).to_pylist(), texts_as_bytes(batch.column(1))):
                _, hashes, first, last = anchors(value, length)
                passed = in_bitmap(bits, hashes) & (np.isin(hashes, common) == of_common)
                for k in np.flatnonzero(passed).tolist():
                    start, end = int(first[k]), int(last[k]) + length
                    around = value[start:end]
                    copies = seen[hash(around)] = seen.get(hash(around), 0) + 1
                    known = copies > 2
                    items = row, start, end, row if known else hashes[k].astype(np.int64), None if known else around
                    for column, item in zip(columns, items):
                        column.append(item)
            types = [*[pa.int64()] * 4, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal strings have equal anchors, and so are all in one task."""
        rows, starts, hashes = [], [], []
        for batch in batches:
            known = batch.column(4).is_null()
            yield batch.select([0, 1, 2]).filter(known)
            batch = batch.filter(pc.invert(known))
            rows += batch.column(0).to_pylist()
            starts += batch.column(1).to_pylist()
            hashes += [string_hashes(np.frombuffer(v.as_buffer(), np.uint8), length) for v in batch.column(4)]
        if not rows:
            return
        every = np.concatenate(hashes)
        ordered = np.sort(every)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        found = np.isin(every, twice)
        at, spans = 0, []
        for row, start, own in zip(rows, starts, hashes):
            hits = np.flatnonzero(found[at : at + len(own)])
            at += len(own)
            if len(hits):  # all contain the anchor, so together they cover one part
                spans.append((row, start + int(hits[0]), start + int(hits[-1]) + length))
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans)], names=["row", "start", "end"])

    def around(of_common: bool) -> DataFrame:
        schema = "row long, start long, end long, anchor long, bytes binary"
        return map_batches(docs.select("row", "text"), lambda batches: surroundings(batches, of_common), schema)

    spans = around(False).repartition("anchor").mapInArrow(compared, "row long, start long, end long")
    return spans.union(common_spans(around(True), length, folder)) if len(common) else spans


def as_text(kept: Column) -> Column:
    """Remaining bytes as text. Bytes of a character that a cut has split go."""
    text = kept.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.translate(F.make_valid_utf8(text), "\uFFFD", ""))


def remove_repeats(docs: DataFrame, folder: str, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove each byte of a text that lies in a string of ``length`` bytes
    which starts at another place too, in any text or the same.

    All copies go, the first one too. Added are ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs); columns of these
    names are replaced, and the others stay. A null text is empty. A repeated
    row is a copy of its like. Intermediate tables go below ``folder``, which
    must be new and shared by all executors.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    own = [name for name in docs.columns if name not in added]
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.xxhash64(*own).alias("row"), F.coalesce(text, F.lit("")).alias("text"), F.struct(*own).alias("own"))
    openings = saved(repeated_openings(rows, length), f"{folder}/openings")
    spans = saved(repeated_spans(rows, openings, length, folder), f"{folder}/spans")
    by_row = spans.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    kept = T.StructType([*[docs.schema[name] for name in own], T.StructField("kept", T.BinaryType())]
                        + [T.StructField(name, T.LongType()) for name in added[1:]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for value, found in zip(texts_as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                parts, end, runs = [], 0, 0
                for span in found or ():
                    if span["start"] > end or not runs:
                        parts.append(value[end : span["start"]])
                        runs += 1
                    end = max(end, span["end"])
                parts.append(value[end:])
                left = b"".join(parts)
                for column, item in zip(columns, (left, len(value), len(value) - len(left), runs)):
                    column.append(item)
            results = [pa.array(columns[0], pa.binary()), *[pa.array(c, pa.int64()) for c in columns[1:]]]
            yield pa.RecordBatch.from_arrays([*batch.column(2).flatten(), *results], names=kept.names)

    return map_batches(rows.join(by_row, "row", "left").select("text", "spans", "own"), cut, kept)
