"""Byte-level BPE encoding and decoding as a tree reduction.

The ids of a text form a monoid: the ids of two neighbouring pieces of text
give those of both together, after encoding a window around the seam anew. A
text is halved until its parts are short, the parts are encoded on their own,
and neighbours are joined up the tree.

BPE runs within words, and a word never spans the end of a run of visible
characters or the end of a run of letters before a sign, whatever stands
around it. The window therefore grows from the seam to the nearest such place
on either side: ids beyond it can't depend on what was joined. Decoding is
concatenation, up the same tree.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postlake.llm.batches import map_batches

#: Splits a text into the words that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Places where one word ends and another starts in any surroundings.
FIXED_EDGE = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}\p{N}])")
LEAF_CHARS = 2048
LEAF_IDS = 1 << 14
FIRST_WINDOW = 32


class Codec:
    """Encodes texts to token ids and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.leaf = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        if len(text) <= LEAF_CHARS:
            return self.leaf(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both."""
        tail, head = left[last_edge(left) :], right[: first_edge(right)]
        kept = len(left_ids) - len(self.leaf(tail))
        return left_ids[:kept] + self.leaf(tail + head) + right_ids[len(self.leaf(head)) :]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes that a sequence of ids stands for."""
        if len(ids) > LEAF_IDS:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def last_edge(text: str) -> int:
    """The last fixed edge of a text, or 0."""
    size = FIRST_WINDOW
    while True:
        start = max(0, len(text) - size)
        edges = [match.start() for match in FIXED_EDGE.finditer(text, start)]
        if edges or not start:
            return edges[-1] if edges else 0
        size *= 2


def first_edge(text: str) -> int:
    """The first fixed edge of a text, or its length."""
    match = FIXED_EDGE.search(text)
    return match.start() if match else len(text)


@functools.lru_cache(maxsize=2)
def codec(ranks_file: bytes) -> Codec:
    """The codec of a rank file's content, one per Python worker."""
    lines = (line.split() for line in ranks_file.splitlines() if line)
    return Codec({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text as an array column ``ids``.

    ``ranks_path`` is a file of base64 tokens and ranks, read once where the
    job is started. Special tokens are not recognised: their strings are
    ordinary text. A null or empty text has an empty array. Rows keep their
    other columns, and repeated rows stay repeated; a column already named
    ``ids`` is replaced.
    """
    ranks_file = Path(ranks_path).read_bytes()
    df = df.drop(ids)
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(ranks_file).encode
        for batch in batches:
            found = [encode(value or "") for value in batch.column(at).to_pylist()]
            column = pa.array(found, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=schema.names)

    return map_batches(df, run, schema)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that every array of token ids stands for as ``decoded``.

    A null array gives no bytes. An id outside the rank file is an error. A
    column already named ``decoded`` is replaced.
    """
    ranks_file = Path(ranks_path).read_bytes()
    df = df.drop(decoded)
    schema = T.StructType([*df.schema.fields, T.StructField(decoded, T.BinaryType())])
    at = df.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(ranks_file).decode
        for batch in batches:
            column = batch.column(at)
            found = [decode(value.values.to_numpy()) if value.is_valid else b"" for value in column]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.binary())], names=schema.names
            )

    return map_batches(df, run, schema)
