"""Packing of documents into training sequences of bounded length.

A sequence is a vector bin: it has a limit on tokens, on segments (pieces of
documents) and on tokens that bear loss. Pieces are placed by the dot-product
heuristic: a piece goes to the open sequence whose remaining capacity,
weighted by what the piece needs, is largest among those it fits in.
Documents may be cut, so what fits nowhere whole first fills the fullest
sequence. Every Spark task packs its own rows and shares nothing.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from postlake.llm.batches import map_batches, texts_as_bytes

MAX_CACHED_WORDS = 1_000_000
OPEN_SEQUENCES = 32
#: Sequence ids of one task lie in a range of their own.
IDS_PER_TASK = 1 << 40


class WordIds(dict):
    """Token ids of words between ASCII white space, as raw little-endian
    32-bit integers. A tokenizer that drops white space and case encodes such
    words separately, so a text's ids are those of its words in order. The
    dictionary is emptied when full."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        stem = word.rstrip(b".,;:!?|")
        if stem != word and stem[-1:].isalnum():  # marks never join letters or digits
            ids = self[stem] + self[word[len(stem) :]]
        else:
            codes = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = array("I", codes).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a text whose letters A-Z may be taken as lower case."""
        return b"".join(map(self.__getitem__, text.lower().split()))


@functools.lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """The cache of a tokenizer, one per Python worker."""
    return WordIds(tokenizer_json)


@dataclass
class Piece:
    """A run of one document's tokens."""

    document: tuple  # id and number of tokens
    start: int
    ids: bytes  # raw little-endian 32-bit integers
    loss_from: int  # the document's first token that bears loss

    def __len__(self) -> int:
        return len(self.ids) // 4

    def silent(self) -> int:
        """Tokens at the start that bear no loss."""
        return min(len(self), max(0, self.loss_from - self.start))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        first = Piece(self.document, self.start, self.ids[: 4 * length], self.loss_from)
        return first, Piece(self.document, self.start + length, self.ids[4 * length :], self.loss_from)


class Sequence:
    """One sequence with what it can still take of tokens, segments and
    loss-bearing tokens."""

    def __init__(self, number: int, limits: tuple[int, int, int]):
        self.number, self.free, self.pieces = number, list(limits), []

    def take(self, piece: Piece) -> Piece:
        """Put in what fits of the piece, and return what is left of it."""
        length = min(len(piece), self.free[0], piece.silent() + self.free[2])
        part, rest = piece.cut(length)
        self.pieces.append(part)
        for k, used in enumerate((length, 1, length - part.silent())):
            self.free[k] -= used
        return rest

    def full(self) -> bool:
        return min(self.free) < 1


class Packer:
    """Places documents in sequences and yields each sequence once it is full."""

    def __init__(self, limits: tuple[int, int, int], first_number: int):
        self.limits, self.number, self.open = limits, first_number, []

    def new(self, tokens: int) -> Sequence:
        self.number += 1
        return Sequence(self.number - 1, (tokens, *self.limits[1:]))

    def add(self, piece: Piece) -> Iterator[Sequence]:
        while len(piece) >= self.limits[0]:
            sequence = self.new(self.limits[0])
            piece = sequence.take(piece)
            yield sequence
        while len(piece):
            sequence = self.choose(piece)
            piece = sequence.take(piece)
            if sequence.full():
                self.open.remove(sequence)
                yield sequence

    def choose(self, piece: Piece) -> Sequence:
        """The open sequence with room for the whole piece and the largest dot
        product of its needs and the free capacity, both as shares of the
        limits. Without any, a new one, or the fullest if many are open."""
        need = (len(piece), 1, len(piece) - piece.silent())
        weight = [n / (limit * limit) for n, limit in zip(need, self.limits)]
        best, most = None, -1.0
        for sequence in self.open:
            a, b, c = sequence.free
            if a >= need[0] and c >= need[2]:
                score = a * weight[0] + b * weight[1] + c * weight[2]
                if score > most:
                    best, most = sequence, score
        if best is None and len(self.open) < OPEN_SEQUENCES:
            best = self.new(self.limits[0])
            self.open.append(best)
        return best or min(self.open, key=lambda sequence: sequence.free[0])

    def finish(self) -> Iterator[Sequence]:
        """Pack what the open sequences hold anew, one sequence after the
        other. The last tokens go to sequences of a power of two of tokens,
        which need no padding."""
        pieces = [piece for sequence in self.open for piece in sequence.pieces]
        left = sum(map(len, pieces))
        while left:
            sequence = self.new(self.limits[0] if left >= self.limits[0] else 1 << left.bit_length() - 1)
            while pieces and not sequence.full():
                before = len(pieces[-1])
                rest = sequence.take(pieces.pop())
                left -= before - len(rest)
                if len(rest):
                    pieces.append(rest)
            yield sequence


def pack_documents(
    df: DataFrame,
    tokenizer_path: str,
    end_id: int | None = 1,
    max_tokens: int = 2048,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    loss_from: str | None = None,
) -> DataFrame:
    """Pack all texts into sequences and return one row for each piece.

    ``tokenizer_path`` is a tokenizer file whose tokenizer drops white space
    and case.
    Each text's ids are followed by ``end_id``, if given. ``loss_from`` names
    a column with the number of leading tokens of a text that bear no loss
    (null: none), as prompts in instruction data.

    Columns: ``key``, ``start`` (ids of its document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``
    (ids of the whole document), ``sequence_id`` and ``offset`` (ids before it
    in the sequence). Each id lies in exactly one piece. A null text is empty
    and has the end id alone. Repeated rows are packed as often as they occur,
    null keys are kept, and other columns are left out.

    Nothing is shuffled. Sequences are shorter than ``max_tokens`` only where
    another limit is reached, or at the end of a task, where their lengths are
    powers of two.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    schema = T.StructType(
        [T.StructField(key, df.schema[key].dataType)]
        + [T.StructField(name, T.LongType()) for name in ("start", "length")]
        + [T.StructField("ids", T.BinaryType())]
        + [T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")]
    )

    def rows(sequences: list[Sequence], key_type: pa.DataType) -> pa.RecordBatch:
        columns = [[] for _ in schema]
        for sequence in sequences:
            offset = 0
            for piece in sequence.pieces:
                values = (piece.document[0], piece.start, len(piece), piece.ids, piece.document[1], sequence.number, offset)
                for column, value in zip(columns, values):
                    column.append(value)
                offset += len(piece)
        types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_json).encode
        packer = Packer(limits, TaskContext.get().partitionId() * IDS_PER_TASK)
        key_type = None
        for batch in batches:
            key_type = batch.schema.types[0]
            silent = batch.column(2).to_pylist() if loss_from else [0] * len(batch)
            done = []
            for name, value, quiet in zip(batch.column(0).to_pylist(), texts_as_bytes(batch.column(1)), silent):
                ids = encode(value) + end
                done += packer.add(Piece((name, len(ids) // 4), 0, ids, quiet or 0))
            yield rows(done, key_type)
        if key_type is not None:
            yield rows(list(packer.finish()), key_type)

    return map_batches(df.select(key, text, *[loss_from] * bool(loss_from)), run, schema)
