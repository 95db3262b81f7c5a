"""Search for credentials in texts.

An Aho-Corasick automaton finds all keywords of a text in one pass. Regular
expressions run only from the places it finds, anchored there, and tokens
that embed a checksum count only if the checksum is right. Long runs of
hexadecimal digits have no keyword; a search for a run of the least length in
a map of the text's digits takes its place.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postlake.llm.batches import map_batches

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16

#: Prefixes of tokens that end in six base-62 digits of the CRC-32 of the
#: thirty characters before them.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KINDS = ("assign", "access", "hex", "checked")
SPAN = T.StructType(
    [T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())]
)

#: Bytes of a text as "1" for lower-case hexadecimal digits and "0" for others.
HEX_MAP = bytes(49 if chr(code) in "0123456789abcdef" else 48 for code in range(256))


def checksum(body: str) -> str:
    """Six base-62 digits of the CRC-32 of a token's body."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@functools.lru_cache(maxsize=1)
def keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in (*ASSIGN_WORDS, "akia", *CHECKED_PREFIXES):
        kind = "assign" if word in ASSIGN_WORDS else "access" if word == "akia" else "checked"
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def ascii_lower(text: str) -> str:
    """Lower-case A-Z; every character keeps its place."""
    return text.lower() if text.isascii() else text.translate(UPPER)


UPPER = {code: code + 32 for code in range(65, 91)}


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans of a text as (start, kind, end), by start, then in the order of
    ``KINDS``. Matches of a kind do not overlap, leftmost first; a match that
    is too short is dropped after it has taken its place."""
    found = []
    free_from = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in keywords().iter(ascii_lower(text)):
        start = last - length + 1
        if start < free_from[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        free_from[kind] = match.end()
        if (
            kind == "assign" and len(match[1]) >= MIN_ASSIGNED
            or kind == "access" and len(match[0]) >= MIN_ACCESS
            or kind == "checked" and checksum(match[1]) == match[2]
        ):
            found.append((start, kind, match.end()))
    digits = text.encode("latin-1", "replace").translate(HEX_MAP) + b"0"
    start = digits.find(b"1" * MIN_HEX)
    while start >= 0:
        end = digits.index(b"0", start)
        found.append((start, "hex", end))
        start = digits.find(b"1" * MIN_HEX, end)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def scan_secrets(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the spans of credentials in every text as an array ``spans`` of
    (start, kind, end), in code points, the end exclusive.

    Kinds: ``assign``, a keyword, an assignment and a value of 12 or more
    characters; ``access``, an access key id; ``hex``, 16 or more lower-case
    hexadecimal digits; ``checked``, a token with a right embedded checksum.
    A null or empty text has no spans. Rows keep their other columns; a column
    already named ``spans`` is replaced.
    """
    df = df.drop(spans)
    schema = T.StructType([*df.schema.fields, T.StructField(spans, T.ArrayType(SPAN))])
    at = df.columns.index(text)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("start", "kind", "end"), span)) for span in find_spans(value)] if value else []
                for value in batch.column(at).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=schema.names)

    return map_batches(df, run, schema)
