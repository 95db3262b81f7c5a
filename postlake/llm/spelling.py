"""Spelling variants: words of a vocabulary that differ by a single edit.

Two words are near if one becomes the other when one code point is inserted,
deleted or replaced. Then their common prefix and common suffix together reach
the length of the longer word less one, so one of the two has at least half of
it. Words are therefore laid out in tiles by their first and by their last half.
A tile is a padded matrix of code points, in which all rows are compared at once,
column by column. Halves that too many words share are cut into blocks, and
pairs of blocks make tiles of their own, so no task grows with a common ending.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.components import saved

LETTERS = "[a-zÀ-ÿ]"
#: A word counts from so many code points and so many occurrences.
LEAST_CHARS = 6
LEAST_COUNT = 5
#: A variant's form is at least so many times as frequent.
FACTOR = 5
WORDS_PER_TILE = 1000


def count_words(docs: DataFrame, text: str = "text", chars: int = LEAST_CHARS, least: int = LEAST_COUNT) -> DataFrame:
    """Longest runs of Latin letters in all texts (``word``, A-Z as lower case)
    and how often each occurs (``n``). Shorter and rarer ones are left out; a
    null or empty text has none."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit(f"{LETTERS}{{{chars},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def shared_start(chars: np.ndarray) -> np.ndarray:
    """For all pairs of rows, how many of their first columns are equal."""
    same = np.ones((len(chars), len(chars)), bool)
    np.fill_diagonal(same, False)
    total = np.zeros(same.shape, np.int32)
    for column in chars.T:
        same &= column[:, None] == column
        if not same.any():
            break
        total += same
    return total


def near_rows(words: list[str], longer: int, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words, the longer of which has ``longer`` code points. Only
    pairs that share their first half are returned or, ``at_end``, only the others."""
    padded = "".join(word.ljust(longer, "\0") for word in words), "".join(word.rjust(longer, "\0") for word in words)
    left, right = (np.frombuffer(p.encode("utf-32-le"), np.uint32).reshape(len(words), longer) for p in padded)
    prefix, suffix = shared_start(left), shared_start(right[:, ::-1])
    full = left[:, -1] != 0
    near = (prefix + suffix >= longer - 1) & (full[:, None] | full) & ((prefix < longer // 2) == at_end)
    return np.nonzero(near & ~np.eye(len(words), dtype=bool))


def near_words(words: DataFrame, per_tile: int = WORDS_PER_TILE) -> DataFrame:
    """Both directions of every near pair, once: ``word``, ``near`` and ``near_n``,
    the count of the latter. ``words`` has ``word``, each once, and ``n``."""
    own = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    half = F.floor(F.col("longer") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit(False).alias("at_end"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(True).alias("at_end"), F.right("word", half).alias("half")),
    )
    keyed = own.select("word", "n", "longer", F.inline(halves))
    keys = ["longer", "at_end", "half"]
    groups = keyed.groupBy(*keys).agg(F.ceil(F.count("*") / per_tile).alias("blocks"), F.count("*").alias("words")).where("words > 1")
    # Halves of few words share tiles, as many as their words fill.
    tiles = groups.where("blocks = 1").groupBy("longer").agg(F.ceil(F.sum("words") / per_tile).alias("tiles"))
    mixed = F.xxhash64("at_end", "half")
    groups = groups.join(tiles, "longer", "left").select(
        *keys, "blocks", F.when(F.col("blocks") == 1, F.pmod(mixed, "tiles")).otherwise(mixed).alias("tile")
    )
    placed = keyed.join(groups, keys).withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select(
        "longer", "at_end", "tile", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "word", "n"
    )

    def compare(tile: pa.Table) -> pa.Table:
        words = tile.column("word").to_pylist()
        first, second = near_rows(words, tile.column("longer")[0].as_py(), tile.column("at_end")[0].as_py())
        if tile.column("a")[0] != tile.column("b")[0]:  # pairs within a block have a tile of their own
            block = tile.column("block").to_numpy()
            apart = block[first] != block[second]
            first, second = first[apart], second[apart]
        word, near = tile.column("word").take(first), tile.select(["word", "n"]).take(second)
        return pa.table({"word": word, "near": near.column("word"), "near_n": near.column("n")})

    return placed.groupBy("longer", "at_end", "tile", "a", "b").applyInArrow(compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, folder: str, factor: int = FACTOR, per_tile: int = WORDS_PER_TILE) -> DataFrame:
    """The usual form of every word of a vocabulary (``word``, each once, and ``n``).

    Returns ``word``, ``n``, ``n_near`` (near words, 0 if none), ``form``, the
    near word of the largest count, if that is ``factor`` times the word's own
    or more (ties go to the first in code-point order), its count ``form_n``,
    and ``root``, where following forms ends; without a form, the word itself.
    Null words are left out, and other columns too. Intermediate tables go below
    ``folder``, which must be new and shared by all executors.
    """
    words = saved(words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    found = near_words(words, per_tile).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= factor * F.col("n")
    forms = saved(
        words.join(found, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    # Counts rise along forms, so there are no circles; each step doubles its reach.
    roots, step = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        step += 1
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{step}")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
