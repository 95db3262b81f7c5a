"""Near words and their usual forms, against plain comparisons of all pairs."""

import random

import numpy as np
import pytest

from postlake.llm import spelling


def single_edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return found - {word}


@pytest.fixture(scope="module")
def counts():
    """Made-up words: many with common beginnings and endings, ties, chains and
    one very long word."""
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(500)} | {"a" * 3000, "a" * 3001}
    return {word: int(5 ** rng.uniform(1, 6)) for word in sorted(words)}


def test_words_of_texts(spark):
    texts = ["Straße STRASSE Élan élancé42naïveté x" + "×" * 6, None, "", "naïveté," * 4 + "Naïveté", "short runs only " * 9]
    found = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "body string"), "body", least=1)
    # Only A-Z become lower case; ß, É and × lie in the range of letters.
    assert {r.word: r.n for r in found.collect()} == {"straße": 1, "strasse": 1, "élancé": 1, "naïveté": 6, "x" + "×" * 6: 1}


def test_pairs_appear_in_one_tile():
    words = ["abcdef", "abcdeg", "xbcdef", "abcdefg", "abcde"]
    by_start, by_end = spelling.near_rows(words[:3], 6, False), spelling.near_rows(words[:3], 6, True)
    assert {frozenset(p) for p in zip(*map(np.ndarray.tolist, by_start))} == {frozenset((0, 1))}
    assert {frozenset(p) for p in zip(*map(np.ndarray.tolist, by_end))} == {frozenset((0, 2))}
