"""Sentiment scores against a plain-Python reading of the scoring rules."""

import math
import re
import string

import pyarrow.parquet as pq
import pytest

from postlake.operators.sentiment import score_posts

WS = re.compile(r"[\s\x85\xa0  -     　]+")
PUNCT = re.escape(string.punctuation)


def scoring_text(text):
    t = text.replace("\n", " ").replace("\t", " ").replace(",", ";").replace("\r", "")
    t = re.sub(r"https://tc\.example/[^\s\x85\xa0  -     　]*", "", t)
    return re.sub(r"@[A-Za-z0-9_]+", "", t)


def brute_score(text, lex):
    if text is None:
        return None
    clean = scoring_text(text)
    raw = [t for t in WS.split(clean) if t != ""]
    toks = [t if t.lower() in lex else re.sub(f"^[{PUNCT}]+|[{PUNCT}]+$", "", t) for t in raw]
    kinds = [lex.get(t.lower(), (None, None))[0] for t in toks]
    vals = [lex.get(t.lower(), (None, None))[1] for t in toks]
    mixed = any(c.isupper() for c in clean) and any(c.islower() for c in clean)
    first_but = kinds.index("contrast") if "contrast" in kinds else None
    total = 0.0
    for i, t in enumerate(toks):
        if kinds[i] != "word":
            continue
        v = vals[i]
        letters = [c for c in t if c.isalpha()]
        if letters and all(c.isupper() for c in letters) and mixed:
            v += 0.733 * (v > 0) - 0.733 * (v < 0)
        for d in (1, 2, 3):
            if i - d < 0:
                continue
            k = kinds[i - d]
            sign = (v > 0) - (v < 0)
            if k == "booster_up":
                v += 0.293 * sign
            elif k == "booster_down":
                v -= 0.293 * sign
            elif k == "negator":
                v *= -0.74
        if first_but is not None:
            if i < first_but:
                v *= 0.5
            elif i > first_but:
                v *= 1.5
        total += v
    if total != 0:
        total += min(clean.count("!"), 4) * 0.292 * ((total > 0) - (total < 0))
    return total / math.sqrt(total * total + 15)


def _lexicon(folder):
    t = pq.read_table(f"{folder}/valence_lexicon.parquet").to_pylist()
    return {r["token"].lower(): (r["kind"], r["valence"]) for r in t if not WS.search(r["token"])}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_scores_match_rules(spark, sf0001, odd, which):
    folder = sf0001 if which == "sf0001" else odd
    lex = _lexicon(folder)
    posts = spark.read.parquet(f"{folder}/raw_posts.parquet").select("page_id", "pos", "text") \
        .dropDuplicates(["page_id", "pos"])
    lexicon = spark.read.parquet(f"{folder}/valence_lexicon.parquet")
    got = {(r.page_id, r.pos): (r.text, r.score) for r in score_posts(posts, lexicon).collect()}
    assert got
    bad = []
    for key, (text, score) in got.items():
        want = brute_score(text, lex)
        if want is None or score is None:
            if want is not score:
                bad.append((key, text, score, want))
        elif abs(want - score) > 1e-9:
            bad.append((key, text, score, want))
    assert not bad, bad[:3]


def test_rules_on_made_up_texts(spark):
    # Made-up texts and a tiny made-up lexicon exercising each rule.
    lexicon = spark.createDataFrame(
        [("good", 1.9, "word"), ("bad", -2.5, "word"), ("very", 0.293, "booster_up"),
         ("barely", -0.293, "booster_down"), ("not", -0.74, "negator"), ("but", 0.0, "contrast"),
         (":)", 2.0, "word"), ("kind of", 0.5, "word")],
        "token string, valence double, kind string")
    texts = ["good", "GOOD day", "very good!!", "not good", "good but bad", "bad, :) @amy https://tc.example/x",
             "nothing here", None, "kind of fine", "GOOD"]
    rows = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "page_id long, pos int, text string")
    lex = {r[0]: (r[2], r[1]) for r in lexicon.collect() if " " not in r[0]}
    got = {r.pos: r.score for r in score_posts(rows, lexicon).collect()}
    for i, t in enumerate(texts):
        want = brute_score(t, lex)
        if want is None:
            assert got[i] is None
        else:
            assert abs(got[i] - want) < 1e-12, (t, got[i], want)
    assert got[6] == 0.0 and got[8] == 0.0
