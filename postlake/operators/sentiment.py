"""Lexicon sentiment of post text.

A rule-based score in the manner of Hutto and Gilbert, "VADER: A
Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text"
(ICWSM 2014), driven by a ``valence_lexicon(token, valence, kind)`` table:

* text is cleaned (LF and tab to space, comma to ';', CR deleted), short
  links and '@' handles are removed, then split on white space;
* outer ASCII punctuation is trimmed from a token unless the whole token is
  a lexicon entry; tokens are matched in lower case;
* a ``word`` token scores its valence; an all-capitals token in mixed-case
  text is pushed 0.733 further from zero;
* each of the three preceding tokens, nearest first, may be a
  ``booster_up``/``booster_down`` (adds or subtracts 0.293 in the direction
  of the score) or a ``negator`` (multiplies by -0.74);
* with a ``contrast`` token ('but'), scores before the first one are halved
  and scores after it are multiplied by 1.5;
* the sum s gains 0.292 per '!' (at most four) in its own direction and is
  normalised as s / sqrt(s^2 + 15).

Every step is a column expression over the token array of one post. The
lexicon entries that a post holds are found by a join on its tokens.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import SHORT_LINK_PREFIX, WHITE_SPACE, strip_links_mentions


@dataclass(frozen=True)
class Weights:
    booster: float = 0.293
    negation: float = -0.74
    capitals: float = 0.733
    exclamation: float = 0.292
    max_exclamations: int = 4
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    alpha: float = 15.0


def scoring_text(text: Column, short_prefix: str = SHORT_LINK_PREFIX) -> Column:
    """The text that is scored: delimiters cleaned, links and handles gone."""
    return strip_links_mentions(F.translate(text, "\n\t,\r", "  ;"), short_prefix)


def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, f"{WHITE_SPACE}+"), lambda t: t != "")


def _single_token_entries(lexicon: DataFrame) -> DataFrame:
    """Lexicon entries that can match one token, lower-cased; multi-word
    entries never match and are left out."""
    return lexicon.filter(~F.col("token").rlike(WHITE_SPACE)).select(
        F.lower("token").alias("token"), "valence", "kind").dropDuplicates(["token"])


def _step(v: Column, kind: Column, w: Weights) -> Column:
    sign = F.signum(v)
    return (
        F.when(kind == "booster_up", v + F.lit(w.booster) * sign)
        .when(kind == "booster_down", v - F.lit(w.booster) * sign)
        .when(kind == "negator", v * F.lit(w.negation))
        .otherwise(v)
    )


def _without_punctuation(token: Column) -> Column:
    return F.btrim(token, F.lit(string.punctuation))


def _trimmed_tokens(clean: Column, whole_entries: Column) -> Column:
    """Tokens with outer punctuation trimmed unless the whole token (lower
    case) is in ``whole_entries``. Only entries that themselves carry outer
    punctuation can be changed by trimming, so that map need hold no
    more than those."""
    return F.transform(
        _tokens(clean),
        lambda t: F.when(F.map_contains_key(whole_entries, F.lower(t)), t).otherwise(
            _without_punctuation(t)),
    )


_STAGED = ("_s_clean", "_s_mixed", "_s_first_contrast", "_s_toks", "_s_kinds", "_s_vals")


def _staged_score(rows: DataFrame, text_col: str, out: str, clean: Column, toks, kinds, vals,
                  w: Weights) -> DataFrame:
    """Compute the scoring arrays once per row as columns, then the score
    from column references, so that no array is rebuilt per token."""
    staged = rows.withColumn("_s_clean", clean).withColumn("_s_toks", toks(F.col("_s_clean")))
    staged = staged.withColumn("_s_kinds", kinds(F.col("_s_toks"))).withColumn("_s_vals", vals(F.col("_s_toks")))
    staged = staged.withColumn("_s_mixed", F.col("_s_clean").rlike("\\p{Lu}") & F.col("_s_clean").rlike("\\p{Ll}"))
    staged = staged.withColumn("_s_first_contrast", F.array_position("_s_kinds", "contrast"))
    staged = staged.withColumn("_s_sum", _token_sum(w))
    bangs = F.least(F.length("_s_clean") - F.length(F.replace(F.col("_s_clean"), F.lit("!"), F.lit(""))),
                    F.lit(w.max_exclamations))
    s_ = F.col("_s_sum")
    staged = staged.withColumn(
        "_s_total", F.when(s_ != 0, s_ + bangs * F.lit(w.exclamation) * F.signum(s_)).otherwise(s_))
    t = F.col("_s_total")
    score = F.when(F.col(text_col).isNotNull(), t / F.sqrt(t * t + F.lit(w.alpha)))
    return staged.withColumn(out, score).drop(*_STAGED, "_s_sum", "_s_total")


def _token_sum(w: Weights) -> Column:
    """Sum of the word tokens' adjusted valences, from the staged arrays."""
    mixed = F.col("_s_mixed")
    kinds, vals, first_contrast = F.col("_s_kinds"), F.col("_s_vals"), F.col("_s_first_contrast")

    def token_score(t, i):
        val = F.get(vals, i)
        caps = t.rlike("\\p{Lu}") & ~t.rlike("[\\p{L}&&[^\\p{Lu}]]")
        v0 = F.when(caps & mixed, val + F.lit(w.capitals) * F.signum(val)).otherwise(val)
        v3 = F.aggregate(
            F.array(F.lit(1), F.lit(2), F.lit(3)),
            v0,
            lambda acc, d: _step(acc, F.when(i - d >= 0, F.get(kinds, i - d)), w),
        )
        factor = (
            F.when(first_contrast == 0, F.lit(1.0))
            .when(i + 1 < first_contrast, F.lit(w.before_contrast))
            .when(i + 1 > first_contrast, F.lit(w.after_contrast))
            .otherwise(F.lit(1.0))
        )
        return F.when(F.get(kinds, i) == "word", v3 * factor).otherwise(F.lit(0.0))

    return F.aggregate(F.transform(F.col("_s_toks"), token_score), F.lit(0.0), lambda acc, x: acc + x)


def score_posts(rows: DataFrame, lexicon: DataFrame, text_col: str = "text", out: str = "score",
                w: Weights = Weights(), short_prefix: str = SHORT_LINK_PREFIX,
                key_cols=("page_id", "pos")) -> DataFrame:
    """Add a sentiment column to each row; ``key_cols`` identify a row.

    The distinct tokens of each row are joined to the lexicon, and the few
    entries found are gathered per row as a small map. Scoring looks tokens up
    there, so its cost does not depend on the lexicon's size."""
    keys = list(key_cols)
    clean = scoring_text(F.col(text_col), short_prefix)
    # Each token as it stands and trimmed, from one pass over the text.
    forms = F.array_distinct(F.flatten(F.transform(_tokens(F.lower(clean)), lambda t: F.array(t, _without_punctuation(t)))))
    found = rows.select(*keys, F.explode(forms).alias("token")).join(_single_token_entries(lexicon), "token")
    entry = F.struct("token", F.struct("kind", F.col("valence").cast("double").alias("valence")))
    gathered = found.groupBy(*keys).agg(F.map_from_entries(F.collect_set(entry)).alias("_s_entries"))
    joined = rows.join(gathered, keys, "left")
    none = F.create_map().cast("map<string,struct<kind:string,valence:double>>")
    joined = joined.withColumn("_s_entries", F.coalesce("_s_entries", none))
    entries = F.col("_s_entries")
    return _staged_score(
        joined, text_col, out, clean,
        lambda c: _trimmed_tokens(c, entries),
        lambda t: F.transform(t, lambda x: F.try_element_at(entries, F.lower(x))["kind"]),
        lambda t: F.transform(t, lambda x: F.try_element_at(entries, F.lower(x))["valence"]),
        w,
    ).drop("_s_entries")
