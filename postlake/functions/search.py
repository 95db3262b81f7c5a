"""Search predicates over post rows.

The search service's own tokeniser is not available, so these predicates
state the selection rules explicitly:

* a word term matches as a whole word, ignoring case: the characters right
  before and after it are not letters, digits or underscore;
* a term holding Han, Hiragana or Katakana matches as an exact substring,
  because Japanese text has no word boundaries;
* a phrase matches its words in order, separated only by non-word
  characters.

Every predicate is true or false for every row, never NULL, so that a
predicate and its negation split the rows between them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.text import NON_WORD_CHAR, WORD_CHAR

_CJK = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}]")


# Letters whose upper case is several letters.
_EXPANDING = "[\u00DF\u0149\u01F0\u0390\u03B0\u0587\u1E96-\u1E9A\uFB00-\uFB06\uFB13-\uFB17]"


def is_cjk(term: str) -> bool:
    return bool(_CJK.search(term))


def quote_literal(text: str) -> str:
    """Regex-quote a literal; every non-alphanumeric character becomes a
    ``\\x{..}`` escape, which Java and RE2 read alike."""
    out = []
    for ch in text:
        if ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\x{%X}" % ord(ch))
    return "".join(out)


def folded(text: Column) -> Column:
    """Text with letters whose upper case is several letters spelled out, so
    that 'ß' meets 'SS'."""
    return F.when(text.rlike(_EXPANDING), F.lower(F.upper(text))).otherwise(text)


def folded_term(term: str) -> str:
    return term.upper().lower() if re.search(_EXPANDING, term) else term


def _body(words: list[str]) -> str:
    return f"{NON_WORD_CHAR}+".join(quote_literal(folded_term(w)) for w in words)


def _whole_words(body: str) -> str:
    return f"(?iu)(?<!{WORD_CHAR})(?:{body})(?!{WORD_CHAR})"


def word_pattern(term: str) -> str:
    """Case-insensitive whole-word pattern for one word term."""
    return _whole_words(quote_literal(folded_term(term)))


def phrase_pattern(words: list[str]) -> str:
    return _whole_words(_body(words))


def _text(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _never_null(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def matches_term(term: str, text="text") -> Column:
    """Whole-word, case-insensitive match; exact substring for CJK terms."""
    if not term:
        raise ValueError("search term must not be empty")
    if is_cjk(term):
        return _never_null(F.instr(_text(text), term) > 0)
    return _never_null(folded(_text(text)).rlike(word_pattern(term)))


def matches_phrase(phrase: str, text="text") -> Column:
    """Words of the phrase adjacent and in order, with only non-word
    characters between them and no word character directly around them."""
    words = phrase.split()
    if not words:
        raise ValueError("phrase must hold at least one word")
    return _never_null(folded(_text(text)).rlike(phrase_pattern(words)))


def matches_entry(entry: str, text="text") -> Column:
    """A list entry: a phrase when it has several words, else a term. Entries
    with Japanese or Chinese characters match as exact substrings."""
    if is_cjk(entry):
        return _never_null(F.instr(_text(text), entry.strip()) > 0)
    return matches_phrase(entry, text) if len(entry.split()) > 1 else matches_term(entry.strip(), text)


def matches_any(entries, text="text") -> Column:
    """True when at least one entry matches; False for an empty list."""
    unique = sorted({e.strip() for e in entries if e and e.strip()})
    # One pattern for all, so that each text is folded and read once.
    bodies = [_body(e.split()) for e in unique if not is_cjk(e)]
    found = [folded(_text(text)).rlike(_whole_words("|".join(bodies)))] if bodies else []
    found += [F.instr(_text(text), e) > 0 for e in unique if is_cjk(e)]
    return reduce(or_, map(_never_null, found), F.lit(False))


def term_list(include, exclude=(), text="text") -> Column:
    """Any include entry and no exclude entry."""
    return matches_any(include, text) & ~matches_any(exclude, text)


def has_geo(geo="geo") -> Column:
    """True when the post carries a place id or coordinates; never NULL."""
    g = F.col(geo) if isinstance(geo, str) else geo
    return _never_null(g.getField("place_id").isNotNull() | g.getField("coordinates").isNotNull())


def lang_is(code: str, lang="lang") -> Column:
    return _never_null(F.col(lang) == F.lit(code)) if isinstance(lang, str) else _never_null(lang == F.lit(code))


# Boolean expression trees -------------------------------------------------


class Expr:
    def to_column(self) -> Column:
        raise NotImplementedError

    def __and__(self, other: "Expr") -> "Expr":
        return And(self, other)

    def __or__(self, other: "Expr") -> "Expr":
        return Or(self, other)

    def __invert__(self) -> "Expr":
        return Not(self)


@dataclass(frozen=True)
class Word(Expr):
    term: str
    text: str = "text"

    def to_column(self) -> Column:
        return matches_term(self.term, self.text)


@dataclass(frozen=True)
class Phrase(Expr):
    phrase: str
    text: str = "text"

    def to_column(self) -> Column:
        return matches_phrase(self.phrase, self.text)


@dataclass(frozen=True)
class Lang(Expr):
    code: str

    def to_column(self) -> Column:
        return lang_is(self.code)


@dataclass(frozen=True)
class Repost(Expr):
    def to_column(self) -> Column:
        from postlake.functions.entities import is_repost

        return is_repost()


@dataclass(frozen=True)
class HasGeo(Expr):
    """The post has a place id or exact coordinates."""

    def to_column(self) -> Column:
        return has_geo()


@dataclass(frozen=True)
class Author(Expr):
    """The post's author id is one of the given ids."""

    ids: tuple

    def to_column(self) -> Column:
        return _never_null(F.col("author_id").isin(list(self.ids)))


@dataclass(frozen=True)
class Located(Expr):
    """The post names a place or has a point of its own."""

    def to_column(self) -> Column:
        return F.col("geo.place_id").isNotNull() | F.col("geo.coordinates.coordinates").isNotNull()


@dataclass(frozen=True)
class Country(Expr):
    """The country code of the post's place, looked up as ``place_country``."""

    code: str

    def to_column(self) -> Column:
        return _never_null(F.col("place_country") == self.code)


@dataclass(frozen=True)
class From(Expr):
    """The author's id or, ignoring case, handle, looked up as ``handles`` in
    lower case."""

    name: str

    def to_column(self) -> Column:
        return _never_null(F.col("author_id") == self.name) | _never_null(F.array_contains("handles", self.name.lower()))


@dataclass(frozen=True)
class And(Expr):
    left: Expr
    right: Expr

    def to_column(self) -> Column:
        return self.left.to_column() & self.right.to_column()


@dataclass(frozen=True)
class Or(Expr):
    left: Expr
    right: Expr

    def to_column(self) -> Column:
        return self.left.to_column() | self.right.to_column()


@dataclass(frozen=True)
class Not(Expr):
    inner: Expr

    def to_column(self) -> Column:
        return ~self.inner.to_column()


def combined(operator, parts: list):
    """All ``parts`` joined by a two-sided ``operator``, as a flat tree, so that
    a long search doesn't nest deeply."""
    while len(parts) > 1:
        parts = [reduce(operator, parts[i:i + 2]) for i in range(0, len(parts), 2)]
    return parts[0]


def id_as_number(c="id") -> Column:
    """A post id as a 20-digit decimal when it is all ASCII digits."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike("^[0-9]{1,20}$"), s.try_cast("decimal(20,0)"))


def id_between(since_id: str | None = None, until_id: str | None = None, c="id") -> Column:
    """Ids strictly between the bounds, compared as integers."""
    n = id_as_number(c)
    pred = n.isNotNull()
    if since_id is not None:
        pred = pred & (n > F.lit(since_id).cast("decimal(20,0)"))
    if until_id is not None:
        pred = pred & (n < F.lit(until_id).cast("decimal(20,0)"))
    return F.coalesce(pred, F.lit(False))
