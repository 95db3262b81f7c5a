"""Searches as they were written for the search service.

Terms side by side must all hold, which binds tighter than ``OR``. Brackets
group, and '-' before a term or bracket negates it.
"""

from __future__ import annotations

import re
from operator import and_, or_

from postlake.functions.search import Country, Expr, From, Lang, Located, Phrase, Repost, Word, combined, is_cjk

_TOKEN = re.compile(r'(?P<minus>-?)(?:(?P<open>\()|"(?P<quoted>[^"]*)"|(?P<word>[^\s()"]+))|(?P<close>\))|(?P<stray>\S)')
_OPERATOR = re.compile(r"([a-z_]+):(.*)", re.DOTALL)

#: Brackets within brackets. Queries of people have two or three levels.
DEEPEST = 50


class UnreadableQuery(ValueError):
    """The query can't be understood; the message says why."""


def _entry(text: str) -> Expr:
    words = text.split()
    if not words:
        raise UnreadableQuery("empty quotes")
    return Phrase(text) if len(words) > 1 and not is_cjk(text) else Word(text.strip())


def _term(word: str) -> Expr:
    operator = _OPERATOR.fullmatch(word)
    if not operator:
        return _entry(word)
    match operator.groups():
        case "lang", code if code:
            return Lang(code)
        case "place_country", code if code:
            return Country(code)
        case "from", name if re.fullmatch("[A-Za-z0-9_]+", name):
            return From(name)
        case "has", "geo":
            return Located()
        case "is", "retweet":
            return Repost()
    raise UnreadableQuery(f"'{word}' is not a condition that stored posts can be tested for")


def _joined(alternatives: list[list[Expr]]) -> Expr:
    if not all(alternatives):
        raise UnreadableQuery("nothing to look for in a pair of brackets, beside an OR or in the whole query")
    return combined(or_, [combined(and_, terms) for terms in alternatives])


def read_query(query: str) -> Expr:
    """The query as a condition on post rows, or ``UnreadableQuery``."""
    levels: list[tuple[bool, list[list[Expr]]]] = [(False, [[]])]
    for token in _TOKEN.finditer(query):
        negated = token["minus"] == "-"
        if token["stray"]:
            raise UnreadableQuery("a quote is not closed")
        if token["open"]:
            levels.append((negated, [[]]))
            if len(levels) > DEEPEST:
                raise UnreadableQuery("too many brackets within brackets")
            continue
        if token["word"] == "OR" and not negated:
            levels[-1][1].append([])
            continue
        if token["close"]:
            negated, alternatives = levels.pop()
            if not levels:
                raise UnreadableQuery("a bracket is closed that was not opened")
            term = _joined(alternatives)
        else:
            term = _entry(token["quoted"]) if token["quoted"] is not None else _term(token["word"])
        levels[-1][1][-1].append(~term if negated else term)
    if len(levels) > 1:
        raise UnreadableQuery("a bracket is not closed")
    return _joined(levels[0][1])
