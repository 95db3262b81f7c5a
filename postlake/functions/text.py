"""Column expressions for cleaning post and profile text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, as one regex class.
# Spark's trim() removes only ASCII space, so U+3000 and U+00A0 padding
# would survive it.
WHITE_SPACE = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
NOT_WHITE_SPACE = WHITE_SPACE.replace("[", "[^", 1)
# The same characters one by one, for trimming.
WHITE_SPACE_CHARS = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Letters, digits and underscore: the characters that may not touch a
# search term or a handle.
WORD_CHAR = "[\\p{L}\\p{N}_]"
NON_WORD_CHAR = "[^\\p{L}\\p{N}_]"

# Default short-link prefix of the archive's link shortener.
SHORT_LINK_PREFIX = "https://tc.example/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends. Trimming looks at the ends only,
    where a pattern would be tried at every character of the text."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_text(c) -> Column:
    """Post text for delimited export: LF and tab to space, comma to ';',
    CR deleted, then Unicode white space stripped at both ends."""
    return strip_ws(F.translate(_col(c), "\n\t,\r", "  ;"))


def delimiter_safe(c) -> Column:
    """Tab to space; CR, LF and comma to ';', then stripped."""
    return strip_ws(F.translate(_col(c), "\t\r\n,", " ;;;"))


def clean_field(c) -> Column:
    """Profile field cleaning: stripped, and a value that is exactly ','
    becomes ';'. Commas inside a value are kept."""
    s = strip_ws(c)
    return F.when(s == ",", F.lit(";")).otherwise(s)


def clean_profile(c, safe: bool = False) -> Column:
    """Profile field cleaning, optionally replacing delimiters everywhere."""
    if safe:
        return delimiter_safe(c)
    return clean_field(c)


def strip_links_mentions(c, short_prefix: str = SHORT_LINK_PREFIX) -> Column:
    """Delete short links (the prefix and its run of non-white-space
    characters), then '@' handles of ASCII word characters. The spaces left
    behind stay."""
    quoted = "\\Q" + short_prefix + "\\E"
    no_links = F.regexp_replace(_col(c), f"{quoted}{NOT_WHITE_SPACE}*", "")
    return F.regexp_replace(no_links, "@[A-Za-z0-9_]+", "")


def normal_form(c) -> Column:
    """Text normal form for duplicate detection: a leading 'RT @handle: '
    removed, lower case, white-space runs made one space, stripped."""
    no_rt = F.regexp_replace(_col(c), "^RT @[A-Za-z0-9_]+: ", "")
    squeezed = F.regexp_replace(F.lower(no_rt), f"{WHITE_SPACE}+", " ")
    return strip_ws(squeezed)
