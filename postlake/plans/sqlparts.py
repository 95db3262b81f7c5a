"""Shared DuckDB SQL fragments for the reference SQL of the jobs.

Each job's reference SQL states, over the same tables, what the job
returns; the tests run it in DuckDB and compare. DuckDB's regex engine has
no look-behind, so word boundaries are consuming groups there.
"""

from postlake.functions.text import NOT_WHITE_SPACE, WHITE_SPACE

# created_at as a naive UTC timestamp when it is a valid post time.
POST_TS = (
    "timezone('UTC', try_cast(CASE WHEN length(created_at) > 10 THEN created_at END AS TIMESTAMPTZ))"
)


def post_ts(col: str = "created_at") -> str:
    return POST_TS.replace("created_at", col)


def strip_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def clean_text(expr: str) -> str:
    return strip_ws(f"translate({expr}, chr(10) || chr(9) || ',' || chr(13), '  ;')")


def delimiter_safe(expr: str) -> str:
    return strip_ws(f"translate({expr}, chr(9) || chr(13) || chr(10) || ',', ' ;;;')")


def clean_field(expr: str) -> str:
    s = strip_ws(expr)
    return f"(CASE WHEN {s} = ',' THEN ';' ELSE {s} END)"


def utc(expr: str) -> str:
    """A TIMESTAMPTZ column as naive UTC."""
    return f"timezone('UTC', {expr})"


def word_match(term_regex: str, col: str = "text") -> str:
    """Whole-word, case-insensitive match of an already-quoted term."""
    return (
        f"coalesce(regexp_matches({col}, '(?i)(^|[^\\pL\\pN_])(?:{term_regex})([^\\pL\\pN_]|$)'), false)"
    )


def latest_in_page(table: str = "raw_posts") -> str:
    """One row per (page_id, id), largest pos."""
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY page_id, id ORDER BY pos DESC) = 1)"
    )


def page_users(table: str = "raw_users") -> str:
    return (
        f"(SELECT * FROM {table} WHERE regexp_matches(id, '^[0-9]+$') QUALIFY row_number() OVER "
        "(PARTITION BY page_id, id ORDER BY public_metrics.followers_count DESC NULLS LAST, "
        "username DESC NULLS LAST, name DESC NULLS LAST, location DESC NULLS LAST, "
        "created_at DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST, "
        "verified DESC NULLS LAST) = 1)"
    )


def page_places(table: str = "raw_places") -> str:
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY page_id, id ORDER BY "
        "name DESC NULLS LAST, country_code DESC NULLS LAST, place_type DESC NULLS LAST, "
        "full_name DESC NULLS LAST, country DESC NULLS LAST) = 1)"
    )


def place_id(col: str = "geo.place_id") -> str:
    return f"(CASE WHEN length({col}) > 1 THEN {col} END)"


def centroid(bbox: str, a: int, b: int) -> str:
    return f"(CASE WHEN len({bbox}) = 4 THEN ({bbox}[{a + 1}] + {bbox}[{b + 1}]) / 2 END)"
