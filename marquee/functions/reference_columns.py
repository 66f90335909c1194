"""The column rules of ``marquee.functions.columns`` written as DuckDB SQL text.

These build the reference SQL that the tests run in DuckDB over the same raw
tables, as an independent statement of what each query returns. Each
function takes a SQL expression and returns one.
"""

from __future__ import annotations

from marquee.functions.columns import (
    DATETIME_TEXT_SHAPE,
    DECIMAL_TEXT,
    INTEGER_TEXT,
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    NO_GENRE_TOKENS,
)


def _full(pattern: str) -> str:
    return pattern.removeprefix("^").removesuffix("$")


def sql_long(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_full(INTEGER_TEXT)}') THEN TRY_CAST({x} AS BIGINT) END)"


def sql_double(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_full(DECIMAL_TEXT)}') THEN TRY_CAST({x} AS DOUBLE) END)"


def sql_epoch_ts(x: str) -> str:
    n = sql_long(x)
    return (
        f"(CASE WHEN {n} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} "
        f"THEN make_timestamp({n} * 1000000) END)"
    )


def sql_datetime_text_ts(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_full(DATETIME_TEXT_SHAPE)}') "
        f"THEN try_strptime(trim({x}), '%Y-%m-%d %H:%M:%S') END)"
    )


def sql_event_ts(x: str) -> str:
    return f"coalesce({sql_epoch_ts(x)}, {sql_datetime_text_ts(x)})"


def sql_blank_to_null(x: str) -> str:
    return f"nullif({x}, '')"


def sql_strip_year(x: str) -> str:
    return f"regexp_replace({x}, '\\s*\\(\\d{{4}}\\)\\s*$', '')"


def sql_release_year(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({x}, '\\((\\d{{4}})\\)', 1), '') AS BIGINT)"


def sql_genre_tokens(x: str) -> str:
    dropped = ", ".join(f"'{t}'" for t in NO_GENRE_TOKENS)
    return f"list_filter(string_split(coalesce({x}, ''), '|'), lambda t: t NOT IN ({dropped}))"


def sql_round2(x: str) -> str:
    return f"(round(({x}) * 100) / 100)"


def sql_more_accurate(user: str, system: str, actual: str) -> str:
    return (
        f"(CASE WHEN {user} IS NULL THEN 'no_user_prediction' "
        f"WHEN {system} IS NULL THEN 'no_system_prediction' "
        f"WHEN abs({user} - {actual}) < abs({system} - {actual}) THEN 'user' "
        f"WHEN abs({user} - {actual}) = abs({system} - {actual}) THEN 'tie' "
        f"ELSE 'system' END)"
    )


def sql_surprise_type(user: str, actual: str) -> str:
    return (
        f"(CASE WHEN {user} IS NULL THEN NULL "
        f"WHEN {actual} > {user} THEN 'positive_surprise' "
        f"WHEN {actual} < {user} THEN 'disappointment' "
        f"ELSE 'as_expected' END)"
    )


def with_tables(select: str, **ctes: str) -> str:
    """``WITH name AS (sql), ... select``."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{select}"
