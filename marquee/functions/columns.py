"""Column expressions that type and label the raw text.

Every function here takes and returns a ``pyspark.sql.Column`` built only from
built-in Spark functions, so the work stays inside whole-stage code generation
and runs on the executors next to the scan. Nothing here evaluates data on the
driver.

The raw tables deliver every value as text, with blanks, padding and junk mixed
in. The parsers never fail: a value that does not have the expected form
becomes NULL, which the jobs then filter or report on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns for numeric text. Surrounding white space is allowed,
# thousands separators, comma decimals, hexadecimal and type suffixes are not.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The only characters decimal text may hold. Spark's cast also reads NaN,
# Infinity, hexadecimal and d/f suffixes; all of them need another character.
DECIMAL_CHARS = "0123456789+-.eE \t\n\r\f\x0b"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# timestamp column can hold. Larger integers are usually epoch milliseconds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Date-time text accepted as a fallback; one-digit fields are allowed and
# surrounding spaces ignored. The shape is checked before parsing, so text of
# another form (most rows hold epoch seconds) never reaches the parser.
DATETIME_TEXT_FORMAT = "yyyy-M-d H:m:s"
DATETIME_TEXT_SHAPE = r"^ *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} *$"

# Genre tokens that carry no genre.
NO_GENRE_TOKENS = ("", "(no genres listed)")

# Selection groups of the elicitation study, by code.
SOURCE_NAMES = {
    1: "popularity",
    2: "highly_rated",
    3: "recent_popular",
    4: "trending",
    5: "serendipity",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The value, or NULL when it is the empty string. Nothing is trimmed."""
    c = _col(c)
    return F.when(c != "", c)


def safe_long(c: Column | str) -> Column:
    """Integer text (optional sign, digits, surrounding white space) as a long.

    ``'0042'`` is 42; ``'12.0'``, ``'x12'``, ``'NA'``, blanks and values that
    overflow 64 bits are NULL. Spark's cast to a long accepts exactly the text
    ``INTEGER_TEXT`` describes, so no pattern match is needed per row.
    """
    return _col(c).try_cast("long")


def safe_double(c: Column | str) -> Column:
    """Decimal text as a double; ``'4,5'``, ``'NA'``, ``'NaN'`` and blanks are NULL.

    Accepts the text ``DECIMAL_TEXT`` describes: a character check rules out
    the extra forms Spark's cast reads, without a pattern match per row.
    """
    c = _col(c)
    return F.when(F.translate(c, DECIMAL_CHARS, "") == "", c.try_cast("double"))


def epoch_seconds_ts(c: Column | str) -> Column:
    """Integer text read as Unix epoch seconds; NULL outside years 1 to 9999."""
    seconds = safe_long(c)
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def datetime_text_ts(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text (one-digit fields allowed) read in UTC."""
    c = _col(c)
    return F.when(
        c.rlike(DATETIME_TEXT_SHAPE), F.try_to_timestamp(F.trim(c), F.lit(DATETIME_TEXT_FORMAT))
    )


def event_ts(c: Column | str) -> Column:
    """A time column that mixes epoch seconds and date-time text.

    Epoch seconds win; otherwise date-time text; otherwise NULL (epoch
    milliseconds, ISO text with ``T`` and ``Z``, bare dates, junk).
    Requires the session time zone to be UTC (see ``marquee.session``).
    """
    c = _col(c)
    return F.coalesce(epoch_seconds_ts(c), datetime_text_ts(c))


def strip_year(title: Column | str) -> Column:
    """The title without one final ``(dddd)`` and the white space around it."""
    return F.regexp_replace(_col(title), r"\s*\(\d{4}\)\s*\z", "")


def release_year(title: Column | str) -> Column:
    """The four digits of the first ``(dddd)`` anywhere in the title, else NULL."""
    year = F.regexp_extract(_col(title), r"\((\d{4})\)", 1)
    return F.when(year != "", year.try_cast("long"))


def split_tokens(c: Column | str, sep: str = "|") -> Column:
    """Split on a literal separator; NULL counts as the empty string."""
    import re

    return F.split(F.coalesce(_col(c), F.lit("")), re.escape(sep))


def genre_tokens(genres: Column | str) -> Column:
    """Genre tokens of a pipe-separated value, without empty and no-genre tokens.

    Tokens are not trimmed, case-folded or deduplicated, so a token repeated
    in one value appears twice.
    """
    return F.filter(split_tokens(genres), lambda t: ~t.isin(*NO_GENRE_TOKENS))


def round2(c: Column | str) -> Column:
    """Round to two decimals, halves away from zero, on the scaled value."""
    return F.round(_col(c) * 100) / 100


def abs_error(predicted: Column | str, actual: Column | str) -> Column:
    """Absolute difference; NULL when either side is NULL."""
    return F.abs(_col(predicted) - _col(actual))


def more_accurate(user: Column | str, system: Column | str, actual: Column | str) -> Column:
    """Which prediction came closer to the actual rating, on unrounded errors."""
    user, system, actual = _col(user), _col(system), _col(actual)
    user_err, system_err = abs_error(user, actual), abs_error(system, actual)
    return (
        F.when(user.isNull(), "no_user_prediction")
        .when(system.isNull(), "no_system_prediction")
        .when(user_err < system_err, "user")
        .when(user_err == system_err, "tie")
        .otherwise("system")
    )


def surprise_type(user: Column | str, actual: Column | str) -> Column:
    """How the actual rating compares with the user's own expectation."""
    user, actual = _col(user), _col(actual)
    return (
        F.when(user.isNull(), F.lit(None).cast("string"))
        .when(actual > user, "positive_surprise")
        .when(actual < user, "disappointment")
        .otherwise("as_expected")
    )


def source_name(code: Column | str) -> Column:
    """Name of a selection group code, NULL for unknown codes."""
    code = _col(code)
    expr = F.lit(None).cast("string")
    for k in sorted(SOURCE_NAMES, reverse=True):
        expr = F.when(code == k, SOURCE_NAMES[k]).otherwise(expr)
    return expr


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("long")


def month_of(ts: Column | str) -> Column:
    return F.month(_col(ts)).cast("long")


def month_name(ts: Column | str) -> Column:
    """English three-letter month name, ``Jan`` to ``Dec``."""
    return F.date_format(_col(ts), "MMM")


def month_index(ts: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return year_of(ts) * 12 + month_of(ts) - 1
