"""Rejected ratings that can still be read: only the way a value was written kept them out of the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions import reference_columns as R
from marquee.operators import star as S

WHOLE_DECIMAL = r"^\s*([+-]?[0-9]+)\.0+\s*$"
ISO_TIME = r"^\s*((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\s*$"


def whole_decimal(c: str) -> Column:
    """``'123.0'`` as the long 123."""
    return C.safe_long(F.regexp_extract(c, WHOLE_DECIMAL, 1))


def comma_decimal(c: str) -> Column:
    """``'4,5'`` as 4.5; text with a point besides the comma is no number."""
    return C.safe_double(F.translate(c, ",", "."))


def other_time(c: str) -> Column:
    """Epoch milliseconds, without the fraction of a second, or ``YYYY-MM-DDTHH:MM:SSZ``.

    Integers are milliseconds only if they lie after the year 9999 as seconds.
    """
    number = C.safe_long(c)
    millis = F.when(number > C.MAX_EPOCH_SECONDS, C.epoch_seconds_ts(F.floor(number / 1000)))
    text = F.regexp_extract(c, ISO_TIME, 1)
    return F.coalesce(millis, F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))))


def reread_ratings(rejects: DataFrame) -> DataFrame:
    """``rejects`` with ``read``: the four typed values, and which of them were ``repaired``; null if one stays unreadable."""
    readings = {
        "user_id": (C.safe_long("userId"), whole_decimal("userId")),
        "movie_id": (C.safe_long("movieId"), whole_decimal("movieId")),
        "rating": (C.safe_double("rating"), comma_decimal("rating")),
        "rating_ts": (C.event_ts("tstamp"), other_time("tstamp")),
    }
    values = {name: F.coalesce(*ways) for name, ways in readings.items()}
    repaired = F.array_compact(F.array(*(F.when(plain.isNull(), F.lit(n)) for n, (plain, _) in readings.items())))
    known = F.lit(True)
    for value in values.values():
        known &= value.isNotNull()
    row = F.struct(*(v.alias(n) for n, v in values.items()), F.col("src"), repaired.alias("repaired"))
    return rejects.withColumn("read", F.when(known, row))


REPAIRED_RATINGS_SQL = R.with_tables(
    f"""
SELECT user_id, movie_id, rating_value AS rating, rating_ts, src,
       list_filter([CASE WHEN {R.sql_long("userId")} IS NULL THEN 'user_id' END,
                    CASE WHEN {R.sql_long("movieId")} IS NULL THEN 'movie_id' END,
                    CASE WHEN {R.sql_double("rating")} IS NULL THEN 'rating' END,
                    CASE WHEN {R.sql_event_ts("tstamp")} IS NULL THEN 'rating_ts' END],
                   lambda name: name IS NOT NULL) AS repaired
FROM (
  SELECT *,
    coalesce({R.sql_long("userId")}, TRY_CAST(regexp_extract(userId, '^\\s*([+-]?\\d+)\\.0+\\s*$', 1) AS BIGINT)) AS user_id,
    coalesce({R.sql_long("movieId")}, TRY_CAST(regexp_extract(movieId, '^\\s*([+-]?\\d+)\\.0+\\s*$', 1) AS BIGINT)) AS movie_id,
    coalesce({R.sql_double("rating")}, {R.sql_double("replace(rating, ',', '.')")}) AS rating_value,
    coalesce({R.sql_event_ts("tstamp")},
             CASE WHEN {R.sql_long("tstamp")} BETWEEN {C.MAX_EPOCH_SECONDS + 1} AND {C.MAX_EPOCH_SECONDS * 1000 + 999}
                  THEN make_timestamp({R.sql_long("tstamp")} // 1000 * 1000000) END,
             CASE WHEN regexp_full_match(tstamp, '\\s*\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ\\s*')
                  THEN try_strptime(trim(tstamp), '%Y-%m-%dT%H:%M:%SZ') END) AS rating_ts
  FROM rejects
)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_value IS NOT NULL AND rating_ts IS NOT NULL
""",
    rejects=S.FACT_REJECTS_SQL,
)
