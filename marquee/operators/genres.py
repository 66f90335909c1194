"""Genre and release-year analyses over the star schema.

Genre tokens come from splitting the catalog's pipe-separated ``genres`` on the
literal ``|``; empty and no-genre tokens are dropped and nothing is trimmed or
case-folded. The catalog is exploded before it meets the fact, and the
exploded catalog is broadcast after a size check.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.operators.joins import bounded_broadcast, join_catalog
from marquee.operators.views import catalog_genres, genre_ratings


def genre_monthly_volume(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Rating count and mean per genre token and calendar month."""
    return (
        genre_ratings(fact.select("movie_id", "rating", "rating_ts"), dim)
        .groupBy(
            "genre",
            C.year_of("rating_ts").alias("year"),
            C.month_of("rating_ts").alias("month_number"),
        )
        .agg(F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating"))
    )


def user_genre_profile(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each user's rating count and mean per genre token."""
    return (
        genre_ratings(fact.select("user_id", "movie_id", "rating"), dim)
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating"))
    )


def genre_popularity_vs_quality(genre_perf: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Genres with at least ``min_ratings`` ratings: volume against mean."""
    return genre_perf.filter(F.col("total_ratings") >= min_ratings).select(
        "genre", "total_ratings", "avg_rating"
    )


def top_movies_per_genre(
    fact: DataFrame, dim: DataFrame, min_ratings: int = 20, k: int = 5
) -> DataFrame:
    """The ``k`` best-rated movies with enough ratings within each genre.

    A movie belongs to a genre if any of its catalog rows lists the token; its
    statistics count each of its own fact rows once. The fact is reduced to
    one row per movie before the join, and each genre ranks at most one row
    per movie.
    """
    members = catalog_genres(dim.filter(F.col("movie_id").isNotNull())).distinct()
    stats = (
        fact.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating"))
        .filter(F.col("total_ratings") >= min_ratings)
    )
    order = Window.partitionBy("genre").orderBy(
        F.desc("avg_rating"), F.desc("total_ratings"), F.asc("movie_id")
    )
    return (
        stats.join(bounded_broadcast(members), "movie_id")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("genre", "rank", "movie_id", "total_ratings", "avg_rating")
    )


def genre_share_by_cohort(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each genre token's share of a cohort's genre-paired ratings.

    Ratings pair with genre tokens as in ``genre_performance``; a cohort's
    shares sum to one over its genres, so the two cohorts' tastes compare
    directly. The denominator is a window over one cohort's grouped rows,
    one row per genre.
    """
    counts = (
        genre_ratings(fact.select("movie_id", "src"), dim)
        .groupBy("src", "genre")
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    total = F.sum("ratings").over(Window.partitionBy("src"))
    return counts.select("src", "genre", "ratings", (F.col("ratings") / total).alias("share"))


def genre_cooccurrence(dim: DataFrame) -> DataFrame:
    """Catalog rows listing each unordered pair of distinct genre tokens.

    Pairs are formed inside one catalog row's distinct token list, which is
    bounded by the genre vocabulary.
    """
    tokens = F.array_sort(F.array_distinct(C.genre_tokens("genres")))
    pairs = F.flatten(
        F.transform(
            tokens,
            lambda a: F.transform(
                F.filter(tokens, lambda b: a < b),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        dim.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def strip_white_space(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def genre_vocabulary(raw_movies: DataFrame) -> DataFrame:
    """Every genre token as written, including empty ones, with its normalized form.

    ``rows`` counts catalog rows that contain the token at least once.
    """
    tokens = F.array_distinct(F.split(F.col("genres"), r"\|"))
    return (
        raw_movies.filter(F.col("genres").isNotNull())
        .select(F.explode(tokens).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("token", F.lower(strip_white_space(F.col("token"))).alias("normalized"), "rows")
    )


def release_decade_performance(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Rating volume, rated movies and mean rating per release decade."""
    catalog = dim.select(
        "movie_id", (F.floor(F.col("release_year") / 10) * 10).cast("long").alias("decade")
    )
    return (
        join_catalog(fact.select("movie_id", "rating"), catalog, "inner")
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("total_ratings"),
            F.count_distinct("movie_id").alias("distinct_movies"),
            F.avg("rating").alias("avg_rating"),
        )
    )


#: Parts that users are split into, since a task holds several sums for each of its ratings.
USER_PARTS = 512


def rating_cube(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Ratings, their mean and their users by genre, release decade and cohort, with all subtotals.

    ``all_genres``, ``all_decades`` and ``all_src`` tell a total from the group of movies without a year. A user's
    ratings meet in one task, which adds them up for every total; only one row per total leaves it, with its users counted.
    """
    catalog = dim.select(
        "movie_id",
        (F.floor(F.col("release_year") / 10) * 10).cast("long").alias("decade"),
        F.explode(C.genre_tokens("genres")).alias("genre"),
    )
    by_user = fact.select("user_id", "movie_id", "rating", "src").repartition(USER_PARTS, "user_id")
    cells = join_catalog(by_user, catalog, "inner")
    cells = cells.groupBy("user_id", "genre", "decade", "src").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    parts = ("genre", "decade", "src")
    totals = [
        F.struct(
            *(F.when(F.lit(not total), F.col(part)).alias(part) for part, total in zip(parts, totalled)),
            *(F.lit(total).alias(name) for name, total in zip(("all_genres", "all_decades", "all_src"), totalled)),
        )
        for totalled in product((False, True), repeat=3)
    ]
    users = (
        cells.select("user_id", "n", "stars", F.explode(F.array(*totals)).alias("total"))
        .groupBy("user_id", "total")
        .agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    )
    return (
        users.groupBy("total")
        .agg(
            F.sum("n").alias("total_ratings"),
            (F.sum("stars") / F.sum("n")).alias("avg_rating"),
            F.count("user_id").alias("users"),
        )
        .select("total.*", "total_ratings", "avg_rating", "users")
    )


def rating_age_at_release(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Rating volume and mean by years between release and rating."""
    catalog = dim.filter(F.col("release_year").isNotNull()).select("movie_id", "release_year")
    return (
        join_catalog(fact.select("movie_id", "rating", "rating_ts"), catalog, "inner")
        .groupBy((C.year_of("rating_ts") - F.col("release_year")).alias("years_after"))
        .agg(F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating"))
    )


# Reference SQL (DuckDB) over the raw tables, stating what the functions above return.

_STAR = {"fact": S.FACT_RATINGS_SQL, "dim": S.DIM_MOVIES_SQL}
_GENRE_ROWS = f"""SELECT f.user_id, f.rating, f.rating_ts, unnest({R.sql_genre_tokens("d.genres")}) AS genre
FROM fact f JOIN dim d ON f.movie_id = d.movie_id"""

GENRE_MONTHLY_VOLUME_SQL = R.with_tables(
    """
SELECT genre, year(rating_ts)::BIGINT AS year, month(rating_ts)::BIGINT AS month_number,
       count(*) AS total_ratings, avg(rating) AS avg_rating
FROM g GROUP BY 1, 2, 3
""",
    **_STAR,
    g=_GENRE_ROWS,
)

USER_GENRE_PROFILE_SQL = R.with_tables(
    "SELECT user_id, genre, count(*) AS total_ratings, avg(rating) AS avg_rating FROM g GROUP BY 1, 2",
    **_STAR,
    g=_GENRE_ROWS,
)

GENRE_POPULARITY_VS_QUALITY_SQL = R.with_tables(
    """
SELECT genre, count(*) AS total_ratings, avg(rating) AS avg_rating
FROM g GROUP BY genre HAVING count(*) >= 50
""",
    **_STAR,
    g=_GENRE_ROWS,
)

TOP_MOVIES_PER_GENRE_SQL = R.with_tables(
    """
SELECT genre, rank, movie_id, total_ratings, avg_rating FROM (
  SELECT m.genre, s.movie_id, s.total_ratings, s.avg_rating,
         (row_number() OVER (PARTITION BY m.genre
            ORDER BY s.avg_rating DESC, s.total_ratings DESC, s.movie_id))::INTEGER AS rank
  FROM s JOIN (SELECT DISTINCT movie_id, genre FROM m) m USING (movie_id)
) WHERE rank <= 5
""",
    **_STAR,
    m=f"SELECT movie_id, unnest({R.sql_genre_tokens('genres')}) AS genre FROM dim WHERE movie_id IS NOT NULL",
    s="SELECT movie_id, count(*) AS total_ratings, avg(rating) AS avg_rating FROM fact "
    "GROUP BY movie_id HAVING count(*) >= 20",
)

GENRE_COOCCURRENCE_SQL = R.with_tables(
    """
SELECT p1.genre AS genre_a, p2.genre AS genre_b, count(*) AS movies
FROM p p1 JOIN p p2 ON p1.rid = p2.rid AND p1.genre < p2.genre
GROUP BY 1, 2
""",
    dim=S.DIM_MOVIES_SQL,
    t=f"SELECT row_number() OVER () AS rid, list_distinct({R.sql_genre_tokens('genres')}) AS toks FROM dim",
    p="SELECT rid, unnest(toks) AS genre FROM t",
)

GENRE_VOCABULARY_SQL = """
SELECT token, lower(regexp_replace(token, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS rows
FROM (SELECT unnest(list_distinct(string_split(genres, '|'))) AS token FROM raw_movies WHERE genres IS NOT NULL)
GROUP BY token
"""

RELEASE_DECADE_PERFORMANCE_SQL = R.with_tables(
    """
SELECT (floor(d.release_year / 10) * 10)::BIGINT AS decade, count(*) AS total_ratings,
       count(DISTINCT f.movie_id) AS distinct_movies, avg(f.rating) AS avg_rating
FROM fact f JOIN dim d ON f.movie_id = d.movie_id GROUP BY 1
""",
    **_STAR,
)

RATING_AGE_AT_RELEASE_SQL = R.with_tables(
    """
SELECT (year(f.rating_ts) - d.release_year)::BIGINT AS years_after, count(*) AS total_ratings,
       avg(f.rating) AS avg_rating
FROM fact f JOIN dim d ON f.movie_id = d.movie_id WHERE d.release_year IS NOT NULL GROUP BY 1
""",
    **_STAR,
)

RATING_CUBE_SQL = R.with_tables(
    f"""SELECT genre, decade, src, grouping(genre) = 1 AS all_genres, grouping(decade) = 1 AS all_decades,
       grouping(src) = 1 AS all_src, count(*) AS total_ratings, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS users
FROM (SELECT f.*, d.release_year // 10 * 10 AS decade, unnest({R.sql_genre_tokens("d.genres")}) AS genre
      FROM fact f JOIN dim d USING (movie_id))
GROUP BY CUBE (genre, decade, src) HAVING count(*) > 0""",
    **_STAR,
)

GENRE_SHARE_BY_COHORT_SQL = R.with_tables(
    """
SELECT src, genre, ratings, ratings / sum(ratings) OVER (PARTITION BY src) AS share
FROM (SELECT src, genre, count(*) AS ratings FROM g GROUP BY 1, 2)
""",
    **_STAR,
    g=f"""SELECT f.src, unnest({R.sql_genre_tokens("d.genres")}) AS genre
FROM fact f JOIN dim d ON f.movie_id = d.movie_id""",
)
