"""marquee: movie-ratings analytics on Spark.

Lands the raw CSV files of a movie-ratings and belief-elicitation study,
types them into a star schema (``dim_movies`` and ``fact_ratings``) and
computes the published views and a wider set of analyses over them, all as
lazy DataFrame plans built from built-in Spark expressions.
"""

__version__ = "0.2.0"
