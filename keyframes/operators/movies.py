"""Catalogue and ratings analytics over DataFrames.

Ratings are first kept as a keyed table (the last line per key wins), then
aggregated. Aggregations are pushed below joins wherever the result allows:
per-movie or per-user partial sums meet the catalogue or the demographics, not
the raw ratings, so a hot movie is already one row per task when it is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyframes.functions.strings import contains_text, genre_tokens, normalise_text
from keyframes.operators.keyed import distinct_lines, latest_by_key
from keyframes.sources.text import GENRE_FLAGS

RATING_KEY = ("user_id", "movie_id", "ts")


def keyed_ratings(ratings: DataFrame, key: Sequence[str] = RATING_KEY, order_by: str = "line_no") -> DataFrame:
    """Ratings as a keyed table: per key, the row with the largest line number.

    The reduction is a hash aggregation that combines rows inside each task
    before the shuffle, so redelivered copies of a line collapse map-side even
    when one line is repeated very many times.
    """
    columns = [c for c in ("user_id", "movie_id", "rating", "ts") if c not in key]
    rows = ratings.select("user_id", "movie_id", "rating", "ts", order_by)
    return latest_by_key(rows, list(key), order_by, columns)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the last written, whatever its ts."""
    return latest_by_key(ratings, ["user_id", "movie_id"], "line_no", ["rating", "ts"])


def average_by(df: DataFrame, key: str | Sequence[str], value: str, name: str = "average") -> DataFrame:
    """Unrounded mean of ``value`` per key; keys with only NULL values get no row."""
    key = [key] if isinstance(key, str) else list(key)
    return df.where(F.col(value).isNotNull()).groupBy(*key).agg(F.avg(value).alias(name))


def movie_rating_stats(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("movie_id").agg(
        F.count("rating").alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("average"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_rating_stats(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("user_id").agg(
        F.count("rating").alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("average"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _sums(df: DataFrame, key: str) -> DataFrame:
    rated = df.where(F.col("rating").isNotNull())
    return rated.groupBy(key).agg(F.count("rating").alias("__n"), F.sum("rating").alias("__s"))


def genre_positions(catalog: DataFrame) -> DataFrame:
    """One row per genre token occurrence: ``movie_id, position (1-based), genre``."""
    exploded = catalog.select("movie_id", F.posexplode(genre_tokens("genres")).alias("pos", "genre"))
    return exploded.select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def movie_genres(catalog: DataFrame) -> DataFrame:
    """Distinct tokens per movie: ``movie_id, genre``."""
    return catalog.select("movie_id", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))


def average_by_genre(keyed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rating count and mean per genre token, each rating counted once per distinct token of its movie."""
    per_movie = _sums(keyed, "movie_id")
    joined = per_movie.join(movie_genres(catalog), "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("__n").alias("ratings"), (F.sum("__s") / F.sum("__n")).alias("average")
    )


def average_by_occupation(keyed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Raters, ratings and mean per occupation; users without a profile are left out."""
    per_user = _sums(keyed, "user_id")
    joined = per_user.join(profiles.select("user_id", "occupation"), "user_id")
    return joined.groupBy("occupation").agg(
        F.count("*").alias("raters"),
        F.sum("__n").alias("ratings"),
        (F.sum("__s") / F.sum("__n")).alias("average"),
    )


def top_movies_by_genre(keyed: DataFrame, catalog: DataFrame, k: int = 10, min_ratings: int = 5) -> DataFrame:
    """The ``k`` best-rated movies of each genre token among movies with enough ratings.

    Ranked by mean rating, then rating count, then movie id. The rank filter is
    a literal, so each task keeps only its own top ``k`` per genre before the
    shuffle and a genre holding most movies is never ranked in one place.
    """
    per_movie = _sums(keyed, "movie_id").where(F.col("__n") >= min_ratings)
    stats = per_movie.select("movie_id", F.col("__n").alias("ratings"), (F.col("__s") / F.col("__n")).alias("average"))
    genres = movie_genres(catalog).join(catalog.select("movie_id", "title"), "movie_id")
    order = Window.partitionBy("genre").orderBy(F.desc("average"), F.desc("ratings"), F.asc("movie_id"))
    ranked = stats.join(genres, "movie_id").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "ratings", "average"
    )


def rating_distribution(keyed: DataFrame) -> DataFrame:
    """How many kept ratings each movie has at each rating value."""
    rated = keyed.where(F.col("rating").isNotNull())
    return rated.groupBy("movie_id", "rating").agg(F.count("*").alias("ratings"))


def year_of(ts: Column) -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(F.date_from_unix_date(F.floor(ts / 86400).cast("int")))


def genre_trend_by_year(keyed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rating count and mean per genre token and UTC year of the rating time.

    Ratings are summed per (movie, year) first, so the join to genre tokens
    sees one row per movie and year, not one per rating.
    """
    rated = keyed.where(F.col("rating").isNotNull()).withColumn("year", year_of(F.col("ts")))
    per_movie = rated.groupBy("movie_id", "year").agg(F.count("*").alias("__n"), F.sum("rating").alias("__s"))
    joined = per_movie.join(movie_genres(catalog), "movie_id")
    return joined.groupBy("genre", "year").agg(
        F.sum("__n").alias("ratings"), (F.sum("__s") / F.sum("__n")).alias("average")
    )


def genre_token_counts(catalog: DataFrame) -> DataFrame:
    return movie_genres(catalog).groupBy("genre").agg(F.count("*").alias("movies"))


def distinct_genres(catalog: DataFrame) -> DataFrame:
    return movie_genres(catalog).select("genre").distinct()


def tag_counts(tags: DataFrame) -> DataFrame:
    """Uses (distinct lines) and distinct users per (movie, normalised tag).

    Lines are counted distinct inside each (movie, tag, user) group, so the
    redelivered copies fall away in the same aggregation that counts users.
    """
    norm = tags.select("movie_id", "user_id", "line_no", normalise_text("tag").alias("tag"))
    norm = norm.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    per_user = norm.groupBy("movie_id", "tag", "user_id").agg(F.count_distinct("line_no").alias("__uses"))
    return per_user.groupBy("movie_id", "tag").agg(F.sum("__uses").alias("uses"), F.count("*").alias("users"))


def month_of(ts: Column) -> Column:
    """UTC calendar month ``YYYY-MM`` of epoch seconds, independent of the session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(ts / 86400).cast("int")), "yyyy-MM")


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    lines = distinct_lines(ratings.select("line_no", "ts", "rating"))
    return lines.groupBy(month_of(F.col("ts")).alias("month")).agg(
        F.count("*").alias("lines"), F.count("rating").alias("ratings"), F.avg("rating").alias("average")
    )


def timestamp_collisions(ratings: DataFrame) -> DataFrame:
    """Timestamps held by two or more distinct lines, and how many a ts-keyed store loses."""
    lines = distinct_lines(ratings.select("line_no", "ts", "user_id"))
    per_ts = lines.groupBy("ts").agg(F.count("*").alias("lines"), F.count_distinct("user_id").alias("users"))
    return per_ts.where(F.col("lines") >= 2).withColumn("lost", F.col("lines") - 1)


def duplicate_spellings(accounts: DataFrame, column: str = "email") -> DataFrame:
    """Normalised values (trimmed, lower-cased) written in two or more distinct ways."""
    norm = accounts.select(F.col(column), "line_no", normalise_text(column, unicode_form=False).alias("__norm"))
    grouped = norm.groupBy("__norm").agg(
        F.count_distinct(column).alias("spellings"), F.count_distinct("line_no").alias("lines")
    )
    return grouped.where(F.col("spellings") >= 2).select(F.col("__norm").alias(f"{column}_norm"), "spellings", "lines")


def unmatched_movie_keys(ratings: DataFrame, tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movie ids referenced by ratings or tags but missing from the catalogue, with line counts."""
    # The ids come first, from partial sums: only the lines of missing ones are then counted.
    named = ratings.select("movie_id").distinct().unionByName(tags.select("movie_id").distinct()).distinct()
    missing = named.join(catalog.select("movie_id"), "movie_id", "left_anti")
    r = ratings.join(missing, "movie_id").groupBy("movie_id").agg(F.count_distinct("line_no").alias("rating_lines"))
    t = tags.join(missing, "movie_id").groupBy("movie_id").agg(F.count_distinct("line_no").alias("tag_lines"))
    both = r.join(t, "movie_id", "full_outer")
    return both.select(
        "movie_id",
        F.coalesce("rating_lines", F.lit(0)).alias("rating_lines"),
        F.coalesce("tag_lines", F.lit(0)).alias("tag_lines"),
    )


def flags_to_genres(listing: DataFrame, flags: Sequence[str] = GENRE_FLAGS) -> DataFrame:
    """Pipe-joined names of the flags set to 1, in column order, and how many are set."""
    names = F.concat_ws("|", *(F.when(F.col(f) == 1, F.lit(f)) for f in flags))
    count = sum((F.col(f) == 1).cast("int") for f in flags)
    return listing.select("movie_id", names.alias("genres"), count.cast("int").alias("flag_count"))


def filter_contains(df: DataFrame, column: str, needle: str, ignore_case: bool = False) -> DataFrame:
    """Rows whose ``column`` contains ``needle``; NULL never matches."""
    return df.where(contains_text(column, needle, ignore_case))


def count_matching(df: DataFrame, column: str, needle: str, ignore_case: bool = True, name: str = "matches") -> DataFrame:
    return df.agg(F.count_if(contains_text(column, needle, ignore_case)).alias(name))


def merge_movies(catalog: DataFrame, averages: DataFrame, average_col: str = "average") -> DataFrame:
    """Full outer join of movies and averages on movie id into ``movie_id, title, genres, rating``.

    A catalogue movie without genres gets '' (filled before the join, so an
    average without a movie keeps NULL title and genres).
    """
    movies = catalog.select("movie_id", "title", F.coalesce("genres", F.lit("")).alias("genres"))
    rated = averages.select("movie_id", F.col(average_col).alias("rating"))
    return movies.join(rated, "movie_id", "full_outer").select("movie_id", "title", "genres", "rating")


def union_sources(catalog: DataFrame, averages: DataFrame) -> DataFrame:
    """Movies and averages as one input, duplicates kept, each row tagged with its source."""
    movies = catalog.select(F.lit("movies").alias("source"), "movie_id", "title", "genres")
    rated = averages.select(F.lit("ratings_average").alias("source"), "movie_id", "average")
    return movies.unionByName(rated, allowMissingColumns=True).select(
        "source", "movie_id", "title", "genres", "average"
    )


def preview_as_strings(catalog: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` movies with the smallest id, projected to three nullable strings."""
    first = catalog.orderBy("movie_id").limit(n)
    return first.select(
        F.col("movie_id").cast("string").alias("id"),
        F.col("title").cast("string").alias("title"),
        F.col("genres").cast("string").alias("genres"),
    )
