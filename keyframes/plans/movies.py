"""Movie catalogue and ratings jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables (``movie_catalog``, ``movie_ratings``,
``movie_tags``, ``member_accounts``, ``viewer_profiles``, ``movie_listing``).
Jobs that write a table or a file return what they wrote, read back.

Beside each job that has one sits its reference SQL: the same result written
as a DuckDB query over the tables registered under their own names. The tests
run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyframes.operators import movies as ops
from keyframes.operators.keyed import distinct_lines, get_by_keys, latest_by_key
from keyframes.sinks.tables import export_folder, export_lines, save_table
from keyframes.sources.tables import read_table

# Ratings kept as a keyed table: the last line of each (user, movie, ts).
KEYED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM movie_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, ts ORDER BY line_no DESC) = 1
"""

# Genre tokens: split on '|', trailing empty tokens dropped, '' is one empty token.
GENRE_TOKENS_SQL = """
SELECT movie_id,
       CASE WHEN genres = '' THEN ['']
            WHEN regexp_replace(genres, '\\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\\|+$', ''), '|') END AS tokens
FROM movie_catalog WHERE genres IS NOT NULL
"""


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keyed_ratings(read_table(spark, data_dir, "movie_ratings"))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_catalog")


EXPLODE_GENRES_SQL = f"""
WITH toks AS ({GENRE_TOKENS_SQL})
SELECT movie_id, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, unnest(tokens) AS genre FROM toks
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre token occurrence of each movie, with its 1-based position."""
    return ops.genre_positions(_catalog(spark, data_dir))


AVERAGE_RATING_BY_GENRE_SQL = f"""
WITH kept AS ({KEYED_RATINGS_SQL}),
toks AS ({GENRE_TOKENS_SQL}),
mg AS (SELECT DISTINCT movie_id, unnest(tokens) AS genre FROM toks)
SELECT genre, count(*)::BIGINT AS ratings, avg(rating) AS average
FROM kept JOIN mg USING (movie_id) WHERE rating IS NOT NULL GROUP BY genre
"""


def average_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per genre token over the keyed ratings."""
    return ops.average_by_genre(_keyed(spark, data_dir), _catalog(spark, data_dir))


MOVIE_RATING_STATS_SQL = f"""
WITH kept AS ({KEYED_RATINGS_SQL})
SELECT movie_id, count(rating)::BIGINT AS ratings, count(DISTINCT user_id)::BIGINT AS raters,
       avg(rating) AS average, min(rating) AS min_rating, max(rating) AS max_rating
FROM kept GROUP BY movie_id
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings, distinct raters, mean, minimum and maximum."""
    return ops.movie_rating_stats(_keyed(spark, data_dir))


USER_RATING_STATS_SQL = f"""
WITH kept AS ({KEYED_RATINGS_SQL})
SELECT user_id, count(rating)::BIGINT AS ratings, count(DISTINCT movie_id)::BIGINT AS movies,
       avg(rating) AS average, min(ts) AS first_ts, max(ts) AS last_ts
FROM kept GROUP BY user_id
"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean, first and last rating time."""
    return ops.user_rating_stats(_keyed(spark, data_dir))


AVERAGE_RATING_BY_OCCUPATION_SQL = f"""
WITH kept AS ({KEYED_RATINGS_SQL})
SELECT p.occupation, count(DISTINCT k.user_id)::BIGINT AS raters, count(*)::BIGINT AS ratings, avg(k.rating) AS average
FROM kept k JOIN viewer_profiles p USING (user_id) WHERE k.rating IS NOT NULL GROUP BY p.occupation
"""


def average_rating_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters, ratings and mean rating per viewer occupation (NULL is its own group)."""
    return ops.average_by_occupation(_keyed(spark, data_dir), read_table(spark, data_dir, "viewer_profiles"))


LISTING_GENRES_FROM_FLAGS_SQL = """
SELECT movie_id,
  concat_ws('|',
    CASE WHEN "unknown" = 1 THEN 'unknown' END, CASE WHEN action = 1 THEN 'action' END,
    CASE WHEN adventure = 1 THEN 'adventure' END, CASE WHEN animation = 1 THEN 'animation' END,
    CASE WHEN childrens = 1 THEN 'childrens' END, CASE WHEN comedy = 1 THEN 'comedy' END,
    CASE WHEN crime = 1 THEN 'crime' END, CASE WHEN documentary = 1 THEN 'documentary' END,
    CASE WHEN drama = 1 THEN 'drama' END, CASE WHEN fantasy = 1 THEN 'fantasy' END,
    CASE WHEN filmnoir = 1 THEN 'filmnoir' END, CASE WHEN horror = 1 THEN 'horror' END,
    CASE WHEN musical = 1 THEN 'musical' END, CASE WHEN mystery = 1 THEN 'mystery' END,
    CASE WHEN romance = 1 THEN 'romance' END, CASE WHEN scifi = 1 THEN 'scifi' END,
    CASE WHEN thriller = 1 THEN 'thriller' END, CASE WHEN war = 1 THEN 'war' END,
    CASE WHEN western = 1 THEN 'western' END) AS genres,
  CAST(("unknown" = 1)::INT + (action = 1)::INT + (adventure = 1)::INT + (animation = 1)::INT
     + (childrens = 1)::INT + (comedy = 1)::INT + (crime = 1)::INT + (documentary = 1)::INT
     + (drama = 1)::INT + (fantasy = 1)::INT + (filmnoir = 1)::INT + (horror = 1)::INT
     + (musical = 1)::INT + (mystery = 1)::INT + (romance = 1)::INT + (scifi = 1)::INT
     + (thriller = 1)::INT + (war = 1)::INT + (western = 1)::INT AS INTEGER) AS flag_count
FROM movie_listing
"""


def listing_genres_from_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 genre flags of the bulk listing as one pipe-joined genre list per movie."""
    return ops.flags_to_genres(read_table(spark, data_dir, "movie_listing"))


TAG_COUNTS_BY_MOVIE_SQL = """
WITH lines AS (SELECT DISTINCT line_no, movie_id, user_id, tag FROM movie_tags WHERE tag IS NOT NULL),
n AS (SELECT movie_id, user_id, lower(trim(nfc_normalize(tag))) AS tag FROM lines)
SELECT movie_id, tag, count(*)::BIGINT AS uses, count(DISTINCT user_id)::BIGINT AS users
FROM n WHERE tag <> '' GROUP BY movie_id, tag
"""


def tag_counts_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and distinct users of each normalised tag (NFC, trimmed, lower case) per movie."""
    return ops.tag_counts(read_table(spark, data_dir, "movie_tags"))


DROP_REPEATED_RATINGS_SQL = """
SELECT DISTINCT ON (line_no) user_id, movie_id, rating, ts, line_no FROM movie_ratings
"""


def drop_repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating line once; redelivered copies dropped, re-ratings kept."""
    return distinct_lines(read_table(spark, data_dir, "movie_ratings"))


# Per-movie count and mean over distinct rating lines (what the running-average stream ends with).
LINE_AVERAGES_SQL = """
WITH lines AS (SELECT DISTINCT line_no, movie_id, rating FROM movie_ratings)
SELECT movie_id, count(rating)::BIGINT AS ratings, avg(rating) AS average FROM lines
WHERE rating IS NOT NULL GROUP BY movie_id
"""

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM movie_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_no DESC) = 1
"""


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each movie: the last line written."""
    return ops.current_ratings(read_table(spark, data_dir, "movie_ratings"))


RATING_TIMESTAMP_COLLISIONS_SQL = """
WITH lines AS (SELECT DISTINCT line_no, ts, user_id FROM movie_ratings)
SELECT ts, count(*)::BIGINT AS lines, count(DISTINCT user_id)::BIGINT AS users, (count(*) - 1)::BIGINT AS lost
FROM lines GROUP BY ts HAVING count(*) >= 2
"""


def rating_timestamp_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps shared by several rating lines, which a ts-keyed store would overwrite."""
    return ops.timestamp_collisions(read_table(spark, data_dir, "movie_ratings"))


RATINGS_PER_MONTH_SQL = """
WITH lines AS (SELECT DISTINCT line_no, ts, rating FROM movie_ratings)
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*)::BIGINT AS lines,
       count(rating)::BIGINT AS ratings, avg(rating) AS average
FROM lines GROUP BY 1
"""


def ratings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, ratings and mean rating per UTC calendar month of the rating time."""
    return ops.ratings_per_month(read_table(spark, data_dir, "movie_ratings"))


DUPLICATE_ACCOUNT_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_norm, count(DISTINCT email)::BIGINT AS spellings,
       count(DISTINCT line_no)::BIGINT AS lines
FROM member_accounts GROUP BY 1 HAVING count(DISTINCT email) >= 2
"""


def duplicate_account_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails that differ only by case or surrounding white space."""
    return ops.duplicate_spellings(read_table(spark, data_dir, "member_accounts"), "email")


GENRE_TOKEN_COUNTS_SQL = f"""
WITH toks AS ({GENRE_TOKENS_SQL}),
mg AS (SELECT DISTINCT movie_id, unnest(tokens) AS genre FROM toks)
SELECT genre, count(*)::BIGINT AS movies FROM mg GROUP BY genre
"""


def genre_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of movies carrying each genre token."""
    return ops.genre_token_counts(_catalog(spark, data_dir))


UNMATCHED_MOVIE_KEYS_SQL = """
WITH r AS (SELECT movie_id, count(DISTINCT line_no)::BIGINT AS n FROM movie_ratings GROUP BY movie_id),
t AS (SELECT movie_id, count(DISTINCT line_no)::BIGINT AS n FROM movie_tags GROUP BY movie_id)
SELECT coalesce(r.movie_id, t.movie_id) AS movie_id, coalesce(r.n, 0)::BIGINT AS rating_lines,
       coalesce(t.n, 0)::BIGINT AS tag_lines
FROM r FULL OUTER JOIN t ON r.movie_id = t.movie_id
WHERE coalesce(r.movie_id, t.movie_id) NOT IN (SELECT movie_id FROM movie_catalog)
"""


def unmatched_movie_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids referenced by ratings or tags but missing from the catalogue."""
    return ops.unmatched_movie_keys(
        read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movie_tags"), _catalog(spark, data_dir)
    )


GET_BY_KEY_SQL = """
SELECT movie_id, title, genres FROM movie_catalog WHERE movie_id IN (SELECT movie_id FROM movie_tags)
"""


def get_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows for the batch of movie ids named by tags; misses give no row."""
    keys = read_table(spark, data_dir, "movie_tags").select("movie_id")
    return get_by_keys(_catalog(spark, data_dir), keys, "movie_id")


PREVIEW_MOVIES_AS_STRINGS_SQL = """
SELECT CAST(movie_id AS VARCHAR) AS id, title, genres FROM movie_catalog ORDER BY movie_id LIMIT 20
"""


def preview_movies_as_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 movies by id as three nullable strings."""
    return ops.preview_as_strings(_catalog(spark, data_dir))


COUNT_DRAMA_MOVIES_SQL = """
SELECT count(*)::BIGINT AS drama_movies FROM movie_catalog WHERE contains(upper(genres), 'DRAMA')
"""


def count_drama_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose genres contain 'drama', ignoring case, counted as a job metric in one scan."""
    from pyspark.sql import Observation

    counter = Observation("drama_movies")
    matched = ops.filter_contains(_catalog(spark, data_dir), "genres", "drama", ignore_case=True)
    matched.observe(counter, F.count(F.lit(1)).alias("drama_movies")).write.format("noop").mode("overwrite").save()
    value = counter.get["drama_movies"]
    return spark.range(1).select(F.lit(value).cast("bigint").alias("drama_movies"))


COPY_COMEDY_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movie_catalog WHERE contains(genres, 'Comedy')
"""


def copy_comedy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose genres contain 'Comedy' (exact case), copied into table movies_comedy."""
    return save_table(ops.filter_contains(_catalog(spark, data_dir), "genres", "Comedy"), "movies_comedy")


WRITE_ACTION_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movie_catalog WHERE contains(genres, 'Action')
"""


def write_action_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose genres contain 'Action' (exact case), written to table movies_action."""
    kept = ops.filter_contains(_catalog(spark, data_dir), "genres", "Action").select("movie_id", "title", "genres")
    return save_table(kept, "movies_action")


EXPORT_DISTINCT_GENRES_SQL = f"""
WITH toks AS ({GENRE_TOKENS_SQL})
SELECT DISTINCT unnest(tokens) AS genre FROM toks
"""


def export_distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct genre tokens of all movies, written as one text file, one per line."""
    path = export_folder(spark, "distinct_genres")
    export_lines(ops.distinct_genres(_catalog(spark, data_dir)), path, files=1)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("genre"))


AVERAGE_RATINGS_SQL = f"""
WITH kept AS ({KEYED_RATINGS_SQL})
SELECT movie_id, avg(rating) AS average FROM kept WHERE rating IS NOT NULL GROUP BY movie_id
"""


def average_ratings(spark: SparkSession, data_dir: str, name: str = "average") -> DataFrame:
    return ops.average_by(_keyed(spark, data_dir), "movie_id", "rating", name)


def average_ratings_to_table(spark: SparkSession, data_dir: str, column: str = "average") -> DataFrame:
    """Each movie's unrounded mean rating, written to table ratings_average."""
    return save_table(average_ratings(spark, data_dir, column), "ratings_average")


def export_average_ratings(spark: SparkSession, data_dir: str, files: int = 1) -> DataFrame:
    """Per-movie averages as ``movie_id<TAB>average`` lines in key order, one file by default."""
    averages = average_ratings(spark, data_dir)
    lines = averages.select("movie_id", F.concat_ws("\t", F.col("movie_id").cast("string"), F.col("average").cast("string")).alias("line"))
    path = export_folder(spark, "average_ratings")
    export_lines(lines, path, files=files, order_by=["movie_id"])
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        parts[0].cast("bigint").alias("movie_id"), parts[1].cast("double").alias("average")
    )


MERGE_MOVIE_DATA_SQL = f"""
WITH avgs AS ({AVERAGE_RATINGS_SQL})
SELECT coalesce(c.movie_id, a.movie_id) AS movie_id, c.title,
       CASE WHEN c.movie_id IS NULL THEN NULL ELSE coalesce(c.genres, '') END AS genres, a.average AS rating
FROM movie_catalog c FULL OUTER JOIN avgs a ON c.movie_id = a.movie_id
"""


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's average rating with its title and genres (full outer join by id), not written."""
    return ops.merge_movies(_catalog(spark, data_dir), average_ratings(spark, data_dir))


def merge_movie_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies and their average rating, full outer join by id, written to table movies_data."""
    averages = average_ratings_to_table(spark, data_dir)
    return save_table(ops.merge_movies(_catalog(spark, data_dir), averages), "movies_data")


UNION_TABLES_SQL = f"""
WITH avgs AS ({AVERAGE_RATINGS_SQL})
SELECT 'movies' AS source, movie_id, title, genres, NULL::DOUBLE AS average FROM movie_catalog
UNION ALL
SELECT 'ratings_average', movie_id, NULL, NULL, average FROM avgs
"""


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies and per-movie averages as one input, tagged by source, duplicates kept."""
    return ops.union_sources(_catalog(spark, data_dir), average_ratings(spark, data_dir))


SCAN_TABLE_SQL = "SELECT user_id, age, gender, occupation, zipcode FROM viewer_profiles"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the demographics table as typed records."""
    return read_table(spark, data_dir, "viewer_profiles")


def sql_select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographics table's rows through a SQL query over a registered view."""
    read_table(spark, data_dir, "viewer_profiles").createOrReplaceTempView("viewer_profiles")
    return spark.sql("SELECT * FROM viewer_profiles")


UPSERT_RATINGS_SQL = """
SELECT user_id, movie_id, ts, rating FROM movie_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, ts ORDER BY line_no DESC) = 1
"""


def _upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "movie_ratings")
    return latest_by_key(ratings, ["user_id", "movie_id", "ts"], "line_no", ["rating"])


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings upserted by (user, movie, ts), last line winning, written as table ratings."""
    return save_table(_upserted(spark, data_dir), "ratings")


UPSERT_RATINGS_BY_TIMESTAMP_SQL = """
SELECT ts, user_id, movie_id, rating FROM movie_ratings
QUALIFY row_number() OVER (PARTITION BY ts ORDER BY line_no DESC) = 1
"""


def upsert_ratings_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings keyed by timestamp alone: same-second ratings overwrite each other."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    return latest_by_key(ratings, ["ts"], "line_no", ["user_id", "movie_id", "rating"])


def write_bucketed_ratings(spark: SparkSession, data_dir: str, buckets: int = 2) -> DataFrame:
    """The upserted ratings written bucketed by key hash and sorted by key within buckets."""
    key = ["user_id", "movie_id", "ts"]
    return save_table(_upserted(spark, data_dir), "ratings_bucketed", bucket_by=key, buckets=buckets)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie from mergeable theta sketches (exact for small counts)."""
    from keyframes.operators.approx import approx_distinct

    ratings = read_table(spark, data_dir, "movie_ratings")
    return approx_distinct(ratings, "movie_id", "user_id", "raters_estimate")


def approx_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """An observed rating near each movie's median, over distinct lines with a rating."""
    from keyframes.operators.approx import approx_median

    lines = distinct_lines(read_table(spark, data_dir, "movie_ratings").select("line_no", "movie_id", "rating"))
    return approx_median(lines, "movie_id", "rating", "median_rating")


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of all movies that a user tagged but never rated.

    A tag shows that the user knows the movie. Other pairs can be scored with
    ``predict_pairs``; scoring every user with every movie is not offered.
    """
    from keyframes.operators.recommend import fit_ratings_model, predict_pairs, unseen_pairs

    lines = read_table(spark, data_dir, "movie_ratings")
    ratings = ops.current_ratings(lines)
    model = fit_ratings_model(ratings)
    asked = unseen_pairs(read_table(spark, data_dir, "movie_tags"), ratings)
    return predict_pairs(model, asked)


CURRENT_MOVIE_DATA_SQL = f"""
WITH a AS (SELECT movie_id, count(*)::BIGINT AS ratings, avg(rating) AS average FROM ({CURRENT_RATINGS_SQL})
           WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT coalesce(c.movie_id, a.movie_id) AS movie_id, title, CASE WHEN c.movie_id IS NOT NULL THEN coalesce(genres, '') END AS genres,
       coalesce(ratings, 0) AS ratings, average
FROM movie_catalog c FULL JOIN a ON c.movie_id = a.movie_id
"""


TOP_RATED_MOVIES_BY_GENRE_SQL = f"""
WITH kept AS ({KEYED_RATINGS_SQL}),
toks AS ({GENRE_TOKENS_SQL}),
mg AS (SELECT DISTINCT movie_id, unnest(tokens) AS genre FROM toks),
s AS (SELECT movie_id, count(*)::BIGINT AS ratings, avg(rating) AS average FROM kept
      WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 5),
r AS (SELECT mg.genre, s.movie_id, c.title, s.ratings, s.average,
             row_number() OVER (PARTITION BY mg.genre ORDER BY s.average DESC, s.ratings DESC, s.movie_id)::INTEGER AS rank
      FROM s JOIN mg USING (movie_id) JOIN movie_catalog c USING (movie_id))
SELECT genre, rank, movie_id, title, ratings, average FROM r WHERE rank <= 10
"""


def top_rated_movies_by_genre(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 5) -> DataFrame:
    """Per genre token, the 10 best-rated movies among those with at least 5 kept ratings."""
    return ops.top_movies_by_genre(_keyed(spark, data_dir), _catalog(spark, data_dir), k, min_ratings)


RATING_DISTRIBUTION_SQL = f"""
WITH kept AS ({KEYED_RATINGS_SQL})
SELECT movie_id, rating, count(*)::BIGINT AS ratings FROM kept WHERE rating IS NOT NULL GROUP BY movie_id, rating
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, how many kept ratings carry each rating value (a half-star histogram)."""
    return ops.rating_distribution(_keyed(spark, data_dir))


GENRE_TREND_BY_YEAR_SQL = f"""
WITH kept AS ({KEYED_RATINGS_SQL}),
toks AS ({GENRE_TOKENS_SQL}),
mg AS (SELECT DISTINCT movie_id, unnest(tokens) AS genre FROM toks)
SELECT genre, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, count(*)::BIGINT AS ratings, avg(rating) AS average
FROM kept JOIN mg USING (movie_id) WHERE rating IS NOT NULL GROUP BY genre, year
"""


def genre_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per genre token and UTC year of rating, over the keyed ratings."""
    return ops.genre_trend_by_year(_keyed(spark, data_dir), _catalog(spark, data_dir))
