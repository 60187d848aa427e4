"""DuckDB reference SQL for the queries in :mod:`reelspark.queries.statistics`."""

from reelspark.queries import sql_fragments as sql
from reelspark.queries.sql_fragments import FINITE_MEAN, GENRES, place

RATING_COUNTS = f"SELECT * FROM {sql.RATING_COUNTS}"
AVERAGE_SCORES = f"SELECT * FROM {sql.MOVIE_AVERAGES}"
DISTINCT_USERS = "SELECT DISTINCT uid FROM ratings"
DISTINCT_ITEMS = "SELECT DISTINCT mid FROM ratings"
YEAR_MONTH = f"SELECT *, {sql.YEAR_MONTH} AS yearmonth FROM ratings"
MONTHLY_RATING_COUNTS = (
    f"SELECT yearmonth, mid, count(*) AS n_ratings FROM ({YEAR_MONTH}) GROUP BY ALL"
)

GENRE_TOP_MOVIES = f"""
SELECT genre, {place("genre", "avg_score DESC, mid")} AS pos, mid, avg_score
FROM {GENRES} JOIN {sql.MOVIE_AVERAGES} USING (mid) QUALIFY pos <= 10
"""

GENRE_MOST_RATED = f"""
SELECT genre, {place("genre", "n_ratings DESC, mid")} AS pos, mid, n_ratings
FROM {GENRES} JOIN {sql.RATING_COUNTS} USING (mid) QUALIFY pos <= 10
"""

RATING_STATISTICS = f"""
SELECT 'genre_top' AS statistic, genre AS bucket, mid, pos, avg_score AS amount
FROM ({GENRE_TOP_MOVIES})
UNION ALL SELECT 'count', 'all', mid, NULL, n_ratings FROM {sql.RATING_COUNTS}
UNION ALL SELECT 'average', 'all', mid, NULL, avg_score FROM {sql.MOVIE_AVERAGES}
UNION ALL SELECT 'monthly', CAST(yearmonth AS VARCHAR), mid, NULL, n_ratings
FROM ({MONTHLY_RATING_COUNTS})
"""

SQL_OVER_TABLES = f"""
SELECT {sql.YEAR_MONTH} AS yearmonth, count(uid) AS n_ratings, count(DISTINCT uid) AS n_users,
       count(DISTINCT mid) AS n_movies, count(*) - count(uid) AS n_taggings
FROM (SELECT uid, mid, ts FROM ratings UNION ALL SELECT NULL, NULL, ts FROM taggings) GROUP BY 1
"""

REFRESH_MONTHLY_STATISTICS = f"""
SELECT {sql.YEAR_MONTH} AS yearmonth, mid, count(*) AS n_ratings, count(event_id) AS n_added,
       {FINITE_MEAN} AS avg_score
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_events) GROUP BY 1, 2
"""

RECENT_POPULAR_MOVIES = f"""
WITH dated AS ({YEAR_MONTH})
SELECT mid, count(*) AS n_ratings, count(DISTINCT uid) AS n_users,
       row_number() OVER (ORDER BY count(*) DESC, mid) AS pos
FROM dated WHERE yearmonth IN (SELECT DISTINCT yearmonth FROM dated ORDER BY 1 DESC LIMIT 3)
GROUP BY mid
"""

MONTHLY_TOP_MOVIES = f"""
WITH placed AS (
  SELECT *, {place("yearmonth", "n_ratings DESC, mid")} AS pos,
         yearmonth // 100 * 12 + yearmonth % 100 AS serial
  FROM ({MONTHLY_RATING_COUNTS})
)
SELECT now.yearmonth, now.pos, now.mid, now.n_ratings, CAST(was.pos AS BIGINT) AS prev_pos,
       coalesce(was.n_ratings, 0) AS prev_ratings
FROM placed now LEFT JOIN placed was ON was.mid = now.mid AND was.serial = now.serial - 1
WHERE now.pos <= 10
"""

MONTHLY_GENRE_TRENDS = f"""
SELECT yearmonth, genre, count(*) AS n_ratings, count(DISTINCT uid) AS n_users,
       {FINITE_MEAN} AS avg_score, count(*) / max(n_month) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY yearmonth) AS n_month FROM ({YEAR_MONTH}))
JOIN {GENRES} USING (mid) GROUP BY yearmonth, genre
"""

CREDIT_STATISTICS = f"""
WITH credits AS (
  SELECT mid, 'director' AS credit, unnest({sql.split_pipe_delimited("director")}) AS credit_name FROM movies
  UNION SELECT mid, 'actors', unnest({sql.split_pipe_delimited("actors")}) FROM movies
  UNION SELECT mid, 'lang', unnest({sql.split_pipe_delimited("lang")}) FROM movies
)
SELECT credit, credit_name, count(DISTINCT mid) AS n_movies, count(uid) AS n_ratings,
       {FINITE_MEAN} AS avg_score, first(mid ORDER BY c.n_ratings DESC NULLS LAST, mid) AS top_mid
FROM credits LEFT JOIN {sql.RATING_COUNTS} c USING (mid) LEFT JOIN ratings USING (mid)
GROUP BY credit, credit_name
"""

MOVIE_SCORE_PROFILES = f"""
SELECT mid, count(*) AS n_votes, count(*) FILTER (score > 3) AS n_likes, avg(score) AS avg_score,
       median(score) AS median_score, stddev_pop(score) AS sd_score
FROM (SELECT * FROM {sql.SCORED_RATINGS} QUALIFY {place("uid, mid", "ts DESC, score DESC")} = 1)
GROUP BY mid
"""

USER_PROFILES = f"""
SELECT uid, count(mid) AS n_ratings, count(DISTINCT mid) AS n_movies,
       count(*) FILTER ({sql.IS_LIKED}) AS n_likes, {FINITE_MEAN} AS avg_score,
       count(DISTINCT tag) AS n_tags, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT uid, tag, ts FROM taggings) GROUP BY uid
"""

TOP_MOVIE_TAGS = f"""
SELECT mid, {place("mid", "n_users DESC, tag")} AS pos, tag, n_users,
       count(*) OVER (PARTITION BY tag) AS n_movies
FROM (SELECT mid, tag, count(DISTINCT uid) AS n_users FROM taggings WHERE tag <> '' GROUP BY ALL)
QUALIFY pos <= 10
"""
