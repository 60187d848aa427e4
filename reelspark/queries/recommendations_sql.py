"""DuckDB reference SQL for the queries in :mod:`reelspark.queries.recommendations`."""

from reelspark.queries import sql_fragments as sql
from reelspark.queries.sql_fragments import ALL_PREDICTIONS, RATING_COUNTS, place

USER_RECS = f"""
SELECT uid, {place("uid", "score DESC, mid")} AS pos, mid, score
FROM {ALL_PREDICTIONS} WHERE score > 0 QUALIFY pos <= 10
"""

MOVIE_AUDIENCES = f"""
SELECT mid, {place("mid", "score DESC, uid")} AS pos, uid, score
FROM {ALL_PREDICTIONS} ANTI JOIN ratings USING (uid, mid) WHERE score > 0 QUALIFY pos <= 10
"""

SERVING_RECS = f"""
WITH seen AS (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM rating_events),
eligible AS (
  SELECT uid, mid FROM (SELECT DISTINCT uid FROM seen), (SELECT DISTINCT mid FROM movies)
  EXCEPT SELECT * FROM seen
), offers AS (
  SELECT uid, mid, if(p.score > 0, 'model', 'popular') AS origin,
         if(p.score > 0, p.score, coalesce(n_ratings, 0)) AS score
  FROM eligible LEFT JOIN {ALL_PREDICTIONS} p USING (uid, mid) LEFT JOIN {RATING_COUNTS} USING (mid)
)
SELECT uid, {place("uid", "origin, score DESC, mid")} AS pos, mid, origin, score
FROM offers QUALIFY pos <= 10
"""

FAVOURITE_GENRE_RECS = f"""
WITH genres AS {sql.GENRES}, favourites AS (
  SELECT uid, genre FROM ratings JOIN genres USING (mid) WHERE {sql.IS_LIKED} GROUP BY uid, genre
  QUALIFY {place("uid", "count(DISTINCT mid) DESC, genre")} = 1
)
SELECT uid, {place("uid", "avg_score DESC, mid")} AS pos, genre, mid, avg_score
FROM favourites JOIN genres USING (genre) JOIN {sql.MOVIE_AVERAGES} USING (mid)
ANTI JOIN ratings USING (uid, mid) QUALIFY pos <= 10
"""

RANKING_QUALITY = f"""
WITH relevant AS (
  SELECT uid, mid FROM rating_events SEMI JOIN user_factors USING (uid) WHERE {sql.IS_LIKED}
  EXCEPT SELECT uid, mid FROM ratings
), evaluated AS (
  SELECT uid, count(*) AS n_relevant FROM relevant GROUP BY uid
), offers AS (
  SELECT 'model' AS method, uid, mid, score FROM {ALL_PREDICTIONS} SEMI JOIN evaluated USING (uid)
  UNION ALL SELECT 'popular', uid, mid, n_ratings FROM evaluated, {RATING_COUNTS}
), lists AS (
  SELECT method, uid, mid, {place("method, uid", "score DESC, mid")} AS pos
  FROM offers ANTI JOIN ratings USING (uid, mid) WHERE score > 0 QUALIFY pos <= 10
), hits AS (
  SELECT method, uid, count(*) AS n_hits, sum(1 / log2(pos + 1)) AS gain
  FROM lists JOIN relevant USING (uid, mid) GROUP BY method, uid
), per_user AS (
  SELECT method, uid, coalesce(n_hits, 0) AS n_hits, coalesce(gain, 0) AS gain, n_relevant,
         list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(n_relevant, 10))]) AS ideal
  FROM (SELECT unnest(['model', 'popular']) AS method, * FROM evaluated)
  LEFT JOIN hits USING (method, uid)
)
SELECT method, count(uid) AS n_users, avg(n_hits / 10) AS precision_at_10,
       avg(n_hits / n_relevant) AS recall_at_10, avg(gain / ideal) AS ndcg_at_10
FROM (SELECT unnest(['model', 'popular']) AS method) LEFT JOIN per_user USING (method)
GROUP BY method
"""

RECOMMENDATION_EXPOSURE = f"""
SELECT mid, mid IN (SELECT mid FROM movies) AS listed, count(pos) AS n_lists, avg(pos) AS mean_pos,
       coalesce(max(n_ratings), 0) AS n_ratings
FROM (SELECT mid FROM movies UNION SELECT mid FROM movie_factors)
LEFT JOIN ({USER_RECS}) USING (mid) LEFT JOIN {RATING_COUNTS} USING (mid) GROUP BY mid
"""
