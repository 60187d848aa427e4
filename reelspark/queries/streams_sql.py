"""DuckDB reference SQL with batch equivalents of the queries in :mod:`reelspark.queries.streams`."""

from reelspark.queries import sql_fragments as sql
from reelspark.queries.realtime_sql import CACHED_RECENT_RATINGS
from reelspark.queries.sql_fragments import FINITE_MEAN, SCORED_EVENTS, place

_VALID_MESSAGES = f"(SELECT * FROM {sql.PARSED_MESSAGES} WHERE reason IS NULL)"
_FINAL_LISTS = """
SELECT uid, coalesce(l.pos, 0) AS pos, l.mid, l.score FROM triggers LEFT JOIN lists l USING (uid)
"""

STREAM_SOURCE = "SELECT msg_id, msg_key, payload FROM rating_messages"
STREAM_RATING_EVENTS = f"SELECT msg_id, uid, mid, score, ts FROM {_VALID_MESSAGES}"
STREAM_RECENT_RATINGS = sql.newest(SCORED_EVENTS)

STREAM_RATING_FILES = f"""
SELECT file_name, count(*) - count(reason) AS n_loaded, count(reason) AS n_malformed,
       min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
FROM {sql.PARSED_RATINGS} GROUP BY file_name
"""

STREAM_RATINGS_TO_STORE = f"""
SELECT uid, mid, score, ts FROM {SCORED_EVENTS} EXCEPT SELECT uid, mid, score, ts FROM ratings
"""

STREAM_RECS = f"""
WITH live AS (SELECT uid, mid, score, ts FROM {_VALID_MESSAGES}),
triggers AS (SELECT * FROM ({sql.newest("live")}) WHERE pos = 1), seen AS (
  SELECT p.* FROM (SELECT * FROM live UNION ALL SELECT * FROM {sql.SCORED_RATINGS}) p
  JOIN triggers t USING (uid) WHERE (p.ts, p.mid, p.score) <= (t.ts, t.mid, t.score)
), history AS ({sql.newest("seen")}), {sql.build_scoring_ctes("uid")}
{_FINAL_LISTS}
"""

STREAM_RECS_FROM_CACHE = f"""
WITH triggers AS (
  SELECT uid, mid FROM {_VALID_MESSAGES} QUALIFY {place("uid", "arrived_at DESC, msg_id DESC")} = 1
), seen AS (SELECT * FROM ratings), history AS ({CACHED_RECENT_RATINGS}), {sql.build_scoring_ctes("uid", "SEMI")}
{_FINAL_LISTS}
"""

STREAM_SEARCH_DOCUMENTS = f"""
SELECT mid, tags, coalesce(n_tags, 0) AS n_tags
FROM (SELECT DISTINCT mid FROM movies) LEFT JOIN {sql.aggregate_tags("taggings")} USING (mid)
"""

STREAM_MOVIE_STATISTICS = f"""
SELECT mid, count(*) AS n_ratings, count(event_id) AS n_live, {FINITE_MEAN} AS avg_score,
       max(ts) AS last_ts
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_events) GROUP BY mid
"""

STREAM_TRENDING_MOVIES = f"""
WITH audiences AS (
  SELECT (CAST(floor(ts / 21600) AS BIGINT) - back) * 21600 AS window_start, mid,
         count(DISTINCT uid) AS n_users
  FROM (SELECT *, unnest(range(4)) AS back FROM rating_events) GROUP BY 1, 2
)
SELECT window_start, {place("window_start", "n_users DESC, mid")} AS pos, mid, n_users
FROM audiences QUALIFY pos <= 10
"""

STREAM_GENRE_TOP_MOVIES = f"""
SELECT genre, {place("genre", "avg_score DESC, mid")} AS pos, mid, avg_score, n_ratings
FROM (SELECT mid, avg(score) AS avg_score, count(*) AS n_ratings FROM {SCORED_EVENTS} GROUP BY mid)
JOIN {sql.GENRES} USING (mid) QUALIFY pos <= 10
"""

STREAM_RATING_SESSIONS = f"""
WITH gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) AS gap FROM rating_events
), numbered AS (
  SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY uid ORDER BY ts) AS session FROM gaps
)
SELECT uid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       count(DISTINCT mid) AS n_movies, {FINITE_MEAN} AS avg_score
FROM numbered GROUP BY uid, session
"""

STREAM_MODEL_ERROR = f"""
SELECT event_day, count(*) AS n_events, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae
FROM (
  SELECT CAST({sql.UTC_TIME} AS DATE) AS event_day, {sql.DOT_PRODUCT} - score AS miss
  FROM {SCORED_EVENTS} LEFT JOIN user_factors u USING (uid) LEFT JOIN movie_factors m USING (mid)
) GROUP BY event_day
"""
