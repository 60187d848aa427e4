"""DuckDB reference SQL for the queries in :mod:`reelspark.queries.ingest`."""

from reelspark.config import ACTIVE_SINCE
from reelspark.queries import sql_fragments as sql
from reelspark.queries.sql_fragments import TEXT_FIELDS

LOAD_MOVIES = f"SELECT mid, {TEXT_FIELDS} FROM {sql.PARSED_MOVIES} WHERE reason IS NULL"
LOAD_RATINGS = (
    f"SELECT uid, mid, score, ts FROM {sql.PARSED_RATINGS} WHERE reason IS NULL"
)
LOAD_TAGS = f"SELECT uid, mid, tag, ts FROM {sql.PARSED_TAGS} WHERE reason IS NULL"
TYPED_RECORDS = f"SELECT msg_id, uid, mid, score, ts, reason FROM {sql.PARSED_MESSAGES}"
READ_TABLE = f"SELECT mid, {TEXT_FIELDS} FROM movies"
WRITE_TABLE = f"SELECT * FROM {sql.EDGES}"

_ORDER_BY_FIELDS_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in TEXT_FIELDS.split(", ")
)
_DEDUPLICATE_MOVIES = f"QUALIFY {sql.place('mid', _ORDER_BY_FIELDS_DESC)} = 1"
_STORED_MOVIES = f"(SELECT * FROM movies {_DEDUPLICATE_MOVIES})"
_DELIVERED_MOVIES = f"(SELECT * FROM ({LOAD_MOVIES}) {_DEDUPLICATE_MOVIES})"
_VALIDATED_LINES = f"""(
  SELECT 'movie_lines' AS source, file_name, line, reason FROM {sql.PARSED_MOVIES}
  UNION ALL SELECT 'rating_lines', file_name, line, reason FROM {sql.PARSED_RATINGS}
  UNION ALL SELECT 'tag_lines', file_name, line, reason FROM {sql.PARSED_TAGS}
)"""

MOVIE_TAGS = f"SELECT * FROM {sql.aggregate_tags('taggings')}"
MOVIES_WITH_TAGS = (
    f"SELECT mid, {TEXT_FIELDS}, tags FROM movies LEFT JOIN ({MOVIE_TAGS}) USING (mid)"
)

EXPORT_SEARCH_DOCUMENTS = f"""
SELECT mid, {TEXT_FIELDS}, tags FROM {_STORED_MOVIES} LEFT JOIN ({MOVIE_TAGS}) USING (mid)
"""

LOAD_AND_ENRICH = f"""
SELECT mid, {TEXT_FIELDS}, tags
FROM {_DELIVERED_MOVIES} LEFT JOIN {sql.aggregate_tags(f"({LOAD_TAGS})")} USING (mid)
"""

MALFORMED_LINES = f"""
SELECT source, file_name, {sql.trim_padding("line")} AS line, reason, count(*) AS n_lines
FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL GROUP BY 1, 2, 3, 4
"""

STRICT_RELOAD = f"""
WITH checked AS {_VALIDATED_LINES}, stored AS (
  SELECT 'movie_lines' AS source, 'movies' AS table_name, count(*) AS n_before FROM movies
  UNION ALL SELECT 'rating_lines', 'ratings', count(*) FROM ratings
  UNION ALL SELECT 'tag_lines', 'taggings', count(*) FROM taggings
), counted AS (
  SELECT table_name, n_before, count(line) AS n_lines, count(reason) AS n_malformed,
         (SELECT count(reason) = 0 FROM checked) AS replaced
  FROM stored LEFT JOIN checked USING (source) GROUP BY table_name, n_before
)
SELECT table_name, n_lines, n_malformed, replaced, if(replaced, n_lines, n_before) AS n_stored
FROM counted
"""

WRITE_CLUSTERED = """
SELECT layout, id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM (
  SELECT 'movies_by_mid' AS layout, mid AS id, CAST(NULL AS BIGINT) AS ts FROM movies
  UNION ALL SELECT 'ratings_by_uid', uid, ts FROM ratings
  UNION ALL SELECT 'ratings_by_mid', mid, ts FROM ratings
  UNION ALL SELECT 'taggings_by_uid', uid, ts FROM taggings
  UNION ALL SELECT 'taggings_by_mid', mid, ts FROM taggings
) GROUP BY layout, id
"""

REFRESH_SEARCH_DOCUMENTS = f"""
SELECT mid, was.tags AS old_tags, now.tags AS new_tags,
       now.n_tags - coalesce(was.n_tags, 0) AS n_added
FROM {sql.aggregate_tags(f"(SELECT * FROM taggings UNION ALL {LOAD_TAGS})")} now
LEFT JOIN ({MOVIE_TAGS}) was USING (mid)
WHERE n_added > 0 AND mid IN (SELECT mid FROM movies)
"""

MOVIE_ATTRIBUTE_ARRAYS = f"""
SELECT mid, title, {sql.split_pipe_delimited("lang")} AS lang, {sql.split_pipe_delimited("genres")} AS genres,
       {sql.split_pipe_delimited("director")} AS director, {sql.split_pipe_delimited("actors")} AS actors
FROM movies
"""

MERGE_MOVIE_DELIVERY = f"""
WITH stored AS {_STORED_MOVIES}, delivered AS {_DELIVERED_MOVIES},
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
SELECT *, if(mid IN (SELECT mid FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (mid)
"""

SYNC_EXTERNAL_COLLECTIONS = f"""
WITH held AS (SELECT mid, [{TEXT_FIELDS}] AS fields FROM {_STORED_MOVIES}),
wanted AS (SELECT mid, [{TEXT_FIELDS}] AS fields FROM {_DELIVERED_MOVIES}), remaining AS (
  SELECT mid, list(sim_mid ORDER BY sim DESC, sim_mid) AS mids FROM {sql.EDGES}
  WHERE mid IN (SELECT mid FROM wanted) AND sim_mid IN (SELECT mid FROM wanted) GROUP BY mid
)
SELECT 'documents' AS collection_name, mid,
       CASE WHEN held.fields IS NULL THEN 'insert' WHEN wanted.fields IS NULL THEN 'delete'
            WHEN held.fields IS DISTINCT FROM wanted.fields THEN 'replace' ELSE 'none' END AS action,
       wanted.fields AS doc_fields, CAST(NULL AS BIGINT[]) AS neighbours
FROM held FULL JOIN wanted USING (mid)
UNION ALL
SELECT 'lists', mid, CASE WHEN mids IS NULL THEN 'delete' WHEN len(mids) < len(recs) THEN 'replace' ELSE 'none' END,
       NULL, mids
FROM movie_neighbours LEFT JOIN remaining USING (mid)
"""

MERGE_RATING_DELIVERY = f"""
SELECT uid, mid, score, ts,
       CASE WHEN stored THEN 'unchanged'
            WHEN bool_or(stored) OVER (PARTITION BY uid, mid) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (
  SELECT *, true AS stored FROM {sql.SCORED_RATINGS} UNION ALL SELECT *, false FROM ({LOAD_RATINGS})
) QUALIFY {sql.place("uid, mid", "ts DESC, score DESC, stored DESC")} = 1
"""

STORE_AUDIT = """
WITH findings AS (
  SELECT 'movies' AS table_name, 'repeated_key' AS finding, count(*) - count(DISTINCT mid) AS n_rows
  FROM movies
  UNION ALL SELECT 'movies', 'unrated', count(*) FROM movies ANTI JOIN ratings USING (mid)
  UNION ALL SELECT 'ratings', 'repeated_row', count(*) - count(DISTINCT (uid, mid, score, ts))
  FROM ratings
  UNION ALL SELECT 'ratings', 'repeated_key', count(*) - count(DISTINCT (uid, mid)) FROM ratings
  UNION ALL SELECT 'ratings', 'no_score', count(*) FROM ratings WHERE isfinite(score) IS NOT true
  UNION ALL SELECT 'ratings', 'off_scale', count(*) FROM ratings
  WHERE isfinite(score) AND NOT (score BETWEEN 0.5 AND 5 AND score * 2 = floor(score * 2))
  UNION ALL SELECT 'ratings', 'unknown_movie', count(*) FROM ratings ANTI JOIN movies USING (mid)
  UNION ALL SELECT 'taggings', 'repeated_row', count(*) - count(DISTINCT (uid, mid, tag, ts))
  FROM taggings
  UNION ALL SELECT 'taggings', 'no_tag', count(*) FROM taggings WHERE tag IS NULL OR tag = ''
  UNION ALL SELECT 'taggings', 'unknown_movie', count(*) FROM taggings ANTI JOIN movies USING (mid)
), totals AS (
  SELECT 'movies' AS table_name, count(*) AS n_total FROM movies
  UNION ALL SELECT 'ratings', count(*) FROM ratings
  UNION ALL SELECT 'taggings', count(*) FROM taggings
)
SELECT * FROM findings JOIN totals USING (table_name)
"""

EVENT_FEED_HEALTH = f"""
WITH flagged AS (
  SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day,
         CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) - ts AS delay,
         ts < max(ts) OVER (PARTITION BY uid ORDER BY arrived_at, event_id) AS out_of_order,
         {sql.place("uid, mid, ts", "arrived_at, event_id")} > 1 AS retry,
         mid NOT IN (SELECT mid FROM movie_neighbours WHERE len(recs) > 0) AS lonely
  FROM rating_events
), ranked AS (
  SELECT *, 100 * count(*) OVER (PARTITION BY arrival_day ORDER BY delay)
            >= 99 * count(*) OVER (PARTITION BY arrival_day) AS covers
  FROM flagged
)
SELECT arrival_day, count(*) AS n_events, count(*) FILTER (out_of_order) AS n_out_of_order,
       count(*) FILTER (retry) AS n_retries, count(*) FILTER (lonely) AS n_no_neighbours,
       min(delay) FILTER (covers) AS p99_delay, max(delay) AS max_delay
FROM ranked GROUP BY arrival_day
"""

ERASE_DORMANT_USERS = f"""
WITH active AS (
  SELECT uid FROM rating_events
  UNION SELECT uid FROM ratings WHERE ts >= {ACTIVE_SINCE}
  UNION SELECT uid FROM taggings WHERE ts >= {ACTIVE_SINCE}
), cached AS (
  SELECT TRY_CAST(cache_key[5:] AS BIGINT) AS uid FROM recent_lists WHERE cache_key = 'uid:' || uid
), held AS (
  SELECT 'ratings' AS table_name, uid AS id, uid FROM ratings
  UNION ALL SELECT 'taggings', uid, uid FROM taggings
  UNION ALL SELECT 'user_factors', uid, uid FROM user_factors
  UNION ALL SELECT 'recent_lists', uid, uid FROM cached
  UNION ALL SELECT 'movie_counts', mid, uid FROM ratings
)
SELECT table_name, id, count(*) AS n_before, count(active.uid) AS n_after
FROM held LEFT JOIN active ON held.uid = active.uid GROUP BY table_name, id
UNION ALL
SELECT 'movie_tags', mid, count(DISTINCT tag), count(DISTINCT tag) FILTER (active.uid IS NOT NULL)
FROM taggings LEFT JOIN active ON taggings.uid = active.uid GROUP BY mid
"""
