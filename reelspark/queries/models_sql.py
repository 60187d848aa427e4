"""DuckDB reference SQL for the queries in :mod:`reelspark.queries.models`."""

from reelspark.queries import sql_fragments as sql

_JOIN_FACTORS = "JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid)"

RATING_TRIPLES = f"SELECT uid, mid, score FROM {sql.SCORED_RATINGS}"
ITEM_FACTORS = "SELECT mid, CAST(features AS DOUBLE[]) AS features FROM movie_factors"
PREDICT_RATINGS = f"SELECT uid, mid, score, ts, {sql.DOT_PRODUCT} AS prediction FROM {sql.SCORED_RATINGS} {_JOIN_FACTORS}"
POSITIVE_PREDICTIONS = f"SELECT * FROM ({PREDICT_RATINGS}) WHERE prediction > 0"

OBSERVED_VS_PREDICTED = f"""
SELECT event_id, uid, mid, score, {sql.DOT_PRODUCT} AS prediction FROM {sql.SCORED_EVENTS} {_JOIN_FACTORS}
"""

RMSE = f"SELECT sqrt(avg((prediction - score) ** 2)) AS rmse FROM ({OBSERVED_VS_PREDICTED})"

_ERROR_METRICS = f"""
sqrt(avg((prediction - score) ** 2)) AS rmse,
sqrt(avg((coalesce(avg_score, (SELECT avg(score) FROM {sql.SCORED_RATINGS})) - score) ** 2))
  AS baseline_rmse
"""

MODEL_RMSE = f"""
SELECT 'ratings' AS source, count(*) AS n_scored,
       (SELECT count(*) FROM {sql.SCORED_RATINGS}) - count(*) AS n_dropped, {_ERROR_METRICS}
FROM ({PREDICT_RATINGS}) LEFT JOIN {sql.MOVIE_AVERAGES} USING (mid)
UNION ALL
SELECT 'rating_events', count(*), (SELECT count(*) FROM {sql.SCORED_EVENTS}) - count(*), {_ERROR_METRICS}
FROM ({OBSERVED_VS_PREDICTED}) LEFT JOIN {sql.MOVIE_AVERAGES} USING (mid)
"""
