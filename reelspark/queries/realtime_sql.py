"""DuckDB reference SQL for the queries in :mod:`reelspark.queries.realtime`."""

from reelspark.queries import sql_fragments as sql
from reelspark.queries.sql_fragments import EDGES, SCORED_EVENTS, SCORED_RATINGS, place

RECENT_RATINGS = sql.newest(SCORED_RATINGS)

CACHED_RECENT_RATINGS = f"""
WITH entries AS (
  SELECT TRY_CAST(cache_key[5:] AS BIGINT) AS uid, cache_key, unnest(entries) AS entry,
         CAST(generate_subscripts(entries, 1) AS INT) AS pos
  FROM recent_lists
)
SELECT uid, pos, {sql.integer(sql.field("entry", ":", 1))} AS mid,
       {sql.number(sql.field("entry", ":", 2))} AS score
FROM entries WHERE cache_key = 'uid:' || uid AND pos <= 20 AND mid IS NOT NULL AND score IS NOT NULL
"""

SEEN_ITEMS = """
SELECT uid, mid, min(ts) AS first_ts FROM ratings SEMI JOIN rating_events USING (uid) GROUP BY ALL
"""

EVENT_NEIGHBOURS = f"""
SELECT event_id, uid, sim_mid AS mid, sim FROM rating_events JOIN {EDGES} USING (mid)
"""

UNSEEN_CANDIDATES = (
    f"SELECT * FROM ({EVENT_NEIGHBOURS}) ANTI JOIN ratings USING (uid, mid)"
)
SEEN_CANDIDATES = (
    f"SELECT * FROM ({EVENT_NEIGHBOURS}) SEMI JOIN ratings USING (uid, mid)"
)

TOP_CANDIDATES = f"""
SELECT event_id, seen, {place("event_id, seen", "sim DESC, mid")} AS pos, uid, mid, sim FROM (
  SELECT *, false AS seen FROM ({UNSEEN_CANDIDATES}) UNION ALL SELECT *, true FROM ({SEEN_CANDIDATES})
) QUALIFY pos <= 20
"""

_CURRENT_SCORING_CTES = f"""
WITH seen AS {SCORED_RATINGS}, history AS ({RECENT_RATINGS}),
triggers AS (SELECT * FROM history WHERE pos = 1), {sql.build_scoring_ctes("uid")}
"""

CANDIDATE_EVIDENCE = f"{_CURRENT_SCORING_CTES} SELECT * FROM evidence"
EVIDENCE_COUNTS = (
    f"{_CURRENT_SCORING_CTES} SELECT uid, mid, n_pos, n_neg FROM priorities"
)
PRIORITY_SCORES = (
    f"{_CURRENT_SCORING_CTES} SELECT uid, mid, pos, n_pos, n_neg, score FROM lists"
)

REALTIME_HIT_RATE = f"""
{_CURRENT_SCORING_CTES}, outcomes AS (
  SELECT uid, mid, count(*) FILTER ({sql.IS_LIKED}) AS likes FROM rating_events GROUP BY uid, mid
)
SELECT pos, count(*) AS n_lists, count(likes) AS n_rated, count(*) FILTER (likes > 0) AS n_liked,
       n_liked / n_lists AS hit_rate
FROM lists LEFT JOIN outcomes USING (uid, mid) GROUP BY pos
"""

EVENT_RECS = f"""
WITH triggers AS {SCORED_EVENTS}, pooled AS (
  SELECT uid, mid, score, ts FROM {SCORED_RATINGS} UNION ALL SELECT uid, mid, score, ts FROM triggers
), seen AS (
  SELECT event_id, p.mid, p.score, p.ts FROM triggers t JOIN pooled p USING (uid)
  WHERE (p.ts, p.mid, p.score) <= (t.ts, t.mid, t.score)
), history AS ({sql.newest("seen", "event_id")}), {sql.build_scoring_ctes("event_id")}
SELECT event_id, l.mid, uid, pos, l.score FROM lists l JOIN triggers USING (event_id)
"""

RERANK_CANDIDATES = f"""
WITH triggers AS (
  SELECT uid, mid FROM rating_events QUALIFY {place("uid", "ts DESC, mid DESC")} = 1
), candidates AS (
  SELECT * FROM (
    SELECT uid, t.mid AS trigger_mid, sim_mid AS mid, sim FROM triggers t JOIN {EDGES} USING (mid)
  ) ANTI JOIN ratings USING (uid, mid) ANTI JOIN rating_events USING (uid, mid)
  QUALIFY {place("uid", "sim DESC, mid")} <= 20
), predicted AS (
  SELECT candidates.*, {sql.DOT_PRODUCT} AS prediction
  FROM candidates LEFT JOIN user_factors u USING (uid) LEFT JOIN movie_factors m USING (mid)
)
SELECT uid, mid, {place("uid", "prediction DESC NULLS LAST, sim DESC, mid")} AS pos, trigger_mid,
       sim, prediction
FROM predicted
"""
