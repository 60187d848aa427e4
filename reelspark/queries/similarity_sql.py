"""DuckDB reference SQL for the queries in :mod:`reelspark.queries.similarity`."""

from reelspark.queries.sql_fragments import COSINE_PAIRS, EDGES, IS_LIKED, place

ITEM_SIMILARITY = f"SELECT * FROM {COSINE_PAIRS}"
SIMILAR_PAIRS = f"SELECT * FROM {EDGES} WHERE sim > 0.7"

MOVIE_RECS = f"""
SELECT mid, sim_mid, {place("mid", "round(sim, 9) DESC, sim_mid")} AS pos, sim FROM {COSINE_PAIRS}
"""

NEST_RECS = f"""
SELECT mid, list(sim_mid ORDER BY round(sim, 9) DESC, sim_mid) AS sim_mids,
       list(sim ORDER BY round(sim, 9) DESC, sim_mid) AS sims
FROM ({SIMILAR_PAIRS}) GROUP BY mid
"""

SIMILARITY_MAP = """
SELECT mid, [entry.mid FOR entry IN list_sort(recs)] AS sim_mids,
       [entry.score FOR entry IN list_sort(recs)] AS sims
FROM movie_neighbours
"""

SIMILARITY_EDGES = f"""
SELECT e.mid, e.sim_mid, {place("e.mid", "e.sim DESC, e.sim_mid")} AS pos, e.sim,
       back.mid IS NOT NULL AS mutual
FROM {EDGES} e LEFT JOIN {EDGES} back ON back.mid = e.sim_mid AND back.sim_mid = e.mid
"""

PAIR_SIMILARITY = f"""
SELECT uid, step, s.mid, next_mid, coalesce(sim, 0) AS sim FROM (
  SELECT uid, row_number() OVER timeline AS step, mid, lead(mid) OVER timeline AS next_mid
  FROM ratings WINDOW timeline AS (PARTITION BY uid ORDER BY ts, mid)
) s LEFT JOIN {EDGES} e ON e.mid = s.mid AND e.sim_mid = next_mid WHERE next_mid IS NOT NULL
"""

EXTEND_MOVIE_NEIGHBOURS = f"""
SELECT *, false AS added FROM {EDGES}
UNION ALL SELECT *, true FROM {COSINE_PAIRS} ANTI JOIN {EDGES} USING (mid, sim_mid)
WHERE mid NOT IN (SELECT mid FROM movie_neighbours)
   OR sim_mid NOT IN (SELECT mid FROM movie_neighbours)
"""

NEIGHBOUR_LIST_CHANGES = f"""
WITH compared AS (
  SELECT mid, e.sim AS was, p.sim AS now FROM {EDGES} e FULL JOIN {COSINE_PAIRS} p USING (mid, sim_mid)
)
SELECT mid, count(was + now) AS n_kept, count(now) - n_kept AS n_added,
       count(was) - n_kept AS n_removed, n_kept / nullif(n_kept + n_added + n_removed, 0) AS overlap,
       avg(abs(now - was)) AS mean_shift
FROM (SELECT mid FROM movie_neighbours UNION SELECT mid FROM movie_factors)
LEFT JOIN compared USING (mid) GROUP BY mid
"""

WIDEN_SHORT_LISTS = f"""
WITH one AS {EDGES}, two AS (
  SELECT a.mid, b.sim_mid, max(a.sim * b.sim) AS sim FROM one a JOIN one b ON b.mid = a.sim_mid
  GROUP BY ALL
), three AS (
  SELECT a.mid, b.sim_mid, a.sim * b.sim AS sim FROM two a JOIN one b ON b.mid = a.sim_mid
), reached AS (
  SELECT mid, sim_mid, max(sim) AS strength FROM (SELECT * FROM two UNION ALL SELECT * FROM three)
  ANTI JOIN one USING (mid, sim_mid) WHERE mid <> sim_mid GROUP BY ALL
)
SELECT mid, CAST(len(recs) AS INT) + {place("mid", "round(strength, 12) DESC, sim_mid")} AS pos,
       sim_mid, strength
FROM reached JOIN movie_neighbours USING (mid) QUALIFY pos <= 20
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE links AS (
  SELECT mid, sim_mid FROM {EDGES} UNION SELECT sim_mid, mid FROM {EDGES}
), known AS (
  SELECT mid FROM movies UNION SELECT mid FROM movie_neighbours UNION SELECT mid FROM links
), reach (origin, mid) AS (
  SELECT mid, mid FROM known WHERE mid NOT IN (SELECT mid FROM links WHERE sim_mid < mid)
  UNION SELECT origin, sim_mid FROM reach JOIN links USING (mid)
)
SELECT mid, min(origin) AS island, count(*) OVER (PARTITION BY min(origin)) AS island_size
FROM reach GROUP BY mid
"""

CO_LIKED_MOVIES = f"""
WITH fans AS (
  SELECT *, count(*) OVER (PARTITION BY mid) AS n_fans
  FROM (SELECT DISTINCT uid, mid FROM ratings WHERE {IS_LIKED})
), pairs AS (
  SELECT a.mid, b.mid AS sim_mid, count(*) AS n_common, count(*) / sqrt(max(a.n_fans * b.n_fans)) AS sim
  FROM fans a JOIN fans b ON a.uid = b.uid AND a.mid <> b.mid GROUP BY 1, 2
)
SELECT mid, {place("mid", "round(sim, 9) DESC, sim_mid")} AS pos, sim_mid, n_common, sim
FROM pairs WHERE n_common >= 2 QUALIFY pos <= 20
"""

TAG_SIMILAR_MOVIES = """
WITH votes AS (
  SELECT *, CAST(sum(n * n) OVER (PARTITION BY mid) AS DOUBLE) AS square
  FROM (SELECT mid, tag, count(DISTINCT uid) AS n FROM taggings WHERE tag <> '' GROUP BY ALL)
)
SELECT a.mid, b.mid AS sim_mid, count(*) AS n_shared,
       sum(a.n * b.n) / sqrt(max(a.square * b.square)) AS sim
FROM votes a JOIN votes b ON a.tag = b.tag AND a.mid <> b.mid
GROUP BY 1, 2 HAVING n_shared >= 2 AND round(sim, 9) > 0.6
"""
