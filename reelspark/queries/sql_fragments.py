"""Shared DuckDB SQL fragments, written for readability rather than performance."""

TEXT_FIELDS = "title, descri, timelong, shoot, issue, lang, genres, director, actors"
SCORED_RATINGS = "(SELECT * FROM ratings WHERE isfinite(score))"
SCORED_EVENTS = "(SELECT * FROM rating_events WHERE isfinite(score))"
FINITE_MEAN = "avg(score) FILTER (isfinite(score))"
IS_LIKED = "isfinite(score) AND score > 3"
UTC_TIME = "make_timestamp(ts * 1000000)"
YEAR_MONTH = f"CAST(year({UTC_TIME}) * 100 + month({UTC_TIME}) AS INT)"
EDGES = """(
  SELECT mid, entry.mid AS sim_mid, entry.score AS sim
  FROM (SELECT mid, unnest(recs) AS entry FROM movie_neighbours)
)"""
DOT_PRODUCT = (
    "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[]))"
)
ALL_PREDICTIONS = (
    f"(SELECT uid, mid, {DOT_PRODUCT} AS score FROM user_factors u, movie_factors m)"
)
COSINE_PAIRS = """(
  WITH vectors AS (SELECT mid, CAST(features AS DOUBLE[]) AS v FROM movie_factors),
  squared AS (SELECT *, list_dot_product(v, v) AS square FROM vectors WHERE list_dot_product(v, v) > 0)
  SELECT a.mid, b.mid AS sim_mid, list_dot_product(a.v, b.v) / sqrt(a.square * b.square) AS sim
  FROM squared a JOIN squared b ON a.mid <> b.mid WHERE round(sim, 9) > 0.6
)"""
RATING_COUNTS = "(SELECT mid, count(*) AS n_ratings FROM ratings GROUP BY mid)"
MOVIE_AVERAGES = (
    f"(SELECT mid, avg(score) AS avg_score FROM {SCORED_RATINGS} GROUP BY mid)"
)


def place(partition_by: str, order_by: str) -> str:
    """Return SQL for the 1-based row number within a window partition."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT)"


def trim_padding(text: str) -> str:
    """Return SQL that strips leading and trailing spaces and control characters from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def field(text: str, separator: str, position: int) -> str:
    """Return SQL that splits ``text`` and extracts the trimmed field at the 1-based ``position``."""
    return trim_padding(f"string_split({text}, '{separator}')[{position}]")


def integer(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite decimal number, or yields null if it is invalid."""
    is_decimal = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def parse_delimited(table: str, text: str, separator: str, field_names: str) -> str:
    """Return a subquery that parses ``text`` in ``table`` into columns, with a ``reason`` for malformed rows."""
    parsers = {"uid": integer, "mid": integer, "ts": integer, "score": number}
    columns = field_names.split(", ")
    select_exprs = [
        f"{parsers.get(name, str)(field(text, separator, position))} AS {name}"
        for position, name in enumerate(columns, 1)
    ]
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in columns if name in parsers
    )
    has_too_few_fields = (
        f"coalesce(len(string_split({text}, '{separator}')), 0) < {len(columns)}"
    )
    return f"""(
      SELECT *, CASE WHEN {has_too_few_fields} THEN 'short' {null_checks} END AS reason
      FROM (SELECT *, {", ".join(select_exprs)} FROM {table})
    )"""


PARSED_MOVIES = parse_delimited("movie_lines", "line", "^", f"mid, {TEXT_FIELDS}")
PARSED_RATINGS = parse_delimited("rating_lines", "line", ",", "uid, mid, score, ts")
PARSED_TAGS = parse_delimited("tag_lines", "line", ",", "uid, mid, tag, ts")
PARSED_MESSAGES = parse_delimited(
    "rating_messages", "payload", "|", "uid, mid, score, ts"
)


def split_pipe_delimited(column: str) -> str:
    """Return SQL that splits a pipe-delimited column into a list of trimmed, non-empty values."""
    split_expr = f"string_split(coalesce({column}, ''), '|')"
    return f"[piece FOR piece IN [{trim_padding('raw')} FOR raw IN {split_expr}] IF piece <> '']"


def aggregate_tags(taggings: str) -> str:
    """Return a subquery with each movie's distinct tags as a pipe-delimited string, and their count."""
    return f"""(
      SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags, count(*) AS n_tags
      FROM (SELECT DISTINCT mid, tag FROM {taggings} WHERE tag IS NOT NULL) GROUP BY mid
    )"""


GENRES = f"(SELECT DISTINCT mid, unnest({split_pipe_delimited('genres')}) AS genre FROM movies)"


def build_scoring_ctes(key: str, join_type: str = "ANTI") -> str:
    """Build the CTEs that score and rank candidate movies, including ``evidence`` and ``lists``.

    The enclosing query must define ``triggers``, ``history`` and ``seen``, each keyed by ``key``.
    """
    return f"""
    candidates AS (
      SELECT * FROM (
        SELECT t.{key}, e.sim_mid AS mid, e.sim FROM triggers t JOIN {EDGES} e USING (mid)
      ) {join_type} JOIN seen USING ({key}, mid)
      QUALIFY {place(key, "sim DESC, mid")} <= 20
    ), pairs AS MATERIALIZED (
      SELECT {key}, c.mid, h.pos AS history_pos, h.mid AS rated_mid, h.score AS rating
      FROM candidates c JOIN history h USING ({key})
    ), evidence AS (
      SELECT p.*, sim, sim * rating AS weighted, rating > 3 AS liked
      FROM pairs p JOIN {EDGES} e ON e.mid = p.mid AND e.sim_mid = rated_mid AND sim > 0.7
    ), priorities AS (
      SELECT {key}, mid, count(*) FILTER (liked) AS n_pos, count(*) FILTER (NOT liked) AS n_neg,
             avg(weighted) + log10(greatest(n_pos, 1)) - log10(greatest(n_neg, 1)) AS score
      FROM evidence GROUP BY {key}, mid
    ), lists AS (
      SELECT *, {place(key, "round(score, 9) DESC, mid")} AS pos FROM priorities
    )"""


def newest(relation: str, key: str = "uid") -> str:
    """Return a query for the 20 latest ratings per ``key``, breaking ties by highest movie ID, then score."""
    order_by = "ts DESC, mid DESC, score DESC"
    return f"SELECT {key}, {place(key, order_by)} AS pos, mid, score, ts FROM {relation} QUALIFY pos <= 20"
