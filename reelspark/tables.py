"""Names and fixed schemas of the tables shared by multiple jobs.

``uid`` is a user ID, ``mid`` a movie ID and ``ts`` a timestamp in epoch seconds. Tables written by
only one job are declared in that job's module.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` lists the upsert key columns, ``cluster_by`` is the clustering column that lookups filter on,
    and ``format`` overrides the store's default file format.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    format: str | None = None


MOVIE_TEXT_FIELDS = (
    "title",
    "descri",
    "timelong",
    "shoot",
    "issue",
    "lang",
    "genres",
    "director",
    "actors",
)
MOVIE_SCHEMA = "mid BIGINT, " + ", ".join(
    f"{name} STRING" for name in MOVIE_TEXT_FIELDS
)
RATING_SCHEMA = "uid BIGINT, mid BIGINT, score DOUBLE, ts BIGINT"
LINE_SCHEMA = "file_name STRING, line STRING"
RECS_COLUMN = "recs ARRAY<STRUCT<mid: BIGINT, score: DOUBLE>>"

MOVIE_LINES = Table("movie_lines", LINE_SCHEMA)
RATING_LINES = Table("rating_lines", LINE_SCHEMA)
TAG_LINES = Table("tag_lines", LINE_SCHEMA)
QUARANTINE = Table(
    "quarantine", f"source STRING, {LINE_SCHEMA}, reason STRING, n_lines BIGINT"
)

MOVIES = Table("movies", MOVIE_SCHEMA, key=("mid",), cluster_by="mid")
RATINGS = Table("ratings", RATING_SCHEMA, cluster_by="uid")
TAGGINGS = Table(
    "taggings", "uid BIGINT, mid BIGINT, tag STRING, ts BIGINT", cluster_by="uid"
)
SEARCH_DOCUMENTS = Table(
    "search_documents", f"{MOVIE_SCHEMA}, tags STRING", key=("mid",), format="json"
)

RATING_EVENTS = Table(
    "rating_events", f"event_id BIGINT, {RATING_SCHEMA}, arrived_at TIMESTAMP"
)
RATING_MESSAGES = Table(
    "rating_messages",
    "msg_id BIGINT, msg_key STRING, payload STRING, arrived_at TIMESTAMP",
)
RECENT_LISTS = Table(
    "recent_lists", "cache_key STRING, entries ARRAY<STRING>", key=("cache_key",)
)

USER_FACTORS = Table(
    "user_factors", "uid BIGINT, features ARRAY<FLOAT>", key=("uid",), cluster_by="uid"
)
MOVIE_FACTORS = Table(
    "movie_factors", "mid BIGINT, features ARRAY<FLOAT>", key=("mid",), cluster_by="mid"
)
MOVIE_NEIGHBOURS = Table("movie_neighbours", f"mid BIGINT, {RECS_COLUMN}", key=("mid",))
USER_RECS = Table("user_recs", f"uid BIGINT, {RECS_COLUMN}")
STREAM_RECS = Table(
    "stream_recs", f"uid BIGINT, {RECS_COLUMN}, lists_revision INT", key=("uid",)
)
