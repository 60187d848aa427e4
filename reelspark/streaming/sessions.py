"""Sessionize each user's ratings by inactivity gap. A late event may extend an existing session or merge two."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from reelspark.config import TRIGGER_SECONDS
from reelspark.functions.kernels.timelines import fold_sittings, spans_in_batches
from reelspark.functions.scores import finite_score
from reelspark.sources.store import Store, Transaction
from reelspark.streaming.sink import TriggerInterval, start_job
from reelspark.tables import Table

SESSION_GAP_SECONDS = 1_800

_TOTALS_SCHEMA = "first_ts BIGINT, last_ts BIGINT, n_ratings BIGINT, n_scored BIGINT, score_sum DOUBLE"
_SESSION_STATE_SCHEMA = f"{_TOTALS_SCHEMA}, movies ARRAY<BIGINT>"
SESSIONS = Table(
    "rating_sessions",
    f"uid BIGINT, {_TOTALS_SCHEMA}, n_movies BIGINT",
    key=("uid",),
    cluster_by="uid",
)


def keep_sessions(
    events: DataFrame,
    store: Store,
    interval: TriggerInterval = TRIGGER_SECONDS,
    pause: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Upsert all sessions of the users in each micro-batch, using per-user streaming state.

    Spark's ``session_window`` would either drop events behind a watermark or emit every session of
    every user in each micro-batch.
    """
    ratings_df = events.select("uid", "mid", finite_score().alias("score"), "ts")
    spans_df = ratings_df.mapInArrow(
        partial(spans_in_batches, pause=pause), f"uid BIGINT, {_SESSION_STATE_SCHEMA}"
    )
    # Pack into JSON: Spark converts every column and struct field to pandas per user, which costs more than the merge.
    span_json = to_json(
        struct(spans_df.drop("uid").columns), {"ignoreNullFields": "false"}
    ).alias("span")
    state_schema = f"sittings ARRAY<STRUCT<{_SESSION_STATE_SCHEMA}>>"
    sessions_df = (
        spans_df.select("uid", span_json)
        .groupBy("uid")
        .applyInPandasWithState(
            partial(fold_sittings, pause=pause),
            SESSIONS.schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.upsert(SESSIONS, batch_df)

    return start_job(
        SESSIONS.name, sessions_df, store, [SESSIONS], process_batch, interval
    )
