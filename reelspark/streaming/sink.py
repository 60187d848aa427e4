"""Exactly-once streaming sink for the store.

A micro-batch's writes and its batch ID are committed atomically. When Spark replays the last batch
after a restart, the ID shows whether it has already been committed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from reelspark.session import unless_set
from reelspark.sources.store import Store, Transaction
from reelspark.tables import Table
from reelspark.workspace import materialize, attach_observation, scratch_scope

# Seconds between micro-batches; None processes all available data and then stops.
TriggerInterval = float | None

# State grows with the number of users, so keep it on disk and checkpoint only each batch's changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_job(
    name: str,
    stream_df: DataFrame,
    store: Store,
    output_tables: Sequence[Table],
    process_batch: Callable[[DataFrame, Transaction], object],
    interval: TriggerInterval,
    output_mode: str = "append",
    before_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start or resume the job ``name``, calling ``process_batch`` on each non-empty micro-batch of ``stream_df``.

    ``output_tables`` are created if missing and compacted incrementally. Data materialized by
    ``process_batch`` is deleted after each batch; data materialized by ``before_batch`` is retained.
    """
    if interval is not None and not interval >= 0:
        raise ValueError(
            f"interval must be None or a number of seconds, not {interval}"
        )
    checkpoint_path = f"{store.root}/_checkpoints/{name}"
    if store.last_batch(name) >= 0 and not store.files.exists(checkpoint_path):
        raise RuntimeError(
            f"{checkpoint_path} is gone; new batches would be mistaken for repeated ones"
        )
    store.create(*output_tables)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if before_batch:
            before_batch()
        with scratch_scope(store.spark):
            # Compute replayed batches too, or Spark's state store would miss their updates. Reading the result
            # back in the store's session restores adaptive query execution, which stateful streams disable.
            batch_df, observation = attach_observation(batch_df, n_rows=count("*"))
            batch_df = materialize(batch_df, store.spark)
            if observation.get["n_rows"]:
                store.apply_once(
                    name,
                    batch_id,
                    lambda transaction: process_batch(batch_df, transaction),
                )
        for table in output_tables:
            store.consolidate(table)

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{int(interval * 1000)} milliseconds"}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    with unless_set(stream_df.sparkSession, ROCKSDB_STATE_CONF):
        return writer.foreachBatch(on_batch).trigger(**trigger).start()
