"""Streaming sources: a Kafka topic, a watched directory, or a replay of a stored log."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, shiftleft, when
from pyspark.sql.streaming import StreamingQuery

from reelspark.sources.filesystem import FileSystem
from reelspark.sources.text_files import read_lines_stream, write_lines
from reelspark.tables import RATING_MESSAGES, Table
from reelspark.workspace import new_shared_path

REPLAY_BATCHES = 3

NoticeCallback = Callable[[str], object] | None


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic of rating messages. ``options`` are passed through to Spark's Kafka source."""

    servers: str
    name: str
    starting_offsets: str = "latest"
    group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"\S+:\d+", server.strip())
            for server in self.servers.split(",")
        ):
            raise ValueError(
                f"servers must be a list of host:port, not {self.servers!r}"
            )
        if not re.fullmatch(r"[A-Za-z0-9._-]+", self.name):
            raise ValueError(f"not a topic name: {self.name!r}")

    def source_options(self) -> dict[str, str]:
        """Return the full set of Kafka source options."""
        subscription = {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
        }
        if self.group:
            subscription["kafka.group.id"] = self.group
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of rating messages."""
        return parse_kafka_records(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the rating message schema, deriving ``msg_id`` from the partition and offset."""
    return records_df.select(
        (shiftleft(col("partition").cast("long"), 48) + col("offset")).alias("msg_id"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("arrived_at"),
    )


@dataclass(frozen=True)
class FileSource:
    """A landing directory for files with the schema of ``table``. Files must be complete when moved in."""

    path: str
    table: Table = RATING_MESSAGES
    format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the directory's files as a stream."""
        return (
            spark.readStream.schema(self.table.schema)
            .format(self.format)
            .load(self.path)
        )


class Replay:
    """Replays stored rows as a stream, for backfills and dry runs.

    The rows are written once, in parallel, to several staging directories. Moving one into the watched
    directory releases it as a single micro-batch, regardless of its file count. The first is released
    immediately. ``before_release`` is called with each directory's path just before it is moved.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        read_stream: Callable[[str], DataFrame],
        before_release: NoticeCallback = None,
    ) -> None:
        self._home = base_dir
        self._files = FileSystem(spark, base_dir)
        self._before_release = before_release
        self._waiting = self._files.names(f"{base_dir}/waiting/*=*")
        self._files.make_folder(f"{base_dir}/released")
        self.release()
        self.stream = read_stream(f"{base_dir}/released")

    @classmethod
    def of_log(
        cls,
        log_df: DataFrame,
        arrival: str = "arrived_at",
        batches: int = REPLAY_BATCHES,
        before_release: NoticeCallback = None,
    ) -> "Replay":
        """Create a replay of ``log_df`` in batches of roughly equal size, in ascending order of ``arrival``."""
        spark = log_df.sparkSession
        arrival_time = col(arrival).cast("double")
        probabilities = [i / batches for i in range(1, batches)]
        boundaries = (
            log_df.select(arrival_time.alias("time")).approxQuantile(
                "time", probabilities, 0.01
            )
            if probabilities
            else []
        )
        batch_index = sum(
            (when(arrival_time > boundary, 1).otherwise(0) for boundary in boundaries),
            lit(0),
        )
        base_dir = new_shared_path(spark, "replay")
        log_df.withColumn(
            "batch", format_string("%06d", batch_index)
        ).write.partitionBy("batch").parquet(f"{base_dir}/waiting")
        reader = spark.readStream.schema(log_df.schema).option(
            "recursiveFileLookup", True
        )
        return cls(spark, base_dir, reader.parquet, before_release)

    @classmethod
    def of_files(cls, lines_df: DataFrame) -> "Replay":
        """Create a replay of archived lines as their original text files, one file per batch."""
        spark = lines_df.sparkSession
        base_dir = new_shared_path(spark, "replay")
        write_lines(lines_df, f"{base_dir}/waiting")
        return cls(
            spark, base_dir, lambda path: read_lines_stream(spark, path, in_parts=True)
        )

    def release(self) -> bool:
        """Release the next batch to the stream. Return False if none remain."""
        if not self._waiting:
            return False
        dir_name = self._waiting.pop(0)
        if self._before_release:
            self._before_release(f"{self._home}/waiting/{dir_name}")
        self._files.move(
            f"{self._home}/waiting/{dir_name}", f"{self._home}/released/{dir_name}"
        )
        return True

    def play(
        self, query: StreamingQuery, after_first: Callable[[], object] | None = None
    ) -> None:
        """Process all batches one at a time with ``query``, which must read :attr:`stream`, then stop it."""
        try:
            query.processAllAvailable()
            if after_first:
                after_first()
            while self.release():
                query.processAllAvailable()
        finally:
            query.stop()
