"""Transactional table store shared by the jobs.

Spark writes every change to a new directory. A small, numbered JSON commit file lists the
directories that make up each table, so multi-table commits are atomic and an interrupted job leaves
the previous version readable. Data is never overwritten, and directories from earlier runs are never
deleted; :meth:`Store.unused_folders` lists the candidates for a retention policy.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    lit,
    spark_partition_id,
    substring_index,
)
from pyspark.sql.types import StructType

from reelspark.operators.joins import lookup
from reelspark.session import unless_set
from reelspark.sources.filesystem import FileSystem
from reelspark.tables import Table
from reelspark.workspace import SHUFFLE_CLEANUP_CONF, PARQUET_OPTIONS, run_concurrently

FORMATS = ("parquet", "orc", "json")
# Number of similarly sized directories a streaming job accumulates before compacting them.
MERGE_FAN_IN = 8

KeyFilter = Callable[[DataFrame], DataFrame]
# A single DataFrame, or chunks written sequentially so that each frees its shuffle files before the next starts.
TableContents = DataFrame | Iterable[DataFrame]


class MissingTableError(LookupError):
    """Raised when a requested table does not exist in the store."""


class Store:
    """A collection of tables under ``root``, stored as Parquet, ORC or JSON Lines.

    Jobs may share a store as long as each table has one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.file_format = file_format
        self._known_commit = 0
        self._own_folders: set[str] = set()

    def tables(self) -> list[Table]:
        """Return the latest committed definition of every table."""
        definitions = [entry["table"] for entry in self._head()[1]["tables"].values()]
        return [
            Table(**{**fields, "key": tuple(fields["key"])}) for fields in definitions
        ]

    def table(self, name: str) -> Table:
        """Return the latest committed definition of the table ``name``."""
        for table in self.tables():
            if table.name == name:
                return table
        raise MissingTableError(f"{self.root} has no table {name}")

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in the store."""
        return self.revision(table) > 0

    def revision(self, table: Table) -> int:
        """Return the number of changes committed to ``table``."""
        return self._entry(table)["revision"]

    def replaced_at(self, table: Table) -> int:
        """Return the revision at which ``table`` was last overwritten, or 0 if it never was."""
        return self._entry(table).get("replaced_at", 0)

    def note(self, name: str) -> Any:
        """Return the latest metadata value committed under ``name``, or None."""
        return self._head()[1]["notes"].get(name)

    def folders(self, table: Table) -> list[str]:
        """Return the current data directories of ``table``, oldest first."""
        return [part["path"] for part in self._entry(table)["parts"]]

    def unused_folders(self, table: Table) -> list[str]:
        """Return the unreferenced directories of ``table``: replaced, compacted or not yet committed."""
        referenced = {
            part["path"]
            for entry in self._head()[1]["tables"].values()
            for part in entry["parts"]
        }
        return sorted(self._present_folders(table) - referenced)

    def purge(self, table: Table) -> list[str]:
        """Delete the unreferenced directories of ``table`` that this instance wrote, and return the remaining stale ones.

        DataFrames that still read from a deleted directory will fail.
        """
        for folder in self._own_folders.intersection(self.unused_folders(table)):
            self.files.remove(folder)
            self._own_folders.remove(folder)
        return sorted(self._present_folders(table).difference(self.folders(table)))

    def read(self, table: Table, only: KeyFilter | None = None) -> DataFrame:
        """Read a snapshot of ``table`` that is unaffected by later commits.

        ``only`` is a key filter, applied to the scans before upserts are resolved.
        """
        return self.read_together(table, only=only)[0]

    def read_beyond(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read an unkeyed table incrementally: skip ``folders`` and return the rows appended or rewritten since."""
        return self._resolve(
            table,
            [
                part
                for part in self._entry(table)["parts"]
                if part["path"] not in folders
            ],
        )

    def read_together(
        self, *tables: Table, only: KeyFilter | None = None
    ) -> list[DataFrame]:
        """Read a consistent snapshot of several tables from the same commit."""
        entries = self._head()[1]["tables"]
        missing = [table.name for table in tables if table.name not in entries]
        if missing:
            raise MissingTableError(f"{self.root} has no table {', '.join(missing)}")
        return [
            self._resolve(table, entries[table.name]["parts"], only) for table in tables
        ]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit all writes in the block atomically, or none of them if it raises."""
        transaction = Transaction(self)
        yield transaction
        self._commit(transaction.apply_to)

    def apply_once(
        self, writer_id: str, batch_id: int, write_fn: Callable[["Transaction"], Any]
    ) -> None:
        """Run ``write_fn`` in a transaction, unless ``writer_id`` has already committed this batch or a later one."""
        if batch_id > self.last_batch(writer_id):
            with self.transaction() as transaction:
                write_fn(transaction)
                transaction.note(f"last_batch/{writer_id}", batch_id)

    def last_batch(self, writer_id: str) -> int:
        """Return the latest batch ID committed by ``writer_id``, or -1 if there is none."""
        batch_id = self.note(f"last_batch/{writer_id}")
        return -1 if batch_id is None else batch_id

    def create(self, *tables: Table) -> None:
        """Create each of ``tables`` as an empty table if it does not exist."""
        missing = [table for table in tables if not self.has(table)]
        if missing:
            with self.transaction() as transaction:
                transaction.changes += [(table, [], False) for table in missing]

    def attach(self, paths: Mapping[Table, str], file_format: str = "parquet") -> None:
        """Initialize tables from external files, which are never copied or modified."""
        with self.transaction() as transaction:
            for table, path in paths.items():
                location = FileSystem(self.spark, path).absolute(path)
                transaction.changes.append(
                    (table, [_part(location, file_format)], True)
                )

    def replace(self, table: Table, rows: TableContents) -> DataFrame:
        """Overwrite ``table`` and return a scan of the written rows."""
        with self.transaction() as transaction:
            return transaction.replace(table, rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to ``table`` and return a scan of the written rows."""
        with self.transaction() as transaction:
            return transaction.append(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` into ``table`` by key and return a scan of the written rows."""
        with self.transaction() as transaction:
            return transaction.upsert(table, rows)

    def compact(self, table: Table) -> None:
        """Compact ``table`` into a single directory, dropping superseded rows."""
        self._merge(table, self._entry(table)["parts"])

    def consolidate(self, table: Table) -> None:
        """Run tiered compaction on parts with equal write counts, so that n writes leave about log n directories."""
        while True:
            latest_parts = self._entry(table)["parts"][-MERGE_FAN_IN:]
            if (
                len(latest_parts) < MERGE_FAN_IN
                or len({part["writes"] for part in latest_parts}) > 1
            ):
                return
            self._merge(table, latest_parts)

    def _merge(self, table: Table, parts: list[dict]) -> None:
        if len(parts) < 2:
            return
        merged_part = self._write(table, self._resolve(table, parts), clustered=True)
        merged_part["writes"] = sum(part["writes"] for part in parts)

        def replace_parts(state: dict) -> None:
            current_parts = state["tables"][table.name]["parts"]
            if all(part in current_parts for part in parts):
                start = current_parts.index(parts[0])
                current_parts[start : start + len(parts)] = [merged_part]

        self._commit(replace_parts)

    def _write(self, table: Table, rows: TableContents, clustered: bool) -> dict:
        path = f"{self.root}/{table.name}/{uuid.uuid4().hex}"
        self._own_folders.add(path)
        file_format = table.format or self.file_format
        for chunk_df in [rows] if isinstance(rows, DataFrame) else rows:
            writer = (
                _apply_clustering(table, chunk_df, clustered)
                .write.format(file_format)
                .options(**PARQUET_OPTIONS)
            )
            with unless_set(chunk_df.sparkSession, SHUFFLE_CLEANUP_CONF):
                writer.save(path, mode="append")
        return _part(path, file_format)

    def _resolve(
        self, table: Table, parts: list[dict], only: KeyFilter | None = None
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table)
        only = only or (lambda df: df)
        if not table.key or len(parts) == 1:
            return only(self._scan(table, parts))
        # Aggregate only the keys of later upserts; the base directory, the largest, is only on the join's probe side.
        upsert_dirs = lit([part["path"].rsplit("/", 1)[1] for part in parts[1:]])
        source_dir = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        upserts_df = only(
            self._scan(table, parts[1:], _age=array_position(upsert_dirs, source_dir))
        )
        latest_df = upserts_df.groupBy(*table.key).agg(F.max("_age").alias("_newest"))
        rows = only(self._scan(table, parts[:1], _age=lit(0))).union(upserts_df)
        return (
            lookup(rows, latest_df, table.key, "left")
            .filter("_age >= coalesce(_newest, 0)")
            .drop("_age", "_newest")
        )

    def _scan(self, table: Table, parts: list[dict], **added: Column) -> DataFrame:
        """Read all rows of ``parts``, using one scan per file format."""
        paths_by_format: dict[str, list[str]] = {}
        for part in parts:
            paths_by_format.setdefault(part["format"], []).append(part["path"])
        scans = [
            self.spark.read.load(paths, file_format, table.schema)
            for file_format, paths in paths_by_format.items()
        ]
        return reduce(
            DataFrame.union,
            [scan.withColumns(added) if added else scan for scan in scans],
        )

    def _present_folders(self, table: Table) -> set[str]:
        table_dir = f"{self.root}/{table.name}"
        return {f"{table_dir}/{name}" for name in self.files.names(f"{table_dir}/*")}

    def _entry(self, table: Table) -> dict:
        return self._head()[1]["tables"].get(table.name, {"revision": 0, "parts": []})

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _head(self) -> tuple[int, dict]:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids a directory listing."""
        version, step = self._known_commit, 1
        while self.files.exists(self._commit_path(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            if self.files.exists(self._commit_path(version + step)):
                version += step
        self._known_commit = version
        if version == 0:
            return 0, {"tables": {}, "notes": {}}
        return version, json.loads(self.files.read_text(self._commit_path(version)))

    def _commit(self, update_state: Callable[[dict], None]) -> None:
        """Apply ``update_state`` to the latest state and commit it, retrying if another job commits first."""
        while True:
            version, state = self._head()
            update_state(state)
            if self.files.create_text(
                self._commit_path(version + 1), json.dumps(state)
            ):
                return


class Transaction:
    """Staged writes that are invisible to readers until committed. Each write returns a scan of its output."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.changes: list[tuple[Table, list[dict], bool]] = []
        self._notes: dict[str, Any] = {}

    def replace(self, table: Table, rows: TableContents) -> DataFrame:
        """Overwrite ``table`` with ``rows``, sorting each chunk in ascending order of the clustering column."""
        return self._stage(table, rows, replaces=True)

    def replace_all(self, contents: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.store.spark,
            [partial(self.replace, *pair) for pair in contents.items()],
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to an unkeyed table."""
        if table.key:
            raise ValueError(f"{table.name} has a key; upsert into it")
        return self._stage(table, rows, replaces=False)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with a matching key. A key may have multiple rows."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        return self._stage(table, rows, replaces=False)

    def pin(self, table: Table, source: Table) -> DataFrame:
        """Make ``table`` a zero-copy snapshot of ``source`` that is unaffected by later changes to it."""
        parts = self.store._entry(self.store.table(source.name))["parts"]
        self.changes.append((table, parts, True))
        return self.store._resolve(table, parts)

    def note(self, name: str, value: Any) -> None:
        """Stage a small JSON metadata value, such as model parameters, to commit with the writes."""
        self._notes[name] = value

    def apply_to(self, state: dict) -> None:
        """Apply the staged writes and metadata to the commit ``state`` in place."""
        for table, parts, replaces in self.changes:
            entry = state["tables"].get(table.name, {"revision": 0, "parts": []})
            state["tables"][table.name] = {
                "table": asdict(table),
                "revision": entry["revision"] + 1,
                "replaced_at": (
                    entry["revision"] + 1 if replaces else entry.get("replaced_at", 0)
                ),
                "parts": parts if replaces else entry["parts"] + parts,
            }
        state["notes"].update(self._notes)

    def _stage(self, table: Table, rows: TableContents, replaces: bool) -> DataFrame:
        part = self.store._write(table, rows, clustered=replaces)
        part["writes"] = 0 if replaces else 1
        self.changes.append((table, [part], replaces))
        return self.store._resolve(table, [part])


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(table.schema)
    ]
    return spark.range(0).select(null_cols).limit(0)


def _apply_clustering(table: Table, rows: DataFrame, clustered: bool) -> DataFrame:
    rows = rows.to(StructType.fromDDL(table.schema))
    if not table.cluster_by:
        return rows
    if clustered:
        # Use the input partition ID as a tiebreaker to spread a hot key across many files.
        rows = rows.withColumn("_origin", spark_partition_id())
        rows = rows.repartitionByRange(table.cluster_by, "_origin").drop("_origin")
    return rows.sortWithinPartitions(table.cluster_by)


def _part(path: str, file_format: str) -> dict:
    """Build the metadata entry for one data directory. ``writes`` counts the appends or upserts it contains."""
    return {"path": path, "format": file_format, "writes": 0}
