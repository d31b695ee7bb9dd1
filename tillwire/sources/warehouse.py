"""Versioned storage for the tables that jobs persist between runs, as plain Parquet and JSON Lines.

An outbox and its ledger must be updated atomically, and Spark cannot overwrite a table that it is reading.
Each write therefore creates a new segment, ``<table>/piece=<commit>``, and a small JSON manifest in ``_commits``
lists the segments of each table. Commits are atomic, earlier versions stay readable, and concurrency is
optimistic: if two jobs start from the same version, only one can commit.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.schemas import DECLARED_SCHEMAS
from tillwire.session import run_in_parallel
from tillwire.sources.folders import Folder, RunScopedFolder
from tillwire.sources.own_versions import RunVersionTracker
from tillwire.sources.request_files import read_request_files, write_request_files
from tillwire.sources.tables import Source, zstd_writer, empty_table, write_by_till

# Optional in a source: the logs are missing if it has never synced, and the feed and replies if nothing records them.
_LOG_TABLES = ("outbox", "inbox", "change_feed", "service_replies")
TOMBSTONE_COLUMN = "_gone"

type KeyFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Write:
    """A pending write to a table. Once written with ``by_till``, a table stays partitioned by till.

    ``merges`` lists the segments being compacted: the rows were read from them and now supersede them.
    """

    table: str
    rows: DataFrame
    by_till: bool = field(default=False, kw_only=True)
    merges: Sequence[str] = field(default=(), kw_only=True)


class Replace(Write):
    """Overwrite the table with the rows."""


class Append(Write):
    """Append the rows to the table."""


@dataclass(frozen=True, kw_only=True)
class ReplaceRequests(Replace):
    """Overwrite the table with the ``request`` column as JSON Lines. See ``write_request_files`` for the options."""

    ordered: bool = False
    gzip: bool = False


@dataclass(frozen=True)
class Upsert(Write):
    """Upsert the rows, replacing all rows with the same ``keys``. A true ``TOMBSTONE_COLUMN`` deletes them instead.

    Only the given rows are written (merge-on-read).
    """

    keys: Sequence[str]


@dataclass(frozen=True)
class _TableMetadata:
    """Metadata for a saved table: its base segments (``pieces``) and the ``patches`` that override them by key.

    ``schema`` is None for JSON Lines, and ``till_groups`` is None unless the table is partitioned by till. Segments
    and patches newer than ``settled`` have never been compacted.
    """

    schema: dict | None
    till_groups: int | None = None
    keys: Sequence[str] = ()
    pieces: Sequence[str] = ()
    patches: Sequence[str] = ()
    settled: str = ""


class Warehouse:
    """Saved tables layered over a source. Reads fall back to the source until a table is first written."""

    def __init__(self, source: Source, root: str, till_groups: int = 8) -> None:
        self.spark = source.spark
        self.source = source
        self.root = root.rstrip("/")
        self.own_versions = RunVersionTracker()
        self._till_groups = till_groups
        self._publishing, self._turn = Lock(), Lock()
        self._commits = Folder(self.spark, f"{self.root}/_commits")
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        self._load(
            json.loads(self._commits.read_text(commit_files[-1]))
            if commit_files
            else {}
        )

    def reopen(self) -> Warehouse:
        """Return a new instance of this warehouse, loaded from the latest commit."""
        return Warehouse(self.source, self.root, self._till_groups)

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Hold the lock shared by this warehouse's streams and load any new commits from other processes."""
        with self._turn:
            while self._commits.has(commit_file := _commit_file_name(self.version + 1)):
                self._load(json.loads(self._commits.read_text(commit_file)))
            yield

    @property
    def saved_tables(self) -> list[str]:
        """The names of the tables that have been written."""
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        """Return whether the table is available to ``read``."""
        return name in self._tables or name in _LOG_TABLES or self.source.has(name)

    def progress(self, job: str) -> Any:
        """Return the progress last committed by ``job``, or None."""
        return self._progress.get(job)

    def read(
        self, name: str, till: int | None = None, only: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read the current version of a table, optionally filtered to one ``till``.

        Args:
            only: a filter on key columns. It is applied before the table's upserts are merged in, so that
                looking up a few rows does not shuffle the whole table.
        """
        if name in self._tables:
            df = self._read_saved(name, till, only)
        elif name in _LOG_TABLES and not self.source.has(name):
            df = empty_table(self.spark, DECLARED_SCHEMAS[name])
        else:
            df = only(self.source.read(name))
        return df if till is None else df.filter(F.col("source_id") == till)

    def read_all(self, names: list[str]) -> dict[str, DataFrame]:
        """Read several tables, keyed by name, inferring their schemas in parallel."""
        return dict(
            zip(names, run_in_parallel(self.spark, self.read, names), strict=True)
        )

    def saved(self, name: str, only: KeyFilter = lambda df: df) -> DataFrame | None:
        """Read a saved table, or return None if it has never been written."""
        return self.read(name, only=only) if name in self._tables else None

    def commit(self, *writes: Write, progress: Mapping[str, Any] | None = None) -> None:
        """Write tables in parallel, then publish them atomically with the jobs' ``progress``.

        Threads may commit different tables concurrently.

        Raises:
            FileExistsError: if another process has committed since this warehouse was opened.
            ValueError: if a write has a column or type missing from the saved schema. Nothing is written.
        """
        folders = [
            RunScopedFolder(
                self.spark,
                self._path(write.table, f"{self.version + 1:012d}-{index:03d}"),
            )
            for index, write in enumerate(writes)
        ]
        segment_ids = [folder.path.rpartition("=")[2] for folder in folders]
        updated_tables: dict[str, _TableMetadata] = {}
        for write, segment_id in zip(writes, segment_ids, strict=True):
            updated_tables[write.table] = self._after(
                write, segment_id, (self._tables | updated_tables).get(write.table)
            )
        segments = [
            (write, segment_id, updated_tables[write.table])
            for write, segment_id in zip(writes, segment_ids, strict=True)
        ]
        run_in_parallel(
            self.spark, lambda segment: self._write_piece(*segment), segments
        )
        self._publish(updated_tables, progress or {}, folders)

    def adopt(self, name: str, by_till: bool = False) -> list[Write]:
        """Return the write, if needed, that seeds a table from the source before its first append or upsert."""
        return (
            []
            if name in self._tables
            else [Replace(name, self.read(name), by_till=by_till)]
        )

    def compact(self) -> None:
        """Compact each Parquet table that has multiple segments into a single segment."""
        tables_to_compact = [
            name
            for name, metadata in self._tables.items()
            if metadata.schema and len(self.paths(name)) > 1
        ]
        if tables_to_compact:
            self.commit(*(Replace(name, self.read(name)) for name in tables_to_compact))

    def merge_new_pieces(self, more_than: int) -> None:
        """Compact each table's new segments once their count exceeds ``more_than``, leaving older ones untouched."""
        writes: list[Write] = []
        for name, metadata in self._tables.items():
            new_segments, new_patches = (
                [segment_id for segment_id in ids if segment_id > metadata.settled]
                for ids in (metadata.pieces, metadata.patches)
            )
            needs_compaction = (
                metadata.schema and len(new_segments) + len(new_patches) > more_than
            )
            if needs_compaction and new_segments:
                writes.append(
                    Append(
                        name,
                        self._scan(name, new_segments).drop(
                            "piece", "till_group", TOMBSTONE_COLUMN
                        ),
                        merges=new_segments,
                    )
                )
            if needs_compaction and new_patches:
                latest_df = _newest(self._scan(name, new_patches), metadata.keys).drop(
                    "piece", "till_group"
                )
                writes.append(
                    Upsert(name, latest_df, metadata.keys, merges=new_patches)
                )
        if writes:
            self.commit(*writes)

    def paths(self, name: str) -> list[str]:
        """Return the segment paths of a saved table, oldest first."""
        metadata = self._tables[name]
        return [
            self._path(name, segment_id)
            for segment_id in sorted([*metadata.pieces, *metadata.patches])
        ]

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded segments. They are not deleted here, as a reader may still be using them."""
        return [
            path
            for name in self.saved_tables
            for segment_dir in Folder(self.spark, f"{self.root}/{name}").names()
            if (path := f"{self.root}/{name}/{segment_dir}") < self.paths(name)[-1]
            and path not in self.paths(name)
        ]

    def _path(self, name: str, segment_id: str) -> str:
        return f"{self.root}/{name}/piece={segment_id}"

    def _load(self, manifest: Mapping[str, Any]) -> None:
        self.version: int = manifest.get("version", 0)
        self._progress: dict[str, Any] = manifest.get("progress", {})
        self._tables = {
            name: _TableMetadata(**metadata)
            for name, metadata in manifest.get("tables", {}).items()
        }

    def _after(
        self, write: Write, segment_id: str, metadata: _TableMetadata | None
    ) -> _TableMetadata:
        """Return the table's metadata after applying ``write`` as segment ``segment_id``."""
        df = write.rows.drop(TOMBSTONE_COLUMN)
        if metadata is None or isinstance(write, Replace):
            schema = (
                None if isinstance(write, ReplaceRequests) else df.schema.jsonValue()
            )
            is_partitioned = write.by_till or (
                metadata is not None and metadata.till_groups is not None
            )
            metadata = _TableMetadata(
                schema,
                self._till_groups if is_partitioned else None,
                settled=segment_id,
            )
        elif metadata.schema and (
            incompatible_columns := _find_incompatible_columns(
                df, StructType.fromJson(metadata.schema)
            )
        ):
            raise ValueError(
                f"table {write.table} has no column {', '.join(incompatible_columns)}; replace it to change its columns"
            )
        if write.merges:
            segments, patches = (
                sorted(set(ids) - set(write.merges))
                for ids in (metadata.pieces, metadata.patches)
            )
            metadata = replace(
                metadata, pieces=segments, patches=patches, settled=segment_id
            )
        if isinstance(write, Upsert):
            return replace(
                metadata, keys=list(write.keys), patches=[*metadata.patches, segment_id]
            )
        return replace(metadata, pieces=[*metadata.pieces, segment_id])

    def _write_piece(
        self, write: Write, segment_id: str, metadata: _TableMetadata
    ) -> None:
        path = self._path(write.table, segment_id)
        if metadata.schema is None:
            write_request_files(
                write.rows,
                path,
                metadata.till_groups is not None,
                write.ordered,
                write.gzip,
            )
        elif metadata.till_groups is None:
            zstd_writer(write.rows).parquet(path)
        else:
            write_by_till(write.rows, path, metadata.till_groups)

    def _publish(
        self,
        updated_tables: Mapping[str, _TableMetadata],
        progress: Mapping[str, Any],
        folders: list[RunScopedFolder],
    ) -> None:
        with self._publishing:
            manifest = {
                "version": self.version + 1,
                "progress": {**self._progress, **progress},
                "tables": {
                    name: asdict(metadata)
                    for name, metadata in {**self._tables, **updated_tables}.items()
                },
            }
            self._commits.publish_text(
                _commit_file_name(manifest["version"]), json.dumps(manifest)
            )
            self._load(manifest)
            self.own_versions.note_commit(
                folders, {path for name in self._tables for path in self.paths(name)}
            )

    def _scan(self, name: str, segment_ids: Sequence[str]) -> DataFrame:
        """Read the given segments as stored. The ``till_group`` column metadata exposes the group count to filters."""
        metadata = self._tables[name]
        schema = (
            StructType.fromJson(metadata.schema)
            .add(TOMBSTONE_COLUMN, "boolean")
            .add("piece", "string")
        )
        reader = self.spark.read.schema(schema.add("till_group", "integer")).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(
            *(self._path(name, segment_id) for segment_id in segment_ids)
        )
        return (
            df.withMetadata("till_group", {"groups": metadata.till_groups})
            if metadata.till_groups
            else df
        )

    def _read_saved(self, name: str, till: int | None, only: KeyFilter) -> DataFrame:
        metadata = self._tables[name]
        if metadata.schema is None:
            return read_request_files(
                self.spark, *self.paths(name), base_path=f"{self.root}/{name}"
            )

        def read_segments(segment_ids: Sequence[str]) -> DataFrame:
            df = self._scan(name, segment_ids)
            if till is not None and metadata.till_groups is not None:
                df = df.filter(F.col("till_group") == till % metadata.till_groups)
            return only(df)

        df = patches_df = read_segments(metadata.patches or metadata.pieces)
        if metadata.patches:
            df = (
                _newest(patches_df, metadata.keys)
                if len(metadata.patches) > 1
                else patches_df
            ).filter(F.isnull(TOMBSTONE_COLUMN))
        if metadata.patches and metadata.pieces:
            df = df.unionByName(
                read_segments(metadata.pieces).join(
                    patches_df, list(metadata.keys), "left_anti"
                )
            )
        return df.drop("piece", "till_group", TOMBSTONE_COLUMN)


def _newest(patches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest patch that contains the key."""
    recency_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("piece")))
    return patches_df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _find_incompatible_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return the columns of ``df`` that would be lost or unreadable if read back with ``schema``."""
    schema_columns = {
        (column.name, column.dataType.simpleString()) for column in schema
    }
    return [" ".join(column) for column in df.dtypes if column not in schema_columns]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
