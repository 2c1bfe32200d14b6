"""Overwrite a table, or some of its partitions, without exposing partial writes.

Spark's built-in overwrite deletes the old files first, so a failed write loses the table and a
concurrent reader loses its input. Here each write goes to a new folder, and the catalog is then
updated to point to it. No data is renamed, copied or deleted, which also suits object stores.

The commit log (`Receipts`) is the source of truth for a table. The catalog is synced with it before
every read, so processes with separate catalogs can take turns using the same table.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from collections.abc import Iterable, Sequence
from datetime import timedelta
from typing import TYPE_CHECKING

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from smeltery.storage.catalog import NULL_PARTITION, CatalogEntry, Layout, validate_name
from smeltery.storage.receipts import Receipts, Scope, State, Write, partitions_of

if TYPE_CHECKING:
    from smeltery.storage.database import Database

# An uncommitted write is considered abandoned this long after its folder was last modified.
MAX_WRITE_DURATION = timedelta(days=2)

_CREATED = "_created"
# Held while reading or updating the catalog, never while writing data.
_CATALOG_LOCK = threading.RLock()
# The last state this process saw in the catalog, keyed by table folder URI.
_catalog_states: dict[str, State] = {}


class Table:
    """A Parquet table in a `Database`. The table need not exist yet.

    A write may have a `tag` as an idempotency key, such as a run id or micro-batch name. A second
    write with the same tag is skipped and returns the first, which makes retries and replays safe.
    """

    def __init__(self, database: Database, name: str):
        self.name = validate_name(name)
        self.database = database
        self._home = database.home / self.name
        self._receipts = Receipts(self._home)
        self._entry = CatalogEntry(database.spark, database.name, self.name)

    def state(self) -> State:
        """Return the table's current state from the commit log."""
        return self._receipts.state()

    def exists(self) -> bool:
        with _CATALOG_LOCK:
            return bool(self._catch_up().base) or self._entry.exists()

    def read(self, *, internal: bool = False) -> DataFrame:
        """Read the latest data committed by any process, optionally with `internal` columns."""
        with _CATALOG_LOCK:
            layout = self._catch_up().layout()
            df = self._entry.read()
        return (
            df.drop(*layout.internal)
            if layout and layout.internal and not internal
            else df
        )

    def comment(self) -> str | None:
        with _CATALOG_LOCK:
            self._catch_up()
            return self.database.spark.catalog.getTable(str(self._entry)).description

    def publish(self, state: State | None = None) -> None:
        """Update the catalog to the latest state, repeating if another process changes it."""
        with _CATALOG_LOCK:
            state, published_version = state or self.state(), None
            while state.base and state.version != published_version:
                try:
                    self._show(state)
                except AnalysisException:
                    # Another process may have created the table between our check and our update.
                    self._show(state)
                state, published_version = self.state(), state.version

    def writes(self) -> list[Write]:
        """Return all committed writes since the table was last dropped, oldest first."""
        dropped_at = self.state().dropped
        return [
            write for write in self._receipts.history() if write.started > dropped_at
        ]

    def is_new(self) -> bool:
        """Return whether nothing has been written since `prepare` created the table."""
        return [write.tag for write in self.state().writes] == [_CREATED]

    def write_tagged(self, tag: str) -> Write | None:
        """Return the committed write with this tag, if any."""
        return self._receipts.tagged(tag, self.state()) if tag else None

    def next_start(self) -> int:
        """Return the current time, or just after the latest write if the local clock is behind."""
        return _next_write_timestamp(self.state())

    def prepare(self, layout: Layout) -> State:
        """Prepare the table for incremental writes and return its state.

        A missing table is created empty. An existing table must match the layout's partitioning.
        """
        with _CATALOG_LOCK:
            state = self._catch_up()
            if not state.base and not self._entry.exists():
                return self._create(layout, state)
        if (
            not (current_layout := state.layout())
            or current_layout.partition_by != layout.partition_by
        ):
            raise ValueError(
                f"table {self._entry} was built by another job; drop it first"
            )
        return state

    def replace(
        self,
        rows: DataFrame,
        *,
        comment: str | None = None,
        partition_by: Sequence[str] = (),
        internal: Sequence[str] = (),
        tag: str = "",
        started: int | None = None,
    ) -> Write:
        """Overwrite the table's data and schema. The comment is kept unless a new one is given.

        `rows` may be read from the table itself. Runs that may overlap should pass their start time
        as `started`, so that a slow earlier run can't supersede the result of a later one.
        """
        state = self.state()
        if write := self._repeated(tag, state):
            return write
        if comment is None and (current_layout := state.layout()):
            comment = current_layout.comment
        write = self._new_write(
            Scope.WHOLE, tag, started or _next_write_timestamp(state)
        )
        rows.write.partitionBy(*partition_by).parquet(write.folder.uri)
        self._finish(
            write, Layout(rows.schema, tuple(partition_by), comment, tuple(internal))
        )
        return write

    def replace_partitions(
        self, rows: DataFrame, *, clear: Iterable = (), tag: str = ""
    ) -> Write:
        """Overwrite the partitions present in `rows`, and add any new columns to the table schema.

        `clear` lists partitions to truncate even if `rows` has no data for them. Each is given as a
        date or integer, or as a tuple of those if the table has multiple partition columns.
        """
        state = self.state()
        if write := self._repeated(tag, state):
            return write
        if not (current_layout := state.layout()) or not current_layout.partition_by:
            raise ValueError(f"there is no partitioned table {self._entry}")
        layout = current_layout.widened(rows.schema)
        write = self._new_write(Scope.PARTITIONS, tag, _next_write_timestamp(state))
        rows.write.partitionBy(*layout.partition_by).parquet(write.folder.uri)
        for key in clear:
            (write.folder / _partition_name(layout, key)).make_folder()
        self._finish(write, layout)
        return write

    def drop(self) -> None:
        """Drop the table if it exists. Its files remain until the storage system expires them."""
        with _CATALOG_LOCK:
            self._entry.drop()
            _catalog_states.pop(self._home.uri, None)
            if (state := self.state()).writes:
                self._receipts.add(
                    self._new_write(Scope.DROP, "", _next_write_timestamp(state)), None
                )

    def superseded_folders(
        self, longest_write: timedelta = MAX_WRITE_DURATION
    ) -> list[str]:
        """Return folders that the table no longer references or that a failed write orphaned.

        They are safe to expire once their last reader has finished.
        """
        names = [
            name for name in self._home.children() if re.fullmatch(r"\d+\.\w+", name)
        ]
        writes_by_folder = {write.folder: write for write in self._receipts.history()}
        state, folders = self.state(), []
        for folder in (self._home / name for name in names):
            write = writes_by_folder.get(folder)
            if write and (
                (live_partitions := state.provided.get(write)) or write == state.base
            ):
                folders += [
                    folder / name
                    for name in partitions_of(write)
                    if name not in live_partitions
                ]
            elif write or folder.age() > longest_write:
                folders.append(folder)
        return [folder.uri for folder in folders]

    def _create(self, layout: Layout, state: State) -> State:
        # Order this write first, so it can't supersede data from a job that also created the table.
        write = self._new_write(Scope.WHOLE, _CREATED, state.dropped + 1)
        # Partitions are stored outside this folder, where `readStream.table` can't see them. Omit
        # the folder so it fails rather than reading nothing; use `streaming.following` instead.
        if not layout.partition_by:
            write.folder.make_folder()
        return self._finish(write, layout)

    def _repeated(self, tag: str, state: State) -> Write | None:
        """Return any earlier write with this tag, publishing in case it failed before doing so."""
        if write := self._receipts.tagged(tag, state) if tag else None:
            self.publish()
        return write

    def _finish(self, write: Write, layout: Layout) -> State:
        with _CATALOG_LOCK:
            self.publish(state := self._receipts.add(write, layout))
        return state

    def _catch_up(self) -> State:
        """Sync the catalog with the commit log, unless the entry was created directly by Spark."""
        state = self.state()
        if not state.provided:
            return state
        catalog_version = self._entry.version() if self._entry.exists() else ""
        if catalog_version == state.version:
            _catalog_states[self._home.uri] = state
        elif state.base and catalog_version is not None:
            self.publish(state)
        elif catalog_version:
            self._entry.drop()
        return state

    def _show(self, state: State) -> None:
        """Update the catalog entry: only changed partitions if possible, otherwise in full."""
        previous = _catalog_states.pop(self._home.uri, None)
        if not (
            previous
            and self._entry.exists()
            and self._entry.version() == previous.version
        ):
            previous = None
        if not (previous and _only_adds_or_replaces_partitions(previous, state)):
            self.database.create()
            base_uri = state.base.folder.uri
            self._entry.point_at(
                state.version, state.layout(), base_uri, state.partitions
            )
        elif previous.version != state.version:
            self._entry.update(
                state.version, state.layout(), previous.partitions, state.partitions
            )
        _catalog_states[self._home.uri] = state

    def _new_write(self, scope: Scope, tag: str, started: int) -> Write:
        return Write(self._home, started, uuid.uuid4().hex[:8], scope, tag)


def _partition_name(layout: Layout, key: object) -> str:
    partition_spec = zip(
        layout.partition_by, key if isinstance(key, tuple) else [key], strict=True
    )
    return "/".join(
        f"{name}={NULL_PARTITION if v is None else v}" for name, v in partition_spec
    )


def _only_adds_or_replaces_partitions(before: State, after: State) -> bool:
    """Return whether both states have the same base write and no partition was removed."""
    same_base = before.base.name == after.base.name
    return same_base and before.partitions.keys() <= after.partitions.keys()


def _next_write_timestamp(state: State) -> int:
    return max([time.time_ns(), *(write.started + 1 for write in state.provided)])
