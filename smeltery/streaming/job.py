"""Micro-batch jobs whose checkpoints are tied to their target tables."""

import hashlib
import json
import logging
import re
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smeltery.storage import Database, Table, Write
from smeltery.storage.catalog import Layout
from smeltery.storage.files import Location
from smeltery.storage.scratch import create_scratch_folder

_MONITOR_INTERVAL_SECONDS = 5
_BATCH_TAG_PATTERN = re.compile(r"(?P<job>\w+)-[0-9a-f]{16}-(?P<batch>\d+)")
_OFFSETS, _ORIGINS = "offsets", "tables.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. If interrupted, it is retried with the same rows, number and tag."""

    rows: DataFrame
    number: int
    tag: str


class CheckpointMismatchError(ValueError):
    """Raised when a job's checkpoint doesn't match its target tables."""


@dataclass(frozen=True)
class Checkpoint:
    """A job's checkpoint location and the first batch not yet committed to all of its tables."""

    folder: Location
    stream_id: str
    first_unfinished: int

    def batch(self, rows: DataFrame, batch_id: int) -> Batch:
        return Batch(rows, batch_id, f"{self.stream_id}-{batch_id}")

    def batches(
        self,
        get_next_offset: Callable[[str | None], str | None],
        read_batch: Callable[[str | None, str], DataFrame],
    ) -> Iterator[Batch]:
        """Yield batches from a source that Spark can't stream, until there is no new data.

        As with Spark's sources, `get_next_offset` returns the offset after the previous one, or
        None, and `read_batch` returns the rows between two offsets. Each offset is persisted
        before its batch is yielded.
        """
        offsets_dir = self.folder / _OFFSETS
        first_batch_id = self.first_unfinished
        previous_offset = (
            (offsets_dir / str(first_batch_id - 1)).read_text()
            if first_batch_id
            else None
        )
        for batch_id in count(first_batch_id):
            if (offset_file := offsets_dir / str(batch_id)).exists():
                offset = offset_file.read_text()
            elif offset := get_next_offset(previous_offset):
                offset_file.write_text(offset)
            else:
                return
            yield self.batch(read_batch(previous_offset, offset), batch_id)
            previous_offset = offset


@dataclass(frozen=True)
class Job(ABC):
    """Base class for jobs that write incrementally to a set of tables.

    Writes are idempotent: each carries its batch's tag, and a table skips tags it has already
    committed. A batch is therefore applied exactly once per table, wherever the job is interrupted.

    The checkpoint is stored under `progress` (by default in the database's storage), in a directory
    named after the tables' first writes, so dropping the tables also invalidates the checkpoint.
    A table with batches from another job is rejected unless that job is listed in `partners`.
    """

    name: str
    database: Database
    layouts: Mapping[str, Layout]
    progress: str | None = None
    partners: Collection[str] = ()

    def run(self) -> None:
        """Process the data that has arrived since the last run, then stop."""
        run_concurrently(self)

    @abstractmethod
    def start(self, every: str | None = None) -> StreamingQuery:
        """Run in the background until caught up, or continuously with trigger interval `every`."""

    def reset(self, drop_database: bool = False) -> None:
        """Drop the job's tables and invalidate its checkpoint, so the next run starts from scratch.

        Other tables are preserved unless `drop_database` is set, which recreates the database.
        """
        if drop_database:
            self.database.drop()
        self.database.create()
        for table in self._tables():
            table.drop()

    def _tables(self) -> list[Table]:
        return [self.database.table(name) for name in sorted(self.layouts)]

    def _prepare(self) -> Checkpoint:
        """Create any missing tables and resolve the checkpoint that matches them."""
        table_tokens, batch_ids_per_table = {}, []
        for table in self._tables():
            writes = table.prepare(self.layouts[table.name]).writes
            table_tokens[table.name] = writes[0].token
            batch_ids_per_table.append(latest_batch_ids(writes))
        if conflicting_jobs := sorted(
            set().union(*batch_ids_per_table) - {self.name, *self.partners}
        ):
            raise CheckpointMismatchError(
                f"the tables of {self.name} belong to {', '.join(conflicting_jobs)}"
            )

        fingerprint = hashlib.sha256(
            "".join(table_tokens.values()).encode()
        ).hexdigest()[:16]
        checkpoint_dir = (
            _checkpoint_root(self.database, self.progress)
            / f"{self.name}-{fingerprint}"
        )
        last_committed_ids = [
            by_job.get(self.name, -1) for by_job in batch_ids_per_table
        ]
        if not _has_batch_started(checkpoint_dir, max(last_committed_ids)):
            raise CheckpointMismatchError(
                f"the tables of {self.name} are ahead of the progress in {checkpoint_dir.uri}; "
                "give the progress location used before, or reset the job"
            )
        if not (checkpoint_dir / _ORIGINS).exists():
            (checkpoint_dir / _ORIGINS).write_text(json.dumps(table_tokens))
        return Checkpoint(
            checkpoint_dir, f"{self.name}-{fingerprint}", min(last_committed_ids) + 1
        )


@dataclass(frozen=True, kw_only=True)
class StreamJob(Job):
    """A job that passes each micro-batch of the streaming DataFrame `rows` to `store`."""

    rows: DataFrame
    store: Callable[[Batch], None]
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        checkpoint = self._prepare()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store(checkpoint.batch(batch_df, batch_id))
            _log.info("%s stored batch %d", self.name, batch_id)

        writer = self.rows.writeStream.queryName(checkpoint.stream_id).outputMode(
            self.output_mode
        )
        return _started(writer.foreachBatch(process_batch), checkpoint.folder, every)


@dataclass(frozen=True, kw_only=True)
class PolledJob(Job):
    """A job whose `poll` callback writes each batch from `Checkpoint.batches` to all its tables."""

    poll: Callable[[Checkpoint], None]

    def run(self) -> None:
        self.poll(self._prepare())

    def start(self, every: str | None = None) -> StreamingQuery:
        spark = self.database.spark
        rate_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        writer = rate_stream.writeStream.queryName(self._prepare().stream_id)
        return _started(
            writer.foreachBatch(lambda *_: self.run()),
            create_scratch_folder(spark),
            every,
        )


def run_concurrently(*jobs: Job, every: str | None = None) -> None:
    """Run jobs concurrently until all have caught up, or indefinitely if `every` is set.

    If any job fails, all are stopped.
    """
    with ExitStack() as stack:
        active_queries: deque[StreamingQuery] = deque()
        for job in jobs:
            active_queries.append(job.start(every))
            stack.callback(active_queries[-1].stop)
        while active_queries:
            query = active_queries.popleft()
            if not query.awaitTermination(_MONITOR_INTERVAL_SECONDS):
                active_queries.append(query)


def latest_batch_ids(writes: Sequence[Write]) -> dict[str, int]:
    """Return the latest batch ID for each job in a table's write history."""
    tag_matches = filter(
        None, (_BATCH_TAG_PATTERN.match(write.tag) for write in writes)
    )
    return {match["job"]: int(match["batch"]) for match in tag_matches}


def find_orphaned_checkpoints(database: Database) -> list[str]:
    """Return the URIs of checkpoints in the database's storage whose tables have been dropped."""

    def is_orphaned(checkpoint_dir: Location) -> bool:
        tokens_file = checkpoint_dir / _ORIGINS
        table_tokens = (
            json.loads(tokens_file.read_text()) if tokens_file.exists() else {}
        )
        return any(
            _first_write_token(database.table(name)) != token
            for name, token in table_tokens.items()
        )

    checkpoint_dirs = [
        database.progress_home / name for name in database.progress_home.children()
    ]
    return [
        checkpoint_dir.uri
        for checkpoint_dir in checkpoint_dirs
        if is_orphaned(checkpoint_dir)
    ]


def _first_write_token(table: Table) -> str | None:
    return next((write.token for write in table.state().writes), None)


def _checkpoint_root(database: Database, progress: str | None) -> Location:
    return (
        Location(database.spark, progress).qualified()
        if progress
        else database.progress_home
    )


def _has_batch_started(checkpoint_dir: Location, batch_id: int) -> bool:
    """Return whether the checkpoint has reached `batch_id`.

    Spark retains only the most recent offsets, so any later offset also counts.
    """
    offsets_dir = checkpoint_dir / _OFFSETS
    if batch_id < 0 or (offsets_dir / str(batch_id)).exists():
        return True
    return any(
        name.isdigit() and int(name) > batch_id for name in offsets_dir.children()
    )


def _started(
    writer: DataStreamWriter, checkpoint_dir: Location, every: str | None
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", checkpoint_dir.uri)
        .trigger(**trigger)
        .start()
    )
