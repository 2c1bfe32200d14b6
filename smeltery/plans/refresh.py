"""Refresh a flow's views, with support for selective refresh, full refresh and resuming a run."""

import logging
import time
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from smeltery.plans.flow import Flow, InvalidFlowError, Step, dry_run
from smeltery.storage import Database, Write

DEFAULT_DATABASE = "events"
COMMANDS = ("run", "dry-run")

_log = logging.getLogger(__name__)


class TableStatus(StrEnum):
    """Status of a table within a run."""

    VALID = "VALID"
    RUNNING = "RUNNING"
    COMPLETED = "COMPLETED"
    KEPT = "KEPT"
    FAILED = "FAILED"
    SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class TableProgress:
    """Status and metrics for one table in a run. Row counts are set only when requested."""

    table_name: str
    run_order: int
    status: TableStatus
    rows_read: int | None = None
    rows_written: int | None = None
    seconds: float = 0.0

    def __str__(self) -> str:
        text = f"{self.table_name} {self.status}"
        if self.status is TableStatus.COMPLETED:
            text += f" in {self.seconds:.1f} s"
        if self.rows_written is not None:
            text += f", {self.rows_read} rows read, {self.rows_written} written"
        return text


class RefreshError(RuntimeError):
    """Raised when a table write fails. Refresh again with `run_id` to resume from that table."""

    def __init__(self, table_name: str, run_id: str, progress: list[TableProgress]):
        super().__init__(f"writing {table_name} failed; resume with run id {run_id}")
        self.run_id = run_id
        self.progress = progress


def log_progress(progress: TableProgress) -> None:
    _log.info("%s", progress)


def run_flow(
    spark: SparkSession,
    flow: Flow,
    command: str = "run",
    database: str = DEFAULT_DATABASE,
    storage_root: str | None = None,
    **options,
) -> list[TableProgress]:
    """Run a declarative flow: `dry-run` only validates, `run` validates and then refreshes.

    `options` are passed to `refresh`.
    """
    if command not in COMMANDS:
        raise ValueError(
            f"unknown command {command!r}; choose from {', '.join(COMMANDS)}"
        )
    target_db = Database(spark, database, storage_root)
    if command == "run":
        return refresh(flow, target_db, **options)
    steps = dry_run(flow, target_db)
    return [
        TableProgress(step.view.name, run_order, TableStatus.VALID)
        for run_order, step in enumerate(steps, 1)
    ]


def refresh(
    flow: Flow,
    database: Database,
    *,
    only: Collection[str] | None = None,
    full: bool = False,
    run_id: str | None = None,
    count_rows: bool = False,
    report: Callable[[TableProgress], None] = log_progress,
) -> list[TableProgress]:
    """Rebuild each of a flow's tables from its stored upstream tables.

    The flow is validated with a dry run first, so an invalid flow modifies nothing. A failed write
    leaves that table unchanged and aborts the run. Runs may be concurrent: each reads its own
    writes, and every table ends up with the output of the most recently started run.

    Args:
        only: Rebuild only these tables and leave the others unchanged.
        full: Drop the flow's tables first, including the checkpoints of any streams writing to
            them. A resumed run does not drop them again.
        run_id: Identifies the run. Tables already completed under this ID are not rebuilt.
        count_rows: Collect counts of rows read and written during the write. This needs no second
            scan, but it prevents predicate pushdown from a view into its inputs.
        report: Callback invoked whenever a table's status changes.
    """
    if only is not None and full:
        raise ValueError("a full refresh can't be limited to some tables")
    steps = _select_steps(dry_run(flow, database), only, database)
    tables = [database.table(step.view.name) for step in steps]
    if full and not any(table.write_tagged(run_id) for table in tables if run_id):
        for table in tables:
            table.drop()

    run = _RefreshRun(flow, database, steps, run_id or uuid.uuid4().hex, count_rows)
    _log.info("refreshing %s as run %s", database.name, run.run_id)
    outcomes: list[TableProgress] = []
    failure: tuple[str, Exception] | None = None
    for run_order, step in enumerate(steps, 1):
        name = step.view.name
        if failure:
            outcome = TableProgress(name, run_order, TableStatus.SKIPPED)
        else:
            report(TableProgress(name, run_order, TableStatus.RUNNING))
            try:
                outcome = run.build(step, run_order)
            except Exception as error:
                failure, outcome = (name, error), TableProgress(
                    name, run_order, TableStatus.FAILED
                )
        outcomes.append(outcome)
        report(outcome)
    if failure:
        raise RefreshError(failure[0], run.run_id, outcomes) from failure[1]
    return outcomes


def _select_steps(
    steps: list[Step], only: Collection[str] | None, database: Database
) -> list[Step]:
    if only is None:
        return steps
    declared_names = {step.view.name for step in steps}
    if unknown_names := set(only) - declared_names:
        raise ValueError(
            f"the flow has no table named {', '.join(sorted(unknown_names))}"
        )
    selected_steps = [step for step in steps if step.view.name in only]
    for step in selected_steps:
        for name in declared_names.intersection(step.inputs).difference(only):
            if not database.table(name).exists():
                raise InvalidFlowError(
                    step.view.name, name, f"{name} has not been built yet"
                )
    return selected_steps


class _RefreshRun:
    """Tracks the writes of one refresh, including those from earlier attempts."""

    def __init__(
        self,
        flow: Flow,
        database: Database,
        steps: list[Step],
        run_id: str,
        count_rows: bool,
    ):
        self.run_id = run_id
        self._flow = flow
        self._database = database
        self._count_rows = count_rows
        tables = [database.table(step.view.name) for step in steps]
        self._writes: dict[str, Write] = {
            table.name: write
            for table in tables
            if (write := table.write_tagged(run_id))
        }
        # A resumed run reuses its original start to preserve its order among concurrent runs.
        starts = [write.started for write in self._writes.values()]
        self._started = max(
            starts or [table.next_start() for table in tables], default=None
        )

    def build(self, step: Step, run_order: int) -> TableProgress:
        """Write a view's table, unless an earlier attempt already wrote it."""
        name = step.view.name
        if name in self._writes:
            self._database.table(name).publish()
            return TableProgress(name, run_order, TableStatus.KEPT)
        start_time = time.monotonic()
        input_dfs = {input_name: self._read(input_name) for input_name in step.inputs}
        if self._count_rows:
            row_counts = self._store_counting(step, input_dfs)
        else:
            self._store(step, _evaluate_step(step, input_dfs))
            row_counts = (None, None)
        return TableProgress(
            name,
            run_order,
            TableStatus.COMPLETED,
            *row_counts,
            time.monotonic() - start_time,
        )

    def _read(self, name: str) -> DataFrame:
        if name in self._flow.sources:
            return self._flow.sources[name]
        return (
            self._writes[name].rows()
            if name in self._writes
            else self._database.read(name)
        )

    def _store(self, step: Step, df: DataFrame) -> Write:
        table = self._database.table(step.view.name)
        self._writes[table.name] = table.replace(
            df, comment=step.view.comment, tag=self.run_id, started=self._started
        )
        return self._writes[table.name]

    def _store_counting(
        self, step: Step, input_dfs: Mapping[str, DataFrame]
    ) -> tuple[int, int]:
        count_expr = count("*").alias("rows")
        input_observations = {name: Observation() for name in input_dfs}
        output_observation = Observation()
        observed_dfs = {
            name: df.observe(input_observations[name], count_expr)
            for name, df in input_dfs.items()
        }
        write = self._store(
            step,
            _evaluate_step(step, observed_dfs).observe(output_observation, count_expr),
        )
        rows_read = sum(
            _get_row_count(input_observations[name], df)
            for name, df in input_dfs.items()
        )
        return rows_read, _get_row_count(output_observation, write.rows())


def _evaluate_step(step: Step, input_dfs: Mapping[str, DataFrame]) -> DataFrame:
    return step.view.define(lambda name: input_dfs[name.lower()])


def _get_row_count(observation: Observation, df: DataFrame) -> int:
    try:
        return observation.get["rows"]
    except (KeyError, Py4JJavaError):
        # Spark prunes stages that are empty at runtime from the plan, dropping their observations.
        return df.count()
