"""Command-line interface with one subcommand per job, for use by a scheduler or `spark-submit`."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.layers import BRONZE
from smeltery.plans import medallion, refresh
from smeltery.plans.flow import Flow
from smeltery.plans.markers import refresh_on_new_markers
from smeltery.registry import all_queries
from smeltery.session import get_session
from smeltery.sources.datasets import FEED, REVISIONS, TOPIC, Dataset
from smeltery.sources.landing import LandingFolder
from smeltery.sources.synthetic import DEFAULT_ROW_COUNT, generate_synthetic_events
from smeltery.storage import Database
from smeltery.storage.scratch import drop_scratch_databases
from smeltery.streaming.deduplication import deduplication_job
from smeltery.streaming.files import ingest_job
from smeltery.streaming.following import follow_job
from smeltery.streaming.frequent import frequent_types_job
from smeltery.streaming.held_records import (
    parse_quoted_amounts,
    replay_held_records,
    screening_job,
)
from smeltery.streaming.hourly import hourly_summary_job, late_events_job
from smeltery.streaming.job import (
    Job,
    StreamJob,
    find_orphaned_checkpoints,
    run_concurrently,
)
from smeltery.streaming.layers import bronze_job, medallion_job, summary_job
from smeltery.streaming.matching import matching_job
from smeltery.streaming.retention import expire, expiring_medallion_job
from smeltery.streaming.revisions import merge_job, revised_summary_job, seed_bronze
from smeltery.streaming.spells import spells_job
from smeltery.streaming.topic import junk_rate_job, topic_medallion_job
from smeltery.streaming.versions import history_job

# Maps each `stream` job name to its input datasets and job builders.
STREAMS: dict[str, tuple[list[Dataset], list[Callable[..., StreamJob]]]] = {
    "bronze": ([FEED], [bronze_job]),
    "medallion": ([FEED], [medallion_job]),
    "expiring-medallion": ([FEED], [expiring_medallion_job]),
    "summary": ([FEED], [summary_job]),
    "hourly": ([FEED], [hourly_summary_job, late_events_job]),
    "deduplicate": ([FEED], [deduplication_job]),
    "spells": ([FEED], [spells_job]),
    "frequent-types": ([FEED], [frequent_types_job]),
    "topic-medallion": ([TOPIC], [topic_medallion_job]),
    "screen-topic": ([TOPIC], [screening_job]),
    "junk-rate": ([TOPIC], [junk_rate_job]),
    "match": ([TOPIC, FEED], [matching_job]),
    "merge-revisions": ([REVISIONS], [merge_job]),
    "revised-summary": ([REVISIONS], [revised_summary_job]),
    "version-history": ([REVISIONS], [history_job]),
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 2 on a `ValueError`; other job failures propagate."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.handler(get_session(dict(arguments.conf)), arguments)
    except ValueError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 2
    return 0


def _run_daily(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild bronze, silver and gold in order, or run only the selected tasks."""
    medallion.run_daily_rebuild(
        _read_source(spark, arguments),
        arguments.database,
        arguments.storage_root,
        arguments.tasks,
        arguments.run_id,
    )


def _run_views(spark: SparkSession, arguments: Arguments) -> None:
    """Validate a flow of declared views and, unless this is a dry run, refresh it."""
    results = refresh.run_flow(
        spark,
        _flow(spark, arguments),
        arguments.command,
        arguments.database,
        arguments.storage_root,
        only=arguments.only,
        full=arguments.full,
        run_id=arguments.run_id,
        count_rows=arguments.count_rows,
        report=print,
    )
    print(
        f"{arguments.command} succeeded: {', '.join(result.table_name for result in results)}"
    )


def _run_on_marker(spark: SparkSession, arguments: Arguments) -> None:
    """Refresh a flow once if the landing folder contains a new JSON marker file."""
    flow = _flow(spark, arguments)
    database = _database(spark, arguments)
    refreshed = refresh_on_new_markers(
        arguments.landing, flow, database, arguments.archive
    )
    print("refreshed" if refreshed else "no new marker")


def _run_ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest new JSON Lines files from a landing folder into bronze, silver and gold."""
    landing_folder = LandingFolder(
        spark,
        arguments.landing,
        arguments.archive,
        arguments.drain,
        arguments.batch_bytes,
    )
    job = ingest_job(
        landing_folder,
        _database(spark, arguments),
        arguments.progress,
        origin=["object_key"],
    )
    _run_streams([job], arguments)


def _run_follow(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally load rows appended to another job's bronze table into silver and gold."""
    bronze = Database(spark, arguments.bronze_database, arguments.storage_root).table(
        BRONZE
    )
    _run_streams(
        [follow_job(bronze, _database(spark, arguments), arguments.progress)], arguments
    )


def _run_expire(spark: SparkSession, arguments: Arguments) -> None:
    """Take old rows out of the bronze and silver that `stream expiring-medallion` feeds."""
    run_time = arguments.run_time or datetime.now(UTC)
    expire(_database(spark, arguments), timedelta(days=arguments.keep_days), run_time)


def _run_replay_held(spark: SparkSession, arguments: Arguments) -> None:
    """Reprocess the records quarantined by `stream screen-topic` with a corrected parser."""
    parse_fn = (
        pkgutil.resolve_name(arguments.parser)
        if arguments.parser
        else parse_quoted_amounts
    )
    replay_held_records(_database(spark, arguments), parse_fn)


def _run_seed_bronze(spark: SparkSession, arguments: Arguments) -> None:
    """Start bronze afresh from a source, as the base for `stream merge-revisions`."""
    seed_bronze(_read_source(spark, arguments), _database(spark, arguments))


def _run_stream_command(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on the new files of a data folder's datasets."""
    datasets, builders = STREAMS[arguments.job]
    streams = [
        dataset.stream(spark, arguments.data, arguments.batch_bytes)
        for dataset in datasets
    ]
    database = _database(spark, arguments)
    _run_streams(
        [build(*streams, database, arguments.progress) for build in builders], arguments
    )


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a data folder, and show or save its result."""
    try:
        result_df = all_queries()[arguments.name](spark, arguments.data)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(truncate=40)
    finally:
        drop_scratch_databases()


def _show(spark: SparkSession, arguments: Arguments) -> None:
    """Show the first rows of a stored table."""
    _database(spark, arguments).read(arguments.table).show(truncate=40)


def _list_superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List superseded table folders and orphaned checkpoints so they can be cleaned up."""
    database = _database(spark, arguments)
    superseded = [
        folder for table in database.tables() for folder in table.superseded_folders()
    ]
    for folder in [*superseded, *find_orphaned_checkpoints(database)]:
        print(folder)


def _drop_database(spark: SparkSession, arguments: Arguments) -> None:
    """Drop a database and all of its tables."""
    _database(spark, arguments).drop()


def _database(spark: SparkSession, arguments: Arguments) -> Database:
    return Database(spark, arguments.database, arguments.storage_root)


def _read_source(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.source is None:
        return generate_synthetic_events(spark, arguments.synthetic, arguments.run_time)
    return spark.read.parquet(arguments.source).withColumnsRenamed(
        dict(arguments.rename)
    )


def _flow(spark: SparkSession, arguments: Arguments) -> Flow:
    build_flow = (
        pkgutil.resolve_name(arguments.flow)
        if arguments.flow
        else medallion.medallion_flow
    )
    return build_flow(_read_source(spark, arguments))


def _run_streams(jobs: list[Job], arguments: Arguments) -> None:
    if arguments.full:
        for job in jobs:
            job.reset()
    run_concurrently(*jobs, every=arguments.every)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_subcommand(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        _add_key_value_option(command, "--conf", "KEY=VALUE", "a Spark setting")
        for add_options in option_groups:
            add_options(command)
        return command

    medallion_db_options = _make_database_options(medallion.DEFAULT_DATABASE)
    events_db_options = _make_database_options(refresh.DEFAULT_DATABASE)
    required_db_options = _make_database_options(None)

    daily = add_subcommand(
        "daily", _run_daily, medallion_db_options, _add_source_options, _add_run_options
    )
    tasks = medallion.DAILY_TASKS
    daily.add_argument("--tasks", nargs="+", choices=tasks, default=tasks)

    views = add_subcommand(
        "views",
        _run_views,
        events_db_options,
        _add_source_options,
        _add_flow_options,
        _add_run_options,
    )
    views.add_argument("command", choices=refresh.COMMANDS)
    views.add_argument(
        "--only", nargs="+", metavar="TABLE", help="refresh just these tables"
    )
    views.add_argument(
        "--full", action="store_true", help="drop the flow's tables first"
    )
    views.add_argument(
        "--count-rows", action="store_true", help="report rows read and written"
    )

    add_subcommand(
        "on-marker",
        _run_on_marker,
        events_db_options,
        _add_source_options,
        _add_flow_options,
        _add_landing_options,
    )

    ingest = add_subcommand(
        "ingest",
        _run_ingest,
        required_db_options,
        _add_landing_options,
        _add_stream_options,
    )
    ingest.add_argument(
        "--drain", action="store_true", help="archive files of other kinds too"
    )
    _add_batch_size_option(ingest)

    follow = add_subcommand(
        "follow", _run_follow, required_db_options, _add_stream_options
    )
    follow.add_argument(
        "--bronze-database", required=True, help="the database that holds bronze"
    )

    expiry = add_subcommand("expire", _run_expire, required_db_options)
    expiry.add_argument(
        "--keep-days", type=float, required=True, help="the retention period"
    )
    expiry.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="where that period ends (default: now)",
    )

    replay = add_subcommand("replay-held", _run_replay_held, required_db_options)
    replay.add_argument(
        "--parser", metavar="MODULE:FUNCTION", help="default: read quoted amounts"
    )

    add_subcommand(
        "seed-bronze", _run_seed_bronze, required_db_options, _add_source_options
    )

    stream = add_subcommand(
        "stream",
        _run_stream_command,
        required_db_options,
        _add_data_options,
        _add_stream_options,
    )
    stream.add_argument("job", choices=STREAMS)
    _add_batch_size_option(stream)

    query = add_subcommand("query", _run_query, _add_data_options)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="a new folder to save the result in, as Parquet"
    )

    add_subcommand("show", _show, required_db_options).add_argument("table")
    add_subcommand("superseded", _list_superseded, required_db_options)
    add_subcommand("drop-database", _drop_database, required_db_options)
    return parser


def _make_database_options(
    default: str | None,
) -> Callable[[argparse.ArgumentParser], None]:
    def add_options(command: argparse.ArgumentParser) -> None:
        help_text = default and f"default: {default}"
        command.add_argument(
            "--database", default=default, required=default is None, help=help_text
        )
        command.add_argument(
            "--storage-root", help="a Hadoop URI (default: Spark's warehouse)"
        )

    return add_options


def _add_source_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="a Parquet file or folder of events")
    source_group.add_argument(
        "--synthetic",
        type=int,
        nargs="?",
        const=DEFAULT_ROW_COUNT,
        metavar="ROWS",
        help=f"generate events (default: {DEFAULT_ROW_COUNT})",
    )
    command.add_argument(
        "--run-time", type=_parse_timestamp, help="time of the newest generated event"
    )
    _add_key_value_option(
        command, "--rename", "OLD=NEW", "map a source column to a bronze column"
    )


def _add_flow_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--flow",
        metavar="MODULE:FUNCTION",
        help="builds a Flow from the source (default: the three layers)",
    )


def _add_run_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--run-id", help="name the run, or resume the run of that name"
    )


def _add_landing_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="the folder in which files land"
    )
    command.add_argument(
        "--archive", help="move files here after success; they aren't read again"
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--progress", help="where to keep progress (default: with the tables)"
    )
    command.add_argument(
        "--every", help='keep running at an interval, such as "10 minutes"'
    )
    command.add_argument(
        "--full", action="store_true", help="discard tables and progress first"
    )


def _add_data_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--data", required=True, help="the folder that holds the datasets"
    )


def _add_batch_size_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--batch-bytes", type=int, help="input per micro-batch (default: all)"
    )


def _add_key_value_option(
    command: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    command.add_argument(
        flag, type=pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
