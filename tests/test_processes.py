"""Tests for jobs that share one database from separate processes, each with its own catalog."""

import subprocess
import sys
import time
from pathlib import Path

from smeltery.operators.layers import BRONZE, GOLD, SILVER
from smeltery.plans.medallion import run_synthetic_rebuild
from smeltery.sources.datasets import FEED
from smeltery.streaming.layers import medallion_job
from tests.frames import event, collect_tuples
from tests.inbox import Inbox


def start_subprocess(database, *cli_args):
    database_args = ["--database", database.name, "--storage-root", database.root.uri]
    conf_args = [
        "--conf=spark.master=local[2]",
        "--conf=spark.sql.shuffle.partitions=2",
    ]
    command = [
        sys.executable,
        "-m",
        "smeltery",
        *map(str, cli_args),
        *database_args,
        *conf_args,
    ]
    return subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stderr=subprocess.DEVNULL
    )


def test_alternating_processes_do_not_lose_batches(spark, database, tmp_path):
    inbox = Inbox(spark, FEED, tmp_path)
    inbox.add(event(amount=1.0))
    medallion_job(inbox.stream, database).run()
    inbox.add(event(amount=10.0))
    assert (
        start_subprocess(database, "stream", "medallion", "--data", tmp_path).wait()
        == 0
    )
    assert collect_tuples(database.read(GOLD)) == [("view", 2, 11.0)]
    inbox.add(event(amount=100.0))
    medallion_job(inbox.stream, database).run()
    assert collect_tuples(database.read(GOLD)) == [("view", 3, 111.0)]
    assert database.read(SILVER).count() == 3


def test_reader_sees_complete_snapshots_while_another_process_refreshes(
    spark, database
):
    run_synthetic_rebuild(
        spark, 10, database=database.name, storage_root=database.root.uri
    )
    writer = start_subprocess(database, "daily", "--synthetic", 20)
    row_counts = set()
    while writer.poll() is None:
        row_counts.add(database.read(BRONZE).count())
        time.sleep(0.2)
    assert writer.returncode == 0 and row_counts | {database.read(BRONZE).count()} == {
        10,
        20,
    }
