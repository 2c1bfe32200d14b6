"""Helpers for supplying test input to a streaming job and inspecting what a batch wrote."""

import json
import uuid

import pyarrow.parquet as pq

from tests.frames import START, make_arrow_table


class Inbox:
    """A streaming file source for tests. Each call to `add` writes one Parquet file."""

    def __init__(self, spark, dataset, data_dir):
        self._dataset = dataset
        self._folder = data_dir / f"{dataset.name}.parquet"
        self._folder.mkdir()
        self.stream = dataset.stream(spark, str(data_dir))

    def add(self, *rows):
        path = self._folder / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(self._dataset.schema, rows), path)


def line(id, **extra_fields):
    return json.dumps({"id": id, "event_type": "view", "amount": 1.5, **extra_fields})


def revision(revision_id, id, event_type="view", amount=1.0, is_deleted=False):
    return revision_id, id, event_type, amount, START, is_deleted, START, START


def rows_written(job, table_name):
    """Run a job and return the number of rows it wrote to the given table."""
    table = job.database.table(table_name)
    previous_writes = table.writes()
    job.run()
    return sum(
        write.rows().count()
        for write in table.writes()[1:]
        if write not in previous_writes
    )
