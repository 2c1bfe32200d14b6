"""Replay historical data as a stream, to backfill a streaming job or test its restarts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.storage.scratch import create_scratch_folder

# Default boundary between historical data and the latest load in queries.
DEFAULT_CUTOFF = datetime(2025, 3, 31, tzinfo=UTC)


def filter_by_arrival(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    arrival_col: str = "arrived_ts",
) -> DataFrame:
    """Return rows with an arrival time in [`start`, `end`). Either bound may be omitted."""
    if start is not None:
        df = df.filter(col(arrival_col) >= start)
    if end is not None:
        df = df.filter(col(arrival_col) < end)
    return df


class Replay:
    """Replays a table's rows, unchanged, as a stream in consecutive arrival-time intervals.

    Rows are copied to a scratch folder, so pass `columns` if the job needs only a few.
    """

    def __init__(
        self,
        history_df: DataFrame,
        arrival_col: str = "arrived_ts",
        columns: Sequence[str] = (),
    ):
        self._history = history_df
        self._columns = list(columns) or history_df.columns
        self._arrival = arrival_col
        self._inbox = create_scratch_folder(history_df.sparkSession)
        self._position: datetime | None = None
        self._has_ended = False

    def stream(self) -> DataFrame:
        schema = self._history.select(self._columns).schema
        return self._inbox.spark.readStream.schema(schema).parquet(self._inbox.uri)

    def deliver(self, until: datetime | None = None) -> None:
        """Deliver pending rows that arrived before `until`, or all pending rows if it is None."""
        if self._has_ended or (until and self._position and until <= self._position):
            return
        batch_df = filter_by_arrival(
            self._history, self._position, until, self._arrival
        )
        batch_df.select(self._columns).write.mode("append").parquet(self._inbox.uri)
        self._position, self._has_ended = until, until is None
