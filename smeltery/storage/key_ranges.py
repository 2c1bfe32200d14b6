"""Range-partitioned tables, where an update by key rewrites only the affected key ranges.

Each row has a `position`, a long derived from its key. Each partition holds the positions from its
own value up to the next partition's. A range is split when a write finds it at twice its target
size, so the ranges adapt to the data whether positions are dense or sparse.

Checking a range's size requires a scan, so a write does it with a probability proportional to the
number of rows it adds to that range. A range is therefore checked a few times as it fills,
regardless of the number of writes. The randomness affects only partitioning, never table contents.
"""

import math
import random
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, get, lit, split, when

from smeltery.storage.catalog import Layout
from smeltery.storage.partitions import cluster_by_partition, filter_partitions
from smeltery.storage.scratch import cached
from smeltery.storage.table import Table

RANGE_COLUMN = "key_range"

_MIN_POSITION = -(2**63)
_SAMPLES_PER_RANGE = 16
# Average number of size checks on a range while it receives its target number of rows.
_MEASUREMENTS_PER_FILL = 4


@dataclass(frozen=True)
class KeyRanges:
    """A snapshot of a range-partitioned table before a single update. Null positions sort first.

    A table of `n` rows gets about `sqrt(n / grain)` ranges, so both the rows rewritten per key and
    the partition count grow sublinearly. By default, a million rows use about 30 ranges and a
    trillion use about 30,000.
    """

    table: Table
    position: Column
    grain: int = 1024

    @staticmethod
    def layout(rows: DataFrame, comment: str, internal: Sequence[str] = ()) -> Layout:
        """Return the layout of a range-partitioned table with the schema of `rows`."""
        schema = rows.withColumn(RANGE_COLUMN, lit(_MIN_POSITION)).schema
        return Layout(schema, (RANGE_COLUMN,), comment, (*internal, RANGE_COLUMN))

    def replace(self, rows: DataFrame, comment: str) -> None:
        """Replace the whole table."""
        # One sample, dense enough for the smallest ranges, gives both the range size and bounds.
        fraction = _sample_fraction(self.grain)
        with cached(rows.select(self._position).sample(fraction, seed=1)) as positions:
            target_rows = self._range_rows(
                [_MIN_POSITION], round(positions.count() / fraction)
            )
            bounds = self._finer(
                [_MIN_POSITION], positions, _sample_fraction(target_rows) / fraction
            )
        clustered_df = cluster_by_partition(self._placed(rows, bounds), RANGE_COLUMN)
        self.table.replace(
            clustered_df,
            comment=comment,
            partition_by=[RANGE_COLUMN],
            internal=[RANGE_COLUMN],
        )

    def around(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows in the key ranges that `rows` fall in."""
        return self._read(self._counts(rows) if self._ranges else ())

    def rewrite(
        self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], tag: str
    ) -> None:
        """Overwrite the ranges affected by `changes` with `merge` applied to their current rows."""
        counts = self._counts(changes)
        bounds = self._bounds
        target_rows = self._range_rows(bounds, sum(counts.values()))
        if sampled_ranges := _choose_ranges_to_sample(counts, target_rows, tag):
            old_positions, new_positions = (
                df.select(self._position)
                for df in (self._read(sampled_ranges), changes)
            )
            bounds = self._finer(
                bounds,
                old_positions.union(new_positions),
                _sample_fraction(target_rows),
            )
        merged_df = cluster_by_partition(
            self._placed(merge(self._read(counts)), bounds), RANGE_COLUMN
        )
        self.table.replace_partitions(merged_df, clear=counts, tag=tag)

    @property
    def _position(self) -> Column:
        return coalesce(self.position, lit(_MIN_POSITION)).alias("position")

    @cached_property
    def _stored(self) -> DataFrame:
        return self.table.read(internal=True)

    @cached_property
    def _ranges(self) -> set[int]:
        return {int(name.partition("=")[2]) for name in self.table.state().partitions}

    @cached_property
    def _bounds(self) -> list[int]:
        return sorted({_MIN_POSITION, *self._ranges})

    def _counts(self, rows: DataFrame) -> dict[int, int]:
        return dict(
            self._placed(rows, self._bounds).groupBy(RANGE_COLUMN).count().collect()
        )

    def _read(self, ranges: Iterable[int]) -> DataFrame:
        return filter_partitions(
            self._stored, RANGE_COLUMN, self._ranges.intersection(ranges)
        ).drop(RANGE_COLUMN)

    def _range_rows(self, bounds: list[int], new_row_count: int) -> int:
        """Return the target number of rows per range."""
        return max(self.grain * len(bounds), math.isqrt(self.grain * new_row_count))

    def _finer(
        self, bounds: list[int], positions: DataFrame, fraction: float
    ) -> list[int]:
        """Return `bounds` plus split points for the ranges that sampling shows to be oversized."""
        sample_df = positions.sample(fraction, seed=0)
        position_counts = sorted(sample_df.groupBy("position").count().collect())
        split_points = []
        for _, range_counts in groupby(
            position_counts, lambda row: bisect_right(bounds, row.position)
        ):
            split_points += _find_split_points(list(range_counts))
        return sorted([*bounds, *split_points])

    def _placed(self, rows: DataFrame, bounds: list[int]) -> DataFrame:
        """Add the range column, using a binary search over `bounds` for each row."""
        bounds_array = split(lit(",".join(map(str, bounds))), ",").cast("array<long>")
        strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

        def search_step(index: Column, stride: Column) -> Column:
            can_advance = get(bounds_array, index + stride) <= self._position
            return when(can_advance, index + stride).otherwise(index)

        return rows.withColumn(
            RANGE_COLUMN,
            get(bounds_array, aggregate(lit(strides), lit(0), search_step)),
        )


def _sample_fraction(target_rows: int) -> float:
    return min(_SAMPLES_PER_RANGE / target_rows, 1.0)


def _choose_ranges_to_sample(
    counts: dict[int, int], target_rows: int, tag: str
) -> list[int]:
    """Randomly choose ranges to sample, weighted by incoming row count and seeded by `tag`."""
    rng = random.Random(tag)
    rows_per_check = target_rows / _MEASUREMENTS_PER_FILL
    return [
        bound
        for bound in sorted(counts)
        if rng.random() < counts[bound] / rows_per_check
    ]


def _find_split_points(position_counts: Sequence[tuple[int, int]]) -> Iterator[int]:
    """Yield split points from sorted (position, count) pairs, leaving enough samples per range."""
    accumulated = 0
    remaining = sum(count for _, count in position_counts)
    for position, count in position_counts:
        if min(accumulated, remaining) >= _SAMPLES_PER_RANGE:
            yield position
            accumulated = 0
        accumulated = accumulated + count
        remaining = remaining - count
