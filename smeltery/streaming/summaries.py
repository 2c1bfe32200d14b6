"""Summary tables that are updated incrementally, without rescanning earlier events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from smeltery.operators.layers import (
    EVENT_TYPE_KEYS,
    merge_subtotals,
    compute_subtotals,
    with_total_amount,
)
from smeltery.storage import Table
from smeltery.storage.catalog import Layout
from smeltery.storage.key_ranges import KeyRanges
from smeltery.storage.scratch import cached

# Summary tables are small and their updates scattered, so they use finer ranges than event tables.
_RANGE_GRAIN = 32


def summary_ranges(table: Table, position: Column | None = None) -> KeyRanges:
    """Return a summary table range-partitioned by `position` (default: the event type's hash)."""
    return KeyRanges(
        table, xxhash64("event_type") if position is None else position, _RANGE_GRAIN
    )


@dataclass(frozen=True)
class StoredSummary:
    """Event count and revenue grouped by `keys`. Unrounded sums are stored in an internal column.

    The keys must determine a group's `position`, so by default they must include the event type.
    Keys may be added between runs; earlier totals are then grouped under null for the new keys.
    """

    keys: Sequence[str] = EVENT_TYPE_KEYS
    position: Column | None = None

    def layout(self, events: DataFrame, comment: str) -> Layout:
        totals = with_total_amount(compute_subtotals(events, self.keys))
        return KeyRanges.layout(totals, comment, internal=["amount_micros"])

    def add(self, table: Table, events: DataFrame, tag: str) -> None:
        """Merge events into the stored totals, rewriting only the ranges of the affected groups."""
        with cached(compute_subtotals(events, self.keys)) as new_subtotals:

            def merge(existing: DataFrame) -> DataFrame:
                combined = existing.unionByName(new_subtotals, allowMissingColumns=True)
                return with_total_amount(merge_subtotals(combined, self.keys))

            summary_ranges(table, self.position).rewrite(new_subtotals, merge, tag)
