"""Change data capture (CDC) jobs that apply a source database's inserts, updates and deletes.

Each job tracks the latest revision per id, including deletes, in its own state table. A batch is
first filtered to revisions newer than that state, so duplicate or stale revisions cause no writes,
however late they arrive. A newer revision rewrites only the id or event type range that contains it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from smeltery.operators.balances import (
    BALANCE_COLUMNS,
    balance_total,
    aggregate_balances,
    balance_delta_columns,
)
from smeltery.operators.latest import get_latest_revisions
from smeltery.operators.layers import (
    BRONZE,
    EVENT_TYPE_KEYS,
    LAYER_COMMENTS,
    GOLD,
    filter_measurable,
    to_bronze,
)
from smeltery.sources.datasets import EVENT_COLUMNS
from smeltery.storage import Database
from smeltery.storage.key_ranges import KeyRanges
from smeltery.storage.scratch import cached
from smeltery.streaming.job import Batch, StreamJob
from smeltery.streaming.summaries import summary_ranges

MERGED_REVISIONS = "merged_revisions"
SUMMARIZED_REVISIONS = "summarized_revisions"
VERSION_COLUMNS = (*EVENT_COLUMNS, "revision_id", "is_deleted")


def seed_bronze(events: DataFrame, database: Database) -> None:
    """Reinitialize bronze from a snapshot of unrevised events, in preparation for `merge_job`."""
    for table_name in (BRONZE, MERGED_REVISIONS):
        database.table(table_name).drop()
    bronze_df = to_bronze(events).withColumn("revision_id", lit(None).cast("long"))
    id_key_ranges(database, BRONZE).replace(bronze_df, LAYER_COMMENTS[BRONZE])


def merge_job(
    revisions: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that upserts each id's latest version into bronze and removes deleted ids."""
    versions = revisions.select(*VERSION_COLUMNS)

    def process_batch(batch: Batch) -> None:
        state = id_key_ranges(database, MERGED_REVISIONS)
        with cached(_get_newer_versions(batch.rows, state).drop("replaced")) as updates:
            upsert_by_id(
                id_key_ranges(database, BRONZE),
                updates,
                _exclude_deleted(updates),
                batch,
            )
            # Write the state last so that retrying an interrupted batch yields the same updates.
            upsert_by_id(state, updates, updates, batch)

    layouts = {
        BRONZE: KeyRanges.layout(_exclude_deleted(versions), LAYER_COMMENTS[BRONZE]),
        MERGED_REVISIONS: KeyRanges.layout(versions, "Newest revision in bronze by id"),
    }
    return StreamJob(
        "merge_revisions",
        database,
        layouts,
        progress,
        rows=versions,
        store=process_batch,
    )


def revised_summary_job(
    revisions: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that updates gold by adding each new version and retracting the previous one.

    Only versions that are clean, finite and not deleted are aggregated. An event type with no
    remaining events is removed from gold.
    """
    versions = revisions.select(*VERSION_COLUMNS)

    def process_batch(batch: Batch) -> None:
        gold = summary_ranges(database.table(GOLD))
        state = id_key_ranges(database, SUMMARIZED_REVISIONS)
        with cached(_get_newer_versions(batch.rows, state)) as updates:
            deltas = _to_signed_deltas(updates, 1).unionByName(
                _to_signed_deltas(updates.select("replaced.*"), -1)
            )
            with cached(aggregate_balances(deltas, EVENT_TYPE_KEYS)) as net_deltas:
                gold.rewrite(
                    net_deltas,
                    lambda existing: _summarize_deltas(
                        existing.select(net_deltas.columns).union(net_deltas)
                    ),
                    batch.tag,
                )
            # Write the state last so that retrying an interrupted batch yields the same updates.
            upsert_by_id(state, updates, updates.drop("replaced"), batch)

    summary = _summarize_deltas(_to_signed_deltas(versions, 1))
    layouts = {
        GOLD: KeyRanges.layout(
            summary, LAYER_COMMENTS[GOLD], internal=BALANCE_COLUMNS[1:]
        ),
        SUMMARIZED_REVISIONS: KeyRanges.layout(
            versions, "Newest revision in gold by id"
        ),
    }
    return StreamJob(
        "revised_summary",
        database,
        layouts,
        progress,
        rows=versions,
        store=process_batch,
    )


def id_key_ranges(database: Database, table_name: str) -> KeyRanges:
    """Return the table range-partitioned by id.

    Ids increase over time and recent events change most often, so updates cluster in a few ranges.
    """
    return KeyRanges(database.table(table_name), col("id"))


def select_distinct_ids(revisions: DataFrame) -> DataFrame:
    """Return the distinct ids, rebalanced so that Spark can split a skewed id when joining to them."""
    return revisions.select("id").distinct().hint("rebalance")


def upsert_by_id(
    table: KeyRanges, revisions: DataFrame, replacements: DataFrame, batch: Batch
) -> None:
    """Replace all stored rows whose id appears in `revisions` with `replacements`."""

    def merge(existing: DataFrame) -> DataFrame:
        return existing.join(
            select_distinct_ids(revisions), "id", "left_anti"
        ).unionByName(replacements)

    table.rewrite(revisions, merge, batch.tag)


def _get_newer_versions(versions: DataFrame, state: KeyRanges) -> DataFrame:
    """Return each id's latest version if it is newer than the one stored in `state`.

    The stored version is attached as the `replaced` struct column, which is null for a new id.
    """
    existing = state.around(versions).select("id", struct("*").alias("replaced"))
    joined = get_latest_revisions(versions).join(existing, "id", "left")
    is_newer = col("revision_id") > col("replaced.revision_id")
    return joined.filter(col("replaced").isNull() | is_newer)


def _exclude_deleted(versions: DataFrame) -> DataFrame:
    return versions.filter(~col("is_deleted")).drop("is_deleted")


def _to_signed_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return filter_measurable(_exclude_deleted(versions)).select(
        "event_type", *balance_delta_columns(col("amount"), sign)
    )


def _summarize_deltas(deltas: DataFrame) -> DataFrame:
    totals = aggregate_balances(deltas, EVENT_TYPE_KEYS).filter(col("event_count") > 0)
    return totals.withColumn("total_amount", balance_total())
