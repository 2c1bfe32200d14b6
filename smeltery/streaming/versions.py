"""Slowly changing dimension (SCD Type 2) history: every event version with its validity period.

A late revision may split, shorten or replace a version, or turn an earlier no-op revision into a
real change. All revisions are therefore kept in a log, from which an id's history is recomputed
whenever it receives a new revision.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from smeltery.operators.distribution import apply_with_skew_handling
from smeltery.operators.neighbours import with_previous_row
from smeltery.storage import Database
from smeltery.storage.key_ranges import KeyRanges
from smeltery.storage.scratch import cached
from smeltery.streaming.job import Batch, StreamJob
from smeltery.streaming.revisions import (
    VERSION_COLUMNS,
    id_key_ranges,
    select_distinct_ids,
    upsert_by_id,
)

EVENT_VERSIONS = "event_versions"
REVISION_LOG = "revision_log"

_VALUE_COLUMNS = ("event_type", "amount", "event_ts")


def history_job(
    revisions: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that maintains the `version_history` of revisions arriving in any order."""
    log_entries = revisions.select(*VERSION_COLUMNS, "changed_ts")

    def process_batch(batch: Batch) -> None:
        log = id_key_ranges(database, REVISION_LOG)
        existing = log.around(batch.rows)
        with cached(
            batch.rows.distinct().join(existing, "revision_id", "left_anti")
        ) as new_revisions:
            # Materialize the cache now; otherwise both scans below would try to populate it.
            new_revisions.count()
            with cached(
                existing.join(
                    select_distinct_ids(new_revisions), "id", "left_semi"
                ).unionByName(new_revisions)
            ) as affected:
                history = apply_with_skew_handling(version_history, "id", affected)
                upsert_by_id(
                    id_key_ranges(database, EVENT_VERSIONS),
                    new_revisions,
                    history,
                    batch,
                )
            # Write the log last so that retrying an interrupted batch yields the same new revisions.
            log.rewrite(new_revisions, new_revisions.unionByName, batch.tag)

    layouts = {
        EVENT_VERSIONS: KeyRanges.layout(
            version_history(log_entries), "Each event's versions"
        ),
        REVISION_LOG: KeyRanges.layout(log_entries, "Every revision, once"),
    }
    return StreamJob(
        "version_history",
        database,
        layouts,
        progress,
        rows=log_entries,
        store=process_batch,
    )


def version_history(revisions: DataFrame, crowded: bool = True) -> DataFrame:
    """Return one row per version, given deduplicated revisions.

    A non-delete revision opens a version unless the preceding revision is a non-delete with the same
    values. The id's next delete or version closes it; until then `to_revision` and `valid_to` are
    null. `crowded` enables skew handling for ids with arbitrarily many revisions.
    """
    revision_id = col("revision_id")
    is_deleted = col("is_deleted")
    same_values = struct(*_VALUE_COLUMNS) == struct(
        *(f"previous.{name}" for name in _VALUE_COLUMNS)
    )
    is_unchanged = (
        ~is_deleted & col("previous.is_deleted").eqNullSafe(False) & same_values
    )
    valid_revisions = revisions.filter(revision_id.isNotNull())
    changes = (
        with_previous_row(valid_revisions, ["id"], revision_id, crowded)
        .filter(~is_unchanged)
        .drop("previous")
    )
    # In descending order, `previous` holds the next change, like lead().
    return (
        with_previous_row(changes, ["id"], revision_id, crowded, descending=True)
        .filter(~is_deleted)
        .select(
            "id",
            revision_id.alias("from_revision"),
            col("previous.revision_id").alias("to_revision"),
            col("changed_ts").alias("valid_from"),
            col("previous.changed_ts").alias("valid_to"),
            *_VALUE_COLUMNS,
        )
    )
