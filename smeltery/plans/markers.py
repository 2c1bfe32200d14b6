"""Trigger a refresh when a marker file arrives in an object store's landing folder."""

from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from smeltery.plans.flow import Flow
from smeltery.plans.refresh import refresh
from smeltery.sources.landing import (
    LandingFolder,
    in_landing_folder,
    is_json,
    is_loadable,
)
from smeltery.storage import Database, Table
from smeltery.storage.loose_files import FILE_COLUMNS

PROCESSED_MARKERS_TABLE = "answered_markers"


def refresh_if_marker_present(
    object_store: Table, flow: Flow, database: Database
) -> bool:
    """Refresh once if a marker is present, then clear the landing folder. Return whether it ran.

    `object_store` has one row per file, keyed by `object_key`. Any JSON file in the landing folder
    is a marker; its contents are never read. A failed refresh raises and leaves all markers for the
    next trigger. Only files that existed before the refresh are cleared, so a marker that arrives
    during the refresh triggers the next run instead of being lost.
    """
    pending_files_df = (
        object_store.read().filter(in_landing_folder()).select("object_key")
    )
    if pending_files_df.filter(is_loadable()).isEmpty():
        return False
    refresh(flow, database)
    object_store.replace(
        object_store.read().join(pending_files_df, "object_key", "left_anti")
    )
    return True


def refresh_on_new_markers(
    landing_path: str, flow: Flow, database: Database, archive_path: str | None = None
) -> bool:
    """Refresh once if `landing_path` contains an unprocessed marker file. Return whether it ran.

    File contents are never read. Processed markers are tracked in a table, and a re-uploaded marker
    counts as new. The run id is a hash of the new markers, so retrying with the same markers
    resumes a failed run. If `archive_path` is set, all files that were in the folder before the
    refresh are moved there on success.
    """
    folder = LandingFolder(
        database.spark, landing_path, archive_path, drain=archive_path is not None
    )
    files_df = folder.files()
    processed_table = database.table(PROCESSED_MARKERS_TABLE)
    new_markers_df = markers_df = files_df.filter(is_json())
    if processed_table.exists():
        new_markers_df = markers_df.join(
            processed_table.read(), FILE_COLUMNS, "left_anti"
        )
    [digest] = new_markers_df.agg(F.hex(bit_xor(xxhash64(*FILE_COLUMNS)))).first()
    if digest is not None:
        refresh(flow, database, run_id=f"markers_{digest}")
        processed_table.replace(
            markers_df, comment="Markers that a refresh has answered"
        )
    folder.clear(files_df)
    return digest is not None
