"""Maintain silver as a snapshot of a source database and report the changes from each refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from smeltery.operators.latest import get_latest_revisions
from smeltery.operators.layers import LAYER_COMMENTS, SILVER, clean
from smeltery.sources.datasets import EVENT_COLUMNS
from smeltery.storage import Database

_DIFF_COLUMN_ALIASES = {"event_type": "type", "amount": "amount", "event_ts": "ts"}


def build_silver_snapshot(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision of each event, unless it is invalid or a deletion."""
    latest_df = get_latest_revisions(
        revisions_df.select("revision_id", *EVENT_COLUMNS, "is_deleted")
    )
    return clean(latest_df.filter(~col("is_deleted"))).select(*EVENT_COLUMNS)


def refresh_snapshot(revisions_df: DataFrame, database: Database) -> DataFrame:
    """Overwrite silver with a snapshot of the revisions and return the `diff_snapshots` result."""
    table = database.table(SILVER)
    snapshot_df = build_silver_snapshot(revisions_df)
    # A DataFrame created before the overwrite continues to read the old files.
    old_df = table.read() if table.exists() else snapshot_df.filter(lit(False))
    return diff_snapshots(
        old_df, table.replace(snapshot_df, comment=LAYER_COMMENTS[SILVER]).rows()
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the IDs `added`, `removed` or `changed` between snapshots, with old and new values."""
    old_df, new_df = (
        df.select("id", struct(*_DIFF_COLUMN_ALIASES).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    value_columns = [
        col(f"{side}.{column}").alias(f"{side}_{alias}")
        for side in ("old", "new")
        for column, alias in _DIFF_COLUMN_ALIASES.items()
    ]
    return (
        old_df.join(new_df, "id", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("id", change_kind.alias("change_kind"), *value_columns)
    )
