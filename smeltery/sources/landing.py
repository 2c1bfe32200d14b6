"""Read landing files as lines of text.

Input is either individual files in a folder or packed files: rows (`object_key`, `landed_ts`,
`body`) of a table that mirrors an object store. Both produce rows of `object_key`, `landed_ts` and
`line`, with blank lines removed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_like,
    replace,
    split,
    timestamp_micros,
    xxhash64,
)

from smeltery.storage.files import Location
from smeltery.storage.loose_files import list_files, move_files, read_text

LANDING_PREFIX = "incoming/"
LOADABLE_SUFFIX = ".json"


def in_landing_folder() -> Column:
    """Check whether `object_key` is under the landing folder, at any depth."""
    return col("object_key").startswith(LANDING_PREFIX)


def is_json() -> Column:
    """Check whether `object_key` has a JSON extension (case-sensitive)."""
    return col("object_key").endswith(LOADABLE_SUFFIX)


def is_loadable() -> Column:
    """Check whether `object_key` is a JSON file in the landing folder."""
    return in_landing_folder() & is_json()


def split_lines(body: Column | str) -> Column:
    """Split text into lines, removing LF or CRLF line endings."""
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ~regexp_like(line, lit(r"[^ \t]"))


def read_loadable_lines(files_df: DataFrame) -> DataFrame:
    """Explode loadable packed files into non-blank lines.

    `line_no` is the 1-based position in the original file, counting blank lines.
    """
    return (
        files_df.filter(is_loadable())
        .select(
            "object_key",
            "landed_ts",
            posexplode(split_lines("body")).alias("index", "line"),
        )
        .filter(~is_blank("line"))
        .withColumn("line_no", col("index").cast("long") + 1)
        .drop("index")
    )


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder of JSON files, which may have any name and be nested at any depth.

    If `archive` is set, a successful run moves the JSON files it listed to that location. If
    `drain` is also set, all other listed files are moved too. A backlog is loaded in batches of
    about `batch_bytes`, or all at once if unset.
    """

    spark: SparkSession
    uri: str
    archive: str | None = None
    drain: bool = False
    batch_bytes: int | None = None

    def __post_init__(self):
        if self.drain and self.archive is None:
            raise ValueError("a folder can only be drained into an archive")

    def files(self) -> DataFrame:
        """Return a snapshot listing of all files currently in the folder."""
        return list_files(Location(self.spark, self.uri))

    def first_batch(self, files_df: DataFrame) -> DataFrame | None:
        """Select one batch of the listed files, or return None if the listing is empty."""
        [total_bytes] = files_df.agg(F.sum("size_bytes")).first()
        if total_bytes is None:
            return None
        if self.batch_bytes is None or total_bytes <= self.batch_bytes:
            return files_df
        bucket = pmod(
            xxhash64("object_key", lit(total_bytes)),
            math.ceil(total_bytes / self.batch_bytes),
        )
        return files_df.filter(bucket == files_df.agg(F.min(bucket)).first()[0])

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Read the non-blank lines of the listed files. Large files are split across tasks."""
        landed_ts = timestamp_micros("modified_micros").alias("landed_ts")
        line = explode(split_lines("block")).alias("line")
        blocks_df = read_text(Location(self.spark, self.uri), files_df)
        return blocks_df.select("object_key", landed_ts, line).filter(~is_blank("line"))

    def clear(self, files_df: DataFrame) -> None:
        """Archive eligible files from the listing taken at the start of a successful run."""
        if self.archive is not None and not files_df.filter(is_json()).isEmpty():
            to_archive_df = files_df if self.drain else files_df.filter(is_json())
            move_files(
                Location(self.spark, self.uri),
                to_archive_df,
                Location(self.spark, self.archive),
            )


@dataclass(frozen=True)
class PackedLanding:
    """A landing source backed by a streaming DataFrame with one row per file."""

    files: DataFrame

    def lines(self) -> DataFrame:
        """Stream the non-blank lines of each new loadable file."""
        return read_loadable_lines(self.files).drop("line_no")


Landing = LandingFolder | PackedLanding
