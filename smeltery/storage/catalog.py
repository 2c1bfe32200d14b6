"""DDL helpers that point an external Parquet table at directories of fully written files."""

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_VERSION_PROPERTY = "smeltery.published"


@dataclass(frozen=True)
class Layout:
    """Table metadata, excluding file locations.

    `internal` columns are used only by the job that updates the table; `Table.read` omits them.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    comment: str | None = None
    internal: tuple[str, ...] = ()

    def widened(self, schema: StructType) -> "Layout":
        """Return a copy with new columns from `schema` appended. Type changes raise ValueError."""
        existing_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        for field in schema:
            if existing_types.get(field.name) not in (
                None,
                field.dataType.simpleString(),
            ):
                raise ValueError(
                    f"column {field.name} is stored as {existing_types[field.name]}"
                )
        new_fields = [field for field in schema if field.name not in existing_types]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @staticmethod
    def from_json(text: str) -> "Layout":
        metadata = json.loads(text)
        schema = StructType.fromJson(metadata["schema"])
        internal_cols = tuple(metadata.get("internal", ()))
        return Layout(
            schema, tuple(metadata["partition_by"]), metadata["comment"], internal_cols
        )


def is_valid_name(name: str) -> bool:
    """Check whether a database or table name is safe both in SQL and as a directory name."""
    return re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII) is not None


def validate_name(name: str) -> str:
    """Validate a name and return it in lowercase, as catalogs store it."""
    if not is_valid_name(name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return name.lower()


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not already exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_sql_literal(location)}"
        )


@dataclass(frozen=True)
class CatalogEntry:
    """A table's entry in the session catalog.

    Partitions are passed as a mapping from partition name, such as `day=2025-03-03`, to location.
    """

    spark: SparkSession
    database: str
    name: str

    def __str__(self) -> str:
        return f"`{self.database}`.`{self.name}`"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def read(self) -> DataFrame:
        """Read the table, refreshing cached metadata to pick up changes from other sessions."""
        self.spark.catalog.refreshTable(str(self))
        return self.spark.table(str(self))

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self}")

    def version(self) -> str | None:
        """Return the last published version, or None if another tool created the table."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect()).get(
            _VERSION_PROPERTY
        )

    def point_at(
        self, version: str, layout: Layout, location: str, partitions: Mapping[str, str]
    ) -> None:
        """Point the table at the given location and partitions, replacing its contents.

        An unpartitioned table whose schema is unchanged or only gains columns is switched in one
        statement. Any other table is created under a staging name and renamed, so a reader that
        queries the catalog directly may briefly find it missing but never sees partial data.
        """
        if not self._can_move_to(layout):
            self._redefine(version, layout, location, partitions)
            return
        self._alter(f"SET LOCATION {_sql_literal(location)}")
        self._add_missing_columns(layout.schema)
        if layout.comment is not None:
            self.spark.sql(f"COMMENT ON TABLE {self} IS {_sql_literal(layout.comment)}")
        self._alter(f"SET {_version_clause(version)}")

    def update(
        self,
        version: str,
        layout: Layout,
        old_partitions: Mapping[str, str],
        new_partitions: Mapping[str, str],
    ) -> None:
        """Add new partitions and relocate changed ones, leaving the rest untouched.

        `new_partitions` must include every partition name in `old_partitions`.
        """
        self._alter(f"SET {_version_clause('changing')}")
        self._add_missing_columns(layout.schema)
        for name, location in old_partitions.items():
            if new_partitions[name] != location:
                self._alter(
                    f"{_partition_clause(name)} SET LOCATION {_sql_literal(new_partitions[name])}"
                )
        self._add_partitions(
            {
                name: new_partitions[name]
                for name in new_partitions.keys() - old_partitions.keys()
            }
        )
        self._alter(f"SET {_version_clause(version)}")

    def _add_partitions(self, partitions: Mapping[str, str]) -> None:
        clauses = [
            f"{_partition_clause(name)} LOCATION {_sql_literal(location)}"
            for name, location in partitions.items()
        ]
        if clauses:
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def _add_missing_columns(self, schema: StructType) -> None:
        existing_cols = self.spark.table(str(self)).columns
        missing_fields = [
            field for field in schema.toNullable() if field.name not in existing_cols
        ]
        if missing_fields:
            self._alter(f"ADD COLUMNS ({StructType(missing_fields).toDDL()})")

    def _can_move_to(self, layout: Layout) -> bool:
        if layout.partition_by or not self.exists():
            return False
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self} AS JSON"
        ).first()[0]
        metadata = json.loads(metadata_json)
        if metadata["type"] != "EXTERNAL" or metadata.get("provider") != "parquet":
            return False
        if metadata.get("partition_columns") or metadata.get("bucket_columns"):
            return False
        existing_fields = [field.simpleString() for field in self.read().schema]
        return (
            existing_fields
            == [field.simpleString() for field in layout.schema][: len(existing_fields)]
        )

    def _redefine(
        self, version: str, layout: Layout, location: str, partitions: Mapping[str, str]
    ) -> None:
        if not partitions and not self.exists():
            self._define(version, layout, location)
            return
        staging_entry = CatalogEntry(
            self.spark, self.database, f"{self.name}_{uuid.uuid4().hex}"
        )
        staging_entry._define(version, layout, location)
        try:
            staging_entry._add_partitions(partitions)
            self.drop()
            staging_entry._alter(f"RENAME TO {self}")
        finally:
            staging_entry.drop()

    def _define(self, version: str, layout: Layout, location: str) -> None:
        clauses = [
            f"CREATE TABLE {self} ({layout.schema.toNullable().toDDL()}) USING parquet"
        ]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY (`{'`, `'.join(layout.partition_by)}`)")
        if layout.comment is not None:
            clauses.append(f"COMMENT {_sql_literal(layout.comment)}")
        clauses += [f"LOCATION {_sql_literal(location)}", _version_clause(version)]
        self.spark.sql(" ".join(clauses))

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self} {clause}")


def _version_clause(version: str) -> str:
    return (
        f"TBLPROPERTIES ({_sql_literal(_VERSION_PROPERTY)} = {_sql_literal(version)})"
    )


def _partition_clause(partition_name: str) -> str:
    assignments = []
    for segment in partition_name.split("/"):
        column, value = map(unquote, segment.split("="))
        assignments.append(
            f"`{column}` = {'NULL' if value == NULL_PARTITION else _sql_literal(value)}"
        )
    return f"PARTITION ({', '.join(assignments)})"


def _sql_literal(text: str) -> str:
    """Quote text as a SQL string literal. `{` is also escaped so Spark won't expand `${name}`."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
