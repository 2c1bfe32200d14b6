"""Parse JSON records into typed columns, isolating errors to the malformed field or line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.types import StringType, StructType

from smeltery.functions import json_tokens
from smeltery.sources.datasets import EVENT_SCHEMA

NOT_OBJECT = "not_object"


def decode_records(
    df: DataFrame, json_col: str, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Parse the JSON object in `json_col` and add a column for each field of `schema`.

    Field names are case-sensitive. Missing or mistyped fields are null, and all fields are null if
    the input isn't a single JSON object. An additional `problem` column holds `not_object`, the
    name of the first mistyped field, or null for a valid record.
    """
    record = col("_record")
    field_columns = {}
    parse_error = when(record.isNull(), NOT_OBJECT)
    for field in schema:
        token = json_tokens.get_field_token(record, field.name)
        field_columns[field.name] = json_tokens.cast_token(token, field.dataType)
        parse_error = parse_error.when(
            token.isNotNull() & col(field.name).isNull(), field.name
        )
    # The explode blocks predicate pushdown. With a plain column, each pushed-down filter would
    # parse the JSON again.
    parsed = explode(array(json_tokens.record(json_col, schema.fieldNames())))
    return (
        df.withColumn("_record", parsed)
        .withColumns(field_columns)
        .withColumn("problem", parse_error)
        .drop("_record")
    )


def explode_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per top-level field of each JSON object, with `field_name` and `json_kind`."""
    return df.withColumn("_entry", explode(json_tokens.parse_entries(json_col))).select(
        *df.columns,
        json_tokens.cast_token(col("_entry.key"), StringType()).alias("field_name"),
        json_tokens.kind(col("_entry.value")).alias("json_kind"),
    )
