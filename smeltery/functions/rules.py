"""Data quality rules for events, shared by batch and streaming jobs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, isnan, lit, translate, when


def is_positive(value: Column) -> Column:
    """Check whether a number is greater than zero or NaN. Never returns null.

    Spark's `> 0` matches the same rows, but the predicate would be pushed down to Parquet. Many
    writers omit NaN from their statistics, so a row group with NaN and no positive values would be
    skipped.
    """
    return value.isNotNull() & ((value > 0) | isnan(value))


def is_clean() -> Column:
    """Check the silver rule: positive amount, non-null event type. Never null, so safe to negate."""
    return is_positive(col("amount")) & col("event_type").isNotNull()


def is_measurable() -> Column:
    """Check whether an event is clean and has a finite amount, as required for statistics."""
    return is_clean() & (col("amount") > 0) & (col("amount") < float("inf"))


def rejection_reason() -> Column:
    """Return the first reason a row is rejected from silver, or null if the row is valid."""
    amount = col("amount")
    return (
        when(amount.isNull(), "null_amount")
        .when(amount == 0, "zero_amount")
        .when(amount < 0, "negative_amount")
        .when(col("event_type").isNull(), "null_type")
    )


def normalize_label(label: Column | str) -> Column:
    """Trim ASCII whitespace from a label and lowercase A-Z, leaving other characters unchanged."""
    trimmed = btrim(label, lit(" \t\r\n"))
    return translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
