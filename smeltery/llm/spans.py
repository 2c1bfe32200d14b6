"""Operations on half-open word spans [`start`, `end`), using built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    transform,
    when,
)

from smeltery.llm.corpus import DOC_KEY_COLUMNS

# Word separators, written as the contents of a regex character class: ASCII whitespace, or every
# non-alphanumeric ASCII character.
WHITE_SPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each document's spans into a sorted array `spans`, with total length `n_covered`.

    Rows with a null span contribute only to the additional `aggregates`.
    """
    preceding = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end_df = spans_df.withColumn("reached", F.max("end").over(preceding))
    is_new_span = col("start") > coalesce("reached", lit(-1))
    starts = sort_array(collect_list(when(is_new_span, col("start"))))
    previous_ends = sort_array(collect_list(when(is_new_span, col("reached"))))
    ends = array_compact(array_append(previous_ends, F.max("end")))
    newly_covered = greatest(col("end") - greatest("start", "reached"), lit(0))
    return max_end_df.groupBy(*DOC_KEY_COLUMNS).agg(
        arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans"),
        F.sum(newly_covered).alias("n_covered"),
        *aggregates,
    )


def remove_spans(text: Column, spans: Column, separator_chars: str) -> Column:
    """Remove the words in sorted, disjoint spans from the text, along with their trailing separators.

    The remaining text is preserved. Removing the end of a line does not join it to the next line.
    """

    def join_remaining(tokens: Column) -> Column:
        def join_range(start: Column, end: Column) -> Column:
            return array_join(F.slice(tokens, start + 1, end - start), "")

        def is_line_start(word_index: Column) -> Column:
            return (word_index == 0) | get(tokens, word_index - 1).contains("\n")

        def get_text_before(span: Column, span_index: Column) -> Column:
            segment = join_range(
                coalesce(get(spans, span_index - 1)["end"], lit(0)), span["start"]
            )
            needs_newline = is_line_start(span["end"]) & ~is_line_start(span["start"])
            return when(needs_newline, concat(rtrim(segment), lit("\n"))).otherwise(
                segment
            )

        suffix = join_range(element_at(spans, -1)["end"], size(tokens))
        return concat(array_join(transform(spans, get_text_before), ""), suffix)

    leading_separators = regexp_extract(text, f"^[{separator_chars}]*", 0)
    tokens = regexp_extract_all(
        text, lit(f"[^{separator_chars}]+[{separator_chars}]*"), 0
    )
    # Wrapping the tokens in a single-element array makes Spark split the text once, not per span.
    cleaned_text = concat(
        leading_separators, transform(array(tokens), join_remaining)[0]
    )
    return when(size(spans) > 0, cleaned_text).otherwise(text)
