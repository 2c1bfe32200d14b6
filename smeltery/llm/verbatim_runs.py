"""Detect word sequences duplicated from an earlier document, regardless of line boundaries.

Each window of `min_words` words has an anchor: the minimum hash of its half-length subwindows.
Identical windows have the same anchor, and adjacent windows usually do too (winnowing; Schleimer
et al., 2003). One row can therefore represent a span of consecutive windows. Individual windows are
compared only where spans share an anchor but differ in content, which happens at the edges of a
duplicated passage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct

from smeltery.llm.batches import map_slices
from smeltery.llm.buckets import exclude_first_per_key, find_bucket_collisions
from smeltery.llm.corpus import DOC_KEY_COLUMNS
from smeltery.llm.words import Groups, TokenizedTexts, run_start_mask
from smeltery.storage.scratch import materialize_lookup, materialize


def find_duplicate_runs(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return document keys and `start`/`end` word spans covering exactly the windows seen in an earlier text."""
    spans_df = materialize(
        find_bucket_collisions(_find_anchor_spans(texts_df, min_words), "doc").drop(
            "crowded"
        )
    )
    first_docs_df = materialize(
        spans_df.groupBy("bucket", "content").agg(F.min("doc").alias("first"))
    )
    spans_df = materialize(
        spans_df.join(materialize_lookup(first_docs_df), ["bucket", "content"])
    )
    mixed_buckets_df = materialize_lookup(
        first_docs_df.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    windows_df = _expand_windows(
        texts_df,
        spans_df.filter("doc = first").join(mixed_buckets_df, "bucket"),
        min_words,
    )
    span_columns = *DOC_KEY_COLUMNS, "start", "end"
    partial_matches_df = exclude_first_per_key(windows_df, "content", "doc").select(
        *span_columns
    )
    return (
        spans_df.filter("doc > first").select(*span_columns).union(partial_matches_df)
    )


def _flatten_word_spans(
    spans: pa.ListArray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, Groups]:
    """Flatten per-text spans into start and end indices into `words`, plus their grouping by text."""
    per_text = Groups(spans.value_lengths().fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    offsets = per_text.spread(words.per_text.starts)
    return (
        offsets + flat_spans.field("start").to_numpy(),
        offsets + flat_spans.field("end").to_numpy(),
        per_text,
    )


def _find_anchor_spans(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return spans of consecutive windows that share an anchor (`bucket`), with their content hash."""
    half_window = (min_words + 1) // 2

    def winnow(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        positions = np.arange(max(words.per_text.total - half_window + 1, 0))
        anchors = _sliding_minimum(
            words.span_hashes(positions, positions + half_window),
            min_words - half_window,
        )
        window_starts, window_groups = words.windows(min_words)
        is_run_start = run_start_mask(anchors[window_starts], window_groups)
        starts = window_starts[is_run_start]
        ends = window_starts[np.roll(is_run_start, -1)] + min_words
        return [
            _hash_spans(
                words,
                starts,
                ends,
                Groups(window_groups.sum(is_run_start)),
                bucket=anchors[starts],
            )
        ]

    schema = "spans array<struct<start: int, end: int, content: long, bucket: long>>"
    return materialize(map_slices(texts_df, winnow, schema, DOC_KEY_COLUMNS)).select(
        *DOC_KEY_COLUMNS, inline("spans")
    )


def _expand_windows(
    texts_df: DataFrame, spans_df: DataFrame, min_words: int
) -> DataFrame:
    """Return one row per window in the given spans, with its content hash."""

    def hash_windows(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        starts, ends, per_text = _flatten_word_spans(batch["spans"], words)
        window_groups = Groups(ends - starts - min_words + 1)
        window_starts = window_groups.count_from(starts)
        return [
            _hash_spans(
                words,
                window_starts,
                window_starts + min_words,
                Groups(per_text.sum(window_groups.sizes)),
            )
        ]

    doc_spans_df = spans_df.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = "windows array<struct<start: int, end: int, content: long>>"
    windows_df = map_slices(
        texts_df.join(materialize_lookup(doc_spans_df), DOC_KEY_COLUMNS),
        hash_windows,
        schema,
        DOC_KEY_COLUMNS,
    )
    return materialize(windows_df).select(*DOC_KEY_COLUMNS, inline("windows"))


def _hash_spans(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    per_text: Groups,
    **extra_fields: np.ndarray
) -> pa.ListArray:
    offsets = per_text.spread(words.per_text.starts)
    hashes = words.span_hashes(starts, ends)
    return per_text.records(
        start=starts - offsets, end=ends - offsets, content=hashes, **extra_fields
    )


def _sliding_minimum(values: np.ndarray, lookahead: int) -> np.ndarray:
    """Return the minimum of each value and the next `lookahead` values, doubling the window each pass."""
    covered = 0
    while covered < lookahead:
        step = min(covered + 1, lookahead - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
