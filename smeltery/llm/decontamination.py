"""Benchmark decontamination of a training corpus by n-gram overlap.

Each benchmark item is split into n-grams of `ngram_size` consecutive words; a shorter item forms a
single n-gram. Text is tokenized with `grams.tokenize_normalized`, so matching ignores case,
punctuation and line breaks. A word in a document is contaminated if it lies within any occurrence
of a benchmark n-gram. No Python runs on the executors.

`benchmark` has the columns `item_id` and `text`. An item without words matches nothing. Rows with
the same id are treated as one item. Matches of an item with a null id still count, but the item is
omitted from `item_ids`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, sort_array

from smeltery.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_id_from_key,
    join_doc_results,
    unpack_with_text,
)
from smeltery.llm.grams import find_ngram_matches, tokenize_normalized, explode_ngrams
from smeltery.llm.spans import NOT_ALPHANUMERIC, merge_spans, remove_spans

WINDOW_WORDS = 10


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, matched `spans` and sorted `item_ids` per document.

    Exact duplicate rows are reported once.
    """
    merged_df = merge_spans(
        _find_benchmark_matches(docs, benchmark, ngram_size),
        F.max("n_words").alias("n_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_hit = col("n_covered").alias("n_hit")
    return merged_df.select(doc_id_from_key(), "n_words", n_hit, "spans", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    matches_df = _find_benchmark_matches(docs, benchmark, ngram_size).filter(
        col("start").isNotNull()
    )
    return join_doc_results(
        docs, matches_df.select(*DOC_KEY_COLUMNS).distinct(), "left_anti"
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words from each document's text, keeping all rows."""
    matches_df = _find_benchmark_matches(docs, benchmark, ngram_size).filter(
        col("start").isNotNull()
    )
    cleaned_text = remove_spans(col("row.text"), col("spans"), NOT_ALPHANUMERIC)
    return unpack_with_text(
        join_doc_results(docs, merge_spans(matches_df)), cleaned_text
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    items_df = benchmark.select("item_id", tokenize_normalized("text").alias("words"))
    ngrams_df = explode_ngrams(items_df.filter(size("words") > 0), ngram_size).drop(
        "offset"
    )
    # Safe to collect: there are at most `ngram_size` distinct lengths.
    ngram_lengths = [
        row[0] for row in ngrams_df.select(size("gram")).distinct().collect()
    ]
    return find_ngram_matches(docs, ngrams_df.distinct(), ngram_lengths)
