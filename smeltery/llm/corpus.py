"""Corpus datasets, and helpers for joining per-document results back to the documents.

The join key is `DOC_KEY_COLUMNS`: the document id and a hash of its text. Rows with the same id but
different text therefore stay distinct, duplicate rows share their results, and null ids sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from smeltery.sources.datasets import Dataset
from smeltery.storage.scratch import materialize_lookup

DOCUMENTS = Dataset(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
# Evaluation items, whose text must not leak into a training set.
BENCHMARK = Dataset("benchmark", "item_id BIGINT, text STRING")
# Human-annotated binary labels (0 or 1) for a subset of the documents.
LABELS = Dataset("labels", "doc_id BIGINT, quality INT, toxic INT")
PAGES = Dataset("pages", "page_id BIGINT, url STRING, html STRING")

DOC_KEY_COLUMNS = ["doc", "text_hash"]
_NULL_ID_SENTINEL = 2**63 - 1


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY_COLUMNS` and `text` of each document."""
    return docs.select(*_key_columns(), "text")


def doc_id_from_key(key_col: str = "doc") -> Column:
    """Recover `doc_id` from the key's `doc` column, mapping the sentinel back to null."""
    return nullif(col(key_col), lit(_NULL_ID_SENTINEL)).alias("doc_id")


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results to documents, nesting document columns in a `row` struct to avoid name clashes.

    Texts are shuffled only if the results are too large to broadcast.
    """
    packed_df = docs.select(*_key_columns(), struct("*").alias("row"))
    return packed_df.join(materialize_lookup(results_df), DOC_KEY_COLUMNS, how)


def unpack_with_text(packed_df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the `row` struct with `new_text`, updating an integer `n_chars` if the text changed."""
    field_types = {
        field.name: field.dataType.simpleString()
        for field in packed_df.schema["row"].dataType
    }
    row = col("row").withField("text", col("new_text"))
    if field_types.get("n_chars") in ("int", "bigint"):
        new_length = when(col("new_text") != col("row.text"), length("new_text"))
        row = row.withField("n_chars", new_length.otherwise(col("row.n_chars")))
    return (
        packed_df.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def is_in_fold(fold: int, folds: int) -> Column:
    """Check whether a document's id hashes to the given fold. Null ids belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def _key_columns() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), xxhash64("text").alias("text_hash")]
