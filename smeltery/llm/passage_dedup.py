"""Remove passages that already appear in an earlier document.

`paragraph_minhash` finds whole paragraphs that are near-duplicates. It misses passages embedded in
a longer line or split across short lines, so `verbatim_runs` covers those.

"Earlier" means a smaller `doc_id`, with nulls last. Rows with the same id are not deduplicated
against each other, so repetition within a text and fully duplicated rows are left unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit, regexp_count, when

from smeltery.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    join_doc_results,
    unpack_with_text,
)
from smeltery.llm.paragraph_minhash import find_duplicate_paragraphs
from smeltery.llm.similarity import JaccardSimilarity
from smeltery.llm.spans import WHITE_SPACE, merge_spans, remove_spans
from smeltery.llm.verbatim_runs import find_duplicate_runs


@dataclass(frozen=True)
class PassageDedupConfig:
    """Criteria for duplicate passages. Words are compared with A-Z lowercased.

    Matches shorter than `min_words` are ignored as common phrasing. `recall` is the probability of
    detecting a pair of paragraphs exactly at the `similarity` threshold.
    """

    min_words: int = 50
    similarity: JaccardSimilarity = JaccardSimilarity()
    recall: float = 0.999

    def __post_init__(self):
        if self.min_words < 1:
            raise ValueError("a passage needs at least one word")


def find_duplicate_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_removed_words`, `removed_spans` and the remaining `text` for each row."""
    return join_doc_results(docs, _find_spans_to_remove(docs, config)).select(
        doc_id_from_key(),
        coalesce("n_covered", lit(0)).alias("n_removed_words"),
        coalesce("spans", array()).alias("removed_spans"),
        _remaining_text().alias("text"),
    )


def remove_duplicate_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages, dropping any document whose words are all removed."""
    with_spans = join_doc_results(docs, _find_spans_to_remove(docs, config))
    first_span = get("spans", 0)
    n_words = regexp_count("row.text", lit(f"[^{WHITE_SPACE}]+"))
    is_fully_removed = when(
        first_span["start"] == 0, first_span["end"] == n_words
    ).otherwise(False)
    return unpack_with_text(with_spans.filter(~is_fully_removed), _remaining_text())


def _find_spans_to_remove(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    paragraphs = find_duplicate_paragraphs(
        texts, config.min_words, config.similarity, config.recall
    )
    return merge_spans(paragraphs.union(find_duplicate_runs(texts, config.min_words)))


def _remaining_text() -> Column:
    return remove_spans(col("row.text"), col("spans"), WHITE_SPACE)
