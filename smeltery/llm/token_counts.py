"""Token counts that are updated incrementally as texts are edited.

`build_token_index` encodes each text once and stores a `TokenTree` with it. Cleaning steps then
pass their edits to `apply_edits`, which re-encodes only the affected leaves. The counts always match
a full encoding of the text with the byte-level BPE vocabulary. Rows are processed independently,
without a shuffle, so null IDs and duplicate rows need no special handling.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit, struct, transform

from smeltery.llm.batches import as_strings, map_slices
from smeltery.llm.token_tree import Edit, TokenTree
from smeltery.storage.scratch import materialize_lookup

# Pre-tokenization regex used by byte-level BPE vocabularies in the GPT-2 family.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TREE_SCHEMA = "n_tokens long, tree_chars array<int>, tree_tokens array<int>"


class BpeCounter:
    """Counts the BPE tokens in a text, treating special-token strings as ordinary text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)

    def __call__(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def build_token_index(docs_df: DataFrame, count_tokens: BpeCounter) -> DataFrame:
    """Return each row's `doc_id`, `text`, `n_tokens` and token tree (`tree_chars`, `tree_tokens`)."""

    def build_trees(batch: pa.RecordBatch) -> list:
        return _trees_to_columns(
            [TokenTree.of(text, count_tokens) for text in as_strings(batch["text"])]
        )

    return map_slices(
        docs_df.select("doc_id", "text"), build_trees, _TREE_SCHEMA, ["doc_id", "text"]
    )


def apply_edits(
    index_df: DataFrame, edits: Column, count_tokens: BpeCounter
) -> DataFrame:
    """Apply each row's `edits` and return the updated index with `n_tokens_before` and `encoded_chars`.

    `encoded_chars` is the number of characters re-encoded. `edits` is an array of (`start`, `end`,
    `replacement`) structs; see `TokenTree.edit`. A null array is a no-op, an edit missing either
    position is ignored, and a null replacement is a deletion. A null text is treated as empty.
    """

    def update_trees(batch: pa.RecordBatch) -> list:
        trees = list(
            map(TokenTree, batch["chars"].to_pylist(), batch["tokens"].to_pylist())
        )
        edit_lists = [
            [Edit(**edit) for edit in raw_edits or ()]
            for raw_edits in batch["edits"].to_pylist()
        ]
        texts = as_strings(batch["text"])
        results = [
            tree.edit(text, row_edits, count_tokens)
            for tree, text, row_edits in zip(trees, texts, edit_lists)
        ]
        return [*zip(*results), *_trees_to_columns(trees)]

    def fill_null_replacement(edit: Column) -> Column:
        replacement = coalesce(edit["replacement"], lit("")).alias("replacement")
        return struct(
            edit["start"].alias("start"), edit["end"].alias("end"), replacement
        )

    valid_edits = F.filter(
        edits, lambda edit: edit["start"].isNotNull() & edit["end"].isNotNull()
    )
    input_df = index_df.select(
        "doc_id",
        "n_tokens",
        "text",
        "tree_chars",
        "tree_tokens",
        transform(valid_edits, fill_null_replacement),
    ).toDF("doc_id", "n_tokens_before", "text", "chars", "tokens", "edits")
    schema = f"text string, encoded_chars long, {_TREE_SCHEMA}"
    return map_slices(input_df, update_trees, schema, ["doc_id", "n_tokens_before"])


def with_edits(index_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Add an `edits` array column from a table of `doc_id`, `start`, `end` and `replacement`.

    Identical edits are deduplicated.
    """
    doc_edits_df = edits_df.groupBy("doc_id").agg(
        collect_set(struct(*Edit._fields)).alias("edits")
    )
    return index_df.drop("edits").join(
        materialize_lookup(doc_edits_df), "doc_id", "left"
    )


def _trees_to_columns(trees: Sequence[TokenTree]) -> list:
    return list(zip(*((tree.n_tokens, tree.chars, tree.tokens) for tree in trees)))
