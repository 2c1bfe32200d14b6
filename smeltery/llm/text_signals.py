"""Surface-level text statistics used as inputs to quality rules."""

from collections.abc import Sequence
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.batches import as_bytes, map_slices
from smeltery.llm.words import TokenizedTexts, span_coverage_mask, mix_hash

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_punctuation": punctuation,
    "n_digits": digits,
    "n_upper": ascii_uppercase,
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)


def compute_text_signals(
    df: DataFrame, passthrough_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_columns` and the following counts for each row's `text` (all 0 if null).

    - `n_words`: words delimited by ASCII whitespace; `word_chars`: code points in those words.
    - `n_lines`: non-blank lines; `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a five-word window that occurs more than once in the text.
    - `n_symbols`, `n_punctuation`, `n_digits`, `n_upper`: ASCII characters in each class.
    """
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return map_slices(
        df.select(*passthrough_columns, "text"),
        _count,
        schema,
        passthrough_columns,
        max_rows=2**10,
    )


def _count(batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], fold_case=False)
    bin_indices = words.text_bytes.spread(np.arange(batch.num_rows) * 256) + words.data
    byte_counts = np.bincount(bin_indices, minlength=batch.num_rows * 256).reshape(
        -1, 256
    )

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in as_bytes(batch["text"])
    ]
    return [
        words.per_text.sizes,
        words.text_bytes.sizes - continuation_bytes - count_chars(whitespace),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        *map(count_chars, _CHARACTER_CLASSES.values()),
    ]


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts, window_groups = words.windows(REPEAT_WINDOW)
    salted_hashes = mix_hash(
        words.span_hashes(starts, starts + REPEAT_WINDOW), window_groups.owners()
    )
    repeat_starts = starts[pd.Index(salted_hashes).duplicated(keep=False)]
    return words.per_text.sum(
        span_coverage_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, words.per_text.total
        )
    )
