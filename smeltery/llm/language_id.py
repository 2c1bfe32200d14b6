"""Language identification using hyperdimensional profiles of letter trigrams.

Each letter has a fixed random vector of +1/-1 values. A trigram vector is the elementwise product
(binding) of its three letter vectors, each rotated by its position, and a text's profile is the sum
(bundling) of its trigram vectors. A language's prototype is the sum of its training profiles, and a
text is assigned to the prototype with the highest cosine similarity (Joshi, Halseth and Kanerva,
2016). The model is one vector per language, regardless of corpus or alphabet size.

Unicode letters are lowercased; all other characters are word separators. Each trigram is weighted
by the square root of its frequency in the text, so that a few repeated words can't dominate.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from smeltery.llm.batches import as_strings, map_batches, map_slices, slice_batches
from smeltery.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts, join_doc_results
from smeltery.llm.words import Groups, mix_hash

UNDETERMINED_LANGUAGE = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000
# Unrelated profiles have a cosine of about 1 / sqrt(DIMENSIONS); this is over four times that.
MIN_SCORE = 0.1

# Batch sizes for prediction texts, training texts and trigrams, which bound matrix sizes per task.
_TEXTS, _TEXTS_TO_LEARN, _TRIGRAMS = 64, 1024, 512


@dataclass(frozen=True)
class LanguageModel:
    """The trained `languages` in sorted order, with one row of `prototypes` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_model(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit one prototype per `lang` from the `text` column, ignoring rows with a null `lang`.

    Profiles are integer-valued, so the model doesn't depend on how the rows are partitioned.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("dimensions must be a multiple of 64 and at least 192")

    def sum_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in slice_batches(batches, max_rows=_TEXTS_TO_LEARN):
            labels = batch["lang"].dictionary_encode()
            profiles = compute_profiles(
                batch["text"], dimensions, labels.indices.to_numpy()
            )
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                sums[language] += profile.astype(np.int64)
        for language, profile in sums.items():
            yield pa.record_batch({"lang": [language], "profile": [profile]})

    labelled = docs.filter(col("lang").isNotNull()).select("lang", "text")
    partial_sums = map_batches(
        labelled, sum_profiles, "lang string, profile array<long>"
    )
    totals = (
        partial_sums.select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    sorted_totals = sort_array(
        collect_list(struct("pos", col("sum(col)").alias("total")))
    )
    rows = totals.groupBy("lang").agg(sorted_totals["total"]).take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    profile_by_language = dict(sorted(rows))
    prototypes = np.array(list(profile_by_language.values()), np.float64).reshape(
        -1, dimensions
    )
    return LanguageModel(tuple(profile_by_language), _l2_normalize(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and cosine `score` from 0 to 1.

    Ties resolve to the first language in sorted order. The prediction is `und` with a score of 0
    if the text has no letters or the model has no languages.
    """
    return _predict_languages(docs.select("doc_id", "text"), model, ["doc_id"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. A model with no languages can't classify,
    so every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = _predict_languages(select_keyed_texts(docs), model, DOC_KEY_COLUMNS)
    rejected = predictions.filter(~is_allowed | (col("score") < min_score)).select(
        *DOC_KEY_COLUMNS
    )
    return join_doc_results(docs, rejected, "left_anti").select("row.*")


def compute_profiles(
    texts: pa.Array, dimensions: int, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Return one profile per text, or one sum per group if `group_ids` gives each text's group."""
    alphabet, text_ids, trigram_ids, counts = _count_trigrams(as_strings(texts))
    group_ids = (
        np.arange(len(texts)) if group_ids is None else group_ids.astype(np.int64)
    )
    profiles = np.zeros((group_ids.max() + 1, dimensions))
    letter_vectors = compute_letter_vectors(alphabet, dimensions)
    is_new_trigram = np.diff(trigram_ids, prepend=-1) != 0
    distinct_trigrams = trigram_ids[is_new_trigram]
    column_index = np.cumsum(is_new_trigram) - 1
    for start in range(0, len(distinct_trigrams), _TRIGRAMS):
        block = distinct_trigrams[start : start + _TRIGRAMS]
        block_slice = slice(*np.searchsorted(column_index, [start, start + _TRIGRAMS]))
        flat_index = (
            group_ids[text_ids[block_slice]] * len(block)
            + column_index[block_slice]
            - start
        )
        weights = np.bincount(
            flat_index, np.sqrt(counts[block_slice]).round(), len(profiles) * len(block)
        )
        weights = weights.reshape(len(profiles), -1).astype(np.float32)
        # A set bit encodes -1, so multiplying signs is an XOR.
        trigram_vectors = 0
        for position, letter_ids in enumerate(
            np.unravel_index(block, [len(alphabet)] * 3)
        ):
            trigram_vectors = trigram_vectors ^ np.roll(
                letter_vectors[letter_ids], position, axis=1
            )
        signs = 1 - 2 * np.unpackbits(trigram_vectors.view(np.uint8), axis=1).view(
            np.int8
        )
        profiles += weights @ signs.astype(np.float32)
    return profiles


def compute_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each letter's random vector packed into 64-bit words, where a set bit encodes -1."""
    return mix_hash(mix_hash(code_points)[:, None], np.arange(dimensions // 64))


def _count_trigrams(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet's code points, then text IDs, trigram IDs and counts sorted by trigram.

    One trigram is centered on each letter and encoded as an integer whose base is the alphabet size.
    """
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized_points = [
        ord(c.lower()[0] if c.isalpha() else " ")
        for c in map(chr, distinct_points.tolist())
    ]
    digit_lookup = np.zeros(distinct_points[-1] + 1, np.int64)
    alphabet, digit_lookup[distinct_points] = np.unique(
        normalized_points, return_inverse=True
    )
    digits = digit_lookup[code_points]
    base = len(alphabet)
    trigrams = (digits[:-2] * base + digits[1:-1]) * base + digits[2:]
    char_text_ids = Groups([len(text) + 1 for text in texts]).owners()[:-1]
    # The space sorts before every letter, so its digit is 0.
    keys, counts = np.unique(
        (trigrams * len(texts) + char_text_ids)[digits[1:-1] > 0], return_counts=True
    )
    trigram_ids, text_ids = np.divmod(keys, len(texts))
    return alphabet, text_ids, trigram_ids, counts


def _predict_languages(
    texts: DataFrame, model: LanguageModel, passthrough_columns: list[str]
) -> DataFrame:
    labels = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)
    prototypes = model.prototypes

    def predict_batch(batch: pa.RecordBatch) -> list:
        vectors = _l2_normalize(compute_profiles(batch["text"], prototypes.shape[1]))
        undetermined_scores = np.where(vectors.any(axis=1), -np.inf, np.inf)
        cosines = vectors @ prototypes.T
        best_index = np.column_stack([cosines, undetermined_scores]).argmax(axis=1)
        return [labels[best_index], cosines.max(axis=1, initial=0).clip(max=1)]

    return map_slices(
        texts,
        predict_batch,
        "lang_pred string, score double",
        passthrough_columns,
        max_rows=_TEXTS,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued rows to unit length, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
