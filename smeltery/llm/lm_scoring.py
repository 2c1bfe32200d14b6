"""Score document likelihood under a subword language model fitted to the corpus.

Tokens are whitespace-delimited words, with A-Z lowercased, plus one end token per text. A word's
probability is the sum over all its segmentations into pieces of an existing vocabulary. The
vocabulary is fixed; its weights initialize expectation-maximization on the counts of all training
words.

No piece spans two words, so each distinct word is scored once. The most frequent words are sent to
the tasks in a size-bounded lookup table, which keeps the hot keys out of every shuffle; the
remaining words are joined.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from smeltery.llm.batches import map_slices, slice_batches
from smeltery.llm.lattice import Lattice, PieceVocabulary
from smeltery.llm.words import Groups, TokenizedTexts
from smeltery.storage.scratch import materialize

MAX_FREQUENT_WORDS = 2**18
# Longer words take several slots in the frequent-word table, which also bounds its size in bytes.
_WORD_BYTES = 32

# Larger slices than usual pre-aggregate more occurrences of each word.
_COUNTING_SLICE_BYTES = 2**22
_LATTICE_SLICE_BYTES = 2**16


@dataclass(frozen=True)
class SubwordModel:
    """A fitted model holding the natural log probabilities of the pieces and the end token."""

    pieces: PieceVocabulary
    log_probabilities: np.ndarray
    log_end: float


def score_documents(
    docs: DataFrame,
    pieces: PieceVocabulary,
    is_training: Column,
    *,
    rounds: int = 2,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Fit a model on the `is_training` rows for `rounds` EM iterations, then score every row.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total
    training tokens) and two log10 probabilities of the text: `base_score` under a whole-token model
    with add-one smoothing, and `score` under the subword model. A null or empty text consists of
    just its end token. Duplicate rows are each counted. If there are no training rows, the
    vocabulary's original weights are used.
    """
    texts = docs.select(
        "doc_id", "text", is_training.eqNullSafe(True).alias("is_training")
    )
    word_counts = count_words(texts)
    n_texts = texts.where("is_training").count()
    n_words, n_distinct = (
        word_counts.where("count > 0").agg(F.sum("count"), F.count("*")).first()
    )
    train_tokens = (n_words or 0) + n_texts
    log_denominator = math.log10(train_tokens + n_distinct + (n_texts > 0) + 1)

    model = fit_subword_model(word_counts, n_texts, pieces, rounds)
    totals = _sum_scores_per_text(
        texts, _score_words(word_counts, model), frequent_words
    )
    n_tokens = col("n_words") + 1
    base_score = col("log_count") + math.log10(n_texts + 1) - n_tokens * log_denominator
    return totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(n_texts > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        ((col("log_probability") + model.log_end) / math.log(10)).alias("score"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct `word` as bytes, with its training `count` and total `occurrences`."""

    def count_batch(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        encoded = words.spellings().dictionary_encode()
        training_mask = words.per_text.spread(
            batch["is_training"].to_numpy(zero_copy_only=False)
        )
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        return [
            distinct,
            np.bincount(codes[training_mask], minlength=len(distinct)),
            np.bincount(codes),
        ]

    inputs = texts.select("text", "is_training")
    schema = "word binary, count long, occurrences long"
    partial_counts = map_slices(
        inputs, count_batch, schema, max_bytes=_COUNTING_SLICE_BYTES
    )
    sums = (F.sum(name).alias(name) for name in ("count", "occurrences"))
    return materialize(partial_counts.groupBy("word").agg(*sums))


def get_most_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` top rows of `count_words` output, by occurrences across all texts.

    Only the distinct occurrence counts are sorted, and there are under sqrt(2n) for `n` tokens.
    """
    slots = F.sum(ceil(length("word") / _WORD_BYTES)).alias("room")
    cumulative_slots = F.sum("room").over(Window.orderBy(desc("occurrences")))
    ranked = (
        word_counts.groupBy("occurrences")
        .agg(slots)
        .withColumn("filled", cumulative_slots)
    )
    [cutoff] = ranked.where(col("filled") > limit).agg(F.max("occurrences")).first()
    return (
        word_counts
        if cutoff is None
        else word_counts.where(col("occurrences") > cutoff)
    )


def fit_subword_model(
    word_counts: DataFrame, n_texts: int, pieces: PieceVocabulary, rounds: int
) -> SubwordModel:
    """Re-estimate the piece probabilities from the word counts of `n_texts` training texts.

    The vocabulary's original weights act as a prior worth one pseudocount per piece, so no
    probability becomes zero.
    """

    def build_model(piece_counts: np.ndarray, n_end_tokens: int) -> SubwordModel:
        smoothed = piece_counts + pieces.prior * len(piece_counts)
        total = smoothed.sum() + n_end_tokens + 1
        return SubwordModel(
            pieces, np.log(smoothed / total), math.log((n_end_tokens + 1) / total)
        )

    model = build_model(np.zeros(len(pieces.prior)), 0)
    for _ in range(rounds):
        model = build_model(
            _compute_expected_counts(word_counts.where("count > 0"), model), n_texts
        )
    return model


def _compute_expected_counts(word_counts: DataFrame, model: SubwordModel) -> np.ndarray:
    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.log_probabilities))
        for batch in slice_batches(batches, _LATTICE_SLICE_BYTES):
            lattice = Lattice(batch["word"], model.pieces, model.log_probabilities)
            piece_counts += lattice.expected_counts(batch["count"].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "piece long, uses double")
    piece_ids, piece_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(
        piece_ids.to_numpy(), piece_counts.to_numpy(), len(model.log_probabilities)
    )


def _score_words(word_counts: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each `word` and its counts, with the terms one occurrence adds to a text's totals."""

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            Lattice(
                batch["word"], model.pieces, model.log_probabilities
            ).log_probabilities()
        ]

    word_scores = map_slices(
        word_counts,
        score_batch,
        "log_probability double",
        word_counts.columns,
        max_bytes=_LATTICE_SLICE_BYTES,
    )
    count = col("count")
    terms = {"log_count": log10(count + 1), "known": (count > 0).cast("double")}
    return materialize(word_scores).withColumns(terms)


def _sum_scores_per_text(
    texts: DataFrame, word_scores: DataFrame, frequent_words: int
) -> DataFrame:
    """Return `doc_id`, `n_words` and the sum of each score term over the words of each row."""
    terms = [
        name
        for name in word_scores.columns
        if name not in ("word", "count", "occurrences")
    ]
    frequent_table = get_most_frequent_words(word_scores, frequent_words).toArrow()
    word_index = pd.Index(frequent_table["word"].to_pylist(), dtype=object)
    # Words missing from the lookup table get index -1, which selects the appended zero.
    term_values = [np.append(frequent_table[term].to_numpy(), 0) for term in terms]

    def sum_frequent_scores(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        encoded = words.spellings().dictionary_encode()
        indices = word_index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        indices, text_indices = (
            indices[encoded.indices.to_numpy()],
            words.per_text.owners(),
        )
        rare_per_text = Groups(words.per_text.sum(indices < 0))
        return [
            words.per_text.sizes,
            rare_per_text.lists(encoded.filter(indices < 0).dictionary_decode()),
            *(
                np.bincount(text_indices, values[indices], batch.num_rows)
                for values in term_values
            ),
        ]

    schema = ", ".join(
        ["n_words long, rare array<binary>", *(f"{t} double" for t in terms)]
    )
    partial_sums = map_slices(
        texts.select("doc_id", "text"), sum_frequent_scores, schema, ["doc_id"]
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_scores = partial_sums.select("row", explode("rare").alias("word")).join(
        word_scores, "word"
    )
    combined = partial_sums.drop("rare").unionByName(
        rare_scores.select("row", *terms), allowMissingColumns=True
    )
    return combined.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "n_words")),
        *(F.sum(term).alias(term) for term in terms),
    )
