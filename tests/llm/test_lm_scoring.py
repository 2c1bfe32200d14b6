import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from smeltery.llm.corpus import DOCUMENTS
from smeltery.llm.lattice import Lattice, PieceVocabulary
from smeltery.llm.lm_scoring import (
    get_most_frequent_words,
    score_documents,
    count_words,
)
from smeltery.llm.queries import SUBWORD_VOCABULARY
from smeltery.llm.vocabularies import load_piece_weights, get_vocabulary_path
from tests.frames import collect_by_key, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    random_words,
    spaced_words,
    with_conflicting_columns,
)

WEIGHTS = {" a": 5, "a": 4, "ab": 3, "b": 3, "aba": 2, " ": 2, "é": 1, "a\0": 1}
PIECES = PieceVocabulary({piece.encode(): weight for piece, weight in WEIGHTS.items()})


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES.spellings):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    words = [word.encode() for word in ("a", "ababa", "béa", "zab", "a\0a")]
    counts = [1, 2, 3, 4, 5]
    probabilities = []
    expected_counts = np.zeros(len(PIECES.prior))
    for word, count in zip(words, counts):
        paths = [
            (path, PIECES.prior[path].prod())
            for path in enumerate_segmentations(b" " + word)
        ]
        probabilities.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight / probabilities[-1])
    lattice = Lattice(pa.array(words), PIECES, np.log(PIECES.prior))
    assert lattice.log_probabilities() == pytest.approx(np.log(probabilities))
    assert lattice.expected_counts(np.array(counts)) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    log_probs = np.log(PIECES.prior)
    get_piece_id = PIECES.spellings.index
    [actual] = Lattice(
        pa.array([b"z" * 100_000]), PIECES, log_probs
    ).log_probabilities()
    assert actual == pytest.approx(
        log_probs[get_piece_id(b" ")] + 100_000 * log_probs[get_piece_id(b"z")]
    )


@pytest.mark.parametrize("trained_below", [20, -1])
def test_lookup_and_join_produce_same_scores(spark, trained_below):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, 3 * seed, vocabulary=300)) for seed in range(20)),
    ]
    rows = [*enumerate(texts), (4, "One"), (None, "no id")]
    tokens = {doc_id: [*spaced_words(ascii_lower(text)), None] for doc_id, text in rows}
    counts = Counter(
        t for doc_id, _ in rows[:-1] if doc_id < trained_below for t in tokens[doc_id]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    is_training = col("doc_id") < trained_below
    join_rows = score_documents(docs, PIECES, is_training, frequent_words=5).collect()
    lookup_rows = score_documents(docs, PIECES, is_training).collect()
    assert Counter(row.doc_id for row in join_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in join_rows + lookup_rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        baseline = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row[1:5] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            pytest.approx(baseline),
        )
    scores = [
        {row.doc_id: row.score for row in result} for result in (join_rows, lookup_rows)
    ]
    assert scores[0] == pytest.approx(scores[1]) and max(scores[0].values()) < 0


def test_frequent_words_include_unseen_words_and_respect_byte_limit(spark):
    docs = documents(spark, [(1, "a a a b " + f"{'x' * 1000} " * 2), (2, "hot " * 50)])
    counts = count_words(docs.withColumn("is_training", col("doc_id") == 1))
    assert collect_by_key(get_most_frequent_words(counts, 10), "word", "count") == {
        b"hot": 0,
        b"a": 3,
    }


def test_fitting_improves_likelihood_of_held_out_text_but_not_scrambled_text(
    spark, sample_dir
):
    docs = DOCUMENTS.read(spark, sample_dir)
    held_out = " ".join(
        text for (text,) in collect_tuples(docs.filter("doc_id < 20"), "text")
    )
    # The scrambled text is synthetic test data.
    scrambled = "".join(random.Random(0).sample(held_out, len(held_out)))
    docs = docs.union(documents(spark, [(-1, held_out), (-2, scrambled)]))
    pieces = PieceVocabulary(
        load_piece_weights(get_vocabulary_path(SUBWORD_VOCABULARY))
    )
    untrained, fitted = (
        collect_by_key(
            score_documents(docs, pieces, col("doc_id") >= 20, rounds=n),
            "doc_id",
            "score",
        )
        for n in (0, 2)
    )
    assert fitted[-1] > 0.8 * untrained[-1] and fitted[-2] < 1.5 * fitted[-1]
