import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.language_id import (
    identify_languages,
    filter_by_language,
    fit_language_model,
    compute_letter_vectors,
    compute_profiles,
)
from tests.frames import collect_multiset, collect_by_key, make_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is rather fine this morning, and the children are playing in the garden.",
    ),
    (
        "de",
        "Das Wetter ist heute Morgen ziemlich schön, und die Kinder spielen im Garten.",
    ),
    ("ru", "Погода сегодня утром довольно хорошая, и дети играют в саду."),
    ("en", None),
    (None, "Unlabelled text teaches nothing."),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(spark, "lang STRING, text STRING", TRAINING_SAMPLES)
    )


def reference_profile(text, dimensions):
    def to_bipolar_vector(letter):
        bits = compute_letter_vectors(np.array([ord(letter)]), dimensions)
        return 1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(int)

    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in f" {text or ''} ")
    trigram_counts = Counter(
        gram for gram in zip(letters, letters[1:], letters[2:]) if gram[1] != " "
    )
    profile = np.zeros(dimensions)
    for trigram, count in trigram_counts.items():
        rotated = [
            np.roll(to_bipolar_vector(letter), 64 * position)
            for position, letter in enumerate(trigram)
        ]
        profile += round(math.sqrt(count)) * np.prod(rotated, axis=0)
    return profile


def test_profiles_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for _, text in TRAINING_SAMPLES),
        "".join(map(chr, range(0x4E00, 0x5400))),
    ]
    expected = [reference_profile(text, 256) for text in texts]
    assert np.array_equal(compute_profiles(pa.array(texts), 256), expected)


def test_classifies_unseen_sentences_and_marks_texts_without_letters_undetermined(
    spark, model
):
    texts = [
        "THEY ARE IN THE KITCHEN",
        "Die Katze ist schön",
        "дети дома",
        None,
        "",
        "12 + 3!",
    ]
    result = identify_languages(documents(spark, enumerate(texts)), model)
    predictions = collect_by_key(result, "doc_id", "lang_pred", "score")
    assert [predictions[doc_id][0] for doc_id in range(6)] == [
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert [0 < predictions[doc_id][1] <= 1 for doc_id in range(6)] == [True] * 3 + [
        False
    ] * 3


def test_model_is_independent_of_partitioning(spark, model):
    single_partition_model = fit_language_model(
        make_df(spark, "lang STRING, text STRING", TRAINING_SAMPLES[::-1]).coalesce(1)
    )
    assert single_partition_model.languages == model.languages == ("de", "en", "ru")
    assert np.array_equal(single_partition_model.prototypes, model.prototypes)


def test_filter_keeps_only_requested_languages(spark, model):
    english = [(1, "the garden"), (1, "the garden"), (None, "fine weather " * 50_000)]
    others = [(1, "die Kinder"), (None, None), (2, "ελληνικό κείμενο")]
    filtered = filter_by_language(
        with_conflicting_columns(documents(spark, english + others)), model, ["en"]
    )
    assert collect_multiset(filtered) == collect_multiset(
        with_conflicting_columns(documents(spark, english))
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, [(1, "text"), (2, "!")])
    model = fit_language_model(documents(spark, []))
    assert collect_multiset(identify_languages(docs, model)) == {
        (1, "und", 0.0): 1,
        (2, "und", 0.0): 1,
    }
    assert collect_multiset(filter_by_language(docs, model), "doc_id") == {(1,): 1}
