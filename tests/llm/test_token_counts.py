from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from smeltery.llm.token_counts import (
    BpeCounter,
    apply_edits,
    build_token_index,
    with_edits,
)
from smeltery.llm.token_tree import LEAF_CHARS, Edit, TokenTree
from smeltery.llm.vocabularies import load_merge_ranks, get_vocabulary_path
from smeltery.storage.scratch import materialize
from tests.frames import collect_multiset, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\x1c",
    "it",
    "'s",
    "'",
    "ll",
    "é",
    "😀",
    "12",
    "!",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "some ordinary words " * 3,
    "x" * LEAF_CHARS,
    "many words " * 60,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def count():
    return BpeCounter(load_merge_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="module")
def count_whole():
    """Return a reference token counter that encodes the full text with the same vocabulary in another library."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=200)
@given(text=TEXTS, data=st.data())
def test_token_counts_stay_exact_after_random_edits(count, count_whole, text, data):
    tree = TokenTree.of(text, count)
    for _ in range(4):
        offsets = sorted(data.draw(st.sets(st.integers(0, len(text)), max_size=6)))
        spans = zip(offsets, [*offsets[1:], len(text)])
        edits = [
            Edit(offset, data.draw(st.integers(offset, max_end)), data.draw(TEXTS))
            for offset, max_end in spans
        ]
        expected = text
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]
        text, _ = tree.edit(text, edits, count)
        assert (text, tree.chars[1], tree.n_tokens) == (
            expected,
            len(text),
            count_whole(text),
        )


def test_edits_at_every_offset_around_leaf_boundary(count, count_whole):
    text = "x" * (LEAF_CHARS - 2) + "it  's\n\nthe end"
    for start in range(LEAF_CHARS - 3, len(text) + 1):
        for edit in (
            Edit(start, start + n, replacement)
            for n in range(3)
            for replacement in ("", " ", "\n", "a")
        ):
            tree = TokenTree.of(text, count)
            assert count_whole(tree.edit(text, [edit], count)[0]) == tree.n_tokens


def test_small_edit_of_long_text_reencodes_few_characters(count, count_whole):
    text = " ".join(random_words(1, 100_000))
    tree = TokenTree.of(text, count)
    edited_text, encoded_chars = tree.edit(
        text, [Edit(300_000, 300_003, "changed")], count
    )
    assert tree.n_tokens == count_whole(edited_text) and encoded_chars < 3 * LEAF_CHARS


def test_overlapping_and_out_of_bounds_edits_are_clipped(count):
    edits = [Edit(4, 99, "C"), Edit(-5, 2, "A"), Edit(1, 3, "B"), Edit(50, 2, "D")]
    assert TokenTree.of("012345", count).edit("012345", edits, count)[0] == "AB3CD"


def test_materialized_index_stays_correct_across_edit_rounds(spark, count, count_whole):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "no id")]
    index_df = materialize(
        build_token_index(with_conflicting_columns(documents(spark, rows)), count)
    )
    assert collect_multiset(index_df, "doc_id", "n_tokens").keys() == {
        (doc_id, count_whole(text)) for doc_id, text in rows
    }

    edit_rows = [
        (0, 0, 0, "new "),
        (4, 0, 1, None),
        (5, None, 2, "?"),
        (99, 0, 1, "?"),
    ] * 2
    edits_df = make_df(
        spark, "doc_id LONG, start INT, end INT, replacement STRING", edit_rows
    )
    for _ in range(2):
        index_df = materialize(
            apply_edits(with_edits(index_df, edits_df), col("edits"), count)
        )
    texts = [
        (doc_id, {0: "new new ", 4: "e"}.get(doc_id, text or ""))
        for doc_id, text in rows
    ]
    expected = [(doc_id, text, count_whole(text)) for doc_id, text in texts]
    assert collect_multiset(index_df, "doc_id", "text", "n_tokens") == Counter(expected)
