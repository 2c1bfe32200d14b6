import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.batches import slice_batches
from smeltery.llm.words import TokenizedTexts
from tests.llm.texts import EDGE_CASE_TEXTS, ascii_lower, shingles, spaced_words

TEXTS = st.lists(
    st.text("aAbé\0 \n\t", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS), min_size=1
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string()).slice(1))
    actual = tokenized.per_text.lists(
        tokenized.spellings().cast(pa.string())
    ).to_pylist()
    assert actual == [spaced_words(ascii_lower(text)) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, length):
    hashes, shingle_sets = TokenizedTexts(pa.array(texts, pa.string())).shingle_sets(
        length
    )
    expected = [shingles(text, length) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


def test_slice_batches_respects_limits_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["ab", None, "cd", "x" * 9, "e", "f", "g", "h"]})
    assert [
        sliced.num_rows for sliced in slice_batches([batch], max_bytes=4, max_rows=3)
    ] == [3, 1, 3, 1]
