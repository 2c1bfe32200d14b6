import pyarrow as pa
import pytest

from smeltery.llm import linking
from smeltery.llm.paragraph_minhash import compute_band_keys, tune_banding
from smeltery.llm.passage_dedup import (
    remove_duplicate_passages,
    find_duplicate_passages,
)
from smeltery.llm.words import TokenizedTexts
from tests.frames import collect_multiset, collect_by_key
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    altered,
    documents,
    ascii_lower,
    random_words,
    shingles,
    find_similar_clusters,
    spaced_words,
    windows,
    with_conflicting_columns,
)


def corpus():
    """Build texts with passages duplicated as whole lines, within lines, across lines, partially and with edits."""
    passage = random_words("passage", 120)
    other = random_words("other", 50)
    long = random_words("long", 100_000)
    texts = [
        [passage[:35] + random_words(1, 40)],
        [random_words(2, 10), passage, other[:49]],
        [random_words(3, 200) + passage[10:70] + random_words(4, 30)],
        [
            passage[:20],
            passage[20:40],
            [word.upper() for word in passage[40:60]],
            random_words(5, 9),
        ],
        [other, random_words(6, 3), other],
        [random_words(7, 1) + other],
        [(random_words(10, 60) + other + random_words(11, 60)) * 2],
        [long],
        [random_words(8, 5), long[90_000:90_051] + random_words(9, 80)],
        *(
            [random_words(-seed, 12), altered(passage, seed % 4, seed)]
            for seed in range(10, 50)
        ),
    ]
    return dict(
        enumerate(
            [
                *("\n".join(map(" ".join, lines)) for lines in texts),
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )


def brute_force_passage_dedup(texts):
    paragraphs = {}
    first_doc_by_window = {}
    removed = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        start = 0
        for line in (text or "").split("\n"):
            if (end := start + len(spaced_words(line))) - start >= 50:
                paragraphs[doc_id, start, end] = shingles(line)
            start = end
        for pos, window in enumerate(windows(spaced_words(ascii_lower(text)), 50)):
            if first_doc_by_window.setdefault(window, doc_id) != doc_id:
                removed[doc_id].update(range(pos, pos + 50))
    for (doc_id, start, end), canonical in find_similar_clusters(paragraphs).items():
        if canonical[0] != doc_id:
            removed[doc_id].update(range(start, end))
    return {
        doc_id: (
            [
                w
                for pos, w in enumerate(spaced_words(text))
                if pos not in removed[doc_id]
            ],
            len(removed[doc_id]),
        )
        for doc_id, text in texts.items()
    }


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = tune_banding(0.8, recall=0.999)
    n_pairs = 2000
    texts = [
        " ".join(random_words(seed, 104)[:length])
        for seed in range(n_pairs)
        for length in (104, 84)
    ]
    keys = compute_band_keys(*TokenizedTexts(pa.array(texts)).shingle_sets(5), banding)
    assert banding.recall(0.8) >= 0.999 > 0.1 > banding.recall(0.3)
    assert (keys[0::2] == keys[1::2]).any(axis=1).mean() >= 0.996
    with pytest.raises(ValueError, match="can't reach"):
        tune_banding(0.1, recall=0.999, max_hashes=8)


def test_removed_passages_match_brute_force(spark):
    texts = corpus()
    report_df = find_duplicate_passages(documents(spark, texts.items()))
    results = collect_by_key(report_df, "doc_id", "text", "n_removed_words")
    actual = {
        doc_id: (spaced_words(text), n_removed)
        for doc_id, (text, n_removed) in results.items()
    }
    assert actual == brute_force_passage_dedup(texts)
    assert all(
        text == texts[doc_id]
        for doc_id, (text, n_removed) in results.items()
        if not n_removed
    )


def test_preserves_lines_and_columns_and_drops_fully_duplicated_documents(
    spark, no_broadcasts
):
    passage = " ".join(random_words(1, 50))
    filler = " ".join(random_words(2, 30))
    unchanged = [(1, passage), (1, passage), (4, None), (2, "same id, other text")]
    changed = [(2, f" Head\n{passage}\nFoot"), (None, f"{filler} {passage}\nnext")]
    docs = with_conflicting_columns(
        documents(spark, [*unchanged, *changed, (3, f"{passage}\n")])
    )
    expected = documents(
        spark, [*unchanged, (2, " Head\nFoot"), (None, f"{filler}\nnext")]
    )
    assert collect_multiset(remove_duplicate_passages(docs)) == collect_multiset(
        with_conflicting_columns(expected)
    )


def test_removes_near_duplicate_paragraphs_when_pivot_is_salted(spark, monkeypatch):
    monkeypatch.setattr(linking, "_PAIRS_PER_SHARE", 4)
    paragraph = " ".join(random_words("shared", 80))
    docs = documents(
        spark, [(doc_id, f"{paragraph} own{doc_id}") for doc_id in range(40)]
    )
    removed_counts = {
        row.doc_id: row.n_removed_words
        for row in find_duplicate_passages(docs).collect()
    }
    assert removed_counts == {0: 0} | dict.fromkeys(range(1, 40), 81)
