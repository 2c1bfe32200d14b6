import pytest

from smeltery.llm.corpus import BENCHMARK
from smeltery.llm.decontamination import (
    detect_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from tests.frames import collect_multiset, collect_by_key, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    random_words,
    windows,
    with_conflicting_columns,
)

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def brute_force_contamination(text, items):
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        if ngram_size := min(10, len(plain_words(item_text))):
            item_ngrams = set(windows(plain_words(item_text), ngram_size))
            for start, ngram in enumerate(windows(words, ngram_size)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("broadcast", [True, False])
def test_detect_contamination_matches_brute_force(
    spark, request, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr("smeltery.llm.grams._SLOT_BITS", 1)
    items = [
        (length, " ".join(random_words(length, length, vocabulary=2)))
        for length in range(6, 16)
    ]
    items += [
        (6, "École"),
        (None, "one"),
        (20, None),
        (21, "?"),
        (22, BENCHMARK_ITEM),
        (22, BENCHMARK_ITEM),
        (23, "k"),
    ]
    texts = [
        ", ".join(random_words(seed, seed, vocabulary=2)).upper() for seed in range(60)
    ]
    texts = dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, f"{'filler ' * 200_000}{BENCHMARK_ITEM}"])
    )
    result = detect_contamination(
        documents(spark, texts.items()), make_df(spark, BENCHMARK.schema, items)
    )
    expected = {
        doc_id: brute_force_contamination(text, items) for doc_id, text in texts.items()
    }
    assert collect_by_key(result, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_removes_contaminated_documents_or_spans(spark):
    benchmark = make_df(
        spark, BENCHMARK.schema, [(1, BENCHMARK_ITEM), (2, "tiny item")]
    )
    clean = [
        (1, "Clean."),
        (1, "Clean."),
        (2, None),
        (None, BENCHMARK_ITEM.replace("five", "5")),
    ]
    contaminated = [
        (1, f"(Quote: {BENCHMARK_ITEM.title()}!\nNext) Tiny-item, end"),
        (None, "tiny item"),
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    expected_after_drop = with_conflicting_columns(documents(spark, clean))
    assert collect_multiset(drop_contaminated(docs, benchmark)) == collect_multiset(
        expected_after_drop
    )
    expected_after_span_removal = with_conflicting_columns(
        documents(spark, [*clean, (1, "(Quote:\nNext) end"), (None, "")])
    )
    assert collect_multiset(
        remove_contaminated_spans(docs, benchmark)
    ) == collect_multiset(expected_after_span_removal)


def test_plan_uses_broadcast_join_without_python_udfs(spark, capsys):
    rows = [(1, BENCHMARK_ITEM)]
    detect_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK.schema, rows)
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
