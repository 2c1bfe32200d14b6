import random

import pytest

import corpus_pipeline
from smeltery.llm.corpus import BENCHMARK, DOCUMENTS
from smeltery.storage.scratch import materialize
from tests.frames import collect_multiset, collect_tuples
from tests.llm.texts import documents, with_conflicting_columns, write_corpus


def make_synthetic_text(seed, length):
    """Generate text in a synthetic language from random syllables."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(length))


def test_each_stage_removes_only_its_injected_bad_rows(spark, tmp_path):
    passage = make_synthetic_text("passage", 60)
    benchmark_item = make_synthetic_text("item", 25)
    clean_texts = {doc_id: make_synthetic_text(doc_id, 150) for doc_id in range(20)}
    clean_texts |= {
        20: f"{make_synthetic_text(20, 100)}\n{passage}",
        None: make_synthetic_text("no id", 30_000),
    }
    bad_rows_by_stage = {
        "language_id": [(30, None), (31, "12 + 34 = 46"), (32, "")],
        "ngram_jaccard_join": [
            (40, clean_texts[0]),
            (41, f"{clean_texts[1]} extra"),
            (2, clean_texts[2]),
        ],
        "substring_dedup": [
            (
                50,
                f"{make_synthetic_text(50, 80)} {passage} {make_synthetic_text(51, 80)}",
            )
        ],
        "benchmark_decontamination": [
            (60, f"{make_synthetic_text(60, 80)}\n{benchmark_item.upper()}")
        ],
    }
    data_dir = write_corpus(tmp_path, {BENCHMARK: [(1, benchmark_item)]})
    rows = [
        *clean_texts.items(),
        *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        removed = collect_multiset(input_docs, "doc_id", "text") - collect_multiset(
            docs, "doc_id", "text"
        )
        assert removed == dict.fromkeys(bad_rows_by_stage.get(name, []), 1)
    deduplicated_text = f"{make_synthetic_text(50, 80)} {make_synthetic_text(51, 80)}"
    assert dict(collect_tuples(docs, "doc_id", "text")) == {
        **clean_texts,
        50: deduplicated_text,
    }
    assert set(collect_multiset(docs, "doc_id").values()) == {1, 2}


def test_corpus_without_text_returns_empty_mixture(spark, tmp_path):
    data_dir = write_corpus(tmp_path, {DOCUMENTS: [(None,) * 5]})
    mixture_df = corpus_pipeline.run(spark, data_dir)
    assert (mixture_df.dtypes, mixture_df.count()) == (
        DOCUMENTS.read(spark, data_dir).dtypes,
        0,
    )


def test_named_run_resumes_after_last_completed_stage(database, tmp_path, monkeypatch):
    calls = []

    def drop_min_id(spark, docs, sf_dir):
        calls.append(
            min_id := min(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))
        )
        if len(calls) == 2:
            raise OSError("crash made up for the test")
        return docs.filter(docs.doc_id > min_id)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_min_id), ("two", drop_min_id)]
    )
    data_dir = write_corpus(
        tmp_path, {DOCUMENTS: [(doc_id, "a", "en", "web", 1) for doc_id in range(3)]}
    )
    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.run_resumably(database, data_dir, "march")
    assert collect_tuples(
        corpus_pipeline.run_resumably(database, data_dir, "march"), "doc_id"
    ) == [(2,)]
    corpus_pipeline.run_resumably(database, data_dir, "april")
    assert calls == [0, 1, 1, 0, 1]
