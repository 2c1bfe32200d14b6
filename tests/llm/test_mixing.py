import random
from collections import Counter, defaultdict

import pytest

from smeltery.llm.mixing import MixtureConfig, mix, plan_mix
from tests.frames import collect_multiset, make_df
from tests.llm.texts import with_conflicting_columns

SCHEMA = "doc_id LONG, text STRING, source STRING"
DOCUMENTS_BY_SOURCE = {"B": 40, "a": 9000, "empty": 0, "z": 2000, "é": 1, None: 700}


def corpus():
    rng = random.Random(4)
    sources = [
        source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (doc_id, "word\t" * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (-1, None, "empty"), (-2, " ", "a"), (None, "no id", "z")]


def reference_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped_weight := sum(
        weights[source] for source in sizes.keys() - capped.keys()
    ):
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / uncapped_weight
        allocations = {
            source: scale * weights[source] for source in sizes.keys() - capped.keys()
        }
        over_cap = [
            source
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | allocations
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def test_samples_are_nested_and_within_half_a_document_of_source_targets(spark):
    budgets = (0.01, 0.5, 1.5, 3.0)
    config = MixtureConfig((5, 2, 1), max_epochs=2)
    plan = plan_mix(make_df(spark, SCHEMA, corpus()), config, budgets).collect()
    weights = dict(zip(DOCUMENTS_BY_SOURCE, (5, 2, 1) * 2))
    copies = defaultdict(int)
    for budget in budgets:
        sizes = Counter()
        sampled_sizes = Counter()
        targets = {}
        for row in (row for row in plan if row.budget == budget):
            assert copies[row.doc_id] <= row.copies <= 2 * (row.size > 0)
            copies[row.doc_id], targets[row.source] = row.copies, row.target
            sizes[row.source] += row.size
            sampled_sizes[row.source] += row.taken
        assert targets == pytest.approx(reference_targets(sizes, weights, budget, 2))
        assert dict(sampled_sizes) == pytest.approx(targets, abs=15)
    assert len(plan) == len(budgets) * len(corpus())


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = corpus()[::7] + [(0, "repeated id", "z")] * 2
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    config = MixtureConfig({"a": 1, "z": 2, None: 1}, max_epochs=2.5, seed=7)
    planned_copies = Counter()
    for row in plan_mix(docs, config, [1]).filter("copies > 0").collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix(docs.repartition(5), config, 1)
    assert (
        mixed_df.dtypes == docs.dtypes
        and collect_multiset(mixed_df, "doc_id", "source") == planned_copies
    )
    assert {source for _, source in planned_copies} == {"a", "z", None}


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        MixtureConfig(weights)
