import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from smeltery.llm import linking, rare_shingles
from smeltery.llm.jaccard_join import (
    drop_near_duplicates,
    hamming_distance,
    compute_parity_sketches,
    compute_pigeonhole_keys,
    cluster_near_duplicates,
    find_similar_pairs,
)
from smeltery.llm.words import TokenizedTexts
from tests.frames import collect_multiset, collect_by_key, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    altered,
    documents,
    random_words,
    shingles,
    find_similar_clusters,
    similar_keys,
    with_conflicting_columns,
)


def make_near_duplicate_texts():
    """Generate texts of varying length, each with variants above and below the similarity threshold."""
    texts = []
    for length in (3, 8, 9, 12, 20, 36, 44, 68, 132, 260, 600):
        words = random_words(length, length)
        texts += [
            words,
            words[: 4 + (length - 4) * 4 // 5],
            words[: 3 + (length - 4) * 4 // 5],
        ]
        texts += [altered(words, 1 + seed * length // 150, seed) for seed in range(6)]
    return [" ".join(words) for words in texts]


def make_dense_cluster_texts():
    """Generate a large cluster near the similarity threshold, plus texts that share boilerplate."""
    rng = random.Random(3)
    base = random_words("base", 120)
    boilerplate = random_words("boilerplate", 60)
    texts = [altered(base, rng.randint(1, 3), seed) for seed in range(300)]
    texts += [
        random_words(-seed, rng.randrange(5, 40)) + boilerplate for seed in range(100)
    ]
    return [" ".join(words) for words in [*texts, *[random_words("copied", 30)] * 100]]


def assert_groups_match_brute_force(spark, texts):
    texts_by_id = dict(enumerate(random.Random(0).sample(texts, len(texts)), -5))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    result = cluster_near_duplicates(documents(spark, texts_by_id.items()))
    expected = {
        doc_id: (len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in find_similar_clusters(shingle_sets).items()
    }
    assert collect_by_key(result, "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_sets_share_a_key_and_sketch_distance_is_a_lower_bound(percent):
    texts = make_near_duplicate_texts()
    hashes, sets = TokenizedTexts(pa.array(texts)).shingle_sets(5)
    keys = compute_pigeonhole_keys(hashes, sets, percent).to_pylist()
    sketches = compute_parity_sketches(hashes, sets)
    for (i, left), (j, right) in combinations(enumerate(map(shingles, texts)), 2):
        assert hamming_distance(sketches[i], sketches[j]) <= len(left ^ right)
        if 100 * len(left & right) >= percent * len(left | right):
            assert set(keys[i]) & set(keys[j])


def test_clusters_match_brute_force(spark):
    long_words = random_words("long", 200_000)
    long_texts = [" ".join(words) for words in (long_words, altered(long_words, 50, 1))]
    assert_groups_match_brute_force(
        spark,
        [*make_near_duplicate_texts(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *long_texts],
    )


def test_dense_clusters_match_brute_force_across_multiple_blocks(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(linking, "_BLOCK_SHINGLES", 2**13)
    monkeypatch.setattr(linking, "_PAIRS_PER_SHARE", 8)
    monkeypatch.setattr(rare_shingles, "_PACK_BYTES", 2**14)
    assert_groups_match_brute_force(spark, make_dense_cluster_texts())


def test_lookup_spreads_high_degree_node_across_partitions(spark):
    texts = spark.range(20_001).selectExpr("id AS node", "string(id) AS text")
    pairs = spark.range(1, 20_001).selectExpr("id AS node", "0L AS other")
    endpoints = linking.look_up_pair_nodes(
        pairs, lambda df: texts.join(broadcast(df), "node")
    )
    rows = collect_tuples(endpoints.select("node", "text", spark_partition_id()))
    assert len(rows) == 40_000 and all(text == str(node) for node, text, _ in rows)
    partition_counts = Counter(
        partition_id for node, _, partition_id in rows if node == 0
    )
    assert partition_counts.total() == 20_000 and max(partition_counts.values()) < 5_000


def test_extra_pivot_rounds_do_not_change_clusters(spark, monkeypatch):
    monkeypatch.setattr(linking, "_MANY_PARTNERS", 10)
    assert_groups_match_brute_force(spark, make_dense_cluster_texts())


def test_find_similar_pairs_returns_each_pair_of_distinct_texts_once(spark):
    texts = dict(
        enumerate(
            [
                *make_near_duplicate_texts(),
                *make_dense_cluster_texts(),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    class_ids = {}
    shingle_sets = {
        doc_id: frozenset(shingles(text))
        for doc_id, text in texts.items()
        if shingles(text)
    }
    expected = {
        doc_id: class_ids.setdefault(shingle_set, doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    }
    pairs, members = find_similar_pairs(documents(spark, texts.items()))
    assert collect_by_key(members, "doc_id", "class_id") == expected
    assert collect_multiset(pairs) == dict.fromkeys(
        similar_keys(
            {class_id: shingle_set for shingle_set, class_id in class_ids.items()}
        ),
        1,
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    duplicates = [(5, "a b"), (5, "a b"), (9, "A  b"), (None, "a b")]
    others = [(5, "other"), (None, "alone"), (1, None), (2, None)]
    docs = with_conflicting_columns(documents(spark, duplicates + others))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated, "doc_id", "text") == dict.fromkeys(
        [duplicates[0], *others], 1
    )
