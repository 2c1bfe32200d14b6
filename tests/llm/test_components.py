import random

from pyspark.sql.functions import col, when

from smeltery.llm.buckets import HOT_BUCKET_THRESHOLD, find_bucket_collisions
from smeltery.llm.components import connected_components
from tests.frames import collect_multiset, collect_by_key, make_df
from tests.llm.texts import reference_connected_components


def test_finds_components_when_edges_span_multiple_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    result = connected_components(
        make_df(spark, "a LONG, b LONG", edges * 2), edges_per_task=100
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_by_key(result, "node", "component") == {
        n: c for n, c in expected.items() if n != c
    }


def test_flags_all_rows_in_hot_buckets_and_drops_singleton_buckets(spark):
    row_id = col("id")
    bucket = (
        when(row_id < 3000, -1)
        .when(row_id < 3002, -2)
        .when(row_id <= 3002 + HOT_BUCKET_THRESHOLD, -3)
    )
    result = find_bucket_collisions(
        spark.range(9000).withColumn("bucket", bucket.otherwise(row_id)), "id"
    )
    expected = {(-1, True): 3000, (-2, False): 2, (-3, True): HOT_BUCKET_THRESHOLD + 1}
    assert collect_multiset(result, "bucket", "crowded") == expected
