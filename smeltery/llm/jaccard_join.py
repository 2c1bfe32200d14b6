"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Each shingle flips one bit of a document's parity sketch. Shared shingles cancel when two sketches
are XORed, so their Hamming distance is a lower bound on the size of the sets' symmetric difference.
For similar sets of given sizes, that difference is at most some `d`.

All documents in a size band split a very wide sketch into the same segments. By the pigeonhole
principle, two sketches that differ in at most `d` bits agree on one of the first `d + 1` segments
of each, in any common order. The densest segments come first, since nearly empty ones would match
by chance. Documents are joined on those segments, prefiltered by the Hamming distance of a narrow
sketch, and then verified against their texts. No step produces false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from smeltery.llm.batches import as_bytes, map_slices
from smeltery.llm.components import with_component
from smeltery.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_id_from_key,
    select_keyed_texts,
    join_doc_results,
)
from smeltery.llm.linking import (
    SimilarityLinker,
    explode_pair_nodes,
    look_up_pair_nodes,
)
from smeltery.llm.similarity import JaccardSimilarity, compute_set_digests
from smeltery.llm.words import Groups, TokenizedTexts, mix_hash
from smeltery.storage.scratch import materialize_lookup, materialize


def cluster_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` (a row count) for each row.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle yields
    a single shingle. The component ID is the smallest `doc_id` reachable through similar pairs. A
    text without words matches nothing. Identical rows are treated like any other duplicates, and a
    component ID is null only if the component has no non-null `doc_id`.
    """
    return _assign_components(docs, similarity).select(
        doc_id_from_key(),
        col("size").alias("n_shingles"),
        doc_id_from_key("first.doc").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row, the one with the smallest ID, from each `cluster_near_duplicates` component.

    All rows without words are kept.
    """
    duplicates = _assign_components(docs, similarity).filter(
        col("node") != col("first.node")
    )
    shares_first_key = struct(*DOC_KEY_COLUMNS) == struct(
        *(f"first.{name}" for name in DOC_KEY_COLUMNS)
    )
    duplicates = materialize(
        duplicates.select(*DOC_KEY_COLUMNS, shares_first_key.alias("repeats_first"))
    )
    deduplicated = join_doc_results(
        docs, duplicates.select(*DOC_KEY_COLUMNS), "left_anti"
    )
    # Identical rows share a key, so the anti join also drops the row to keep. Add one copy back.
    if not (exact_duplicates := duplicates.filter("repeats_first")).isEmpty():
        dropped_rows = join_doc_results(
            docs, exact_duplicates.select(*DOC_KEY_COLUMNS), "left_semi"
        )
        deduplicated = deduplicated.union(
            dropped_rows.groupBy(*DOC_KEY_COLUMNS).agg(first("row"))
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar (`class_id`, `other_class_id`) pairs and a `doc_id` to `class_id` mapping.

    A class is the rows that share a non-empty shingle set, identified by their smallest ID. Unlike
    `cluster_near_duplicates`, the output is quadratic in the size of a near-duplicate cluster.
    """
    sketches, linker = _build_sketches(docs, similarity)
    non_empty = sketches.filter("size > 0")
    classes = materialize(
        non_empty.groupBy("digest").agg(
            F.min("node").alias("node"), F.min("doc").alias("first")
        )
    )
    endpoints = classes.join(explode_pair_nodes(linker.all_links()), "node").groupBy(
        "pair"
    )
    pairs = endpoints.agg(
        F.min("first").alias("low"), F.max("first").alias("high")
    ).select(
        doc_id_from_key("low").alias("class_id"),
        doc_id_from_key("high").alias("other_class_id"),
    )
    members = non_empty.select("doc", "digest").join(classes, "digest")
    return pairs, members.select(
        doc_id_from_key(), doc_id_from_key("first").alias("class_id")
    )


def compute_parity_sketches(shingles: np.ndarray, sets: Groups) -> list[bytes]:
    """Return each set's narrow sketch, with a power-of-two width of two to four bits per shingle."""
    sketches = Groups(np.maximum(2 << _size_band(sets.sizes), 64))
    bit_positions = shingles.view(np.int64) & sets.spread(sketches.sizes - 1)
    flip_counts = np.bincount(
        sets.spread(sketches.starts) + bit_positions, minlength=sketches.total
    )
    packed = np.packbits(flip_counts & 1)
    return [sketch.tobytes() for sketch in Groups(sketches.sizes // 8).split(packed)]


def hamming_distance(sketch: bytes, other: bytes) -> int:
    """Count the differing bits after XOR-folding the wider sketch to the narrower one's width."""
    narrow, wide = sorted((sketch, other), key=len)
    difference = int.from_bytes(narrow)
    for start in range(0, len(wide), len(narrow)):
        difference ^= int.from_bytes(wide[start : start + len(narrow)])
    return difference.bit_count()


def compute_pigeonhole_keys(
    shingles: np.ndarray, sets: Groups, percent: int
) -> pa.ListArray:
    """Return join keys for each sorted set, such that similar sets share at least one key.

    A pair is joined in the size band of its larger set, so each set also emits keys for the bands
    of any larger sets it could match.
    """
    max_match_size = sets.sizes * 100 // percent
    own_band = _size_band(sets.sizes)
    band_entries = Groups(
        (_size_band(max_match_size) - own_band + 1) * (sets.sizes > 0)
    )
    set_index = band_entries.owners()
    band = band_entries.count_from(own_band)

    def max_symmetric_difference(
        size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (size + other_size) * (100 - percent) // (100 + percent)

    band_limit = 1 << band
    # Use a third more segments than any set in the band needs, so the sparsest can be skipped.
    segments = Groups(
        (max_symmetric_difference(band_limit, band_limit) + 1) * 4 // 3 + 1
    )
    entry_sets = Groups(sets.sizes[set_index])
    entry_shingles = shingles[entry_sets.count_from(sets.starts[set_index])]
    # The wide sketch has one bit per hash value. A segment is a hash range, stored as the XOR of
    # the hashes in it.
    segment_index = (entry_shingles >> np.uint64(33)).view(
        np.int64
    ) * entry_sets.spread(segments.sizes) >> 31
    segment_shingles = Groups(
        np.bincount(
            segment_index + entry_sets.spread(segments.starts), minlength=segments.total
        )
    )
    prefix_xor = np.concatenate(
        [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(entry_shingles)]
    )

    keys = Groups(
        max_symmetric_difference(
            entry_sets.sizes, np.minimum(max_match_size[set_index], band_limit)
        )
        + 1
    )
    densest_first = np.argsort(
        (segments.owners() << 32) - segment_shingles.sizes, kind="stable"
    )
    selected = densest_first[keys.count_from(segments.starts)]
    segment_id = (selected - keys.spread(segments.starts)) << 6 | keys.spread(band)
    key_hashes = mix_hash(
        prefix_xor[segment_shingles.ends[selected]]
        ^ prefix_xor[segment_shingles.starts[selected]],
        segment_id,
    )
    return Groups(band_entries.sum(keys.sizes)).lists(key_hashes)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest `b` such that `size <= 2 ** b` for each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _build_sketches(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, SimilarityLinker]:
    """Return a DataFrame of each row's key, `node`, `size` and sketches, and a linker over it."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, sets = TokenizedTexts(batch["text"]).shingle_sets(
            similarity.shingle_words
        )
        keys = compute_pigeonhole_keys(shingles, sets, similarity.percent)
        return [
            sets.sizes,
            compute_set_digests(shingles, sets),
            compute_parity_sketches(shingles, sets),
            keys,
        ]

    texts = select_keyed_texts(docs)
    schema = "size long, digest binary, sketch binary, buckets array<long>"
    sketches = materialize(
        map_slices(texts, sketch_batch, schema, DOC_KEY_COLUMNS).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    def with_texts(nodes: DataFrame) -> DataFrame:
        keyed_nodes = nodes.join(sketches.select("node", *DOC_KEY_COLUMNS), "node")
        return texts.join(materialize_lookup(keyed_nodes), DOC_KEY_COLUMNS).drop(
            *DOC_KEY_COLUMNS
        )

    def prefilter_pairs(pairs: DataFrame) -> DataFrame:
        return _filter_by_hamming_bound(pairs, sketches, similarity)

    return sketches, SimilarityLinker(
        sketches.filter("size > 0"), with_texts, similarity, prefilter_pairs
    )


def _assign_components(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's key, `node` and `size`, with its component's size and `first` row."""
    sketches, linker = _build_sketches(docs, similarity)
    nodes = sketches.select("node", "size", *DOC_KEY_COLUMNS)
    members = materialize(with_component(nodes, linker.components()))
    row_id = struct(*DOC_KEY_COLUMNS, "node")
    component_stats = members.groupBy("component").agg(
        F.min(row_id).alias("first"), count("*").alias("component_size")
    )
    joined = members.join(
        materialize_lookup(component_stats.filter("component_size > 1")),
        "component",
        "left",
    )
    return joined.withColumn("first", coalesce("first", row_id)).fillna(
        {"component_size": 1}
    )


def _filter_by_hamming_bound(
    pairs: DataFrame, sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def compute_distances(batch: pa.RecordBatch) -> list:
        return [
            list(
                map(hamming_distance, as_bytes(batch["left"]), as_bytes(batch["right"]))
            )
        ]

    def with_sketches(nodes: DataFrame) -> DataFrame:
        return sketches.select("node", "size", "sketch").join(
            materialize_lookup(nodes), "node"
        )

    endpoints = look_up_pair_nodes(pairs, with_sketches)
    sketch_pairs = endpoints.groupBy("pair").agg(
        F.min("sketch").alias("left"),
        F.max("sketch").alias("right"),
        F.sum("size").alias("sizes"),
    )
    distances = map_slices(
        sketch_pairs, compute_distances, "distance long", ["pair", "sizes"]
    )
    max_overlap = shiftright(col("sizes") - col("distance"), 1)
    return distances.filter(similarity.reached(max_overlap, col("sizes"))).select(
        "pair.*"
    )
