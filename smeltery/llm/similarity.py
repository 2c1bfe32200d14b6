"""Exact Jaccard similarity between texts, computed per pair or per pair of blocks."""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from smeltery.llm.batches import map_slices
from smeltery.llm.components import compute_spanning_edges
from smeltery.llm.words import Groups, TokenizedTexts, mix_hash

Numbers = TypeVar("Numbers", Column, np.ndarray)

_MATRIX_COLUMNS = 2**11


@dataclass(frozen=True)
class JaccardSimilarity:
    """Similarity criterion: two texts' word shingle sets have a Jaccard index of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")

    def reached(self, intersection_size: Numbers, size_sum: Numbers) -> Numbers:
        """Return whether two sets meet the threshold, given their intersection size and summed sizes."""
        return (100 + self.percent) * intersection_size >= self.percent * size_sum


def compute_set_digests(shingles: np.ndarray, set_groups: Groups) -> pa.Array:
    """Return a 128-bit digest of each shingle set."""
    digest_halves = np.column_stack(
        [set_groups.sum(shingles), set_groups.sum(mix_hash(shingles))]
    )
    digests = pa.Array.from_buffers(
        pa.binary(16), len(digest_halves), [None, pa.py_buffer(digest_halves)]
    )
    return digests.cast(pa.binary())


def filter_similar_pairs(
    pairs_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the fields of the `pair` struct for rows whose `left` and `right` texts are similar."""

    def compute_overlaps(batch: pa.RecordBatch) -> list:
        (left_shingles, left_groups), (right_shingles, right_groups) = (
            TokenizedTexts(batch[side]).shingle_sets(similarity.shingle_words)
            for side in ("left", "right")
        )
        intersection_sizes = [
            len(np.intersect1d(*set_pair, assume_unique=True))
            for set_pair in zip(
                left_groups.split(left_shingles), right_groups.split(right_shingles)
            )
        ]
        return [intersection_sizes, left_groups.sizes + right_groups.sizes]

    overlaps_df = map_slices(
        pairs_df, compute_overlaps, "overlap long, sizes long", ["pair"]
    )
    return overlaps_df.filter(similarity.reached(col("overlap"), col("sizes"))).select(
        "pair.*"
    )


def find_edges_between_blocks(
    blocks_df: DataFrame, similarity: JaccardSimilarity, spanning: bool
) -> DataFrame:
    """Return edges between components with similar texts in the `left` and `right` blocks.

    Each block is an array of (`text`, `component`) structs, and edges point from the larger
    component ID to the smaller. All pairwise intersection sizes come from the product of the two
    blocks' incidence matrices. If `spanning` is set, return only enough edges to preserve
    connectivity.
    """

    def find_edges(batch: pa.RecordBatch) -> list:
        sides = batch["left"].flatten(), batch["right"].flatten()
        left, right = (
            TokenizedTexts(s.field("text")).shingle_sets(similarity.shingle_words)
            for s in sides
        )
        size_sums = np.add.outer(left[1].sizes, right[1].sizes)
        shared_shingles = np.intersect1d(left[0], right[0])
        overlap = np.zeros(size_sums.shape)
        for start in range(0, len(shared_shingles), _MATRIX_COLUMNS):
            columns = shared_shingles[start : start + _MATRIX_COLUMNS]
            overlap += (
                _build_incidence_matrix(*left, columns)
                @ _build_incidence_matrix(*right, columns).T
            )
        match_indices = np.nonzero(similarity.reached(overlap, size_sums))
        edges = np.stack(
            [
                s.field("component").to_numpy()[idx]
                for s, idx in zip(sides, match_indices)
            ]
        )
        edges = edges[:, edges[0] != edges[1]]
        return (
            compute_spanning_edges(edges)
            if spanning
            else [edges.max(axis=0), edges.min(axis=0)]
        )

    return map_slices(blocks_df, find_edges, "node long, other long", max_rows=1)


def _build_incidence_matrix(
    shingles: np.ndarray, set_groups: Groups, columns: np.ndarray
) -> np.ndarray:
    """Build a 0/1 matrix with one row per set, marking which of the sorted `columns` it contains."""
    in_range = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
    column_indices = np.searchsorted(columns, shingles[in_range])
    is_match = columns[column_indices] == shingles[in_range]
    matrix = np.zeros((len(set_groups.sizes), len(columns)), np.float32)
    matrix[set_groups.owners()[in_range[is_match]], column_indices[is_match]] = 1
    return matrix
