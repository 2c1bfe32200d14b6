"""Find near-duplicates of paragraphs in earlier documents using MinHash LSH."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    struct,
    substring,
)

from smeltery.llm.batches import map_slices
from smeltery.llm.buckets import exclude_first_per_key
from smeltery.llm.components import with_component
from smeltery.llm.corpus import DOC_KEY_COLUMNS
from smeltery.llm.linking import SimilarityLinker
from smeltery.llm.similarity import JaccardSimilarity, compute_set_digests
from smeltery.llm.words import Groups, TokenizedTexts, mix_hash
from smeltery.storage.scratch import materialize_lookup, materialize

_PARAGRAPHS_SCHEMA = """paragraphs array<struct<
    start: int, end: int, first_byte: int, n_bytes: int,
    size: long, digest: binary, buckets: array<long>>>"""


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Paragraphs collide if all `rows` MinHash values match in any of `bands`."""

    bands: int
    rows: int

    def recall(self, jaccard: float) -> float:
        """Return the collision probability for a pair with the given Jaccard similarity."""
        return 1 - (1 - jaccard**self.rows) ** self.bands


def tune_banding(jaccard: float, recall: float, max_hashes: int = 128) -> LshBanding:
    """Return the most selective banding within `max_hashes` that reaches `recall` at `jaccard`."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if LshBanding(bands, rows).recall(jaccard) >= recall:
                return LshBanding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at {jaccard}"
    )


def compute_band_keys(
    shingles: np.ndarray, shingle_sets: Groups, banding: LshBanding
) -> np.ndarray:
    """Return one row per non-empty set, with the hash of each band of its MinHash signature."""
    shape = banding.bands, banding.rows
    multipliers = (mix_hash(np.arange(math.prod(shape))).astype(np.uint32) | 1).reshape(
        shape
    )
    # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
    hashes = shingles.astype(np.uint32)
    band_keys = np.empty((len(shingle_sets.sizes), banding.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * m, shingle_sets.starts)
                for m in band_multipliers
            ]
        )
        band_keys[:, band] = mix_hash(minhashes, band_multipliers[:, None]).sum(axis=0)
    return band_keys


def find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, similarity: JaccardSimilarity, recall: float
) -> DataFrame:
    """Return the document key and word span (`start`, `end`) of each paragraph to remove.

    `texts` must include the document key columns. A paragraph is a line of at least `min_words`
    words. Similar paragraphs are clustered, and each cluster is kept only in its first document. A
    pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability; pairs below the threshold are never linked.
    """
    paragraphs = _extract_paragraphs(
        texts, min_words, similarity, tune_banding(similarity.percent / 100, recall)
    )
    utf8_texts = texts.select(
        *DOC_KEY_COLUMNS, col("text").cast("binary").alias("utf8")
    )

    def with_texts(nodes: DataFrame) -> DataFrame:
        nodes = materialize_lookup(nodes)
        byte_ranges = collect_list(struct("node", "first_byte", "n_bytes")).alias(
            "places"
        )
        ranges_by_doc = (
            paragraphs.join(nodes, "node", "left_semi")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(byte_ranges)
        )
        joined = utf8_texts.join(
            materialize_lookup(ranges_by_doc), DOC_KEY_COLUMNS
        ).select("utf8", inline("places"))
        text = substring("utf8", col("first_byte") + 1, col("n_bytes")).cast("string")
        return joined.select("node", text.alias("text")).join(nodes, "node")

    components = SimilarityLinker(paragraphs, with_texts, similarity).components()
    spans = materialize(
        with_component(
            paragraphs.select("node", *DOC_KEY_COLUMNS, "start", "end"), components
        )
    )
    return exclude_first_per_key(spans, "component", "doc").select(
        *DOC_KEY_COLUMNS, "start", "end"
    )


def _extract_paragraphs(
    texts: DataFrame, min_words: int, similarity: JaccardSimilarity, banding: LshBanding
) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        lines = words.per_line()
        starts, ends = (
            bound[lines.sizes >= min_words] for bound in (lines.starts, lines.ends)
        )
        per_text = Groups(np.diff(np.searchsorted(starts, words.per_text.offsets)))
        shingles, shingle_sets = words.shingle_sets(
            similarity.shingle_words, (starts, ends)
        )
        band_keys = compute_band_keys(shingles, shingle_sets, banding)
        word_offsets = per_text.spread(words.per_text.starts)
        signatures = per_text.records(
            start=starts - word_offsets,
            end=ends - word_offsets,
            first_byte=words.starts[starts] - per_text.spread(words.text_bytes.starts),
            n_bytes=words.ends[ends - 1] - words.starts[starts],
            size=shingle_sets.sizes,
            digest=compute_set_digests(shingles, shingle_sets),
            buckets=Groups(np.full(len(band_keys), banding.bands)).lists(
                band_keys.ravel()
            ),
        )
        return [signatures]

    paragraphs = map_slices(
        texts, compute_signatures, _PARAGRAPHS_SCHEMA, DOC_KEY_COLUMNS
    ).select(*DOC_KEY_COLUMNS, inline("paragraphs"))
    return materialize(paragraphs.withColumn("node", monotonically_increasing_id()))
