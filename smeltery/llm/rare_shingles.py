"""Bucket heavily overlapping texts by their rarest shingles (prefix filtering)."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from smeltery.llm.batches import map_slices
from smeltery.llm.similarity import JaccardSimilarity
from smeltery.llm.words import Groups, TokenizedTexts
from smeltery.storage.scratch import materialize_lookup, materialize

_PACK_BYTES = 2**19


def bucket_by_rarest_shingles(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return rows of `bucket`, `node`, `size` and `reach` for each input `node` and `text`.

    A pair must be compared in the bucket of its rarest shared shingle. Its overlap is then limited
    to that shingle and the more frequent ones, and `reach` is this upper bound. A text is therefore
    assigned only to buckets where its `reach` can meet the similarity threshold, and a text with
    many unique shingles is assigned to none.

    Texts are processed in size-bounded packs, so a shingle common to all yields one row per pack.
    """

    def extract_shingles(pack: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Groups]:
        members = pack["members"].flatten()
        shingles, shingle_sets = TokenizedTexts(members.field("text")).shingle_sets(
            similarity.shingle_words
        )
        return members.field("node").to_numpy(), shingles.view(np.int64), shingle_sets

    def count_shingles(pack: pa.RecordBatch) -> list:
        distinct, counts = np.unique(extract_shingles(pack)[1], return_counts=True)
        return [pack["pack"].to_numpy().repeat(len(distinct)), distinct, counts]

    def assign_buckets(pack: pa.RecordBatch) -> list:
        nodes, shingles, shingle_sets = extract_shingles(pack)
        order = pack["commonest_first"].flatten().to_numpy()
        ranks = pd.Index(order).get_indexer(shingles)
        shared = Groups(shingle_sets.sum(ranks >= 0))
        buckets = order[
            np.sort(shared.owners() * len(order) + ranks[ranks >= 0]) % len(order)
        ]
        size = shared.spread(shingle_sets.sizes)
        max_overlap = shared.count_from(1)
        in_prefix = 100 * max_overlap >= similarity.percent * size
        return [
            column[in_prefix]
            for column in (buckets, shared.spread(nodes), size, max_overlap)
        ]

    packs = _pack_texts(materialize(texts))
    shingle_counts = materialize(
        map_slices(packs, count_shingles, "pack long, shingle long, n long", max_rows=1)
    )
    frequencies = shingle_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    by_frequency_desc = sort_array(
        collect_list(struct("frequency", "shingle")), asc=False
    )
    shingle_orders = (
        shingle_counts.join(
            materialize_lookup(frequencies.where("frequency > 1")), "shingle"
        )
        .groupBy("pack")
        .agg(by_frequency_desc["shingle"].alias("commonest_first"))
    )
    schema = "bucket long, node long, size long, reach long"
    return map_slices(
        packs.join(shingle_orders, "pack"), assign_buckets, schema, max_rows=1
    )


def _pack_texts(texts: DataFrame) -> DataFrame:
    [total_bytes] = texts.agg(F.sum(octet_length("text"))).first()
    pack_id = pmod(xxhash64("node"), math.ceil((total_bytes or 1) / _PACK_BYTES)).alias(
        "pack"
    )
    return texts.groupBy(pack_id).agg(
        collect_set(struct("node", "text")).alias("members")
    )
