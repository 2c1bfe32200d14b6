"""Synthetic test documents and pure Python reference implementations of the operators."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from smeltery.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tests.frames import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "!?",
    "One",
    "one\n",
    "ÉCOLE école \N{KELVIN SIGN} İ a\N{NO-BREAK SPACE}b nul\0inside 😀 漢字",
    "again " * 70,
    "x" * 20_000,
]
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "doc",
    "text_hash",
    "row",
    "node",
    "size",
    "hash",
    "spans",
    "score",
    "copies",
    "a.b",
]


def random_words(seed, length, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def altered(words, n_edits, seed):
    """Return a copy of `words` with `n_edits` random edits (substitutions, insertions or deletions)."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{rng.random()}"
        words[pos : pos + 1] = rng.choice(
            [[new_word], [new_word], [new_word, words[pos]], []]
        )
    return words


def documents(spark, texts, **columns):
    """Build a documents DataFrame with three partitions from (doc_id, text) pairs."""
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    return make_df(spark, DOCUMENTS.schema, rows).withColumns(columns).repartition(3)


def write_corpus(data_dir, tables):
    for dataset in (DOCUMENTS, BENCHMARK, LABELS, PAGES):
        table = make_arrow_table(dataset.schema, tables.get(dataset, []))
        pq.write_table(table, data_dir / f"{dataset.name}.parquet")
    return str(data_dir)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def shingles(text, length=5):
    words = spaced_words(ascii_lower(text))
    return set(windows(words, min(length, len(words)))) if words else set()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def similar_keys(sets):
    """Return the pairs of keys whose sets have a Jaccard similarity of at least 0.8."""
    return [
        (key_a, key_b)
        for (key_a, set_a), (key_b, set_b) in combinations(sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 5 * overlap >= 4 * (len(set_a) + len(set_b) - overlap)
    ]


def find_similar_clusters(sets):
    """Map each key of `sets` to the smallest key in its connected component of the similarity graph."""
    return reference_connected_components(sets, similar_keys(sets))
