"""License statement detection using n-gram matching and diagonal voting.

Each word trigram is joined by hash to its occurrences in the templates. An exact copy of a template
puts all its hits on one diagonal (text position minus template position), and an inserted or
deleted word shifts later hits to an adjacent diagonal. Hits are therefore counted per diagonal,
nearby diagonals are merged into a span, and each span is verified by its word-level edit distance
from the template. Texts are tokenized with `grams.tokenize_normalized`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    decode,
    floor,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    lpad,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from smeltery.llm.corpus import DOC_KEY_COLUMNS, doc_id_from_key, select_keyed_texts
from smeltery.llm.grams import find_ngram_matches, tokenize_normalized, explode_ngrams
from smeltery.llm.license_templates import TEMPLATES, LicenseTemplate
from smeltery.storage.scratch import materialize_lookup, materialize

NGRAM_SIZE = 3


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and license `matches`, sorted by position.

    Each match has a word span [`start`, `end`), the `template` index and `label`, and a
    `similarity` of 1 - edit distance / template length. Every exact copy of a template is a match,
    even if it overlaps another. Identical rows are reported once.
    """
    templates_df = _build_templates_df(docs.sparkSession, templates)
    ngrams = explode_ngrams(
        templates_df.select("template", "length", "edits", "words"), NGRAM_SIZE
    )
    hits = materialize(find_ngram_matches(docs, ngrams, [NGRAM_SIZE]))
    spans = _merge_diagonals(
        _count_diagonal_votes(hits.filter(col("start").isNotNull()))
    )
    counts_and_matches = hits.select(*DOC_KEY_COLUMNS, "n_words").unionByName(
        _verified(spans, select_keyed_texts(docs), templates_df),
        allowMissingColumns=True,
    )
    per_document = counts_and_matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.max("n_words").alias("n_words"),
        sort_array(collect_set("match")).alias("matches"),
    )
    return per_document.select(doc_id_from_key(), "n_words", "matches")


def _build_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return each `template` index with its `label`, `words`, `length` and maximum `edits`."""
    template_array = array(
        *(struct(*map(lit, vars(template).values())) for template in templates)
    )
    schema = "array<struct<label: string, text: string, min_similarity: double>>"
    exploded = spark.range(1, numPartitions=1).select(
        posexplode(template_array.cast(schema))
    )
    words = tokenize_normalized("col.text")
    max_edits = floor(F.round(size(words) * (1 - col("col.min_similarity")), 6)).cast(
        "int"
    )
    templates_df = materialize_lookup(
        exploded.select("pos", "col.label", words, size(words), max_edits).toDF(
            "template", "label", "words", "length", "edits"
        )
    )
    if not templates_df.filter(_min_required_votes() < 1).isEmpty():
        raise ValueError(
            f"a template must keep {NGRAM_SIZE} words in a row under all its edits"
        )
    return templates_df


def _min_required_votes() -> Column:
    """Return the minimum n-gram hits for a match, given that an edit breaks at most `NGRAM_SIZE`."""
    return col("length") - NGRAM_SIZE + 1 - NGRAM_SIZE * col("edits")


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Count `votes` per `diagonal` and record the template offsets of its `first` and `last` hit."""
    diagonal = (col("start") - col("offset")).alias("diagonal")
    return hits.groupBy(*DOC_KEY_COLUMNS, "template", "length", "edits", diagonal).agg(
        count_distinct("offset").alias("votes"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans and keep the spans with enough votes.

    A diagonal that matches all of a template's n-grams forms its own span.
    """
    window = Window.partitionBy(*DOC_KEY_COLUMNS, "template").orderBy("diagonal")
    is_exact_match = col("votes") == col("length") - NGRAM_SIZE + 1
    exceeds_max_gap = col("diagonal") - lag("diagonal").over(window) > col("edits")
    is_span_start = (
        is_exact_match
        | lag(is_exact_match, default=True).over(window)
        | exceeds_max_gap
    )
    with_span_ids = diagonals.withColumn("opens", is_span_start).withColumn(
        "span", count_if("opens").over(window)
    )
    spans = with_span_ids.groupBy(
        *DOC_KEY_COLUMNS, "template", "length", "edits", "span"
    ).agg(
        F.sum("votes").alias("votes"),
        min_by("diagonal", struct("first", "diagonal")).alias("start"),
        (max_by("diagonal", struct("last", "diagonal")) + col("length")).alias("end"),
    )
    return spans.filter(col("votes") >= _min_required_votes())


def _verified(spans: DataFrame, texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the document key and a `match` struct for each span within its template's edit limit."""
    span = struct("template", greatest("start", lit(0)).alias("start"), "end")
    spans_by_doc = materialize_lookup(
        spans.groupBy(*DOC_KEY_COLUMNS).agg(collect_list(span).alias("spans"))
    )
    candidate_docs = texts.join(spans_by_doc, DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, tokenize_normalized("text").alias("all"), "spans"
    )
    span_words = F.slice("all", col("start") + 1, col("end") - col("start")).alias(
        "found"
    )
    exploded_spans = candidate_docs.select(*DOC_KEY_COLUMNS, "all", inline("spans"))
    excerpts = exploded_spans.select(*DOC_KEY_COLUMNS, "template", "start", span_words)
    distance = levenshtein(
        _encode_words_as_chars("found", "words"),
        _encode_words_as_chars("words", "words"),
    )
    scored = excerpts.join(templates_df, "template").withColumn("distance", distance)
    match = struct(
        "start",
        (col("start") + size("found")).alias("end"),
        "template",
        "label",
        (1 - col("distance") / col("length")).alias("similarity"),
    )
    return scored.filter("distance <= edits").select(
        *DOC_KEY_COLUMNS, match.alias("match")
    )


def _encode_words_as_chars(words_col: str, vocabulary_col: str) -> Column:
    """Encode words as a string with one character per word; out-of-vocabulary words share one."""
    word_ids = transform(words_col, lambda word: array_position(vocabulary_col, word))
    hex_codes = transform(word_ids, lambda word_id: lpad(F.hex(word_id), 4, "0"))
    return decode(unhex(array_join(hex_codes, "")), "UTF-16BE")
