"""Named queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from smeltery.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, is_in_fold
from smeltery.llm.decontamination import detect_contamination
from smeltery.llm.jaccard_join import cluster_near_duplicates
from smeltery.llm.language_id import identify_languages, fit_language_model
from smeltery.llm.lattice import PieceVocabulary
from smeltery.llm.license_templates import LICENSE_NAMES
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.lm_scoring import score_documents
from smeltery.llm.mixing import MixtureConfig, plan_mix
from smeltery.llm.page_archives import summarize_archived_pages, pages_to_chunks
from smeltery.llm.passage_dedup import find_duplicate_passages
from smeltery.llm.quality import evaluate_quality
from smeltery.llm.vocabularies import load_piece_weights, get_vocabulary_path
from smeltery.llm.warc import read_chunks, write_archives
from smeltery.operators.distribution import repartition_small_scan
from smeltery.storage.scratch import create_scratch_folder

TRAINING_MIXTURE = MixtureConfig(weights=(5, 2, 1), max_epochs=2)
TRAINING_BUDGET = 1.5
SUBWORD_VOCABULARY = "piece_bpe_32k.model"


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each page's record."""
    chunks = pages_to_chunks(repartition_small_scan(PAGES.read(spark, data_dir)))
    archives = write_archives(
        chunks, (create_scratch_folder(spark) / "archives").uri, in_order=True
    )
    return summarize_archived_pages(read_chunks(archives, with_data=False))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without the passages found in earlier documents, and the removed spans."""
    return find_duplicate_passages(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    plan = plan_mix(
        DOCUMENTS.read(spark, data_dir), TRAINING_MIXTURE, [TRAINING_BUDGET]
    )
    return plan.drop("budget")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license name match positions and all its detected licenses."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    name_matches = F.filter(
        matches, lambda match: match["template"] < len(LICENSE_NAMES)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).cast("long").alias("first_word"),
        array_max(name_matches["start"]).cast("long").alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["similarity"]), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items, and a digest of their ids."""
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = is_in_fold(1, folds=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of them from training."""
    pieces = PieceVocabulary(
        load_piece_weights(get_vocabulary_path(SUBWORD_VOCABULARY))
    )
    held_out = is_in_fold(2, folds=7)
    scores = score_documents(
        _read_documents(spark, data_dir), pieces, is_training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near-duplicates."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes its language's calibrated rules."""
    results = evaluate_quality(
        _read_documents(spark, data_dir), LABELS.read(spark, data_dir)
    )
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *signal_cols, "base_failed", "kept", "failed_rules")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(DOCUMENTS.read(spark, data_dir))
