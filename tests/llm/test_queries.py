"""Test the named queries against reference SQL and held-out labels, and on edge-case and empty tables."""

import inspect
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from smeltery.llm import queries
from smeltery.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tests.comparison import assert_same_rows, run_sql
from tests.frames import collect_by_key
from tests.llm.texts import EDGE_CASE_TEXTS, write_corpus

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
# Reference SQL file for each query. Some cover only the leading columns of the result.
SQL_NAME_BY_QUERY = {
    queries.benchmark_contamination: "benchmark_contamination",
    queries.license_findings: "license_names",
    queries.near_duplicate_groups: "near_duplicate_groups",
    queries.page_archive_round_trip: "page_records",
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    texts = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "CC BY-NC cc by nc, Apache License Version 2.0"] * 2
        )
    )
    tables = {
        DOCUMENTS: [(row_id, text, None, None, None) for row_id, text in texts],
        BENCHMARK: [(row_id % 12, text) for row_id, text in texts],
        PAGES: [(row_id, None, text) for row_id, text in texts],
    }
    return write_corpus(tmp_path_factory.mktemp("odd"), tables)


@pytest.mark.parametrize("query", SQL_NAME_BY_QUERY)
@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, data, query):
    data_dir = request.getfixturevalue(data)
    sql_path = (
        Path(queries.__file__).with_name("sql") / f"{SQL_NAME_BY_QUERY[query]}.sql"
    )
    expected = run_sql(sql_path.read_text(), data_dir)
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, {})).collect() == []


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    labelled_df = predictions_df.join(DOCUMENTS.read(spark, sample_dir), "doc_id")
    accuracy, count = labelled_df.agg(avg(is_correct), F.count("*")).first()
    assert accuracy > 0.98 and count > 100


def test_quality_rules_keep_good_documents_and_drop_bad_ones(spark, sample_dir):
    labels_df = LABELS.read(spark, sample_dir)
    results_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    pass_rates_df = results_df.groupBy("quality").agg(
        avg(col("kept").cast("int")).alias("kept")
    )
    pass_rates = collect_by_key(pass_rates_df, "quality", "kept")
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.2
