"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage reads the output of the previous one and materializes its result as Parquet in the
session's shared checkpoint directory, so losing an executor only reruns its active tasks. All
stages preserve their input columns. Empty input produces empty output, and rows with a null id are
processed like any other but ordered last.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--run-id NAME]

With a run id, each stage's result is written to a table instead, and a rerun with the same id
resumes after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm.corpus import BENCHMARK, DOCUMENTS
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.jaccard_join import drop_near_duplicates
from smeltery.llm.language_id import filter_by_language, fit_language_model
from smeltery.llm.mixing import mix
from smeltery.llm.passage_dedup import remove_duplicate_passages
from smeltery.llm.queries import TRAINING_BUDGET, TRAINING_MIXTURE
from smeltery.session import get_session
from smeltery.storage import Database
from smeltery.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in `lang`."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long passage only in its first document, and drop documents left empty."""
    return remove_duplicate_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with an item of the benchmark in `sf_dir`."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to approximate its target."""
    return mix(docs, TRAINING_MIXTURE, TRAINING_BUDGET)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_shared_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the documents in `sf_dir`."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumably(database: Database, sf_dir: str, run_id: str) -> DataFrame:
    """Like `run`, but write one table per stage and skip stages already completed for `run_id`."""
    docs = DOCUMENTS.read(database.spark, sf_dir)
    for name, stage in STAGES:
        table = database.table(name)
        existing_write = table.write_tagged(run_id)
        docs = (
            existing_write
            or table.replace(stage(database.spark, docs, sf_dir), tag=run_id)
        ).rows()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    parser.add_argument(
        "--run-id", help="keep each stage's result, or resume the run of that name"
    )
    parser.add_argument(
        "--database", default="corpus", help="for those results (default: corpus)"
    )
    parser.add_argument(
        "--storage-root", help="a Hadoop URI (default: Spark's warehouse)"
    )
    arguments = parser.parse_args()
    spark = get_session()
    if arguments.run_id:
        database = Database(spark, arguments.database, arguments.storage_root)
        mixture_df = run_resumably(database, arguments.data, arguments.run_id)
    else:
        mixture_df = run(spark, arguments.data)
    mixture_df.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
