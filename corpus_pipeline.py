"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
The four filter stages only drop rows and preserve all columns. Each result is materialized as
Parquet, so losing an executor reruns a few tasks of the current stage, never an earlier stage.
Empty input passes through all stages and produces empty output. The command also checkpoints each
stage in the output folder, so an interrupted run resumes from the first incomplete stage.
"""

import argparse
from functools import partial, reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, crc32, lit

from tallyfit.llm import decontamination, language, packing, quality, queries, simhash
from tallyfit.llm.batches import use_small_batches
from tallyfit.llm.tables import read_table
from tallyfit.llm.vocabulary import tokenizer_path
from tallyfit.operators.skew import ensure_parallelism
from tallyfit.session import build_session
from tallyfit.sources.results import publish_table, write_all, write_table
from tallyfit.sources.scratch import materialize, materialize_step, scratch_scope
from tallyfit.sources.tables import fingerprint_files, table_path
from tallyfit.sources.versions import (
    VersionedFolder,
    latest_output_folder,
    new_output,
    resumable_folder,
)

_TABLES = ["documents", "labels", "benchmark"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in a known language.

    The language model is trained on the ``lang`` column, excluding the holdout set. Prediction
    uses only the text bytes, so a document is not dropped for having a null or incorrect ``lang``.
    """
    use_small_batches(spark)
    model = language.fit_language_model(docs.where(~queries.is_language_holdout()))
    return language.filter_by_language(docs, model)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quantile that best separates the good and bad labels.

    Null text is scored as an empty string. If either label class is missing, no rows are dropped.
    """
    use_small_batches(spark)
    labels = read_table(spark, sf_dir, "labels").where(~queries.is_quality_holdout())
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id per near-duplicate group."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item. Null text is kept."""
    use_small_batches(spark)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents into training sequence segments, each with a checksum."""
    use_small_batches(spark)
    tokenizer = tokenizer_path(queries.PACKING_TOKENIZER)
    segments = packing.pack_documents(docs, tokenizer, queries.END_OF_DOCUMENT)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder and return the packed segments."""
    docs = _read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


@scratch_scope()
def prepare_corpus(
    spark: SparkSession, data: str, output: str, replace: bool = False
) -> DataFrame:
    """Run incomplete stages, checkpoint to ``output/stages``, and publish two tables to ``output``.

    ``sequences`` is the training data. ``funnel``, which is returned, holds ``n_documents`` per
    ``source`` for the input and after each filter, to expose any stage that drops an entire source.
    Checkpoints built from different input files are rejected; ``replace`` reruns all stages.
    """
    fingerprint = fingerprint_files(spark, [table_path(data, name) for name in _TABLES])
    checkpoint_dir = resumable_folder(
        spark, join(output, "stages"), fingerprint, replace
    )
    results = [("input", _read_documents(spark, data))]
    for name, stage in STAGES:
        stage_dir = join(checkpoint_dir, name)
        if VersionedFolder(spark, stage_dir).current() is None:
            with scratch_scope():
                publish_table(
                    stage(spark, results[-1][1], data), "rows", stage_dir, replace=True
                )
        results.append(
            (
                name,
                spark.read.parquet(
                    join(latest_output_folder(spark, stage_dir), "rows")
                ),
            )
        )

    *filter_results, (_, segments) = results
    tables = {
        "sequences": packing.assemble_sequences(segments),
        "funnel": _count_funnel_stages(filter_results),
    }
    with new_output(spark, output, replace=True) as folder:
        return write_all(write_table, folder, **tables)["funnel"]


def _read_documents(spark: SparkSession, data: str) -> DataFrame:
    docs = read_table(spark, data, "documents")
    # Materialize after repartitioning, or Spark pushes the first filter down below the repartition.
    return (
        docs
        if (repartitioned_df := ensure_parallelism(docs)) is docs
        else materialize(repartitioned_df)
    )


def _count_funnel_stages(results: list[tuple[str, DataFrame]]) -> DataFrame:
    stage_dfs = (
        docs.select(lit(step).alias("step"), lit(name).alias("stage"), "source")
        for step, (name, docs) in enumerate(results)
    )
    by_source = reduce(DataFrame.union, stage_dfs).groupBy("step", "stage", "source")
    return by_source.agg(count("*").alias("n_documents"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the stages, sequences and funnel"
    )
    parser.add_argument(
        "--replace", action="store_true", help="run finished stages again"
    )
    options = parser.parse_args()
    with build_session() as spark:
        funnel = prepare_corpus(spark, options.data, options.output, options.replace)
        funnel.groupBy("step", "stage").sum("n_documents").orderBy("step").show()
        print(f"Written to {latest_output_folder(spark, options.output)}")


if __name__ == "__main__":
    main()
