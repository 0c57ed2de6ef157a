"""Jobs that fit and save classifiers, then score data with the saved models.

Each input is one or more Parquet paths with the schema of the table it is named after.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, size, when

from tallyfit.functions import linear
from tallyfit.operators import dense, examples, model_audit
from tallyfit.operators.examples import TEST, TRAIN, in_phase
from tallyfit.sources.results import write_report, write_table
from tallyfit.sources.scratch import scratch_scope
from tallyfit.sources.tables import Paths, as_list, read_files
from tallyfit.sources.versions import new_output


@scratch_scope()
def fit_and_score(
    spark: SparkSession, wide_examples: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Fit a least-squares classifier and use it to score the examples.

    The feature dimension is the most common length among the labelled training vectors. Writes the
    ``model``, the ``predictions`` for all vectors of that length, and the train and test ``errors``.
    All three are empty if there are no training examples. Returns the predictions.
    """
    finite_df = examples.filter_finite_vectors(
        read_files(spark, "wide_examples", wide_examples)
    )
    is_training = in_phase(TRAIN) & linear.is_valid_label()
    with new_output(spark, output, replace) as folder:
        width = dense.most_common_length(finite_df.where(is_training))
        train_df = finite_df.where(is_training & (size("features") == width))
        weights, n_train = dense.fit_least_squares(train_df, width)
        model_table = pa.table({"n_train": [n_train], "weights": [weights]})
        model = write_table(
            spark.createDataFrame(model_table).where("n_train > 0"), folder, "model"
        )

        predictions = write_table(
            _score_vectors(model, finite_df), folder, "predictions"
        )
        eval_df = predictions.where(in_phase(TRAIN, TEST) & col("wrong").isNotNull())
        error_rate = avg(col("wrong").cast("double")).alias("error")
        write_report(
            eval_df.groupBy("phase").agg(count("*").alias("n"), error_rate),
            folder,
            "errors",
        )
    return predictions


@scratch_scope()
def apply_model(
    spark: SparkSession,
    model: Paths,
    wide_examples: Paths,
    output: str,
    replace: bool = False,
) -> DataFrame:
    """Score examples with a ``model`` table previously written by ``fit_and_score``."""
    finite_df = examples.filter_finite_vectors(
        read_files(spark, "wide_examples", wide_examples)
    )
    model_df = spark.read.schema("weights array<double>").parquet(*as_list(model))
    with new_output(spark, output, replace) as folder:
        return write_table(_score_vectors(model_df, finite_df), folder, "predictions")


@scratch_scope()
def classify_vectors(
    spark: SparkSession, embeddings: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Fit one-vs-rest classifiers and assign each vector its highest-scoring class.

    The feature dimension is the most common length among the labelled vectors. Writes the
    ``models``, the ``predictions`` for all vectors of that length, and a ``confusion`` matrix of
    counts by true and predicted label. Returns the predictions.
    """
    vectors = read_files(spark, "embeddings", embeddings).withColumnRenamed(
        "embedding", "features"
    )
    finite_df = examples.filter_finite_vectors(vectors)
    is_labelled = col("label").isNotNull()
    with new_output(spark, output, replace) as folder:
        width = dense.most_common_length(finite_df.where(is_labelled))
        valid_df = finite_df.where(size("features") == width)
        models = dense.fit_one_vs_rest(valid_df.where(is_labelled), width)
        classified_df = dense.classify(
            valid_df, write_table(models, folder, "models"), width
        ).select(
            "vec_id",
            "label",
            lit(width).alias("width"),
            linear.snap_to_zero(col("best_score")).alias("best_score"),
            "predicted",
            (col("predicted") != col("label")).alias("wrong"),
        )
        predictions = write_table(classified_df, folder, "predictions")
        confusion = predictions.where(is_labelled).groupBy("label", "predicted")
        write_report(confusion.agg(count("*").alias("n")), folder, "confusion")
    return predictions


@scratch_scope()
def refresh_models(
    spark: SparkSession,
    line_examples: Paths,
    stored_models: Paths,
    output: str,
    replace: bool = False,
) -> DataFrame:
    """Train a challenger model for each run and promote it if it outperforms the current model.

    Writes the champion/challenger comparisons to ``contests`` and the selected models to a new
    ``stored_models`` table, which every scoring query can read. That table has one model per run,
    with ``model_id`` equal to ``run_id``. Returns the comparisons joined to the published weights.
    """
    points = examples.filter_labelled_points(
        read_files(spark, "line_examples", line_examples)
    )
    current_models = examples.get_latest_models(
        read_files(spark, "stored_models", stored_models)
    )
    weight_cols = linear.weight_names(len(linear.linear_design()))
    with new_output(spark, output, replace) as folder:
        comparisons = write_table(
            model_audit.evaluate_challenger_models(points, current_models),
            folder,
            "contests",
        )
        weights = array(weight_cols).alias("weights")
        selected_models = comparisons.select(
            col("run_id").alias("model_id"), "run_id", weights
        )
        published_models = examples.get_valid_models(
            write_table(selected_models, folder, "stored_models")
        )
    return comparisons.drop(*weight_cols).join(
        published_models.drop("model_id"), "run_id"
    )


def _score_vectors(model: DataFrame, vectors: DataFrame) -> DataFrame:
    """Score the vectors that match the model's feature dimension. ``model`` has at most one row."""
    model_row = model.first()
    weights = np.array(model_row.weights if model_row else [0.0])
    width, raw_score = len(weights) - 1, col("raw")
    score = when(F.abs(raw_score) <= linear.FIT_TOLERANCE, 0.0).otherwise(raw_score)
    scored_df = vectors.where(size("features") == width).withColumn(
        "raw", dense.score(weights)
    )
    return scored_df.select(
        "example_id",
        "phase",
        lit(width).alias("width"),
        score.alias("score"),
        linear.sign(score).alias("prediction"),
        when(linear.is_valid_label(), linear.sign(score) != col("y")).alias("wrong"),
    )
