"""Queries that fit and store classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, posexplode_outer

from tallyfit.functions import linear
from tallyfit.jobs import classifying
from tallyfit.jobs.training import train_batch_perceptron
from tallyfit.operators import (
    boundaries,
    dense,
    examples,
    least_squares,
    scoring,
    studies,
)
from tallyfit.operators.examples import TRAIN, in_phase
from tallyfit.operators.perceptron import fit_perceptrons
from tallyfit.sources.results import publish_table
from tallyfit.sources.scratch import new_folder, scratch_scope
from tallyfit.sources.tables import (
    EMBEDDING_LENGTH,
    WIDE_FEATURES,
    read_table,
    table_path,
)

_ERROR_NAMES = {"e_in": "train_error", "e_out": "test_error"}


def least_squares_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a least-squares classifier on the wide examples and store one row per weight."""
    train_df = _read_labelled_vectors(spark, data_dir).where(in_phase(TRAIN))
    weights, n_train = dense.fit_least_squares(train_df, WIDE_FEATURES)
    model = spark.range(1 if n_train else 0, numPartitions=1).select(
        lit(weights).alias("weights"), lit(n_train).cast("bigint").alias("n_train")
    )
    return publish_table(
        _unpivot_weights(model).select("pos", "weight", "n_train"), "model", output
    )


@scratch_scope()
def least_squares_by_group(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store one linear least-squares model per run, with its training and test errors."""
    design = linear.linear_design()
    results = studies.evaluate_least_squares(
        _read_labelled_points(spark, data_dir, "line_examples"), design
    )
    models = least_squares.denoise_weights(results, len(design)).select(
        "run_id",
        "n_train",
        "n_test",
        *linear.weight_names(len(design)),
        "e_in",
        "e_out"
    )
    return publish_table(models, "models", output)


@scratch_scope()
def perceptron_by_group(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and store one perceptron per run, replaying its training points in arrival order."""
    train_df = _read_labelled_points(spark, data_dir, "line_examples").where(
        in_phase(TRAIN)
    )
    models = fit_perceptrons(train_df, linear.linear_design(), ["run_id"])
    return publish_table(models, "models", output)


@scratch_scope()
def perceptron_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and store one perceptron per run, warm-starting from the run's latest model."""
    train_df = _read_labelled_points(spark, data_dir, "line_examples").where(
        in_phase(TRAIN)
    )
    initial_models = examples.get_latest_models(
        read_table(spark, data_dir, "stored_models")
    )
    models = fit_perceptrons(
        train_df, linear.linear_design(), ["run_id"], initial_models
    )
    result_df = models.select(
        "run_id", "model_id", *models.drop("run_id", "model_id").columns
    )
    return publish_table(result_df, "models", output)


def perceptron_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a batch perceptron on the wide examples; reuse ``output`` to resume training."""
    train_df = _read_labelled_vectors(spark, data_dir).where(in_phase(TRAIN))
    design = linear.vector_design("features", WIDE_FEATURES)
    epochs = train_batch_perceptron(
        train_df, design, output or new_folder(spark, "epochs")
    )
    return epochs.select(
        "epoch", posexplode("weights").alias("pos", "weight"), "n_wrong"
    )


def wide_separator_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, evaluate and store a decision boundary that nearly separates the wide examples."""
    vectors = _read_labelled_vectors(spark, data_dir)
    weights = boundaries.fit_separator(vectors.where(in_phase(TRAIN)), WIDE_FEATURES)
    scored = scoring.predict(
        vectors, linear.vector_design("features", WIDE_FEATURES), weights
    )
    model = scored.agg(*scoring.phase_errors()).select(
        "n_train", "n_test", lit(weights).alias("weights"), "e_in", "e_out"
    )
    return publish_table(model.withColumnsRenamed(_ERROR_NAMES), "model", output)


def refine_quadratic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the pooled quadratic fit of the ring points and report errors before and after."""
    points = _read_labelled_points(spark, data_dir, "ring_examples")
    design = linear.quadratic_design()
    return studies.fit_and_refine(points, design).withColumnsRenamed(_ERROR_NAMES)


def one_vs_rest_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store a one-vs-rest least-squares classifier for each embedding class."""
    vectors = read_table(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "features"
    )
    is_valid = col("label").isNotNull() & linear.is_finite_vector(
        "features", EMBEDDING_LENGTH
    )
    models = _unpivot_weights(
        dense.fit_one_vs_rest(vectors.where(is_valid), EMBEDDING_LENGTH)
    )
    return publish_table(
        models.select("label", "pos", "weight", "n_class"), "models", output
    )


def fit_and_score_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store a classifier, inferring the feature count, and predict each example's label."""
    vectors_path = table_path(data_dir, "wide_examples")
    return classifying.fit_and_score(
        spark, vectors_path, output or new_folder(spark, "fit-and-score")
    )


def classify_vectors_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store one classifier per class and assign each embedding its top-scoring class."""
    vectors_path = table_path(data_dir, "embeddings")
    return classifying.classify_vectors(
        spark, vectors_path, output or new_folder(spark, "classes")
    )


def model_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain each line run's model and publish the better of the new and current models."""
    input_paths = (
        table_path(data_dir, name) for name in ("line_examples", "stored_models")
    )
    return classifying.refresh_models(
        spark, *input_paths, output or new_folder(spark, "model-refresh")
    )


def _read_labelled_points(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return examples.filter_labelled_points(read_table(spark, data_dir, table))


def _read_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.filter_labelled_vectors(
        read_table(spark, data_dir, "wide_examples"), WIDE_FEATURES
    )


def _unpivot_weights(models: DataFrame) -> DataFrame:
    """Explode the weights into one row each, indexed by ``pos`` with the bias at 0."""
    exploded = models.select("*", posexplode_outer("weights").alias("pos", "weight"))
    return exploded.withColumn("weight", linear.snap_to_zero(col("weight")))
