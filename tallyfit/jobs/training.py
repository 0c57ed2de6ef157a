"""Resumable training jobs that checkpoint each epoch to disk."""

import json
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, xxhash64

from tallyfit.functions import linear
from tallyfit.operators.batch_perceptron import Epoch, train_epochs
from tallyfit.operators.dense import most_common_length
from tallyfit.operators.examples import TRAIN, filter_finite_vectors, in_phase
from tallyfit.operators.scoring import Design
from tallyfit.sources.files import Files
from tallyfit.sources.tables import Paths, as_list, fingerprint_files, read_files
from tallyfit.sources.versions import resumable_folder

_EPOCH_SCHEMA = "epoch int, n_wrong bigint, weights array<double>"


def batch_perceptron(
    spark: SparkSession,
    wide_examples: Paths,
    output: str,
    max_epochs: int = 20,
    replace: bool = False,
) -> DataFrame:
    """Train a batch perceptron on feature vectors, resuming from the latest checkpoint.

    The feature count is the most common length among the labelled training vectors. Checkpoints
    from different input files are rejected; ``replace`` starts over in a new output version.
    """
    fingerprint = fingerprint_files(spark, as_list(wide_examples))
    folder = resumable_folder(spark, output, fingerprint, replace)
    finite_examples = filter_finite_vectors(
        read_files(spark, "wide_examples", wide_examples)
    )
    labelled = finite_examples.where(in_phase(TRAIN) & linear.is_valid_label())
    n_features = most_common_length(labelled)
    train_examples = labelled.where(size("features") == n_features)
    design = linear.vector_design("features", n_features)
    return train_batch_perceptron(train_examples, design, folder, max_epochs)


def train_batch_perceptron(
    examples: DataFrame, design: Design, output: str, max_epochs: int = 20
) -> DataFrame:
    """Train a batch perceptron, checkpointing each epoch and resuming from the latest checkpoint.

    Raises ``ValueError`` if existing checkpoints were trained on different examples. Returns one
    row per checkpoint with columns ``epoch``, ``n_wrong`` and ``weights``.
    """
    spark = examples.sparkSession
    files = Files(spark, output)
    reader = spark.read.schema(_EPOCH_SCHEMA)
    if not files.exists(output):
        files.create_folder(output)
    fingerprint_path = join(output, "examples.json")
    fingerprint = _fingerprint(examples, design)
    if not files.exists(fingerprint_path):
        files.write_text(fingerprint_path, fingerprint)
    if files.read_text(fingerprint_path) != fingerprint:
        raise ValueError(f"the epochs in {output} were trained on other examples")
    checkpoints = [name for name in files.names(output) if name.startswith("epoch-")]
    last_epoch = (
        Epoch(*reader.json(join(output, checkpoints[-1])).first())
        if checkpoints
        else None
    )
    for epoch in train_epochs(examples, design, max_epochs, last_epoch):
        files.write_text(
            join(output, f"epoch-{epoch.epoch:06d}.json"), json.dumps(epoch._asdict())
        )
    return reader.json(output, pathGlobFilter="epoch-*.json")


def _fingerprint(examples: DataFrame, design: Design) -> str:
    """Return an order-independent fingerprint sensitive to features, labels and duplicate rows."""
    hash_sum = F.sum(xxhash64(*design, "y").cast("decimal(38, 0)")).cast("string")
    summary = examples.agg(
        count("*").alias("n_examples"), hash_sum.alias("fingerprint")
    )
    return json.dumps(summary.first().asDict())
