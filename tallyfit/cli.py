"""Command-line interface: ``python -m tallyfit COMMAND ...``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.jobs import classifying, counting, loading, report, training
from tallyfit.jobs import studies as study_jobs
from tallyfit.plans import (
    baskets,
    fitting,
    models,
    points,
    statistics,
    streams,
    studies,
    text,
)
from tallyfit.session import build_session
from tallyfit.sources.results import publish_table
from tallyfit.sources.scratch import scratch_scope
from tallyfit.sources.versions import VersionedFolder

QUERIES = {
    name: function
    for module in (text, baskets, points, models, fitting, studies, statistics, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a built-in query on a data folder and write its result."""
    query = QUERIES[name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, data, output)
    return publish_table(query(spark, data), name, output)


# CLI options are generated from each job's signature, so the two always stay in sync.
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "count-initials": counting.count_initials,
    "count-words": counting.count_words,
    "top-pair": counting.find_top_pair,
    "load-text": loading.load_text_files,
    "load-transactions": loading.load_transactions,
    "merge-counts": loading.merge_count_folders,
    "add-counts": loading.add_count_folders,
    "score-hypotheses": study_jobs.score_hypotheses,
    "selection-bias": study_jobs.selection_bias,
    "perceptron-study": study_jobs.perceptron_study,
    "least-squares-study": study_jobs.least_squares_study,
    "noisy-linear-study": study_jobs.noisy_linear_study,
    "quadratic-fit": study_jobs.quadratic_fit,
    "quadratic-study": study_jobs.quadratic_study,
    "batch-perceptron": training.batch_perceptron,
    "fit-and-score": classifying.fit_and_score,
    "apply-model": classifying.apply_model,
    "classify-vectors": classifying.classify_vectors,
    "refresh-models": classifying.refresh_models,
    "partner-backtest": study_jobs.partner_backtest,
    "study-report": report.study_report,
    "query": run_query,
}

_OPTIONS = {
    "inputs": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "files, folders or patterns to read",
    },
    "folder": {"help": "the folder of text files to read"},
    "data": {"help": "a data folder that holds one NAME.parquet per table"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of the queries below",
    },
    "output": {"help": "the folder to write to"},
    "replace": {
        "action": "store_true",
        "help": "publish a new version of an existing output",
    },
    "letters": {"help": "the initials to count (default: %(default)s)"},
    "warm_start": {"action": "store_true", "help": "start from the least-squares fit"},
    "seed": {
        "type": int,
        "help": "the seed of all random choices (default: %(default)s)",
    },
    "max_epochs": {
        "type": int,
        "help": "the last epoch to train (default: %(default)s)",
    },
    "concurrency": {
        "type": int,
        "help": "studies to run at a time (default: %(default)s)",
    },
}
_TABLE_OPTION = {
    "nargs": "+",
    "metavar": "PATH",
    "help": "the Parquet files of this table",
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfit", description="Run a tallyfit job on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    query_help = "\n".join(
        f"{name}\n    {_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=inspect.getdoc(job),
            epilog=query_help if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                **_OPTIONS.get(parameter.name, _TABLE_OPTION),
            )
    return parser


@scratch_scope()
def run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a parsed command, show the first rows of its result and return the exit code."""
    options = {
        k: v for k, v in vars(arguments).items() if k not in ("command", "master")
    }
    try:
        result = COMMANDS[arguments.command](spark, **options)
    except FileExistsError as exc:
        print(f"tallyfit: {exc}", file=sys.stderr)
        return 1
    result.show(truncate=60)
    version = VersionedFolder(spark, arguments.output).current()
    print(f"Written to {version.path if version else arguments.output}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    with build_session(arguments.master) as spark:
        return run(spark, arguments)
