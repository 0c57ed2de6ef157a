"""End-to-end tests for the file-based jobs and the CLI."""

import json
import shutil
from pathlib import Path

import pytest

from tallyfit import cli
from tallyfit.jobs import counting, loading, report
from tallyfit.plans import baskets, baskets_sql, studies
from tallyfit.sources.files import Files
from tallyfit.sources.tables import table_path
from tallyfit.sources.versions import latest_output_folder
from tests import awkward
from tests.support import assert_matches_sql, assert_same_rows, create_df, write_rows

QUERIES = [
    baskets.write_counts_tsv,
    studies.quadratic_study,
    studies.study_report_job,
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def write_inputs(tmp_path):
    def write(files):
        for name, text in files.items():
            path = tmp_path / "input" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        return str(tmp_path / "input")

    return write


def get_output_path(spark, output_dir, name):
    return Path(latest_output_folder(spark, output_dir), name)


def read_output_table(spark, output_dir, name):
    return spark.read.parquet(str(get_output_path(spark, output_dir, name)))


def read_output_report(spark, output_dir, name):
    part_files = get_output_path(spark, output_dir, name).glob("part-*")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def run_command(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(args))


def test_initial_counts_are_merged_in_alphabetical_order(spark, write_inputs, output):
    input_dir = write_inputs(
        {"1.txt": "Users sum\r\nzebra's\rApple", "2.txt": "\n\nsee über\n"}
    )
    result = counting.count_initials(spark, input_dir, output)
    assert (
        get_output_path(spark, output, "result.tsv").read_text()
        == '"a"\t1\n"s"\t3\n"u"\t1\n'
    )
    assert_same_rows(
        result, [("a", 1, '"a"\t1'), ("s", 3, '"s"\t3'), ("u", 1, '"u"\t1')]
    )


def test_count_words_overwrites_output_only_with_replace_flag(
    spark, write_inputs, output, capsys
):
    command = [
        "count-words",
        "--inputs",
        write_inputs({"1.txt": "b A a"}),
        "--output",
        output,
    ]
    assert run_command(spark, *command) == 0
    write_inputs({"2.txt": "B"})
    assert run_command(spark, *command) == 1
    assert "already exists" in capsys.readouterr().err
    assert get_output_path(spark, output, "result.tsv").read_text() == "a\t2\nb\t1\n"
    assert run_command(spark, *command, "--replace") == 0
    assert get_output_path(spark, output, "result.tsv").read_text() == "a\t2\nb\t2\n"


def test_top_pair_reports_malformed_lines(spark, write_inputs, output):
    input_dir = write_inputs({"shop.txt": "\n".join(awkward.TRANSACTIONS)})
    assert_same_rows(counting.find_top_pair(spark, input_dir, output), [("x y", 2)])
    assert get_output_path(spark, output, "result.tsv").read_text() == '"x y"\t2\n'
    malformed = read_output_table(spark, output, "malformed").select("line", "reason")
    assert_same_rows(malformed, [("no tab", "no_tab"), ("t8\ta\tb", "many_tabs")])


@pytest.mark.parametrize(
    "job", [counting.count_initials, counting.count_words, counting.find_top_pair]
)
def test_writes_empty_result_file_when_nothing_to_count(
    spark, write_inputs, output, job
):
    assert (
        job(spark, write_inputs({"1.txt": "", "2.txt": "1\t2\n"}), output).collect()
        == []
    )
    assert get_output_path(spark, output, "result.tsv").read_text() == ""


def test_load_text_files_preserves_file_names(spark, write_inputs, output):
    input_dir = write_inputs(
        {"a+b 100%.txt": " é😀 \r\n \r\rlast", "deep/x=1/a.txt": "\n"}
    )
    file_stats = loading.load_text_files(spark, input_dir, output)
    assert_same_rows(
        file_stats, [("a+b 100%.txt", 4, 2, 8), ("deep/x=1/a.txt", 1, 1, 0)]
    )
    expected_lines = [("a+b 100%.txt", " é😀 "), ("a+b 100%.txt", "last")]
    assert_same_rows(read_output_table(spark, output, "lines"), expected_lines)


def test_hidden_files_are_reported_as_skipped(spark, write_inputs, output):
    hidden = ["_b.txt", ".c.txt", "deep/_d.txt"]
    input_dir = write_inputs(
        dict.fromkeys(["a.txt", "_e/f.txt", *hidden], "abc") | {"_SUCCESS": ""}
    )
    skipped = [(name, None, None, None) for name in [*hidden, "_e"]]
    assert_same_rows(
        loading.load_text_files(spark, input_dir, output),
        [("a.txt", 1, 0, 3), *skipped],
    )


def test_completed_job_cleans_up_scratch_directory(spark, awkward_dir, output):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("tallyfit/scratch-*"))
    result = studies.warm_perceptron_study(spark, awkward_dir, output)
    assert set(checkpoint_dir.glob("tallyfit/scratch-*")) == before and result.collect()


def test_transaction_files_are_loaded_and_audited(spark, write_inputs, output):
    input_dir = write_inputs({"shop.txt": "\n".join(awkward.TRANSACTIONS)})
    audit = loading.load_transactions(spark, input_dir, output)
    assert_same_rows(audit, [("ok", 9), ("blank", 2), ("malformed", 2)])
    assert read_output_table(spark, output, "transactions").count() == 9
    assert read_output_table(spark, output, "quarantine").count() == 2


def test_write_counts_tsv(result_of, data_dir):
    result = result_of(baskets.write_counts_tsv)
    assert_matches_sql(result.drop("result_line"), baskets_sql.ITEM_COUNTS, data_dir)
    for item, n, line in result.collect():
        key, count = line.split("\t")
        assert (json.loads(key), count) == (item, str(n))


def test_malformed_count_lines_are_quarantined(spark, awkward_dir, output):
    baskets.merge_count_parts(spark, awkward_dir, output)
    quarantined = [
        row.line for row in read_output_table(spark, output, "quarantine").collect()
    ]
    assert sorted(quarantined) == sorted([*awkward.MALFORMED_COUNTS, "oops"])


def test_counts_are_merged_per_folder_and_loaded_idempotently(
    spark, write_inputs, output
):
    root = write_inputs({"mon/0": '"a"\t1\n', "mon/1": '"a"\t2\n', "tue/0": '"a"\t4\n'})
    merged = loading.merge_count_folders(spark, f"{root}/*", f"{output}/merged")
    assert_same_rows(
        merged, [(f"file:{root}/mon", "a", 3, 2), (f"file:{root}/tue", "a", 4, 1)]
    )
    for input_glob in (f"{root}/tue", f"{root}/*", f"{root}/*"):
        totals = loading.add_count_folders(spark, input_glob, f"{output}/totals")
    assert_same_rows(totals, [("a", 7, 2, f"file:{root}/tue")])


def test_load_interrupted_before_commit_is_not_double_counted(
    spark, output, monkeypatch
):
    def create_batch(*folders):
        return create_df(
            spark,
            [(folder, '"a"\t5') for folder in folders],
            "folder string, line string",
        )

    def raise_interrupt(files, path):
        raise KeyboardInterrupt

    loading.CountTotals(spark, output).load(create_batch("a"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, "touch", raise_interrupt)
        loading.CountTotals(spark, output).load(create_batch("b"))
    totals = loading.CountTotals(spark, output)
    assert_same_rows(totals.read(), [("a", 5, 1, "a")])
    totals.load(create_batch("a", "b", "c"))
    assert_same_rows(totals.read(), [("a", 15, 3, "c")])


@pytest.mark.parametrize(
    ("command", "tables", "report_sizes"),
    [
        ("score-hypotheses", ["hypotheses", "target_vectors"], {"scores": 15}),
        ("selection-bias", ["tosses"], {"summary": 1, "histograms": 33, "curves": 300}),
        (
            "perceptron-study --warm-start",
            ["line_examples", "line_runs"],
            {"averages": 4},
        ),
        ("least-squares-study", ["line_examples", "line_runs"], {"averages": 4}),
        ("noisy-linear-study", ["ring_examples"], {"averages": 1}),
        ("quadratic-fit", ["ring_examples"], {"weights": 1}),
        ("quadratic-study", ["ring_examples"], {"averages": 1}),
    ],
)
def test_study_commands_write_reports(
    spark, awkward_dir, output, command, tables, report_sizes
):
    input_args = [
        f"--{name.replace('_', '-')}={table_path(awkward_dir, name)}" for name in tables
    ]
    assert run_command(spark, *command.split(), *input_args, "--output", output) == 0
    assert {
        name: len(read_output_report(spark, output, name)) for name in report_sizes
    } == report_sizes


@pytest.mark.parametrize(
    ("name", "table"),
    [("mean_weights", "mean_weights"), ("least_squares_fit", "model")],
)
def test_queries_run_from_cli(spark, awkward_dir, output, name, table):
    command = ["query", "--name", name, "--data", awkward_dir, "--output", output]
    assert run_command(spark, *command) == 0
    assert_same_rows(
        read_output_table(spark, output, table), cli.QUERIES[name](spark, awkward_dir)
    )


def test_report_includes_findings_from_each_study(result_of):
    findings = {
        row[:3]: row.value for row in result_of(studies.study_report_job).collect()
    }
    quadratic = result_of(studies.quadratic_study).first()
    for metric, value in quadratic.asDict().items():
        assert findings["quadratic", "all", metric] == pytest.approx(value)
    if quadratic.n_runs:
        assert {study for study, _, _ in findings} == set(report.STUDIES)
        assert ("hoeffding", "pick=random, epsilon_pct=25", "holds") in findings
        assert findings["least_squares", "train_size=null", "n_runs"] >= 1


def test_report_resumes_from_first_incomplete_study(spark, output):
    calls = []

    def make_study(name):
        def run(read_table):
            calls.append(name)
            if calls == ["first", "second"]:
                raise RuntimeError("stopped")
            return report.as_findings(spark.range(1))

        return run

    stub_studies = {name: make_study(name) for name in ("first", "second")}
    with pytest.raises(RuntimeError, match="stopped"):
        report.run_studies(spark, stub_studies, spark.table, output)
    findings = report.run_studies(spark, stub_studies, spark.table, output)
    assert calls == ["first", "second", "second"]
    assert_same_rows(findings, [(name, "all", "id", 0.0) for name in stub_studies])


def test_report_resumes_only_with_unchanged_inputs(
    spark, empty_dir, tmp_path, output, monkeypatch
):
    def get_draw_count(input_dir, **options):
        return report.study_report(spark, input_dir, output, **options).first().value

    def count_draws(read_table):
        return report.as_findings(read_table("bag_draws").groupBy().count())

    monkeypatch.setattr(report, "STUDIES", {"draws": count_draws})
    data_dir = shutil.copytree(empty_dir, str(tmp_path / "data"))
    assert get_draw_count(data_dir) == get_draw_count(data_dir) == 0
    write_rows(table_path(data_dir, "bag_draws"), "bag_draws", [(1, 1, True, True)])
    for mismatched_dir in (empty_dir, data_dir):
        with pytest.raises(FileExistsError, match="other input"):
            get_draw_count(mismatched_dir)
    assert get_draw_count(data_dir, replace=True) == get_draw_count(data_dir) == 1
