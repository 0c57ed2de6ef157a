"""End-to-end pipeline tests on a synthetic corpus with rows for each filter stage to remove."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tallyfit.llm.tables import read_table
from tallyfit.sources.scratch import materialize
from tallyfit.sources.versions import latest_output_folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

LANGUAGES = ["aa", "bb", "cc"]
BENCHMARK_TEXT = generate_text("item", 36)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 120, LANGUAGES[doc_id % 3])) for doc_id in range(90)
]
CLEAN_ROWS += [(90, generate_text(90, 3000))]
REMOVED_ROWS_BY_STAGE = {
    "language_id": [(102, None), (105, ""), (108, "1234 5678")],
    "quality": [(n, "### ".join(generate_words(n, 120))) for n in range(201, 261, 3)],
    "near_duplicates": [
        (300, CLEAN_ROWS[0][1]),
        (303, f"Tuna {CLEAN_ROWS[90][1]}"),
        CLEAN_ROWS[3],
    ],
    "decontamination": [
        (402, f"{generate_text(402)}\n{BENCHMARK_TEXT}"),
        (405, f"Tu {BENCHMARK_TEXT[6:]}\n{generate_text(405)}"),
    ],
}
ROWS = [*CLEAN_ROWS, *(row for rows in REMOVED_ROWS_BY_STAGE.values() for row in rows)]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, LANGUAGES[doc_id % 3], None, None) for doc_id, text in ROWS
        ],
        labels=[
            (doc_id, int(doc_id < 100))
            for doc_id, _ in (CLEAN_ROWS + REMOVED_ROWS_BY_STAGE["quality"])[::2]
        ],
        benchmark=[(1, BENCHMARK_TEXT)],
    )


def test_each_filter_removes_only_expected_rows(spark, corpus_dir):
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    expected_dtypes = docs.dtypes
    expected_rows = Counter(ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        expected_rows -= Counter(REMOVED_ROWS_BY_STAGE[name])
        assert Counter(row[:2] for row in docs.collect()) == expected_rows, name
        assert docs.dtypes == expected_dtypes


def test_packs_exactly_the_clean_documents(spark, corpus_dir):
    first_pieces = corpus_pipeline.run(spark, corpus_dir).where("start = 0").collect()
    assert sorted(piece.doc_id for piece in first_pieces) == [
        doc_id for doc_id, _ in CLEAN_ROWS
    ]


def test_job_resumes_from_failed_stage(spark, corpus_dir, tmp_path, monkeypatch):
    output_dir, calls = str(tmp_path / "output"), []

    def make_flaky_stage(name, stage):
        def run(*args):
            calls.append(name)
            if len(calls) == 3:
                raise OSError("storage is away")
            return stage(*args)

        return name, run

    stages = [make_flaky_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(OSError, match="storage is away"):
        corpus_pipeline.prepare_corpus(spark, corpus_dir, output_dir)
    funnel = sorted(
        corpus_pipeline.prepare_corpus(spark, corpus_dir, output_dir).collect()
    )
    assert calls == [name for name, _ in stages[:3] + stages[2:]]
    removed_counts = {
        current.stage: previous.n_documents - current.n_documents
        for previous, current in pairwise(funnel)
    }
    assert removed_counts == {
        name: len(rows) for name, rows in REMOVED_ROWS_BY_STAGE.items()
    }
    sequences = spark.read.parquet(
        f"{latest_output_folder(spark, output_dir)}/sequences"
    ).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(
        dict(CLEAN_ROWS)
    )
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.prepare_corpus(spark, write_corpus(tmp_path), output_dir)


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (doc_id, text, "aa", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        *rows[:5],
        (None, None, None, None, None),
        (None, "no id", None, None, None),
    ]
    labels = [(None, None), (1, 0), (4, 1)]
    input_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(None, None)]
    )
    docs = with_conflicting_columns(read_table(spark, input_dir, "documents"))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        output_rows = Counter(stage(spark, docs, input_dir).collect())
        assert output_rows and output_rows <= Counter(docs.collect()), name
    assert pack(spark, docs, input_dir).where("start = 0").count() == len(rows)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
