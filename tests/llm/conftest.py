"""Sample document and tokenizer fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tallyfit.llm import queries
from tallyfit.llm.vocabulary import tokenizer_path
from tallyfit.sources.tables import table_path


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(table_path(sample_dir, "documents")).to_pylist()


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_path(queries.COUNTING_TOKENIZER)
