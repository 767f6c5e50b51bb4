"""Fixtures for the sample corpus and edge-case documents."""

import pandas as pd
import pytest

from tests.conftest import sample_folder
from tests.llm.support import EDGE_CASE_ROWS, documents
from tickframe.llm.tokenizing import BYTE_BPE, WORD_BPE, TokenizerFile


@pytest.fixture(scope="session")
def corpus_dir():
    return str(sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return pd.read_parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def odd(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(odd, tmp_path_factory):
    """Return an empty DataFrame, read from Parquet so the optimizer cannot tell it is empty."""
    path = f"{tmp_path_factory.mktemp('empty')}/documents.parquet"
    odd.limit(0).write.parquet(path)
    return odd.sparkSession.read.parquet(path)


@pytest.fixture(scope="session", params=[BYTE_BPE, WORD_BPE])
def tokenizer(request):
    return TokenizerFile.load(request.param)
