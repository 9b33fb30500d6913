"""Shared tokenizer and document fixtures for the text operator tests."""

import pytest
import tiktoken

from orderloom.llm.vocabulary import load_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return tiktoken.Encoding(
        "ranks",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="session")
def given_documents(spark, medium_data):
    return spark.read.parquet(f"{medium_data}/documents.parquet")


@pytest.fixture(scope="session", params=["odd", "empty"])
def awkward_documents(spark, request):
    return documents(
        spark, EDGE_CASE_TEXTS if request.param == "odd" else [], awkward=True
    )
