"""Synthetic corpus fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import DOCUMENTS


@pytest.fixture(scope="session")
def no_docs(cluster) -> DataFrame:
    return cluster.createDataFrame([], DOCUMENTS)
