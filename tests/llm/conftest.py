"""Fixtures for the corpus operators."""

import pytest

from nearcell.llm.queries import read_table


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return [
        tuple(row)
        for row in read_table(spark, sample_dir).select("doc_id", "text").collect()
    ]
