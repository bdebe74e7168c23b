"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql.udf import UserDefinedFunction

from tests.compare import read_table_records


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the (doc_id, text) pairs of the sample corpus."""
    return [
        (row["doc_id"], row["text"])
        for row in read_table_records(corpus_dir, "documents")
    ]


@pytest.fixture
def built_in_functions_only(monkeypatch):
    """Fail the test if a Python UDF is created."""

    def fail_on_udf(*_, **__):
        pytest.fail("This operator must not run Python in tasks")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_udf)
