"""Fixtures of the corpus operators' tests."""

import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8").getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="jamlens-llm-"))
    session.sparkContext.setLogLevel("ERROR")
    return session
