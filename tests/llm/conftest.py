"""Spark session and data fixtures for the corpus operator tests."""

import os
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="package")
def session(spark):
    """Return a session without AQE coalescing, so even small shuffles span several partitions."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return new_session


@pytest.fixture(scope="package")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="package")
def sample_tables(sample_dir):
    connection = duckdb.connect()
    for table in ("documents", "labels", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    return connection


@pytest.fixture(scope="package")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
