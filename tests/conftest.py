"""Shared fixtures for the Spark session, datasets and end-to-end job results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from starcube.operators.master_data import Catalogue
from starcube.plans.listing import JOBS
from starcube.plans.statements import with_views
from starcube.runtime import build_session
from tests import awkward_data, small_chain
from tests.building import write_tables
from tests.comparing import open_duckdb


def pytest_collection_modifyitems(items):
    """Order end-to-end tests last so their jobs run in the background during the other tests."""
    items.sort(key=lambda test: "result" in test.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    return build_session("local[*,2]", conf)


@pytest.fixture
def sliced_spark(spark):
    """Return a session without AQE coalescing, so even small shuffles span several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


class _DataDirs(dict):
    """Directories by dataset. ``TEST_DATA_DIR`` is only required by tests using sample tables."""

    def __missing__(self, dataset):
        scale_factor = {"small": "0.001", "medium": "0.01", "large": "0.1"}[dataset]
        return f"{os.environ['TEST_DATA_DIR']}/sf{scale_factor}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map each dataset name to its directory."""
    return _DataDirs(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), awkward_data.tables()),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="session", autouse=True)
def job_runs(request):
    """Run the jobs of all selected tests concurrently, since a single job leaves cores idle."""
    job_keys = dict.fromkeys(
        (test.callspec.params["dataset"], test.callspec.params["job"])
        for test in request.session.items
        if "result" in test.fixturenames
    )
    spark, dirs = (
        map(request.getfixturevalue, ["spark", "data_dirs"]) if job_keys else (None, {})
    )

    def run_job(dataset, job):
        return JOBS[job](spark.newSession(), dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(max_workers=3)
    yield {key: pool.submit(run_job, *key) for key in job_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, dataset, job):
    """Return the output of the test's ``job`` on its ``dataset`` as an Arrow table."""
    return job_runs[dataset, job].result()


@pytest.fixture(scope="session")
def connections(data_dirs):
    return cache(lambda dataset: open_duckdb(data_dirs[dataset]))


@pytest.fixture
def duck(connections, dataset):
    """Return a DuckDB connection with the test's ``dataset`` loaded."""
    return connections(dataset)


@pytest.fixture
def ask(duck):
    """Return a function that runs a DuckDB query, which may read shared views such as ``star``."""
    return lambda query: duck.sql(with_views(query)).fetchall()


@pytest.fixture(scope="session")
def chain_master(spark):
    return small_chain.master_data(spark)


@pytest.fixture(scope="session")
def chain_catalogue(chain_master):
    return Catalogue.of(chain_master)


@pytest.fixture(scope="session")
def chain_feed(tmp_path_factory):
    """Return a directory containing the single ``small_chain`` sales file."""
    feed_dir = tmp_path_factory.mktemp("feed")
    (feed_dir / "sales.csv").write_bytes(small_chain.FEED.encode("iso-8859-2"))
    return str(feed_dir)
