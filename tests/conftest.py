from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward_shop
from varve import Lake, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample shop datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small edge-case dataset with many ties, duplicates, nulls and orders that change month."""
    return awkward_shop.write(
        tmp_path_factory.mktemp("awkward"), awkward_shop.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_shop.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "a lake")


@pytest.fixture(scope="module")
def results(spark, request):
    """Run each selected test's ``query`` on its ``data`` fixture and return the result futures.

    Small queries leave most cores idle, so a module's queries run concurrently.
    """
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}

    def run_query(query, data):
        return query(spark, data_dirs[data]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (case["query"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
