from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from inspect import signature
from pathlib import Path

import pytest

from duebook import Extracts, Receivables, Rules, TableStore, build_session
from duebook.queries.catalog import all_queries
from duebook.queries.defaults import resolve_model
from duebook.queries.statements import statement
from tests.odd_extracts import write_odd_extracts
from tests.support import assert_matches_sql, table

# On inputs this small, the optimising JIT compiler and a concurrent GC only add overhead.
# Without its native library, Hadoop spawns a process per local file, and vfork does that fastest.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Fail on accidental cross joins caused by missing join keys.
        "spark.sql.crossJoin.enabled": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample extracts."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_odd_extracts(tmp_path_factory.mktemp("odd"), seed=4)


@pytest.fixture(scope="session")
def odd_extracts(spark, odd_dir) -> Extracts:
    return Extracts(spark, odd_dir)


@pytest.fixture(scope="session")
def models(spark, sample_dir, odd_dir) -> dict[str, Receivables]:
    """Share one model per dataset, so that tests do not recompute the same derived tables."""
    return {
        "sample": resolve_model(spark, sample_dir),
        "odd": resolve_model(spark, odd_dir),
    }


def _is_sql_comparison_test(item: pytest.Item) -> bool:
    return item.originalname == "test_query_equals_its_statement"


def pytest_collection_modifyitems(items):
    items.sort(key=_is_sql_comparison_test)


@pytest.fixture(scope="session", autouse=True)
def comparisons(request):
    """Compare the selected queries with their reference SQL in the background, yielding futures.

    A small Spark job uses few cores, so these run concurrently with other tests and report last.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if _is_sql_comparison_test(item)
    ]
    models = request.getfixturevalue("models") if cases else {}
    queries = all_queries()

    def compare(name: str, data: str) -> int:
        model = models[data]
        result_df = queries[name](model.spark, model)
        return assert_matches_sql(result_df, model.extracts.folder, statement(name))

    with ThreadPoolExecutor(3) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def long_runs(request):
    """Start each selected module's ``long_run``, if any, in the background to use idle cores.

    The parameters of ``long_run`` are resolved by name as session fixtures.
    """
    modules = dict.fromkeys(item.module for item in request.session.items)
    with ThreadPoolExecutor(2) as pool:

        def submit(func):
            return pool.submit(
                func, *map(request.getfixturevalue, signature(func).parameters)
            )

        yield {
            module: submit(module.long_run)
            for module in modules
            if hasattr(module, "long_run")
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def story(request, long_runs):
    """Wait for the current module's ``long_run`` and return its result."""
    return long_runs[request.module].result()


@pytest.fixture(scope="session")
def rows(spark):
    return partial(table, spark)


@pytest.fixture(scope="session")
def rules() -> Rules:
    return Rules()


@pytest.fixture(scope="session")
def new_store(spark, tmp_path_factory):
    return lambda: TableStore(spark, str(tmp_path_factory.mktemp("store")))


@pytest.fixture
def store(new_store) -> TableStore:
    return new_store()
