import os
from pathlib import Path

import pytest

from rowsieve.session import build_session
from tests.support.harness import Portal, large_input_plans
from tests.support.made_up import write_portal

SYNTHETIC = "made_up"


def pytest_addoption(parser):
    parser.addoption(
        "--portals",
        help=f"run every job test on these: {SYNTHETIC} or folders in TEST_DATA_DIR, each with :small or :large plans",
    )


def pytest_generate_tests(metafunc):
    if "portal" not in metafunc.fixturenames:
        return
    plan_sizes = (
        ["small", "large"]
        if metafunc.definition.get_closest_marker("also_large")
        else ["small"]
    )
    portal_specs = metafunc.config.getoption("portals") or ",".join(
        f"{SYNTHETIC}:{size}" for size in plan_sizes
    )
    metafunc.parametrize("portal", portal_specs.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "2g",
        # The test tables are too small to benefit from the optimizing JIT compiler or a concurrent garbage collector.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def made_up_folder(tmp_path_factory):
    return write_portal(tmp_path_factory.mktemp("portal"))


@pytest.fixture
def made_up(spark, made_up_folder):
    """Return the small synthetic portal dataset, which includes edge-case rows."""
    return Portal(spark, made_up_folder)


@pytest.fixture
def portal(request, spark, made_up_folder):
    """Yield the synthetic portal, or each portal in ``--portals``, with its small- or large-input query plans."""
    name, plan_size = request.param.split(":")
    with large_input_plans(spark, plan_size == "large"):
        yield Portal(
            spark,
            (
                made_up_folder
                if name == SYNTHETIC
                else Path(os.environ["TEST_DATA_DIR"]) / name
            ),
        )


@pytest.fixture(params=["small", "large"])
def plans(request, spark):
    """Run a test twice: once with the default query plans and once with the large-input plans forced on."""
    with large_input_plans(spark, request.param == "large"):
        yield request.param


@pytest.fixture
def large_plans(spark):
    with large_input_plans(spark):
        yield
