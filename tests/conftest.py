"""Shared fixtures for the Spark session and test input directories."""

import os
import shutil

import pytest

from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.graph.loads import load_marketing_graph
from leadmill.session import build_session
from tests.support.dumps import write_dumps
from tests.support.odd_rows import make_edge_case_tables
from tests.support.settings import LARGE_SCALE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Some days start at 01:00 here (DST), exposing any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_at_scale(spark):
    """Force large-scale code paths on small inputs: disable auto-broadcast and split hot keys."""
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_at_scale"])
def either_size(request):
    """Run a test on both the small-input and large-scale code paths."""
    if request.param == "as_at_scale":
        request.getfixturevalue("as_at_scale")


@pytest.fixture(scope="session")
def sample_dumps():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dumps(tmp_path_factory):
    return write_dumps(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dumps(tmp_path_factory):
    return write_dumps(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dumps(tmp_path_factory):
    """Return a factory that builds an input directory from rows keyed by dump name.

    Omitted dumps are empty and omitted columns are null.
    """
    return lambda **tables: write_dumps(tmp_path_factory.mktemp("dumps"), **tables)


@pytest.fixture
def out(tmp_path):
    """Return an output directory whose name needs URI escaping."""
    return str(tmp_path / "nightly output")


@pytest.fixture(scope="session")
def loaded(spark, odd_dumps, tmp_path_factory):
    """Load a graph from the edge-case dumps and return its directory. Tests must not modify it."""
    graph_dir = str(tmp_path_factory.mktemp("graph"))
    load_marketing_graph(spark, odd_dumps, graph_dir)
    return graph_dir


@pytest.fixture
def graph(spark, loaded, out):
    """Return a copy of the loaded graph that the test may modify."""
    return StoredGraph(spark, shutil.copytree(loaded, out))
