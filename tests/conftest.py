from __future__ import annotations

import pytest

from starmart.plans.warehouse import Warehouse
from starmart.session import build_session
from tests.awkward import write_edge_case_dataset, write_empty_dataset
from tests.support import CLUSTER_LIKE_CONF, settings

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    # Test inputs are too small to justify the overhead of the JVM's optimising C2 compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session("local[*]", {**TEST_SETTINGS, **catalog_conf})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def warehouse(spark):
    sandbox = Warehouse.sandbox(spark)
    sandbox.create_schemas()
    return sandbox


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))
