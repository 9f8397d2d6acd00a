import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from seatloom.scratch import release_scratch
from seatloom.session import build_session, changed_settings
from seatloom.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture
def settings(spark):
    """Temporarily override Spark SQL configuration using `with settings({...})`."""
    return partial(changed_settings, spark)


@pytest.fixture
def no_broadcast(settings) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def delivered():
    """Return a function that maps a scale factor to its source data directory."""
    return lambda scale_factor: os.path.join(
        os.environ["TEST_DATA_DIR"], f"sf{scale_factor}"
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["delivered", "awkward"])
def data_dir(request, delivered, awkward_dir) -> str:
    return delivered(0.001) if request.param == "delivered" else awkward_dir
