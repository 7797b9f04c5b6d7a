import os
from pathlib import Path

import pytest

from shelfmill.lake import Lake
from shelfmill.session import build_session
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST and a half-hour offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def recorded():
    """Return the directory containing the recorded sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(spark, recorded, tmp_path_factory):
    """Map dataset names to input directories: recorded samples, handwritten edge cases and empty tables."""
    return {
        "tiny": str(recorded / "sf0.001"),
        "small": str(recorded / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **odd_tables.build_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
