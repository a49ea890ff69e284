"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from orderloom.session import CHECKPOINT_SETTING, build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_data_dir

# Each example is a Spark job over a long list of values, so a few are enough.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow two attempts per task so that tests can exercise task retries.
        "local[*, 2]",
        {
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataDirs(dict):
    """Data directories by name. Missing names resolve to subdirectories of ``TEST_DATA_DIR``."""

    def __missing__(self, scale):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1", False
            )
        return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories for the generated, edge-case and empty datasets."""
    return DataDirs(
        odd=write_data_dir(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        empty=write_data_dir(tmp_path_factory.mktemp("empty")),
    )
