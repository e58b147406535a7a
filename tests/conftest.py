import os
from pathlib import Path

import pandas as pd
import pytest

from tallyshire.plans.panel.assembly import county_year_panel
from tallyshire.plans.panel.features import market_features
from tallyshire.session import build_session

pytest.register_assert_rewrite("tests.support")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyshire tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.crossJoin.enabled": "false",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Data directory with realistic sample tables for 100 counties."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def sample_panel_dir(spark, tmp_path_factory) -> str:
    """Data directory with a materialised panel of 1,000 counties, large enough for model tests."""
    panel_dir = str(tmp_path_factory.mktemp("sample_panel"))
    county_year_panel(spark, sample_folder("sf0.1"), output=panel_dir)
    return panel_dir


@pytest.fixture(scope="session")
def sample_features(spark, sample_panel_dir) -> pd.DataFrame:
    return market_features(spark, sample_panel_dir).toPandas()
