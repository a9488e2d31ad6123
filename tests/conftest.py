import os
from pathlib import Path

import pytest

from bankloom.operators import input_size
from bankloom.session import build_session
from bankloom.sources.snapshots import LandingArea
from bankloom.sources.warehouse import Warehouse
from tests.support.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",  # Retry a failed task once to mimic cluster behaviour.
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Toronto",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Map dataset names to raw table directories: the sample data plus generated edge-case and empty datasets."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return {
        **{scale: f"{root}/{scale}" for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-input code paths by lowering the small-input threshold."""
    monkeypatch.setattr(input_size, "SMALL_INPUT_BYTES", 100)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "landing"))
