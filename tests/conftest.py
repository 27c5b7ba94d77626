import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgertape.session import build_session
from ledgertape.sources.folders import CHECKPOINT_SETTING
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ledgertape-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables covering about two hundred companies."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables in which most rows have data quality issues."""
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder, seed=1)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_dir) -> str:
    """Directory with an empty, schema-only copy of every table."""
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)
