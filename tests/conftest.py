import os
from pathlib import Path

import pytest

from hearthbook import Warehouse
from tests import awkward, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "warehouse"))
