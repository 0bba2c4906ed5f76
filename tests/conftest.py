"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from mailtrail.functions.signing import OLD_SECRET_ENV_VAR, SECRET_ENV_VAR
from mailtrail.session import create_local_session
from mailtrail.sources.schemas import SCHEMAS
from tests.awkward_data import write_edge_case_data
from tests.builders import OLD_SAMPLE_SECRET, SAMPLE_SECRET, write_table


@pytest.fixture(scope="session", autouse=True)
def sample_keys():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(SECRET_ENV_VAR, SAMPLE_SECRET)
        monkeypatch.setenv(OLD_SECRET_ENV_VAR, OLD_SAMPLE_SECRET)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks once to mimic cluster behavior.
    session = create_local_session(cores="*,2", memory="6g")
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir / f"{table_name}.parquet", table_name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def medium_data(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_data(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
