import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy import generate_messy_tables
from tests.support import start_spark, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_spark()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir: Path) -> str | None:
    """Return the path of the sample with extra nulls, duplicate rows and duplicate keys, or None if it is absent."""
    return str(data_dir / "odd") if (data_dir / "odd").is_dir() else None


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows per table to a temporary warehouse. Other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("warehouse"), tables)
