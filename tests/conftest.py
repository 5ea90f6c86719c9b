"""Shared fixtures for a local Spark session and test table paths."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cellmart.operators import skew
from cellmart.session import build_session
from tests.support import NO_BROADCASTS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset (about 1,000 customers)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Provide a helper that writes input tables from partial records and returns the directory."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def store_dir(tmp_path: Path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths on small inputs: disable broadcasts and split hot keys."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with settings(spark, NO_BROADCASTS):
        yield
