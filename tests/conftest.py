import os
from pathlib import Path

import pytest

from eventkeep.session import build_session
from eventkeep.sources.tables import Table
from tests.awkward_data import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # A non-UTC zone with a DST gap at 2024-03-10 02:00, to verify time zone independence.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a table by name in the test's temporary directory."""
    return lambda name, **layout: Table(spark, str(tmp_path / name), **layout)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small data spans all shuffle partitions, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def one_row_per_file(configure):
    """Write one row per file so a small bulk load produces many files, as a large one would."""
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
