import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook import Warehouse
from daybook.session import build_session
from tests.tables import write_sources
from tests.unruly import generate_dirty_sources

pytest.register_assert_rewrite("tests.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_bank() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_bank() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_bank() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def unruly_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Sources with every kind of data quality issue except invalid keys that would fail the January load."""
    return write_sources(
        tmp_path_factory.mktemp("unruly"),
        generate_dirty_sources(seed=1, bad_keys=False),
    )


@pytest.fixture(scope="session")
def broken_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Sources with every kind of data quality issue, including null and duplicate mart keys."""
    return write_sources(
        tmp_path_factory.mktemp("broken"), generate_dirty_sources(seed=2, bad_keys=True)
    )


@pytest.fixture(scope="session")
def delivering_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The ``broken_bank`` sources without the raw posting lines whose amounts would overflow the marts."""
    sources = generate_dirty_sources(seed=2, bad_keys=True)
    lines = [
        line
        for line in sources["posting_lines"]
        if "9" * 15 + "." not in (line[2] or "")
    ]
    return write_sources(
        tmp_path_factory.mktemp("delivering"), {**sources, "posting_lines": lines}
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
