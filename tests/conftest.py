import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.exchange import make_edge_case_tables, write_source_tables
from tradelens.session import build_session
from tradelens.sources.parquet import Folder
from tradelens.sources.scratch import discard_scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with DST exposes unintended conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with build_session("tradelens-tests", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session
        discard_scratch(session)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-input code paths: disable broadcast joins, salt keys and sort across many range partitions."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("tradelens.operators.sizing.HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr("tradelens.operators.quantiles.ROWS_PER_TASK", 0)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic exchange dataset with about 1,200 users and 15,000 trades."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def exchange(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Folder]:
    """Return a factory that builds a `Folder` from rows keyed by table name; omitted tables are empty."""
    return lambda **tables: Folder(
        spark, write_source_tables(tmp_path_factory.mktemp("source"), **tables)
    )
