"""Shared fixtures for the Spark session and test data directories."""

import itertools
import os
from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.operators import skew
from footfall.schemas import RECEIVED_READINGS
from footfall.session import create_small_df, get_or_create_session
from tests.odd_tables import write_edge_case_tables
from tests.support import write_parquet


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use different session and JVM time zones, both with DST, to expose zone-dependent results.
    session = get_or_create_session(
        "footfall-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.extraJavaOptions": "-Duser.timezone=Australia/Adelaide",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(samples) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Create a DataFrame from dicts or tuples, using the raw readings schema by default."""

    def create_df(rows: Sequence, schema: StructType = RECEIVED_READINGS) -> DataFrame:
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return create_small_df(spark, records, schema)

    return create_df


@pytest.fixture
def stored(tmp_path) -> Callable[..., str]:
    """Write dicts to Parquet and return the path, using the raw readings schema by default."""
    file_counter = itertools.count()

    def write_table(
        rows: Sequence[dict], schema: StructType = RECEIVED_READINGS
    ) -> str:
        return write_parquet(
            tmp_path / f"input-{next(file_counter)}.parquet", rows, schema
        )

    return write_table


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hot_keys_everywhere(configure) -> None:
    """Lower the hot key threshold to a few rows and stop AQE from coalescing the split keys."""
    configure(skew.SMALL_INPUT_BYTES_SETTING, 0)
    configure(skew.HOT_KEY_ROWS_SETTING, 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
