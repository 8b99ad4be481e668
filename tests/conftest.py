import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tastemill.session import build_session
from tastemill.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use a time zone with daylight saving time to catch shifts in timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema or `SCHEMAS` key."""

    def create_df(schema, rows):
        struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
        records = [dict(zip(struct.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
