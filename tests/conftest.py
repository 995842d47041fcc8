import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import DecimalType

from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # A local session gets its own checkpoint folder; on a cluster the
    # session's spark.checkpoint.dir names a shared one.
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def warehouse(spark, tmp_root):
    return Warehouse(spark, f"{tmp_root}/warehouse")


def _coerce(value, dtype):
    if value is not None and isinstance(dtype, DecimalType):
        return decimal.Decimal(value)
    return value


def make_sources(spark, **tables):
    """Source tables from lists of dicts; tables not given are empty."""
    out = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
        out[name] = spark.createDataFrame(data, schema)
    return out
