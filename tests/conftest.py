import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from arrcraft.config import ArrConfig
from arrcraft.schemas import SOURCES
from arrcraft.sources.raw import Sources


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("arrcraft-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def m(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


GOLDEN_CFG = ArrConfig(
    history_start=d("2025-01-01"), reporting_start=d("2025-01-01"), reporting_end=d("2025-06-30"),
    policy_date=d("2025-04-01"), require_opening_balance=False,
)


def make_sources(spark, **rows) -> Sources:
    """Sources from inline rows; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SOURCES.items()}
    return Sources(frames)


def duck(sf_dir: str):
    con = duckdb.connect()
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{f}')")
    return con
