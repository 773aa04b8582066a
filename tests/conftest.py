import os
from pathlib import Path

import pytest

from cartloom import Model
from cartloom.session import build_session
from tests.support import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of short queries, so favor fast JIT compilation over peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("tiny"), shops.TINY_SHOP)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("messy"),
        shops.make_messy_shop(),
        shops.make_messy_landing(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"), shops.EMPTY_SHOP)


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def model_of(spark, tmp_path_factory):
    """Return a factory that builds a model from ``TINY_SHOP`` with the given table overrides."""

    def build_model(overrides: shops.Shop) -> Model:
        data_dir = shops.write_shop(
            tmp_path_factory.mktemp("shop"), shops.TINY_SHOP | overrides
        )
        return Model.read(spark, data_dir)

    return build_model
