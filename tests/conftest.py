"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from secondcart.session import start_session
from secondcart.sources.marketplace import Marketplace, table_path
from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "secondcart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings or library limits for one test."""
    original_conf = {}

    def set_conf(settings):
        for setting, value in settings.items():
            key = getattr(setting, "key", setting)
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def shop_folder(tmp_path_factory) -> str:
    """Write the small hand-written marketplace dataset as Parquet and return its folder."""
    folder = str(tmp_path_factory.mktemp("shop"))
    for name in shop.ROWS:
        shop.write_parquet(name, shop.ROWS[name], table_path(folder, name))
    return folder


@pytest.fixture(scope="session")
def small_shop(spark, shop_folder) -> Marketplace:
    return Marketplace.from_parquet(spark, shop_folder)
