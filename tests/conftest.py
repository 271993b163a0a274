import os
from pathlib import Path

import pytest

from tenderflow.jobs.training import train_forest
from tenderflow.operators import ordering
from tenderflow.operators.fees import create_fee_schedule
from tenderflow.session import CHECKPOINT_DIR_KEY, create_session_builder
from tenderflow.sources.tables import ATTEMPTS
from tests.support import SMALL_FOREST

# These flags cut test runtime by about 20%; the JVM ignores any it does not support.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose unintended timestamp shifts."""
    session = (
        create_session_builder("tenderflow tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config(CHECKPOINT_DIR_KEY, str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def slice_small_tables_too(monkeypatch):
    """Split small test tables into multiple slices so that cross-slice logic is exercised."""
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_SLICE", 1)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def fees(spark):
    return create_fee_schedule(spark)


@pytest.fixture(scope="session")
def model_dir(spark, small_dir, fees, tmp_path_factory) -> str:
    """Return a directory containing a published random forest model."""
    output_dir = str(tmp_path_factory.mktemp("models"))
    train_forest(
        ATTEMPTS.read(spark, small_dir), fees, output_dir, settings=SMALL_FOREST
    )
    return output_dir
