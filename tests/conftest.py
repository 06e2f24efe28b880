import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from lakestage import Lake
from lakestage.session import overridden, start_session
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "lakestage-tests",
        {
            # Four cores, with one retry per failed task.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "3g",
            # On small tables, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a time zone with daylight saving to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return a lake outside scratch storage, at a path that requires URI escaping."""
    return Lake(spark, str(tmp_path / "a lake+1"))


@pytest.fixture
def as_on_large_data(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        yield


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every write in the test, since writes run the computation."""
    plans = []

    def wrap_with_plan_capture(write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df, "simple"))
            return write(writer, *args, **kwargs)

        return record_and_write

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            name,
            wrap_with_plan_capture(getattr(DataFrameWriter, name)),
        )
    return plans
