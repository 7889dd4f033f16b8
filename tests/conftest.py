from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterator
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tastewatch.session import build_session
from tastewatch.workspace import SLICE_ROWS_SETTING
from tests.explain import assert_scalable, get_physical_plan
from tests.shop import make_edge_case_dataset, write_test_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs gain nothing from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def checked_writes() -> Iterator[deque[str]]:
    """Assert that every written or materialized table has a scalable plan. Yield the most recent plans."""
    plans = deque(maxlen=100)

    def check_and_write(
        writer: DataFrameWriter,
        original_write: Callable,
        *args: object,
        **kwargs: object,
    ) -> None:
        assert_scalable(writer._df)
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "save", "text"):
            patch.setattr(
                DataFrameWriter,
                name,
                partialmethod(check_and_write, getattr(DataFrameWriter, name)),
            )
        yield plans


@pytest.fixture
def written_plans(checked_writes: deque[str]) -> deque[str]:
    """Capture the physical plans of the tables written by the current test."""
    checked_writes.clear()
    return checked_writes


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for a single test."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def set_conf(key: str, value: object) -> None:
        overridden_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
        if key in original_conf:
            spark.conf.set(key, original_conf[key])


@pytest.fixture
def slice_rows(
    configure: Callable[[str, object], None],
) -> Callable[[int | None], None]:
    """Limit rows per task and disable auto-broadcast joins, so small inputs exercise the large-input code paths."""

    def set_max_rows_per_task(max_rows: int | None) -> None:
        if max_rows:
            configure(SLICE_ROWS_SETTING, max_rows)
            configure("spark.sql.autoBroadcastJoinThreshold", -1)

    return set_max_rows_per_task


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_test_dataset(
        tmp_path_factory.mktemp("awkward"), make_edge_case_dataset()
    )


@pytest.fixture(params=["shop", "awkward"])
def folder(request: pytest.FixtureRequest, data_dir: Path, awkward_dir: str) -> str:
    """Run a test against both the shop dataset and the edge-case dataset."""
    return str(data_dir / "sf0.01") if request.param == "shop" else awkward_dir


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_test_dataset(tmp_path_factory.mktemp("empty"), {})
