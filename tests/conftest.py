from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def splitting(spark):
    """Create a session that treats groups of a few dozen rows as skewed, so small inputs trigger group splitting."""
    session = spark.newSession()
    session.conf.set("spark.sojourn.minPieceRows", "5")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample dataset directory."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale}")


class CapturedWrite(NamedTuple):
    """The optimized plan and input files of one Parquet write."""

    plan: str
    files: list[str]

    def reads(self, name: str) -> bool:
        return any(name in file for file in self.files)


@pytest.fixture
def written(monkeypatch):
    """Capture every Parquet write during the test, including intermediate results."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **options):
        df = writer._df
        writes.append(
            CapturedWrite(
                df._jdf.queryExecution().optimizedPlan().toString(), df.inputFiles()
            )
        )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return writes


@pytest.fixture
def collected(spark, monkeypatch):
    """Capture the input files of every DataFrame collected to the driver during the test, once per call."""
    input_files = []
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def capture_collect(df):
        input_files.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", capture_collect)
    return input_files
