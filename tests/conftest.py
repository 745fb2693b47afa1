from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hearthline.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import make_arrow_table, create_data_folder, read_input_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings | {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Return a session with size thresholds low enough that a few thousand rows produce large-scale query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_sample(tmp_path_factory, small_sample) -> str:
    """Create a data directory of synthetic tables with many nulls, duplicates, ties and degenerate waves."""
    metadata_tables = {
        name: read_input_table(small_sample, name)
        for name in ("wave_files", "dictionary_lines", "price_index")
    }
    return create_data_folder(
        tmp_path_factory.mktemp("awkward"),
        **metadata_tables,
        **generate_edge_case_tables(metadata_tables["wave_files"]),
    )


@pytest.fixture(params=["small_sample", "awkward_sample"])
def each_sample(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(make_arrow_table(schema, rows))
