import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.operators.lookup import BROADCAST_SETTING
from skyledger.session import session_builder
from skyledger.sources.snapshot import Snapshot
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a non-UTC time zone with DST; results must not depend on the zone."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unbroadcast(spark: SparkSession) -> SparkSession:
    """Create a session with broadcast joins disabled to exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_dir: Path) -> Snapshot:
    return Snapshot(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Snapshot:
    snapshot_dir = tmp_path_factory.mktemp("odd")
    awkward.write_snapshot(snapshot_dir, awkward.tables(seed=1))
    return Snapshot(spark, str(snapshot_dir))


@pytest.fixture(scope="session")
def odd_unbroadcast(unbroadcast: SparkSession, odd: Snapshot) -> Snapshot:
    return Snapshot(unbroadcast, odd.folder)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Snapshot:
    snapshot_dir = tmp_path_factory.mktemp("empty")
    awkward.write_snapshot(snapshot_dir, {})
    return Snapshot(spark.newSession(), str(snapshot_dir))
