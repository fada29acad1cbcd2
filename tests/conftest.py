import os
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.brute_force import BruteForceReference
from tests.support.odd_tables import write_edge_case_tables
from txnrisk.runtime import RECOMMENDED_SETTINGS, get_shared_dir
from txnrisk.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.local.dir", str(tmp_path_factory.mktemp("local")))
        # AQE would otherwise coalesce small inputs into one partition and hide cross-partition bugs.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def spark_conf(spark):
    """Yield a setter for Spark session config and restore the original values after the test."""
    original_values = {}

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def scratch_entries(spark, monkeypatch):
    """Return a function that lists this test's scratch tables and the session's checkpoints.

    Scratch tables are tracked by name because other applications may share the directory.
    """
    folders = get_shared_dir(spark), spark.sparkContext.getCheckpointDir()
    shared_dir, checkpoint_dir = (
        Path(folder.removeprefix("file:")) for folder in folders
    )
    original_make_folder = files.make_scratch_folder
    created = set()

    def make_and_record(*args):
        folder = original_make_folder(*args)
        created.add(Path(folder).name)
        return folder

    monkeypatch.setattr(files, "make_scratch_folder", make_and_record)
    return lambda: {
        entry for entry in shared_dir.iterdir() if entry.name in created
    } | set(checkpoint_dir.iterdir())


@pytest.fixture
def new_shuffles(spark):
    """Return a function that reports the bytes on disk of each shuffle created by the test, keyed by shuffle ID."""
    local_dirs = (
        os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")
    ).split(",")

    def get_shuffle_sizes():
        sizes = Counter()
        for file in (
            file
            for folder in local_dirs
            for file in Path(folder).glob("blockmgr-*/*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[int(file.name.split("_")[1])] += file.stat().st_size
        return sizes

    baseline = get_shuffle_sizes()
    return lambda: {
        shuffle_id: size
        for shuffle_id, size in get_shuffle_sizes().items()
        if shuffle_id not in baseline
    }


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd_truth(odd_dir):
    return BruteForceReference(odd_dir)
