"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job of this library is written for. AQE re-plans shuffles
#: at runtime (coalescing small partitions, splitting skewed join partitions)
#: and the session time zone is pinned so timestamp_ntz arithmetic is stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: The setting by which Spark removes a query's shuffle files when it ends.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Rows that one task holds at a time where tasks are counted out by rows.
TASK_ROWS = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set on the SparkContext). When neither is set and the session runs in local
    mode, a fresh folder is made and registered; on a cluster an unset folder
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table this library wrote, with the types it was written with.

    Partition values are stored as folder names; reading with the writer's
    schema keeps their types (a bigint year stays bigint, a snapshot date text
    stays text) instead of re-inferring them from the names.
    """
    return spark.read.schema(schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside give back their shuffles' disk at their end, not when the driver collects garbage.

    For queries whose results are written or checkpointed, as nothing reads their shuffles again.
    """
    before = spark.conf.get(RELEASE, "false")
    spark.conf.set(RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE, before)


@contextmanager
def tasks_by_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Scans and shuffles of queries that run inside get a task for each million of ``rows``.

    The session's own number of tasks is fixed, and merged by their compressed size, so a task
    that sorts or groups its rows would need more memory the larger the table is.
    """
    tasks = str(max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)))
    settings = {"spark.sql.files.minPartitionNum": tasks, "spark.sql.shuffle.partitions": tasks,
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
