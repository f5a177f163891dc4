"""Utilities for Spark sessions, shared storage and durable intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Broadcasting a dimension of a few million rows is cheaper than shuffling the fact table.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Sketches are a few KB each, so a task can hold many before falling back to a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Feeds are highly compressed, so even a few MB are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# This many rows with string attributes can be sorted or grouped within a few hundred MB.
_ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Under spark-submit, leave ``master`` unset."""
    builder = SparkSession.builder.appName("starcube")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches, as ``spark.checkpoint.dir`` names it.

    Only a local session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starcube-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, under the application ID."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec or Zstandard, which compresses strings better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared folder.

    Unlike a checkpoint, the result has size statistics and supports column pruning. Spark
    therefore broadcasts it in joins if and only if it is below the session's broadcast threshold.
    """
    folder = new_folder_path(rows.sparkSession, "stage")
    rows.write.parquet(folder, compression=get_parquet_codec(rows.sparkSession))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition the input to CPU-heavy work across all cores if most would otherwise be idle.

    A large input already has enough splits and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() < cores else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_all_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and scans need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a model's dimension rows as an Arrow table, raising if they exceed ``limit``."""
    arrow_table = rows.limit(limit + 1).toArrow()
    if len(arrow_table) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return arrow_table


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle.

    Returns the results in input order. Waits for all actions before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def tasks_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism to the row count of the largest table.

    Spark sizes tasks by compressed bytes. A row that compresses to a few bytes takes hundreds once
    it is joined to its string attributes and sorted or grouped, causing tasks to spill to disk.
    """
    spark = tables[0].sparkSession
    num_tasks = 1 + max(table.count() for table in tables) // _ROWS_PER_TASK
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with session_settings(
        spark, settings if num_tasks > spark.sparkContext.defaultParallelism else {}
    ):
        yield


def limit_rows_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps each output file at the per-task row limit.

    A scan cannot split a Parquet row group, which can hold millions of highly compressed rows.
    """
    config_key = "spark.sql.files.maxRecordsPerFile"
    is_bounded = 0 < int(spark.conf.get(config_key)) <= _ROWS_PER_TASK
    return session_settings(
        spark, {} if is_bounded else {config_key: str(_ROWS_PER_TASK)}
    )
