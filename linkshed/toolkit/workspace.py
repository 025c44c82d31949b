"""Intermediate storage that survives executor loss, and helpers for submitting Spark jobs.

All intermediate data is written under the shared directory set by ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkshed.toolkit.files import get_fs_and_path, replace_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8
# Each row group is read by one task, so small row groups let a single task's output be read in parallel.
ROW_GROUP_BYTES = 4 * 1024**2

_stashed_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("stashed")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared working directory. Local sessions fall back to a temporary one that is deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="linkshed-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_working_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Suited to the narrow state tables of iterative algorithms."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table, giving later steps pruning and accurate size statistics.

    The table is deleted when the application ends, or earlier by :func:`discarding_stashes`.
    """
    path = new_working_path(rows.sparkSession, "stash")
    _stashed_paths.get([]).append((rows.sparkSession, path))
    materialized_df = replace_table(
        rows, path, *partition_by, **{"parquet.block.size": ROW_GROUP_BYTES}
    )
    fs, hadoop_path = get_fs_and_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def discarding_stashes() -> Iterator[None]:
    """On exit, delete the tables that :func:`stash` created in this context. Results must be saved by then."""
    created_paths = []
    token = _stashed_paths.set(created_paths)
    try:
        yield
    finally:
        _stashed_paths.reset(token)
        for spark, path in created_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def keeping_stashes() -> Iterator[None]:
    """Exempt tables stashed in this context from :func:`discarding_stashes`, so a returned result can read them."""
    token = _stashed_paths.set([])
    try:
        yield
    finally:
        _stashed_paths.reset(token)


def save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, *aggregates: str
) -> tuple:
    """Save ``rows`` with :func:`checkpoint` or :func:`stash`, and evaluate SQL aggregates in the same pass.

    Returns the saved DataFrame, followed by the value of each aggregate.
    """
    observation = Observation()
    metric_exprs = {
        f"value_{i}": F.expr(aggregate) for i, aggregate in enumerate(aggregates)
    }
    saved_df = save(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
        )
    )
    metrics = observation.get
    return saved_df, *[metrics[name] for name in metric_exprs]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def submit_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Start a Spark action in a background thread and return its future."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def spread(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` if it has too few input splits to use the whole cluster. Otherwise, skip the shuffle."""
    needs_rebalance = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if needs_rebalance else df


def pickle_module_by_value(module_name: str) -> None:
    """Serialise a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
