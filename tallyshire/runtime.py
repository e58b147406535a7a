"""Helpers for checkpointing, running job steps concurrently and serialising code for executors."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster session without it is
    refused, because whatever is written to one machine's disk is lost with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tallyshire-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique run folder path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of `materialise` for iterative state.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. After a dozen
    iterations the estimate has millions of digits and query planning stalls. A Parquet scan is
    estimated from its file sizes instead.
    """
    spark = df.sparkSession
    path = new_run_folder(df.sparkSession)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a compute-heavy scan if it has too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = 0
) -> list:
    """Run independent steps in a thread pool and return their results in order.

    ``at_once`` limits concurrency; 0 means no limit. Spark actions block, so running steps
    sequentially would leave the cluster idle while each step's last tasks finish.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once or max(len(steps), 1)) as pool:
        return list(
            pool.map(lambda step: step(), [wrap_target(step) for step in steps])
        )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that they are shipped with the tasks that use them.

    Executors then do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
