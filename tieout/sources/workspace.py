"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tieout.sources.files import SharedPath

Result = TypeVar("Result")


def get_workspace_dir(spark: SparkSession) -> str:
    """Return the shared workspace directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    workspace_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not workspace_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        workspace_dir = tempfile.mkdtemp(prefix="tieout-")
        sc.setCheckpointDir(workspace_dir)
    return workspace_dir


def generate_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique workspace path for a job with no configured output location."""
    return f"{get_workspace_dir(spark).rstrip('/')}/tieout/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the workspace and read it back, truncating its lineage.

    Unlike a checkpoint, this gives Spark accurate size statistics. A checkpoint keeps the original
    plan's estimate, which prevents broadcast joins and, in iterative joins, grows until planning
    stalls. The directory is created here and deleted when the application exits.
    """
    spark = rows.sparkSession
    path = generate_workspace_path(spark, "step")
    rows.write.parquet(path)
    SharedPath(spark, path).delete_on_exit()
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
