"""Where jobs keep intermediate results: the shared folder named by `spark.checkpoint.dir`.

Nothing is kept only on an executor, so a job survives the loss of any of them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loadcube import filesystem

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")

_scratch_folder = cache(filesystem.make_scratch_folder)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadcube-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    This truncates lineage and prepares a derived DataFrame for a join with a large fact table.
    Spark cannot estimate the output size of a join or aggregation, but it knows the size of a
    stored table. It broadcasts a staged side below `spark.sql.autoBroadcastJoinThreshold` and
    otherwise reshuffles it, which lets adaptive query execution split skewed partitions.

    The staged table is retained until the application ends.
    """
    spark = df.sparkSession
    path = f"{_scratch_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions within the context. Lost blocks are recomputed.

    The cache is materialized eagerly so that concurrent actions do not each compute it.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
