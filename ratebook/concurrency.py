"""Parallelism helpers for choosing task counts and running independent actions concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

# Number of rows, at a few hundred bytes each, that one task can sort or aggregate in memory.
ROWS_PER_TASK = 1_000_000


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for small but expensive rows, such as file names, which Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the task count for sorting or aggregating the given number of rows.

    Spark would size partitions by compressed bytes, which can greatly underestimate memory use.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def repartition_round_robin(df: DataFrame, number: Column) -> DataFrame:
    """Assign rows to partitions round-robin by `number`. With few rows, a plain repartition can be skewed."""
    num_partitions = default_task_count(df.sparkSession)
    return df.repartitionById(
        num_partitions, pmod(number, lit(num_partitions)).cast("int")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run `actions` concurrently under the caller's job group and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
