"""Warehouse fault injection for testing that jobs can be rerun after a crash."""

import threading
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from ratebook.concurrency import run_concurrently
from ratebook.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    pass


class CrashingWarehouse(Warehouse):
    """A warehouse that allows `writes_left` writes, then raises `SimulatedCrash` on every later write."""

    writes_left = float("inf")
    _counting = threading.Lock()

    def append(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        self._spend()
        return super().append(table, df, label)

    def append_loads(self, table: str, df: DataFrame, replace: bool = False) -> None:
        self._spend()
        super().append_loads(table, df, replace)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        self._spend()
        return super().replace(table, df)

    def reopened(self) -> Warehouse:
        """Simulate a restart by reopening the same root with no in-memory state or catalog entries."""
        return Warehouse(self.spark, self.root, f"{self.namespace}_reopened")

    def _spend(self) -> None:
        with self._counting:
            if self.writes_left <= 0:
                raise SimulatedCrash
            self.writes_left -= 1


Step = Callable[[Warehouse], object]


def check_after_every_crash(
    spark: SparkSession,
    job: Step,
    check: Step,
    prepare: Step | None = None,
    fewest_writes: int = 0,
) -> None:
    """Crash `job` before each of its writes in separate runs, and run `check` on each reopened warehouse."""

    def create_warehouse(allowed_writes: int) -> CrashingWarehouse:
        warehouse = CrashingWarehouse.temporary(spark)
        if prepare:
            prepare(warehouse)
        warehouse.writes_left = allowed_writes
        return warehouse

    def crash_and_check(allowed_writes: int) -> None:
        warehouse = create_warehouse(allowed_writes)
        with pytest.raises(SimulatedCrash):
            job(warehouse)
        check(warehouse.reopened())

    baseline = create_warehouse(1000)
    job(baseline)
    total_writes = 1000 - baseline.writes_left
    assert total_writes > fewest_writes
    run_concurrently(
        spark,
        *(
            partial(crash_and_check, writes)
            for writes in range(fewest_writes, total_writes)
        ),
    )
