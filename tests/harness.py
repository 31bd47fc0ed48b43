"""Test helpers for Spark config overrides, concurrent execution, fault injection and query plan inspection."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_recorded_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


class SimulatedCrash(BaseException):
    """Simulate a killed process. Extends `BaseException` to bypass cleanup in `except Exception` handlers."""


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def raising_at(owner: object, method: str, call: int, error: type[BaseException]):
    """Temporarily patch a method to raise `error` instead of running on invocation number `call` (1-based)."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise error
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_on_nth_call)
        yield


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1):
    """Inject a `SimulatedCrash` on invocation number `call` of a method, and assert that the block raises it."""
    with raising_at(owner, method, call, SimulatedCrash), pytest.raises(SimulatedCrash):
        yield


def run_concurrently(
    check: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run `check` for each case in a thread pool. Jobs on small inputs mostly wait, so concurrency is much faster."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(check, case) for case in cases}


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct `name` parameters of the module's selected tests that use the requesting fixture."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return list(
        dict.fromkeys(
            item.callspec.params["name"]
            for item in dependent_tests
            if item.module is request.module
        )
    )


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_table_scans(df: DataFrame, table_name: str) -> int:
    """Execute `df` and count the scans of a table in the final physical plan. Reused exchanges are not counted."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.collect()
        final_plan = str(df._jdf.queryExecution().executedPlan()).partition(
            "== Initial Plan =="
        )[0]
    return sum(
        "FileScan" in line and f"/{table_name}.parquet" in line
        for line in final_plan.splitlines()
    )


@contextmanager
def recording_writes():
    """Temporarily patch Parquet writes so that `run_and_record_plans` can capture their query plans."""
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        if (plans := _recorded_plans.get()) is not None:
            plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield


def run_and_record_plans(job: Callable[[], DataFrame]) -> tuple[DataFrame, list[str]]:
    """Run `job` and return its result and query plans: one per materialization or write, then the result's plan."""
    plans: list[str] = []
    token = _recorded_plans.set(plans)
    try:
        result = job()
    finally:
        _recorded_plans.reset(token)
    return result, [*plans, get_query_plan(result)]


def get_file_mtimes(directory) -> dict:
    """Map each visible data file to its modification time, so tests can verify that no files changed."""
    hidden_dirs = {"_staging", "_replaced"}
    return {
        file: file.stat().st_mtime_ns
        for file in directory.rglob("part-*")
        if hidden_dirs.isdisjoint(file.parts)
    }
