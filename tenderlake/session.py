"""Spark session setup and helpers for configuration, scratch paths and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # ICU case mappings take seconds to load in each JVM and are not needed for Portuguese.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A micro-batch compiles more classes than the default limit of 100, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Lets accepted and rejected rows be written to separate partitions without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Capturing the Python call site of each expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The defaults do not affect results, so jobs can use any session."""
    builder = SparkSession.builder.appName("tenderlake")
    builder = builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _local_scratch_dir()
    return f"{shared_dir.rstrip('/')}/tenderlake-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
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


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs can use idle cores.

    Results are returned in input order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@cache
def _local_scratch_dir() -> str:
    """Return a temp directory for local mode, where all tasks share one process and disk."""
    return tempfile.mkdtemp(prefix="tenderlake-")
