"""Materialize a DataFrame so downstream steps can reuse it without recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tenderlake.sources.folder import ScratchFolder

_temporary_snapshots: ContextVar[list[ScratchFolder]] = ContextVar(
    "temporary_snapshots"
)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch folder as Parquet and read it back.

    This truncates lineage and survives executor loss. Dictionary encoding is disabled because it
    can shrink data arbitrarily, and Spark uses the file size to decide whether to broadcast.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, "snapshot")
    _temporary_snapshots.get([]).append(folder)
    df.write.option("parquet.enable.dictionary", False).parquet(
        folder.path, compression="snappy"
    )
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """Delete the block's snapshots on exit; DataFrames that read them must not outlive it."""
    folders: list[ScratchFolder] = []
    token = _temporary_snapshots.set(folders)
    try:
        yield
    finally:
        _temporary_snapshots.reset(token)
        for folder in folders:
            folder.discard()
