"""Idempotent table writes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.keyed import latest_per_key, filter_new_rows
from tenderlake.operators.sieve import prefilter_by_keys
from tenderlake.operators.skew import null_safe_join, skew_join
from tenderlake.operators.snapshot import materialize
from tenderlake.sources.table import TARGET_FILE_BYTES, Load, CommitMetadata, Table

ROWS_PER_FILE = 1_000_000
FILES_PER_RANGE = 32


def exclude_existing_keys(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key has no nulls and is not already in the table."""
    if not table.exists():
        return df.dropna(subset=list(keys))
    return filter_new_rows(df, table.read(), keys)


def append_new(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append rows with new keys, creating the table if it does not exist."""
    table.append(exclude_existing_keys(table, df, keys))


def append_idempotent(table: Table, df: DataFrame, metadata: CommitMetadata) -> None:
    """Append rows unless a previous attempt already committed with the same ``metadata``."""
    if not table.has_noted(metadata):
        table.append(df, notes=metadata)


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    file_rows: int = ROWS_PER_FILE,
    files_per_range: int = FILES_PER_RANGE,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Upsert the latest row per key, replacing that key's existing rows unless one is newer.

    Rows are compared on ``version_cols``. Version columns missing from the table only break
    ties among incoming rows. Only folders containing a replaced row are rewritten, and the
    output is range-partitioned by key. Amendments mostly affect recent notices, whose ids
    are close together, so later upserts can skip the older ranges.

    A write task may buffer an entire file in memory, so each file is limited to roughly
    ``file_rows`` rows and ``file_bytes`` uncompressed bytes.
    """

    def stage_by_key_range(merged: DataFrame, upper_bound_df: DataFrame) -> Load:
        max_rows, max_bytes = _count_rows_and_bytes(upper_bound_df)
        num_files = max(
            1, math.ceil(max_rows / file_rows), math.ceil(max_bytes / file_bytes)
        )
        partitioned = merged.repartitionByRange(
            num_files, *keys, F.xxhash64(*merged.columns)
        )
        range_id = F.floor(F.spark_partition_id() / files_per_range)
        return table.stage_split(
            partitioned.withColumn("range", range_id), "range"
        ).whole()

    incoming = materialize(latest_per_key(df, keys, version_cols))
    if not table.version().folders:
        table.commit(stage_by_key_range(incoming, incoming), append=True)
        return

    upserts, affected_folders = _plan_upsert(table, incoming, keys, version_cols)
    existing = table.read(only=affected_folders)
    unchanged = skew_join(existing, upserts.select(*keys), keys, "anti")
    upserts = upserts.select(*existing.columns)
    load = stage_by_key_range(unchanged.union(upserts), existing.union(upserts))
    table.commit(load, append=True, retire=affected_folders)


def _count_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated memory size: 8 bytes per value plus string/binary data."""
    lengths = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    count, *sizes = df.agg(
        F.count("*"), *[F.zeroifnull(F.sum(n)) for n in lengths]
    ).first()
    return count, 8 * len(df.columns) * count + sum(sizes)


def _plan_upsert(
    table: Table, incoming: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the incoming rows with no newer stored version, and the folders holding their keys."""
    existing = table.read()
    folders = table.version().folders
    version = F.struct(*[name for name in version_cols if name in existing.columns])
    folder = F.regexp_extract("_metadata.file_path", ".*/data/(.*)/", 1).alias(
        "_folder"
    )
    candidates = prefilter_by_keys(
        existing.select(*keys, version.alias("_age"), folder), incoming, keys
    )
    matches = materialize(
        candidates.groupBy(*keys, "_folder").agg(F.max("_age").alias("_age"))
    )

    latest_versions = matches.groupBy(*keys).agg(F.max("_age").alias("_age"))
    joined = null_safe_join(incoming, latest_versions, keys, "left")
    upserts = materialize(
        joined.where(F.isnull("_age") | (F.col("_age") <= version)).drop("_age")
    )
    replaced = null_safe_join(matches, upserts.select(*keys), keys, "semi")
    affected = {name for (name,) in replaced.select("_folder").distinct().collect()}
    # External files have no table-managed folder, so a match in any of them rewrites them all.
    has_external = not affected <= folders.keys()
    return upserts, [
        f for f in folders if f in affected or (has_external and ":/" in f)
    ]
