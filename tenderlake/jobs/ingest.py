"""Load source rows into the landing table, in full or incrementally."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake import schemas
from tenderlake.operators.keyed import find_new_keys
from tenderlake.operators.sieve import (
    build_new_id_bitmap,
    flag_in_bitmap,
    flag_probably_new,
)
from tenderlake.operators.skew import skew_join, will_be_broadcast
from tenderlake.operators.snapshot import materialize, temporary_snapshots
from tenderlake.plans import landing
from tenderlake.session import run_concurrently
from tenderlake.sources import extracts, sinks
from tenderlake.sources.table import Load, SplitLoad, Table
from tenderlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FULL = "full"
INCREMENTAL = "incremental"

ACCEPTED = "accepted"
REJECTED = "rejected"


class RejectedRows(Exception):
    """Raised when a strict load finds invalid rows. The landing table is left unchanged."""


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load, computed from the written files."""

    loaded: int
    rejected: int
    table_rows: int


@temporary_snapshots()
def ingest(
    source: DataFrame,
    warehouse: Warehouse,
    mode: str = FULL,
    limit: int | None = None,
    strict: bool = False,
) -> LoadReport:
    """Flatten and clean JSON string or nested payloads and write them to the landing table.

    A full load overwrites the landing table. An incremental load appends rows with new ids and
    never updates or deletes. ``limit`` restricts the load to that many of the lowest ids, for
    debugging. Invalid rows are quarantined; with ``strict`` they also fail the load.
    """
    if mode not in (FULL, INCREMENTAL):
        raise ValueError(f"mode must be {FULL!r} or {INCREMENTAL!r}, not {mode!r}")
    if limit is not None:
        source = extracts.sample_lowest_ids(source, limit)

    table = warehouse.landing
    incremental = mode == INCREMENTAL
    if incremental and table.exists():
        validated_df = _filter_new_or_rejected(source, table)
    else:
        validated_df = landing.validate(source, require_id=incremental)

    staged_load = stage_by_outcome(table, landing.clean(validated_df))
    rejected_df = read_staged_rejects(staged_load)
    counts, existing_count, quarantine_load = run_concurrently(
        warehouse.spark,
        lambda: dict(staged_load.rows.groupBy("outcome").count().collect()),
        lambda: table.count() if incremental else 0,
        lambda: _stage_quarantine(
            warehouse.quarantine, rejected_df, append=incremental or strict
        ),
    )
    loaded_count = counts.get(ACCEPTED, 0)
    rejected_count = counts.get(REJECTED, 0)
    if rejected_count and (incremental or strict):
        warehouse.quarantine.commit(quarantine_load, append=True)
    if rejected_count and strict:
        raise RejectedRows(f"{rejected_count} rows are in {warehouse.quarantine.path}")
    table.commit(
        staged_load.part(ACCEPTED),
        append=incremental,
        rows=existing_count + loaded_count,
    )
    # The old quarantine describes the old table, so overwrite it only after the table commit.
    if not incremental:
        warehouse.quarantine.commit(quarantine_load, append=False)

    report = LoadReport(loaded_count, rejected_count, existing_count + loaded_count)
    log.info("%s load of %s: %s", mode, table.path, report)
    return report


def stage_by_outcome(table: Table, validated_df: DataFrame) -> SplitLoad:
    """Stage accepted and rejected partitions in one job, so each row is read and parsed once."""
    outcome = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED)
    return table.stage_split(validated_df.withColumn("outcome", outcome), "outcome")


def read_staged_rejects(staged_load: SplitLoad) -> DataFrame:
    """Read the rejected partition written by ``stage_by_outcome``."""
    return landing.rejected(staged_load.rows.where(F.col("outcome") == REJECTED))


def quarantine(warehouse: Warehouse, rejected_df: DataFrame) -> None:
    """Append rejected source rows to the quarantine table so they can be re-extracted.

    A row fingerprint prevents later runs from inserting the same row again.
    """
    sinks.append_new(
        warehouse.quarantine, _build_quarantine_rows(rejected_df), ["fingerprint"]
    )


def _stage_quarantine(table: Table, rejected_df: DataFrame, append: bool) -> Load:
    """Stage rejected rows without committing. In append mode, skip rows already quarantined."""
    df = _build_quarantine_rows(rejected_df)
    return table.stage(
        sinks.exclude_existing_keys(table, df, ["fingerprint"]) if append else df
    )


def _build_quarantine_rows(rejected_df: DataFrame) -> DataFrame:
    if landing.has_parsed_payload(rejected_df):
        rejected_df = rejected_df.withColumn("dados_json", F.to_json("dados_json"))
    missing = [
        field for field in schemas.DELIVERY if field.name not in rejected_df.columns
    ]
    df = rejected_df.select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]
    )
    row_json = F.to_json(
        F.array(*[F.col(c).cast("string") for c in schemas.DELIVERY.names])
    )
    return df.withColumn("fingerprint", F.sha2(row_json, 256))


def _filter_new_or_rejected(source: DataFrame, table: Table) -> DataFrame:
    """Validate rows map-side and filter out valid rows whose id is already in the table.

    A daily run rereads the whole source, so nearly all ids already exist. New ids are computed
    from the id column alone, as an exact bitmap. If that is too large to broadcast, candidate rows
    are materialized and semi-joined instead. Neither path shuffles raw payloads or rejected rows.
    """
    existing_df = table.read()
    df = landing.validate(source, require_id=True)
    is_rejected = F.col("reason").isNotNull()
    bitmap = materialize(build_new_id_bitmap(source, existing_df, F.col("id")))
    if will_be_broadcast(bitmap):
        df = flag_in_bitmap(df, bitmap, F.col("id"), "is_new")
        return df.where(F.col("is_new") | is_rejected).drop("is_new")

    new_keys_df = find_new_keys(source, existing_df, ["id"])
    df = flag_probably_new(df, new_keys_df, ["id"], "likely_new")
    df = materialize(df.where(F.col("likely_new") | is_rejected).drop("likely_new"))
    valid_df = df.where(~is_rejected).drop("original")
    valid_df = skew_join(
        valid_df, new_keys_df.select("id"), ["id"], "semi", counts=new_keys_df
    )
    return df.where(is_rejected).unionByName(valid_df, allowMissingColumns=True)
