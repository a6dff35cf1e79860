"""Enforce the landing table's unique key and schema, saving excluded rows to separate tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake import schemas
from tenderlake.jobs.ingest import ACCEPTED, stage_by_outcome, read_staged_rejects
from tenderlake.operators.keyed import flag_duplicates, latest_per_key
from tenderlake.operators.snapshot import materialize, temporary_snapshots
from tenderlake.plans import landing
from tenderlake.plans.conform import conform_to_schema
from tenderlake.sources import sinks
from tenderlake.sources.table import Table
from tenderlake.sources.warehouse import Warehouse


@temporary_snapshots()
def deduplicate_landing(warehouse: Warehouse) -> None:
    """Keep the latest row per id and move duplicates and null ids to ``removed_rows``.

    Ties on collection time are broken by the remaining columns, in schema order. Only rows with
    duplicate ids are compared. Each gets a surrogate row id, so one of many identical copies can
    be kept without shuffling them all to the same partition.
    """
    table = warehouse.landing
    removed_table = warehouse.table("removed_rows", schemas.LANDING)
    source_version = table.version()
    is_duplicate_or_null = F.col("repeats") | F.col("id").isNull()
    flagged_df = flag_duplicates(table.read(source_version), "id", "repeats").select(
        *schemas.LANDING.names,
        F.when(is_duplicate_or_null, F.monotonically_increasing_id()).alias("number"),
        F.when(is_duplicate_or_null, "doubtful").otherwise("single").alias("standing"),
    )
    staged_load = table.stage_split(flagged_df, "standing")

    candidates_df = staged_load.rows.where(F.col("standing") == "doubtful")
    order_by = ["data_coleta", *schemas.LANDING.names]
    latest_df = materialize(
        latest_per_key(candidates_df.dropna(subset=["id"]), ["id"], order_by)
    )
    removed_df = candidates_df.join(latest_df.select("number"), "number", "anti")
    sinks.append_idempotent(
        removed_table, removed_df, {"landing_version": source_version.number}
    )
    table.commit(staged_load.part("single") + table.stage(latest_df), append=False)


def load_untyped(df: DataFrame, warehouse: Warehouse, name: str) -> Table:
    """Cast flat string rows to the landing schema and load them into the table ``name``.

    Rows that do not conform are written to ``<name>_rejects``.
    """
    conformed_df = conform_to_schema(df)
    table = warehouse.table(name, landing.accepted_rows(conformed_df).schema)
    staged_load = stage_by_outcome(table, conformed_df)
    warehouse.table(f"{name}_rejects").replace(read_staged_rejects(staged_load))
    table.commit(staged_load.part(ACCEPTED), append=False)
    return table
