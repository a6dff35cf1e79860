"""Streaming incremental loads for the landing table, marts and latest notice versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.jobs.deliveries import load_deliveries, merge_deliveries
from tenderlake.jobs.merge import merge_new_notices
from tenderlake.sources.table import Table
from tenderlake.sources.warehouse import Warehouse
from tenderlake.streaming.inbox import BatchMarker, start


def land_new_ids(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append new ids to the landing table, keeping the first delivered record for each id.

    Rows are deduplicated against the table itself. Unlike watermarked state, its ids never
    expire, so batch retries and delivery replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        load_deliveries(batch_df, warehouse)

    return start(messages, warehouse, "land_new_ids", process_batch, every)


def keep_marts_current(
    messages: DataFrame,
    warehouse: Warehouse,
    today: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load new ids and merge them into the three marts. ``today`` defaults to each batch's run date."""

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        load_deliveries(batch_df, warehouse)
        merge_new_notices(warehouse, today or date.today())

    merge_new_notices(warehouse, today or date.today())
    return start(messages, warehouse, "keep_marts_current", process_batch, every)


def latest_versions_table(warehouse: Warehouse) -> Table:
    """Return the table of each delivered notice's latest version and its source message id."""
    schema = StructType([*schemas.LANDING, schemas.DELIVERY["entrega_id"]])
    return warehouse.table("latest_versions", schema)


def keep_latest_versions(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert notices into ``latest_versions``, ignoring late-arriving older versions."""

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        merge_deliveries(batch_df, warehouse, latest_versions_table(warehouse))

    return start(messages, warehouse, "keep_latest_versions", process_batch, every)
