"""Monitor the data quality, volume and lateness of the collector's deliveries."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tenderlake.functions import dates
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize
from tenderlake.plans import landing
from tenderlake.plans.staging import stage
from tenderlake.quality.checks import CHECKED_COLUMNS, STAGING_CHECKS, run_checks
from tenderlake.schemas import DELIVERY, FLAG, INTEGER, LONG, TEXT, TIMESTAMP, struct
from tenderlake.session import overridden
from tenderlake.sources import sinks
from tenderlake.sources.table import Table
from tenderlake.sources.warehouse import Warehouse
from tenderlake.streaming.inbox import BatchMarker, start

# Message ids never expire from state, so store them on disk instead of on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def delivery_reports_table(warehouse: Warehouse) -> Table:
    """Return the table of staging check results, with one row per delivery and check."""
    schema = struct(
        lote=INTEGER, check_name=TEXT, checked_rows=LONG, failures=LONG, passed=FLAG
    )
    return warehouse.table("delivery_reports", schema)


def check_deliveries(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Run staging checks on each delivery's accepted rows. Failed checks do not stop the query."""

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        is_accepted = F.col("reason").isNull()
        report_df = run_checks(
            materialize(batch_df), STAGING_CHECKS, per=["lote"], only=is_accepted
        )
        sinks.append_new(
            delivery_reports_table(warehouse), materialize(report_df), ["lote"]
        )

    staged_df = stage(landing.validate_and_clean(messages)).select(
        "lote", "reason", *CHECKED_COLUMNS
    )
    return start(staged_df, warehouse, "check_deliveries", process_batch, every)


def hourly_volume(warehouse: Warehouse) -> Table:
    """Return the table of message counts by collection hour and state (``uf``)."""
    schema = struct(
        hour_start=TIMESTAMP, uf=TEXT, messages=LONG, last_collected=TIMESTAMP
    )
    return warehouse.table("hourly_volume", schema)


def count_hourly_volume(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update ``hourly_volume``, counting each message once even if it is duplicated or late."""
    table = hourly_volume(warehouse)
    collected_at = F.col("data_coleta")

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        incoming_df = batch_df.select(
            dates.hour_start(collected_at), "uf", F.lit(1), collected_at
        )
        hourly_volume = table.read().union(incoming_df).groupBy("hour_start", "uf")
        hourly_volume = hourly_volume.agg(
            F.sum("messages"), F.max("last_collected")
        ).toDF(*table.schema.names)
        # Evaluate the batch even on a retry so that Spark commits the upstream streaming state.
        staged_update = table.stage(hourly_volume)
        if not table.has_noted(marker):
            table.commit(staged_update, append=False, notes=marker)

    timestamped_df = messages.where(collected_at.isNotNull())
    deduplicated_df = deduplicate_stream(
        timestamped_df.select("entrega_id", collected_at, landing.cleaned("uf"))
    )
    with overridden(warehouse.spark, _ROCKSDB_STATE_STORE_CONF):
        return start(
            deduplicated_df, warehouse, "count_hourly_volume", process_batch, every
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation
    combines them before the shuffle. A row is new if its first and last batch times are equal.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).where("_is_new").drop("_is_new")


def late_rows_table(warehouse: Warehouse) -> Table:
    """Return the table of late-arriving messages, stored unmodified."""
    return warehouse.table("late_rows", DELIVERY)


def lateness_by_day(warehouse: Warehouse) -> DataFrame:
    """Return on-time and late row counts by collection date."""
    grouped = _arrivals_table(warehouse).read().groupBy("day")
    return grouped.agg(
        *[F.sum(name).alias(name) for name in ("on_time_rows", "late_rows")]
    )


def divert_late_rows(
    messages: DataFrame,
    warehouse: Warehouse,
    allowed_delay: timedelta = timedelta(hours=72),
    every: str | None = None,
) -> StreamingQuery:
    """Count rows by day and route those older than the watermark to ``late_rows``.

    The watermark is the latest collection time in earlier deliveries minus ``allowed_delay``.
    Spark's built-in watermark advances per micro-batch and drops late rows. This one advances
    per delivery, so results do not depend on batch boundaries, and late rows are retained.
    """
    arrivals_table = _arrivals_table(warehouse)
    collected_at = F.col("data_coleta")
    # This unpartitioned window processes only one row per delivery.
    earlier_deliveries = Window.orderBy("lote").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        event_times_df = (
            arrivals_table.read()
            .select("lote", "newest")
            .union(batch_df.select("lote", collected_at))
        )
        deliveries_df = event_times_df.groupBy("lote").agg(
            F.max("newest").alias("newest")
        )
        watermark = F.max("newest").over(earlier_deliveries) - F.lit(allowed_delay)
        watermarks_df = materialize(
            deliveries_df.select("lote", watermark.alias("watermark"))
        )
        joined_df = skew_join(batch_df, watermarks_df, ["lote"])
        is_late = F.coalesce(collected_at < F.col("watermark"), F.lit(False))
        daily_counts_df = joined_df.groupBy(
            "lote", dates.day_of(collected_at).alias("day")
        ).agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max(collected_at).alias("newest"),
        )
        sinks.append_idempotent(
            late_rows_table(warehouse), joined_df.where(is_late), marker
        )
        sinks.append_idempotent(arrivals_table, daily_counts_df, marker)

    timestamped_df = messages.where(collected_at.isNotNull())
    return start(timestamped_df, warehouse, "divert_late_rows", process_batch, every)


def _arrivals_table(warehouse: Warehouse) -> Table:
    schema = struct(
        lote=INTEGER,
        day=DateType(),
        on_time_rows=LONG,
        late_rows=LONG,
        newest=TIMESTAMP,
    )
    return warehouse.table("arrivals", schema)
