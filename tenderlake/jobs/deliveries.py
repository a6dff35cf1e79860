"""Load daily deliveries by inserting new ids, upserting amendments or building a history."""

import logging
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.jobs.ingest import quarantine
from tenderlake.operators.json_objects import MALFORMED, NOT_OBJECT
from tenderlake.operators.keyed import latest_per_key
from tenderlake.operators.ordered import OrderedGroups
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize, temporary_snapshots
from tenderlake.plans import landing
from tenderlake.rules import AMENDABLE_COLUMNS
from tenderlake.schemas import INTEGER, LONG, TEXT, struct
from tenderlake.session import run_concurrently
from tenderlake.sources import sinks
from tenderlake.sources.table import SplitLoad, Table
from tenderlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERY_LOG = struct(
    lote=INTEGER,
    status=TEXT,
    received=LONG,
    rejected=LONG,
    without_id=LONG,
    already_known=LONG,
    inserted=LONG,
    table_rows=LONG,
    faults=TEXT,
)

# Order versions by collection time, breaking ties in favor of the later message.
VERSION_ORDER = ("data_coleta", "entrega_id")


@dataclass(kw_only=True)
class _LogEntry:
    """A delivery log row, updated as the load progresses."""

    lote: int
    status: str = "loaded"
    received: int
    rejected: int
    without_id: int
    already_known: int = 0
    inserted: int = 0
    table_rows: int = 0
    faults: str

    def record_load(self, inserted_count: int) -> None:
        self.inserted = inserted_count
        self.already_known = (
            self.received - self.rejected - self.without_id - inserted_count
        )


def get_delivery_log(warehouse: Warehouse) -> Table:
    """Return the audit table with one row per load attempt, accounting for every row received."""
    return warehouse.table("delivery_log", DELIVERY_LOG)


@temporary_snapshots()
def load_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, strict: bool = False
) -> None:
    """Load each delivery incrementally, in ascending ``lote`` order.

    Each id is loaded from the first delivery that contains it, so all deliveries can be parsed
    and written in one pass and then committed sequentially. With ``strict``, a delivery with
    any rejected row is skipped entirely, and later deliveries can still insert its ids.
    """
    table = warehouse.landing
    validated_df = materialize(landing.validate_and_clean(deliveries, require_id=True))
    entries = _summarize_validation(validated_df)
    skipped_deliveries = [entry.lote for entry in entries if strict and entry.rejected]

    accepted_df = landing.accepted_rows(validated_df).where(
        ~F.col("lote").isin(skipped_deliveries)
    )
    staged_load, row_count, _ = run_concurrently(
        warehouse.spark,
        lambda: _stage_first_occurrences(accepted_df, table),
        table.count,
        lambda: quarantine(warehouse, landing.rejected(validated_df)),
    )
    inserted_counts = dict(staged_load.rows.groupBy("lote").count().collect())

    for entry in entries:
        if entry.lote in skipped_deliveries:
            entry.status = "stopped"
            log.warning("delivery %d stopped: %s", entry.lote, entry.faults)
        else:
            entry.record_load(inserted_counts.get(entry.lote, 0))
            row_count += entry.inserted
            table.commit(staged_load.part(entry.lote), append=True, rows=row_count)
        entry.table_rows = row_count
    if entries:
        arrow_table = pa.Table.from_pylist([asdict(entry) for entry in entries])
        log_df = warehouse.spark.createDataFrame(arrow_table, DELIVERY_LOG)
        get_delivery_log(warehouse).append(log_df.hint("rebalance"))


@temporary_snapshots()
def merge_deliveries(deliveries: DataFrame, warehouse: Warehouse, table: Table) -> None:
    """Upsert deliveries into a notices table, replacing stale rows with their amended versions."""
    validated_df = materialize(landing.validate_and_clean(deliveries, require_id=True))
    run_concurrently(
        warehouse.spark,
        lambda: quarantine(warehouse, landing.rejected(validated_df)),
        lambda: sinks.upsert(
            table, landing.accepted_rows(validated_df), ["id"], VERSION_ORDER
        ),
    )


def build_notice_versions(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each notice version and its validity period.

    A new version starts when the status, an amount or the deadline differs from the previous
    collection. The result does not depend on the order in which rows arrive.
    """
    collected_at = F.col("data_coleta")
    notices_df = landing.to_landing(deliveries.dropna(subset=["id", "data_coleta"]))
    states_df = notices_df.select(
        "id", *VERSION_ORDER, F.struct(*AMENDABLE_COLUMNS).alias("state")
    )
    states_df = latest_per_key(states_df, ["id", "data_coleta"], ["entrega_id"])
    versions = (
        OrderedGroups.of(states_df, ["id"], ["data_coleta"])
        .max_before(previous=F.struct(collected_at, "state"))
        .where(~F.col("state").eqNullSafe(F.col("previous.state")))
        .sum_before(earlier_versions=F.lit(1))
        .min_after(valid_to=collected_at)
    )
    return versions.rows.select(
        "id",
        (F.col("earlier_versions") + 1).alias("version"),
        "state.*",
        collected_at.alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


@temporary_snapshots()
def store_history(deliveries: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the history table, which retains the amendments that insert-only loads drop."""
    history_table = warehouse.table("notice_history")
    history_table.replace(build_notice_versions(deliveries))
    return history_table


def _summarize_validation(validated_df: DataFrame) -> list[_LogEntry]:
    """Return one log entry per delivery with its invalid row counts, sorted by ``lote``."""
    reason = F.col("reason")
    error_codes = (landing.BAD_TYPE, MALFORMED, NOT_OBJECT)
    error_counts = {code: F.count_if(reason == code) for code in error_codes}
    error_summaries = [
        F.when(n > 0, F.format_string(f"%d {code}", n))
        for code, n in error_counts.items()
    ]
    summary_df = validated_df.groupBy("lote").agg(
        F.count("*").alias("received"),
        F.count_if(reason.isin(*error_codes)).alias("rejected"),
        F.count_if(reason == landing.MISSING_ID).alias("without_id"),
        F.concat_ws(", ", *error_summaries).alias("faults"),
    )
    return [_LogEntry(**row.asDict()) for row in sorted(summary_df.collect())]


def _stage_first_occurrences(notices_df: DataFrame, table: Table) -> SplitLoad:
    first_seen_df = notices_df.groupBy("id").agg(F.min("lote").alias("lote"))
    first_seen_df = materialize(
        sinks.exclude_existing_keys(table, first_seen_df, ["id"])
    )
    inserts_df = skew_join(
        notices_df.select(*table.schema.names, "lote"),
        first_seen_df,
        ["id", "lote"],
        "semi",
    )
    return table.stage_split(inserts_df, "lote")
