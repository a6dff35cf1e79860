"""Streaming jobs that emit notice status change events and keyword alerts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderlake.analytics.keywords import find_term_matches
from tenderlake.operators.keyed import latest_per_key
from tenderlake.operators.ordered import OrderedGroups
from tenderlake.operators.sieve import prefilter_by_keys
from tenderlake.operators.snapshot import materialize
from tenderlake.plans.landing import to_landing
from tenderlake.schemas import INTEGER, LONG, TEXT, TIMESTAMP, struct
from tenderlake.sources import sinks
from tenderlake.sources.table import Table
from tenderlake.sources.warehouse import Warehouse
from tenderlake.streaming.inbox import BatchMarker, start


def status_events_table(warehouse: Warehouse) -> Table:
    """Return the events table, with one row per message that changed a notice's status."""
    schema = struct(
        entrega_id=LONG,
        lote=INTEGER,
        id=LONG,
        data_coleta=TIMESTAMP,
        old_status=TEXT,
        new_status=TEXT,
    )
    return warehouse.table("status_events", schema)


def raise_status_changes(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append to ``status_events`` when a notice is suspended, revoked, annulled or reopened.

    A message is ignored unless its collection time is later than that of every previous message
    for the notice. The latest status is stored in a table because per-key streaming state would
    route all messages for a frequently amended notice through a single task.
    """
    state_table = warehouse.table(
        "last_statuses", struct(id=LONG, data_coleta=TIMESTAMP, status=TEXT)
    )
    collected_at = F.col("data_coleta")
    previous = F.col("previous")
    arrival_cols = ["lote", "entrega_id"]
    is_state_row = F.col("lote").isNull()
    # The latest collection time ranks highest, with ties broken by earliest arrival.
    ranking_key = F.struct(
        collected_at, is_state_row, *map(F.bitwise_not, arrival_cols), "status"
    )

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        incoming_df = materialize(batch_df.distinct())
        state_df = latest_per_key(
            prefilter_by_keys(state_table.read(), incoming_df, ["id"]),
            ["id"],
            ["data_coleta"],
        )
        # State rows have a null delivery number, so they sort before all incoming rows.
        combined_df = incoming_df.unionByName(state_df, allowMissingColumns=True)
        with_previous_df = (
            OrderedGroups.of(combined_df, ["id"], arrival_cols)
            .max_before(previous=ranking_key)
            .rows
        )
        is_newer = previous.isNull() | (collected_at > previous["data_coleta"])
        updates_df = materialize(with_previous_df.where(is_newer & ~is_state_row))

        old_status = previous["status"]
        new_status = F.col("status")
        changes_df = updates_df.where(old_status != new_status).withColumns(
            {"old_status": old_status, "new_status": new_status}
        )
        sinks.append_idempotent(status_events_table(warehouse), changes_df, marker)
        sinks.append_idempotent(
            state_table, latest_per_key(updates_df, ["id"], ["data_coleta"]), marker
        )

    status = F.col("situacao_compra_nome").alias("status")
    statuses_df = (
        to_landing(messages).select("id", *arrival_cols, collected_at, status).dropna()
    )
    return start(statuses_df, warehouse, "raise_status_changes", process_batch, every)


def keyword_alerts_table(warehouse: Warehouse) -> Table:
    """Return the alerts table, with the first matching delivery and term per profile and notice."""
    schema = struct(perfil_id=LONG, id=LONG, lote=INTEGER, first_termo_id=LONG)
    return warehouse.table("keyword_alerts", schema)


def raise_keyword_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    terms: DataFrame,
    today: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``keyword_alerts`` the first time an open notice matches a profile's keywords."""

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        matches_df = find_term_matches(batch_df, terms, today or date.today(), "lote")
        first_match = F.min(F.struct("lote", F.col("termo_id").alias("first_termo_id")))
        alerts_df = matches_df.groupBy("perfil_id", "id").agg(
            first_match.alias("first")
        )
        alerts_df = materialize(alerts_df.select("perfil_id", "id", "first.*"))
        sinks.append_new(
            keyword_alerts_table(warehouse), alerts_df, ["perfil_id", "id"]
        )

    notices_df = to_landing(messages).select(
        "id", "lote", "uf", "objeto_compra", "data_encerramento"
    )
    return start(notices_df, warehouse, "raise_keyword_alerts", process_batch, every)
