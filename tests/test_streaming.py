"""Tests for streaming jobs, with one delivery per micro-batch and a simulated post-commit crash."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tenderlake import schemas
from tenderlake.sources.table import Table
from tenderlake.streaming import events, inbox, loads, monitors
from tests.rows import TODAY, ts, collected, make_deliveries_df, create_df, values


@pytest.fixture
def run(warehouse, monkeypatch):
    """Replay two deliveries in sequence, crashing once right after a commit to the given table."""

    def replay_with_crash(job, messages_df, table: Table, **job_kwargs):
        original_commit, crashes = Table.commit, []

        def commit_then_crash(self, *args, **kwargs):
            original_commit(self, *args, **kwargs)
            if self.path == table.path and self.version().number == 2:
                crashes.append(self.path)
                raise ConnectionError("made-up crash")

        def start_or_restart(stream_df):
            try:
                job(stream_df, warehouse, **job_kwargs).awaitTermination()
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
            return job(stream_df, warehouse, **job_kwargs)

        monkeypatch.setattr(Table, "commit", commit_then_crash)
        inbox.replay(messages_df, start_or_restart, waves=2)
        assert len(crashes) == 1
        return table.read()

    return replay_with_crash


def test_keeps_first_delivery_per_id_and_updates_marts(run, warehouse):
    messages_df = make_deliveries_df(
        [collected(1, valorTotalEstimado=1), collected(1, valorTotalEstimado=1)],
        [
            collected(1, valorTotalEstimado=50),
            collected(2, valorTotalEstimado=10),
            collected(None),
        ],
    )
    landing_df = run(
        loads.keep_marts_current, messages_df, warehouse.landing, today=TODAY
    )
    assert values(landing_df, "id") == [1, 1, 2]
    assert values(warehouse.quarantine.read(), "entrega_id", "reason") == [
        (5, "without_id")
    ]
    for mart in ("mart_por_uf", "mart_por_modalidade", "mart_por_orgao"):
        mart_df = warehouse.table(mart).read()
        assert values(mart_df, "total_licitacoes", "valor_total") == [(3, 12.0)]


def test_running_job_ignores_duplicate_delivery(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    messages_df = inbox.read_inbox(spark, str(tmp_path / "inbox"))
    query = loads.land_new_ids(messages_df, warehouse, every="100 milliseconds")
    try:
        for name in ("first", "again"):
            make_deliveries_df([collected(1), collected(None)]).write.parquet(
                str(tmp_path / name)
            )
            (tmp_path / name).rename(tmp_path / "inbox" / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert (warehouse.landing.read().count(), warehouse.quarantine.read().count()) == (
        1,
        1,
    )


def test_out_of_order_version_does_not_overwrite_newer_version(run, warehouse):
    messages_df = make_deliveries_df(
        [collected(1, "2026-03-05"), collected(2, "2026-03-05"), collected(3)],
        [
            collected(1, "2026-03-04"),
            collected(2, "2026-03-05"),
            collected(1),
            collected(3),
        ],
    )
    latest_df = run(
        loads.keep_latest_versions, messages_df, loads.latest_versions_table(warehouse)
    )
    assert values(latest_df, "id", "entrega_id") == [(1, 1), (2, 5), (3, 7)]


def test_fully_rejected_delivery_is_still_reported(run, warehouse):
    messages_df = make_deliveries_df(
        [collected(1), collected(1)], [collected(1, srp="talvez")]
    )
    reports_df = run(
        monitors.check_deliveries,
        messages_df,
        monitors.delivery_reports_table(warehouse),
    )
    assert values(reports_df, "lote", "checked_rows") == [(1, 2)] * 9 + [(2, 0)] * 9
    unique_check_df = reports_df.where("check_name = 'unique_licitacao_id'")
    assert values(unique_check_df, "lote", "failures") == [(1, 1), (2, 0)]


def test_hourly_volume_deduplicates_messages_and_groups_by_event_time(run, warehouse):
    duplicate = collected(1, "2026-03-08T02:10") | {"entrega_id": 99, "uf": " sp\t"}
    late = collected(None, "2025-01-01T00:59")
    same_hour = collected(2, "2026-03-08T02:05") | {"uf": "SP"}
    messages_df = make_deliveries_df(
        [duplicate, duplicate], [duplicate, late, same_hour]
    )
    hourly_df = run(
        monitors.count_hourly_volume, messages_df, monitors.hourly_volume(warehouse)
    )
    assert values(hourly_df) == [
        (ts("2025-01-01T00:00"), None, 1, ts("2025-01-01T00:59")),
        (ts("2026-03-08T02:00"), "SP", 2, ts("2026-03-08T02:10")),
    ]


def test_row_is_late_only_if_older_than_72_hour_watermark_from_prior_deliveries(
    run, warehouse
):
    messages_df = make_deliveries_df(
        [collected(1, "2026-03-10T12:00"), collected(2, "2026-03-07T00:00")],
        [
            collected(3, "2026-03-07T12:00"),
            collected(4, "2026-03-07T11:59:59"),
            collected(5),
        ],
    )
    late_df = run(
        monitors.divert_late_rows, messages_df, monitors.late_rows_table(warehouse)
    )
    assert values(late_df, "id") == [4]
    assert values(monitors.lateness_by_day(warehouse)) == [
        (date(2026, 3, 7), 2, 1),
        (date(2026, 3, 10), 1, 0),
    ]


def test_status_change_requires_later_collection_time(run, warehouse):
    def make_status_update(day: int, status: str | None) -> dict:
        return collected(1, f"2026-03-0{day}", situacaoCompraNome=status)

    messages_df = make_deliveries_df(
        [
            make_status_update(2, "Divulgada"),
            make_status_update(4, "Suspensa"),
            make_status_update(4, "Anulada"),
        ],
        [
            make_status_update(3, "Revogada"),
            make_status_update(4, "Revogada"),
            make_status_update(9, None),
            make_status_update(5, "Divulgada"),
        ],
    )
    changes_df = run(
        events.raise_status_changes, messages_df, events.status_events_table(warehouse)
    )
    assert values(changes_df, "entrega_id", "old_status", "new_status") == [
        (2, "Divulgada", "Suspensa"),
        (7, "Suspensa", "Divulgada"),
    ]


def test_keyword_alerts_fire_once_per_profile_and_notice_including_amendments(
    run, warehouse
):
    def make_notice(
        notice_id: int, description: str, deadline: str = "2026-03-01"
    ) -> dict:
        return collected(
            notice_id, objetoCompra=description, dataEncerramentoProposta=deadline
        )

    messages_df = make_deliveries_df(
        [
            make_notice(1, "Pães"),
            make_notice(2, "Papel"),
            make_notice(3, "Café", deadline="2026-02-28"),
        ],
        [make_notice(1, "Café e pães"), make_notice(2, "Papel e CAFE")],
    )
    terms_df = create_df(
        schemas.WATCHED_TERMS, [(1, 7, "café"), (2, 7, "paes"), (3, 8, "café", "AC")]
    )
    table = events.keyword_alerts_table(warehouse)
    alerts_df = run(
        events.raise_keyword_alerts, messages_df, table, terms=terms_df, today=TODAY
    )
    assert values(alerts_df) == [(7, 1, 1, 2), (7, 2, 2, 1)]
