"""Tests for batch ingestion. The malformed payloads are synthetic."""

import pytest
from pyspark.sql import functions as F

from tenderlake.jobs import repair
from tenderlake.jobs.deliveries import (
    get_delivery_log,
    load_deliveries,
    build_notice_versions,
)
from tenderlake.jobs.ingest import INCREMENTAL, LoadReport, RejectedRows, ingest
from tenderlake.sources.table import Table
from tests.rows import ts, collected, make_deliveries_df, landing, source, values


def make_truncated_notice(notice_id: int | None) -> dict:
    return {"id": notice_id, "uf": " sp", "dados_json": '{"srp": tr'}


def test_full_load_overwrites_table_and_quarantines_rejected_rows_unchanged(warehouse):
    ingest(source(collected(1), make_truncated_notice(8)), warehouse)
    assert ingest(
        source(collected(2), collected(3), make_truncated_notice(9)), warehouse
    ) == LoadReport(2, 1, 2)
    assert values(warehouse.landing.read(), "id") == [2, 3]
    assert values(warehouse.quarantine.read(), "id", "uf", "dados_json", "reason") == [
        (9, " sp", '{"srp": tr', "malformed")
    ]


def test_incremental_load_can_be_retried_after_failure_before_commit(
    warehouse, monkeypatch
):
    ingest(source(collected(1, processo="old")), warehouse, INCREMENTAL)
    source_df = source(
        collected(1, processo="new"),
        collected(2, processo="new"),
        make_truncated_notice(3),
    )
    original_commit = Table.commit

    def fail_landing_commit(table, *args, **kwargs):
        if table.path == warehouse.landing.path:
            raise ConnectionError
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "commit", fail_landing_commit)
        ingest(source_df, warehouse, INCREMENTAL)
    assert values(warehouse.landing.read(), "id") == [1]

    assert ingest(source_df, warehouse, INCREMENTAL) == LoadReport(1, 1, 2)
    assert ingest(source_df, warehouse, INCREMENTAL) == LoadReport(0, 1, 2)
    assert values(warehouse.landing.read(), "id", "processo") == [
        (1, "old"),
        (2, "new"),
    ]
    assert values(warehouse.quarantine.read(), "id") == [3]


def test_strict_load_skips_landing_write_if_any_row_is_rejected(warehouse):
    with pytest.raises(RejectedRows):
        ingest(source(collected(1), make_truncated_notice(2)), warehouse, strict=True)
    assert not warehouse.landing.exists()


def test_aborted_full_load_appends_to_existing_quarantine(warehouse):
    ingest(source(collected(1), make_truncated_notice(2)), warehouse)
    with pytest.raises(RejectedRows):
        ingest(source(collected(3), make_truncated_notice(4)), warehouse, strict=True)
    assert values(warehouse.landing.read(), "id") == [1]
    assert values(warehouse.quarantine.read(), "id") == [2, 4]


def test_rejected_rows_count_toward_limit(warehouse):
    ingest(
        source(collected(3), make_truncated_notice(1), collected(2)), warehouse, limit=2
    )
    assert values(warehouse.landing.read(), "id") == [2]


def test_unknown_mode_raises(warehouse):
    with pytest.raises(ValueError, match="mode"):
        ingest(source(), warehouse, "merge")


@pytest.mark.parametrize("together", [[(1, 2, 3)], [(1,), (2,), (3,)]])
def test_delivery_load_is_independent_of_batching(warehouse, together):
    deliveries_df = make_deliveries_df(
        [
            collected(1),
            collected(1),
            make_truncated_notice(2),
            collected(None),
            make_truncated_notice(None),
        ],
        [collected(1)],
        [collected(2), collected(1)],
    )
    for batch_ids in together:
        load_deliveries(deliveries_df.where(F.col("lote").isin(*batch_ids)), warehouse)
    assert values(get_delivery_log(warehouse).read()) == [
        (1, "loaded", 5, 2, 1, 0, 2, 2, "2 malformed"),
        (2, "loaded", 1, 0, 0, 1, 0, 2, ""),
        (3, "loaded", 2, 0, 0, 1, 1, 3, ""),
    ]
    table = warehouse.landing
    assert [table.read(table.version(load_id)).count() for load_id in (1, 2, 3)] == [
        2,
        2,
        3,
    ]


def test_aborted_delivery_does_not_mark_ids_as_loaded(warehouse):
    deliveries_df = make_deliveries_df(
        [collected(1, processo="a"), make_truncated_notice(2)],
        [collected(1, processo="b")],
    )
    load_deliveries(deliveries_df, warehouse, strict=True)
    assert values(
        get_delivery_log(warehouse).read(), "lote", "status", "table_rows", "faults"
    ) == [
        (1, "stopped", 0, "1 malformed"),
        (2, "loaded", 1, ""),
    ]
    assert values(warehouse.landing.read(), "processo") == ["b"]


def test_reverting_to_previous_values_creates_new_version(spark):
    status_by_day = {4: None, 3: "Anulada", 1: None, 2: None}
    rows = [
        collected(1, f"2026-03-0{day}", situacaoCompraNome=s)
        for day, s in status_by_day.items()
    ]
    corrected_row = collected(1, "2026-03-03", situacaoCompraNome="Suspensa")
    versions_df = build_notice_versions(
        make_deliveries_df(rows, [corrected_row, collected(1)])
    )
    assert values(
        versions_df, "version", "situacao_compra_nome", "valid_from", "valid_to"
    ) == [
        (1, None, ts("2026-03-01"), ts("2026-03-03")),
        (2, "Suspensa", ts("2026-03-03"), ts("2026-03-04")),
        (3, None, ts("2026-03-04"), None),
    ]


def test_deduplicate_landing_keeps_one_full_row_per_id_and_archives_removed_rows(
    warehouse,
):
    latest = {"id": 1, "data_coleta": ts("2026-03-02"), "uf": "AC"}
    rows = [
        latest,
        latest,
        latest | {"uf": None},
        {"id": 1, "uf": "TO"},
        {"id": 2},
        {"uf": "RS"},
    ]
    warehouse.landing.replace(landing(*rows))
    for _ in range(2):
        repair.deduplicate_landing(warehouse)
    assert values(warehouse.landing.read(), "id", "uf") == [(1, "AC"), (2, None)]
    assert values(warehouse.table("removed_rows").read(), "uf") == [
        None,
        "AC",
        "RS",
        "TO",
    ]
