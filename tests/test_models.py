"""Tests for staging, enrichment, the marts, and the jobs that publish them."""

from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tenderlake import rules
from tenderlake.jobs import merge, models, refresh
from tenderlake.plans import marts
from tenderlake.plans.enrichment import enrich
from tenderlake.plans.staging import stage
from tests.rows import TODAY, ts, landing, make_valid_notice, values

pytestmark = pytest.mark.usefixtures("spark")


def compute_derived_values(input_col: str, inputs: list, *output_cols: str) -> list:
    df = enrich(
        stage(landing(*({"id": n, input_col: v} for n, v in enumerate(inputs)))), TODAY
    )
    result = values(df, "licitacao_id", *output_cols)
    return [row[1] if len(output_cols) == 1 else row[1:] for row in result]


def read_stored_marts(warehouse) -> list:
    return [values(warehouse.table(name).read()) for name in marts.MARTS]


def rebuild_marts(df, today=TODAY) -> list:
    return [values(models.build_mart(df, mart, today)) for mart in marts.MARTS.values()]


def test_codes_match_exactly():
    assert compute_derived_values(
        "orgao_esfera", ["E", "e", "E ", None], "orgao_esfera"
    ) == [
        "Estadual",
        *[rules.NOT_STATED] * 3,
    ]
    assert compute_derived_values(
        "uf", [" sp\u00a0", "SP\t", "XX", None], "regiao"
    ) == [
        "Sudeste",
        *[rules.NOT_STATED] * 3,
    ]


def test_government_branch_codes_match_exactly():
    labels = compute_derived_values(
        "orgao_poder", ["E", "L", "J", "j", "N", None], "orgao_poder"
    )
    assert labels == ["Executivo", "Legislativo", "Judiciário", *["Não informado"] * 3]


def test_year_and_month_boundaries_ignore_session_time_zone():
    timestamps = [ts("2025-12-31T23:59:59.999999"), ts("2026-01-01T00:00"), None]
    expected = [(2025, 12), (2026, 1), (None, None)]
    assert (
        compute_derived_values(
            "data_publicacao_pncp", timestamps, "ano_publicacao", "mes_publicacao"
        )
        == expected
    )
    assert (
        compute_derived_values(
            "data_encerramento", timestamps, "ano_encerramento", "mes_encerramento"
        )
        == expected
    )


def test_value_band_lower_bounds_are_inclusive():
    amounts = [
        None,
        -1.0,
        9_999.99,
        10_000.0,
        50_000.0,
        99_999.99,
        100_000.0,
        500_000.0,
        1e6,
    ]
    labels = [rules.NOT_STATED, *rules.VALUE_BANDS]
    expected = [(labels[band], band >= 4) for band in (0, 1, 1, 2, 3, 3, 4, 5, 6)]
    assert (
        compute_derived_values(
            "valor_total_estimado", amounts, "faixa_valor", "is_alto_valor"
        )
        == expected
    )


def test_date_differences_use_calendar_days():
    timestamps = [
        ts("2026-02-28T23:59:59"),
        ts("2026-03-01T00:00"),
        ts("2026-03-02T00:01"),
        None,
    ]
    assert compute_derived_values(
        "data_encerramento", timestamps, "is_ativa", "dias_para_encerramento"
    ) == [
        (False, None),
        (True, 0),
        (True, 1),
        (False, None),
    ]
    assert compute_derived_values(
        "data_publicacao_pncp", timestamps, "dias_desde_publicacao"
    ) == [1, 0, -1, None]


def test_null_estimate_counts_as_zero_in_mean():
    df = landing(
        {
            "uf": "sp",
            "valor_total_estimado": 100_000.01,
            "data_encerramento": ts("2026-03-01"),
        },
        {"uf": "SP", "orgao_cnpj": "1"},
    )
    assert values(models.build_mart(df, marts.STATE, TODAY)) == [
        ("SP", None, "Sudeste", 2, 1, 1, 100_000.01, 50_000.01, 100_000.01, 1, 50.0)
    ]


def test_method_mart_counts_distinct_non_null_states_and_rounds_share_half_up():
    auctions = [
        {"modalidade_id": 6, "uf": uf, "orgao_cnpj": uf}
        for uf in ("sp", "SP ", "", None)
    ]
    df = landing(*auctions, {"modalidade_id": 8}, *[{"uf": "AC"}] * 27)
    mart_df = models.build_mart(df, marts.METHOD, TODAY)
    assert values(
        mart_df, "modalidade_id", "total_ufs", "total_orgaos", "pct_do_total"
    ) == [
        (None, 1, 0, 84.38),
        (6, 2, 3, 12.5),
        (8, 0, 0, 3.13),
    ]


def test_agency_publication_range_ignores_null_dates():
    first = ts("2025-01-01T00:00:00.000001")
    last = ts("2026-02-01")
    rows = [
        {"orgao_cnpj": "1", "data_publicacao_pncp": timestamp}
        for timestamp in (last, None, first)
    ]
    mart_df = models.build_mart(
        landing(*rows, {"orgao_cnpj": "2"}), marts.AGENCY, TODAY
    )
    date_ranges = values(
        mart_df, "total_licitacoes", "primeira_publicacao", "ultima_publicacao"
    )
    assert date_ranges == [(1, None, None), (3, first, last)]


def test_empty_landing_table_produces_empty_models(spark, warehouse):
    built_models = models.run_models(landing(), warehouse, TODAY)
    assert (
        values(models.measure_models(spark, built_models), "row_count", "notices")
        == [(0, 0)] * 5
    )


def test_builds_only_selected_marts_and_reads_by_descending_count(warehouse):
    df = landing({"uf": "AC"}, {"uf": "SP"}, {"uf": "SP"}, {"uf": None})
    assert models.run_models(df, warehouse, TODAY, ["mart_por_uf"]) == ["mart_por_uf"]
    states = models.read_mart(warehouse, marts.STATE).collect()
    assert [row.uf for row in states] == ["SP", None, "AC"]
    assert not warehouse.table("mart_por_orgao").exists()
    with pytest.raises(ValueError, match="mart_por_ano"):
        models.run_models(df, warehouse, TODAY, ["marts", "mart_por_ano"])


def test_refresh_reports_added_removed_and_changed_rows(warehouse):
    for states in (["AC", "BA", None], ["BA", "SP", None, None]):
        df = landing(*({"uf": uf, "valor_total_estimado": 0.1} for uf in states))
        models.run_models(df, warehouse, TODAY, ["mart_por_uf"])
    changes_df = models.diff_mart_versions(warehouse, marts.STATE)
    assert values(changes_df, "uf", "change", "notices", "estimate_total") == [
        (None, "changed", 1, 0.1),
        ("AC", "removed", -1, -0.1),
        ("SP", "added", 1, 0.1),
    ]


def test_failed_write_leaves_all_marts_unchanged(warehouse):
    broken_mart = marts.Mart(
        "broken", (), lambda df: df.where(F.raise_error("disk").isNull())
    )
    totals_df = marts.to_totals(enrich(stage(landing({"uf": "SP"})), TODAY))
    with pytest.raises(SparkRuntimeException):
        models.replace_marts(
            {m: m.build(totals_df) for m in (marts.STATE, broken_mart)}, warehouse
        )
    assert not warehouse.table(marts.STATE.name).exists()


def test_failed_check_keeps_existing_marts_and_both_reports(warehouse):
    assert (
        refresh.refresh_if_valid(stage(landing(make_valid_notice(1))), warehouse, TODAY)
        == []
    )
    before = read_stored_marts(warehouse)
    duplicates_df = stage(landing(make_valid_notice(2), make_valid_notice(2)))
    assert refresh.refresh_if_valid(duplicates_df, warehouse, TODAY) == [
        "unique_licitacao_id"
    ]
    assert read_stored_marts(warehouse) == before
    assert values(warehouse.table("check_reports").read(), "run") == [1] * 9 + [2] * 9


def test_validated_refresh_rebuilds_only_selected_marts(warehouse):
    tomorrow = TODAY + timedelta(days=1)
    refresh.refresh_if_valid(
        stage(landing(make_valid_notice(1))), warehouse, TODAY, ["marts"]
    )
    refresh.refresh_if_valid(stage(landing()), warehouse, tomorrow, ["mart_por_uf"])
    assert [len(rows) for rows in read_stored_marts(warehouse)] == [0, 1, 1]
    assert [models.get_mart_as_of_date(warehouse, m) for m in marts.MARTS.values()] == [
        tomorrow,
        TODAY,
        TODAY,
    ]


def test_invalid_rows_are_quarantined_with_failed_checks(warehouse):
    df = landing(
        make_valid_notice(1, uf=""), make_valid_notice(2), make_valid_notice(2, uf=None)
    )
    refresh.refresh_from_sound_rows(stage(df), warehouse, TODAY)
    assert values(warehouse.table("set_aside").read(), "failed_checks") == [
        ["unique_licitacao_id"],
        ["unique_licitacao_id", "not_null_uf"],
    ]
    assert values(warehouse.table("mart_por_uf").read(), "uf", "total_licitacoes") == [
        ("", 1)
    ]


def test_merge_reads_only_new_notices_and_advances_as_of_date(warehouse, tmp_path):
    old_df = landing(
        {"id": 1, "valor_total_estimado": 0.004, "data_encerramento": ts("2026-03-02")}
    )
    new_df = landing({"id": 2, "valor_total_estimado": 0.004}, make_valid_notice(3))
    old_df.write.parquet(str(tmp_path / "history"))
    warehouse.landing.adopt(str(tmp_path / "history"))
    merge.merge_new_notices(warehouse, TODAY)
    warehouse.landing.append(new_df)

    # Move the historical files so the merge has to rely on the stored totals.
    (tmp_path / "history").rename(tmp_path / "elsewhere")
    next_week = TODAY + timedelta(days=7)
    for _ in range(2):
        merge.merge_new_notices(warehouse, next_week)
    assert read_stored_marts(warehouse) == rebuild_marts(
        old_df.union(new_df), next_week
    )


def test_merge_catches_up_stale_mart_and_closes_expired_notices(warehouse, monkeypatch):
    monkeypatch.setattr(merge, "_MAX_LOADS_OF_TOTALS", 2)
    expiring = make_valid_notice(
        1, orgao_cnpj="closing", data_encerramento=ts("2026-03-01")
    )
    batches = [
        [expiring, make_valid_notice(2, orgao_cnpj="idle")],
        [{"id": 3}],
        [make_valid_notice(4)],
    ]
    for days, (rows, mart) in enumerate(
        zip(batches, [marts.AGENCY, marts.STATE, marts.AGENCY])
    ):
        warehouse.landing.append(landing(*rows))
        merge.merge_new_notices(warehouse, TODAY + timedelta(days), [mart])
    rebuilt_df = models.build_mart(
        warehouse.landing.read(), marts.AGENCY, TODAY + timedelta(days=2)
    )
    assert values(warehouse.table("mart_por_orgao").read()) == values(rebuilt_df)
    assert len(warehouse.table("mart_totals").version().folders) == 1


def test_merge_rebuilds_after_reload_or_for_earlier_as_of_date(warehouse):
    def merge_and_read(as_of_date):
        merge.merge_new_notices(warehouse, as_of_date, [marts.STATE])
        return values(warehouse.table("mart_por_uf").read(), "uf", "total_ativas")

    warehouse.landing.replace(
        landing(make_valid_notice(1, data_encerramento=ts("2026-02-28")))
    )
    assert merge_and_read(TODAY) == [("SP", 0)]
    assert merge_and_read(TODAY - timedelta(days=1)) == [("SP", 1)]
    warehouse.landing.replace(landing(make_valid_notice(2, uf="AC")))
    assert merge_and_read(TODAY) == [("AC", 0)]
