"""Tests that extreme but finite synthetic amounts do not fail jobs or corrupt other groups."""

from datetime import date

import pytest

from tenderlake.analytics import agencies, amounts, breakdowns, deadlines, trends
from tenderlake.entities import identities, purchases
from tenderlake.jobs import merge, models
from tenderlake.jobs.ingest import INCREMENTAL
from tenderlake.jobs.refresh import run_batch
from tenderlake.plans import marts
from tests.rows import TODAY, ts, collected, landing, source, values

OVERSIZED_AMOUNTS = (1e27, 1e35, 1e300)


@pytest.fixture(scope="module")
def notices(spark):
    """Return January notices with oversized amounts and seven March notices of 0.10 each."""
    dated_amounts = [
        *[(amount, "2026-01-10") for amount in OVERSIZED_AMOUNTS],
        *[(0.1, "2026-03-10")] * 7,
    ]
    return landing(
        *(
            {"id": i, "orgao_cnpj": "1", "municipio": day}
            | dict.fromkeys(["valor_total_estimado", "valor_total_homologado"], amount)
            | dict.fromkeys(["data_publicacao_pncp", "data_encerramento"], ts(day))
            for i, (amount, day) in enumerate(dated_amounts)
        )
    )


def test_load_refresh_and_merge_include_oversized_amounts(warehouse):
    estimates = [
        *[("AC", str(amount)) for amount in OVERSIZED_AMOUNTS],
        ("SP", "0.1"),
        ("SP", "0.205"),
    ]
    rows = [
        collected(n, valorTotalEstimado=v) | {"uf": uf}
        for n, (uf, v) in enumerate(estimates)
    ]
    expected = [("AC", 3, 1e300, 1e300 / 3, 1e300), ("SP", 2, 0.31, 0.15, 0.21)]
    columns = "uf", "total_licitacoes", "valor_total", "valor_medio", "valor_maximo"

    run_batch(source(*rows[1:4]), warehouse, TODAY)
    merge.merge_new_notices(warehouse, TODAY, [marts.STATE])
    run_batch(source(*rows), warehouse, TODAY, INCREMENTAL)
    assert values(models.read_mart(warehouse, marts.STATE), *columns) == expected
    assert values(models.diff_mart_versions(warehouse, marts.STATE), "notices") == [
        1,
        1,
    ]
    merge.merge_new_notices(warehouse, TODAY, [marts.STATE])
    assert values(models.read_mart(warehouse, marts.STATE), *columns) == expected


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        (lambda df: breakdowns.by_place(df, TODAY), "estimate_total", {1e300, 0.7}),
        (breakdowns.by_kind_of_buyer, "estimate_total", {1e300}),
        (breakdowns.by_value_band, "estimate_total", {1e300, 0.7, 0}),
        (trends.monthly_trend, "estimate_total", {1e300, 0, 0.7}),
        (agencies.rolling_spend, "estimate_30d", {1e300, 0.7}),
        (agencies.top_buyers, "estimate_total", {1e300}),
        (agencies.spend_concentration, "cumulative_pct", {100}),
        (amounts.award_savings, "award_total", {1e300}),
        (amounts.estimate_outliers, "valor_total_estimado", set(OVERSIZED_AMOUNTS)),
        (identities.master_records, "estimate_total", {1e300}),
        (purchases.counted_once, "purchase_total", {1e300}),
    ],
)
def test_reports_include_oversized_amounts(notices, report, column, expected):
    assert set(values(report(notices), column)) == expected


def test_closed_oversized_notices_do_not_affect_open_estimate(notices):
    daily_df = deadlines.count_open_notices_by_day(
        notices, date(2026, 1, 1), date(2026, 3, 31)
    )
    assert set(values(daily_df, "open_estimate")) == {0, 1e300, 0.7}
