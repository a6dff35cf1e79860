"""Boundary and edge-case tests for the reports."""

from datetime import date, timedelta

import pytest

from tenderlake.analytics import (
    agencies,
    amounts,
    breakdowns,
    deadlines,
    keywords,
    sketches,
    trends,
)
from tenderlake.entities import identities, purchases
from tests.rows import TODAY, ts, landing, values

pytestmark = pytest.mark.usefixtures("spark")


def published(day: int, **columns) -> dict:
    published_at = ts("2026-01-01T12:00") + timedelta(days=day)
    return {"orgao_cnpj": "1", "data_publicacao_pncp": published_at, **columns}


def priced(estimate: float | None, **columns) -> dict:
    return {"valor_total_estimado": estimate, **columns}


def test_rolling_window_drops_notices_and_methods_after_30_days():
    method_by_day = {0: 6, 29: 8, 30: None, 59: 8, 60: 6, 100: None}
    df = landing(
        *(published(day, modalidade_id=method) for day, method in method_by_day.items())
    )
    actual = values(agencies.rolling_spend(df), "day", "notices_30d", "methods_30d")
    assert [row[1:] for row in actual] == [
        (1, 1),
        (2, 2),
        (2, 1),
        (2, 1),
        (2, 2),
        (1, 0),
    ]


def test_activity_spells_split_on_gaps_over_30_days():
    spells_df = agencies.activity_spells(landing(*map(published, (0, 0, 30, 61))))
    assert values(spells_df, "spell", "notices", "silent_days_before") == [
        (1, 3, None),
        (2, 1, 31),
    ]


def test_notices_are_open_from_publication_through_deadline():
    spans = [(-9, 0), (1, 1), (2, 9_000), (-9, -2), (7, 9), (2, 1)]
    base_ts = ts("2026-01-01")
    rows = [
        published(start, data_encerramento=base_ts + timedelta(end), uf="AC")
        for start, end in spans
    ]
    daily_df = deadlines.count_open_notices_by_day(
        landing(*rows, {"uf": "RS"}), date(2026, 1, 1), date(2026, 1, 4)
    )
    assert (
        values(daily_df, "regiao", "open_notices")
        == [("Norte", 1)] * 4 + [("Sul", 0)] * 4
    )


def test_bid_windows_use_nearest_rank_percentiles():
    opens_at = ts("2026-01-01T08:00")
    rows = [
        {
            "data_abertura_proposta": opens_at,
            "data_encerramento": opens_at + timedelta(days),
        }
        for days in range(-1, 10)
    ]
    assert values(deadlines.bid_windows(landing(*rows))) == [
        (None, 2026, 10, 0, 4, 8, 9)
    ]


def test_monthly_trend_fills_empty_month_and_next_pct_change_is_null():
    df = landing(*(published(day, valor_total_estimado=5.0) for day in (-1, 31, 32)))
    assert values(trends.monthly_trend(df).drop("uf", "pct_change_year")) == [
        (date(2025, 12, 1), 1, 5.0, None, 5.0),
        (date(2026, 1, 1), 0, 0.0, -100.0, 0.0),
        (date(2026, 2, 1), 2, 10.0, None, 10.0),
    ]


def test_declining_forecast_is_clamped_at_zero():
    df = landing(*map(published, [0] * 5 + [31] * 3 + [59]))
    forecast_df = trends.forecast_volume(df, TODAY, history_months=2, months_ahead=2)
    assert values(forecast_df) == [
        (None, date(2026, 3, 1), 8, 1.0),
        (None, date(2026, 4, 1), 8, 0.0),
    ]


def test_reissue_requires_different_id_and_strictly_later_publication():
    timeline = [
        (5, 0, "Anulada"),
        (6, 0, None),
        (5, 1, None),
        (5, 2, None),
        (8, 2, "Revogada"),
    ]
    rows = [
        published(day, id=notice_id, processo="1/26", situacao_compra_nome=status)
        for notice_id, day, status in [*timeline, (7, 2, None)]
    ]
    reissues_df = purchases.reissues(landing(*rows))
    assert values(reissues_df, "id", "next_id", "days_between") == [
        (5, 7, 2),
        (8, None, None),
    ]


def test_families_link_notices_only_on_valid_keys_of_same_type():
    df = landing(
        {"id": 1, "numero_controle_pncp": "a", "orgao_cnpj": "1", "processo": "23"},
        {"id": 2, "identificador_certame": "a", "orgao_cnpj": "12", "processo": "3"},
        {"id": 3, "identificador_certame": "a", "orgao_cnpj": "1", "processo": "S/N"},
        {"id": 4, "identificador_certame": "", "orgao_cnpj": "1", "processo": "S/N"},
        {"id": 5, "identificador_certame": ""},
        {"numero_controle_pncp": "a", "identificador_certame": "a"},
    )
    families_df = purchases.families(df)
    assert values(families_df) == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 2, 2),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_rollup_distinguishes_subtotal_from_null_town_and_counts_distinct_agencies():
    today = ts("2026-03-01")
    df = landing(
        priced(
            1.5, uf="ac", municipio="Xapuri", orgao_cnpj="1", data_encerramento=today
        ),
        priced(None, uf="AC", orgao_cnpj="1"),
    )
    assert values(breakdowns.by_place(df, TODAY)) == [
        ("region", "Norte", None, None, 2, 1, 1.5, 1),
        ("state", "Norte", "AC", None, 2, 1, 1.5, 1),
        ("total", None, None, None, 2, 1, 1.5, 1),
        ("town", "Norte", "AC", None, 1, 0, 0.0, 1),
        ("town", "Norte", "AC", "Xapuri", 1, 1, 1.5, 1),
    ]


def test_empty_input_returns_grand_total_row():
    places_df = breakdowns.by_place(landing(), TODAY)
    assert values(places_df) == [("total", None, None, None, 0, 0, 0, 0)]
    estimates_df = sketches.estimate_distinct_agencies(
        sketches.build_agency_sketches(landing())
    )
    assert values(estimates_df) == [("total", None, None, 0, 0)]


def test_cube_uses_null_only_for_aggregated_dimensions():
    df = landing(priced(100_000.0, orgao_esfera="F", srp=False), priced(None))
    assert set(values(breakdowns.by_kind_of_buyer(df))) == {
        (level, branch, srp, *metrics)
        for level, *metrics in [
            ("Federal", 1, 1, 100_000.0, 100_000.0, 0),
            ("Não informado", 1, 0, 0.0, 0.0, 0),
            (None, 2, 1, 100_000.0, 50_000.0, 0),
        ]
        for branch in ("Não informado", None)
        for srp in (False, None)
    }


def test_empty_value_bands_are_listed():
    bands_df = breakdowns.by_value_band(
        landing(*map(priced, (None, -1.0, 10_000.0, 10_000.5)))
    )
    assert values(
        bands_df, "band_order", "notices", "estimate_total", "pct_of_method"
    ) == [
        (1, 1, 0.0, 25.0),
        (2, 1, -1.0, 25.0),
        (3, 2, 20_000.5, 50.0),
        *[(band, 0, 0.0, 0.0) for band in (4, 5, 6, 7)],
    ]


def test_closing_soon_covers_today_through_end_of_seventh_day():
    timestamps = [
        "2026-02-28T23:59:59",
        "2026-03-01",
        "2026-03-08T23:59:59",
        "2026-03-09",
    ]
    rows = [
        priced(v, data_encerramento=ts(t))
        for t in timestamps
        for v in (99_999.99, 100_000.0)
    ]
    assert values(
        deadlines.closing_soon(landing(*rows), TODAY), "dias_para_encerramento"
    ) == [0, 7]


def test_award_savings_requires_both_amounts_and_interpolates_median():
    pairs = [
        (100.0, 50.0),
        (100.0, 75.0),
        (100.0, 100.0),
        (200.0, 400.0),
        (0.0, 9.0),
        (9.0, None),
    ]
    df = landing(
        *(priced(estimate, valor_total_homologado=award) for estimate, award in pairs)
    )
    [savings] = values(amounts.award_savings(df))
    assert savings == (None, "Não informado", 4, 1, 500.0, 625.0, 125.0, 0.875)


def test_outliers_strictly_exceed_100_times_lower_median():
    df = landing(*map(priced, (0.0, 1.0, 1.0, 2.0, 46.0, 200.0, 250.0)))
    assert values(amounts.estimate_outliers(df)) == [
        (None, None, None, 250.0, 2.0, 125.0, 50.0)
    ]


def test_buyer_ranking_breaks_spend_ties_by_tax_id():
    spends = [("b", 0.1), ("b", 0.2), ("a", 0.3), ("c", 0.4), ("d", -5.0), (None, 9.0)]
    df = landing(*(priced(estimate, orgao_cnpj=tax_id) for tax_id, estimate in spends))
    assert values(agencies.top_buyers(df, 2)) == [
        (None, 1, "c", 1, 0.4, 40.0),
        (None, 2, "a", 1, 0.3, 30.0),
    ]
    ranked = values(
        agencies.spend_concentration(df), "position", "orgao_cnpj", "cumulative_pct"
    )
    assert ranked == [(1, "c", 40.0), (2, "a", 70.0), (3, "b", 100.0)]


def test_cohorts_count_distinct_agencies_per_month():
    publications = [("1", 0), ("1", 59), ("1", 60), ("2", 30), ("3", 31), (None, 0)]
    df = landing(*(published(day, orgao_cnpj=tax_id) for tax_id, day in publications))
    assert values(agencies.cohorts(df)) == [
        (date(2026, 1, 1), 0, 2, 2, 100.0),
        (date(2026, 1, 1), 2, 1, 2, 50.0),
        (date(2026, 2, 1), 0, 1, 1, 100.0),
    ]


def test_top_words_counts_once_per_notice_and_breaks_ties_alphabetically():
    texts = ["Açúcar, AÇÚCAR, água e leite", "acucar e arroz", None]
    top_words_df = keywords.top_words(
        landing(*({"objeto_compra": text} for text in texts)), 2
    )
    assert values(top_words_df, "position", "word", "notices") == [
        (1, "acucar", 2),
        (2, "arroz", 1),
    ]


def test_entity_resolution_links_agency_across_name_and_tax_id_changes():
    names = [
        ("1", "Beta"),
        ("2", "BÉTA"),
        ("2", "alfa"),
        ("2", " "),
        ("3", "Alfa."),
        ("4", None),
    ]
    location = {"uf": "SP", "municipio": "Itu"}
    df = landing(
        *(
            priced(1.0, orgao_cnpj=tax_id, orgao_razao_social=name, **location)
            for tax_id, name in names
        )
    )
    records = values(identities.master_records(df))
    assert (records[1], records[3]) == (
        ("2", "ALFA", 2, 1, 3, 3.0),
        ("4", None, 0, 1, 1, 1.0),
    )
    groups = values(identities.identity_groups(df))
    assert groups == [*[(tax_id, "1", 3, 5) for tax_id in "123"], ("4", "4", 1, 1)]
    resolved = values(identities.resolved_agencies(df))
    assert resolved == [("1", "2", "ALFA", 3, 5, 5.0), ("4", "4", None, 1, 1, 1.0)]


def test_deduplicated_purchase_is_attributed_to_state_of_latest_notice():
    notices = [
        (1, 0, "AC", 10.0),
        (2, 1, "SP", 20.0),
        (2, 1, "SP", 20.0),
        (None, 2, "SP", 1.0),
    ]
    rows = [
        priced(
            estimate,
            **published(day),
            id=notice_id,
            uf=uf,
            identificador_certame="same",
        )
        for notice_id, day, uf, estimate in notices
    ]
    state_totals = values(purchases.counted_once(landing(*rows)))
    assert state_totals == [("AC", 1, 10.0, 0, 0.0), ("SP", 3, 41.0, 2, 21.0)]
