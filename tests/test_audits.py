"""Tests for the landing table audits, with hand-calculated expected values."""

from datetime import date

import pytest

from tenderlake.quality import audits
from tests.rows import ts, create_df, landing, source, values

pytestmark = pytest.mark.usefixtures("spark")


def test_load_summary_counts_all_rows_and_distinct_ids():
    df = landing({"id": 1}, {"id": 1}, {"data_coleta": ts("2026-03-02")})
    assert values(audits.summarize_load(df)) == [(3, 1, ts("2026-03-02"))]
    assert values(audits.summarize_load(landing())) == [(0, 0, None)]


def test_duplicate_control_numbers_include_same_and_null_ids():
    pairs = [
        ("a", 2),
        ("a", 1),
        ("a", 1),
        ("", None),
        ("", None),
        ("b", 3),
        (None, 4),
        (None, 5),
    ]
    df = landing(
        *(
            {"numero_controle_pncp": number, "id": notice_id}
            for number, notice_id in pairs
        )
    )
    duplicates = values(audits.repeated_control_numbers(df))
    assert duplicates == [("", 2, 0, None, None, None), ("a", 3, 2, 1, None, None)]


def test_unknown_codes_normalizes_only_states():
    df = landing(
        {"uf": " sp", "orgao_esfera": "e", "orgao_poder": "E", "orgao_cnpj": "1"},
        {"uf": "xx", "orgao_esfera": "e", "orgao_poder": ""},
        {},
    )
    unknown = values(audits.unknown_codes(df))
    assert unknown == [
        ("orgao_esfera", "e", 2, 1),
        ("orgao_poder", "", 1, 0),
        ("uf", "XX", 1, 0),
    ]


def test_consistency_rules_skip_rows_with_null_inputs():
    noon = ts("2026-01-01T12:00")
    before_noon = ts("2026-01-01T11:59:59")
    df = landing(
        {
            "data_abertura_proposta": noon,
            "data_encerramento": noon,
            "valor_total_estimado": -0.01,
        },
        {
            "data_abertura_proposta": noon,
            "data_encerramento": before_noon,
            "orgao_cnpj": "1" * 14,
        },
        {
            "data_publicacao_pncp": noon,
            "data_coleta": before_noon,
            "orgao_cnpj": "1" * 14 + "\n",
        },
        {"valor_total_estimado": 0.0, "valor_total_homologado": 5.0},
        {
            "valor_total_homologado": 5.0,
            "orgao_cnpj": "12",
            "numero_controle_pncp": "123-1",
        },
    )
    assert values(audits.contradictions(df)) == [
        ("award_without_estimate", 1, 1),
        ("cnpj_format", 3, 2),
        ("collected_before_publication", 1, 1),
        ("control_number_agency", 1, 1),
        ("deadline_before_opening", 2, 1),
        ("negative_estimate", 2, 1),
    ]


def test_collection_is_late_from_second_calendar_day():
    base_row = {"data_publicacao_pncp": ts("2026-01-31T23:59")}
    timestamps = [
        ts("2026-01-30"),
        ts("2026-02-01T23:59"),
        ts("2026-02-02T00:00"),
        None,
    ]
    lag_df = audits.collection_lag(
        landing(*(base_row | {"data_coleta": t} for t in timestamps))
    )
    assert values(lag_df) == [
        (None, date(2026, 1, 1), 1, 0, -1.0, -1),
        (None, date(2026, 2, 1), 2, 1, 1.5, 2),
    ]


def test_profile_does_not_truncate_long_strings():
    texts = ["x" * 99 + "a", "x" * 99 + "a", "x" * 99 + "b", " " * 200, None]
    profile_df = audits.profile(create_df("text string", [(text,) for text in texts]))
    assert values(profile_df) == [("text", 5, 1, 3, 2, 1, 200)]
