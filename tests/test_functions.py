import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderlake.functions import dates, numbers, parsing, readable, text
from tests.rows import ts, create_df

pytestmark = pytest.mark.usefixtures("spark")


def assert_column_mapping(column_fn, cases: dict, data_type: str = "string"):
    df = create_df(f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_strip_removes_any_whitespace_and_trim_only_spaces():
    padded = "\u00a0 \ta b\n\u3000"
    assert_column_mapping(
        text.strip, {padded: "a b", "\u200ba": "\u200ba", " ": "", None: None}
    )
    assert_column_mapping(
        text.trim, {padded: "\ta b\n", "\u200ba": "\u200ba", " ": "", None: None}
    )


def test_decompose_matches_python_nfd_normalization():
    chars = [
        chr(code) for code in range(0xD800) if unicodedata.decomposition(chr(code))
    ]
    texts = ["".join(chars), "한글", "a\u0301\u0327", ""]
    assert_column_mapping(
        text.decompose,
        {t: unicodedata.normalize("NFD", t) for t in texts} | {None: None},
    )


def test_accent_folding_removes_only_accents():
    assert_column_mapping(
        text.fold_accents, {"São": "Sao", "Sa\u0303o": "Sao", "Ç nº m² Ł": "C nº m² Ł"}
    )
    assert_column_mapping(
        text.match_key, {" São-João d'Oeste 2º": "SAOJOAODOESTE2", "--": "", None: None}
    )


def test_words_extracts_alphanumeric_tokens():
    cases = {"ÁGUA-mineral, 20l": ["agua", "mineral", "20l"], "...": [], None: None}
    assert_column_mapping(text.words, cases)


def test_to_integer_accepts_only_in_range_digit_strings():
    valid = {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid = ["2147483648", "7.0", " 7", "7\n", "1e3", "٧", "", None]
    assert_column_mapping(parsing.to_integer, valid | dict.fromkeys(invalid))


def test_to_amount_accepts_only_finite_unformatted_numbers():
    valid = {"12.5": 12.5, "1e3": 1000.0, "-.5": -0.5, "+3.": 3.0, "1.0E10": 1e10}
    invalid = ["1.234,56", "1d", "NaN", "inf", "0x1p3", "1e999", "R$ 5", ".", "", None]
    assert_column_mapping(parsing.to_amount, valid | dict.fromkeys(invalid))


def test_to_timestamp_parses_valid_iso_dates_and_drops_zone_without_conversion():
    valid = {
        "2026-03-08": ts("2026-03-08T00:00"),
        "2026-03-08 02:30": ts("2026-03-08T02:30"),
        "2026-03-08T02:30Z": ts("2026-03-08T02:30"),
        "2026-03-08T02:30:15-03:00": ts("2026-03-08T02:30:15"),
        "2026-03-08T02:30:15.1234567": ts("2026-03-08T02:30:15.123456"),
    }
    invalid = [
        "2026-02-30",
        "2026-03-08T24:00",
        "08/03/2026",
        "2026-3-8",
        "2026",
        "now",
        "",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_column_mapping(
        lambda value: parsing.to_timestamp(value, ignore_zone=True), cases
    )
    assert_column_mapping(parsing.to_timestamp, {"2026-03-08T02:30:15Z": None})


def test_hour_start_preserves_hour_in_session_dst_gap():
    cases = {ts("2026-03-08T02:59:59.999999"): ts("2026-03-08T02:00"), None: None}
    assert_column_mapping(dates.hour_start, cases, "timestamp_ntz")


def test_half_cents_round_away_from_zero():
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        1.0049: 1.0,
        1.00495: 1.01,
        1e20: 1e20,
        None: None,
    }
    assert_column_mapping(
        lambda amount: numbers.to_cents(numbers.to_exact_amount(amount)),
        cases,
        "double",
    )


def test_mean_just_below_half_cent_rounds_down():
    cases = [
        (Decimal("49999.9999"), 10_000_000, 0.0),
        (Decimal("50000.0000"), 10_000_000, 0.01),
        (Decimal("-0.0100"), 2, -0.01),
        (Decimal("0"), 0, None),
    ]
    df = create_df("total decimal(38,4), n long, expected double", cases)
    result_df = df.select(
        numbers.mean_to_cents(numbers.to_exact_amount("total"), F.col("n")), "expected"
    )
    assert all(actual == expected for actual, expected in result_df.collect())


def test_rounded_percentage_rounds_exact_halves_up():
    cases = [(1, 16, 6.3), (1, 3, 33.3), (201, 2000, 10.1), (5, 5, 100.0), (0, 0, None)]
    df = create_df("part long, whole long, expected double", cases)
    result_df = df.select(
        numbers.rounded_percentage(F.col("part"), F.col("whole"), 1), "expected"
    )
    assert all(actual == expected for actual, expected in result_df.collect())


def test_numbers_use_brazilian_format():
    amounts = {
        1234.5: "R$ 1.234,50",
        1.5e6: "R$ 1,50 milhão",
        2.5e9: "R$ 2,50 bilhões",
        None: None,
    }
    assert_column_mapping(readable.reais, amounts, "double")
    assert_column_mapping(readable.count, {1234567.0: "1.234.567"}, "double")
    assert_column_mapping(readable.percent, {6.25: "6,3%"}, "double")
