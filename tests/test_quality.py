import pytest

from tenderlake.quality import audits
from tenderlake.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Check,
    failing_rows,
    run_checks,
)
from tests.rows import collected, create_df, landing, source, values

pytestmark = pytest.mark.usefixtures("spark")

CHECKS = [
    Check(NOT_NULL, "id"),
    Check(UNIQUE, "id"),
    Check(ACCEPTED_VALUES, "kind", ("a", "b")),
]
INVALID_ROWS = [(1, "a"), (1, "x"), (1, "x"), (2, None), (None, ""), (None, "b")]


def test_not_null_counts_rows_and_other_checks_count_distinct_values():
    assert values(
        run_checks(create_df("id int, kind string", INVALID_ROWS), CHECKS)
    ) == [
        ("accepted_values_kind", 6, 2, False),
        ("not_null_id", 6, 2, False),
        ("unique_id", 6, 1, False),
    ]


def test_all_checks_pass_on_empty_input():
    report_df = run_checks(create_df("id int, kind string", []), CHECKS)
    assert values(report_df, "checked_rows", "failures", "passed") == [(0, 0, True)] * 3


def test_failing_rows_lists_each_row_once_per_failed_check():
    assert values(
        failing_rows(create_df("id int, kind string", INVALID_ROWS), CHECKS, ["kind"])
    ) == [
        *[("accepted_values_kind", kind) for kind in ("", "x", "x")],
        *[("not_null_id", kind) for kind in ("", "b")],
        *[("unique_id", kind) for kind in ("a", "x", "x")],
    ]


@pytest.mark.parametrize(
    "declared", [("sorted", "id"), (ACCEPTED_VALUES, "id"), (UNIQUE, "id", (1,))]
)
def test_invalid_check_definition_raises(declared):
    with pytest.raises(ValueError):
        Check(*declared)


def test_profile_covers_all_columns_for_populated_and_empty_input():
    df = create_df(
        "name string, amount double", [(" \t", 0.0), ("a\u0301😀", -0.0), (None, None)]
    )
    assert values(audits.profile(df)) == [
        ("amount", 3, 1, 1, 2, None, None),
        ("name", 3, 1, 2, 1, 1, 3),
    ]
    assert values(audits.profile(df.limit(0))) == [
        ("amount", 0, 0, 0, 0, None, None),
        ("name", 0, 0, 0, 0, 0, None),
    ]


def test_reconcile_marks_id_as_same_if_any_row_matches():
    source_df = source(
        collected(1), collected(2), collected(3), collected(4, srp="talvez")
    )
    landing_df = landing(
        {"id": 1},
        {"id": 1, "valor_total_estimado": 5.0},
        {"id": 2, "situacao_compra_nome": ""},
        {"id": 4},
        {"id": None},
    )
    assert values(audits.reconcile(source_df, landing_df)) == [
        (1, "same", 2),
        (2, "stale", 1),
        (3, "source_only", 0),
        (4, "landing_only", 1),
    ]
