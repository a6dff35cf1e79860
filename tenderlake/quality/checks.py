"""Declarative data quality checks, with summary reports and row-level failures."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake import rules
from tenderlake.operators.keyed import flag_duplicates, find_duplicate_values

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    ``not_null`` counts failing rows. ``unique`` and ``accepted_values`` count distinct failing
    values and ignore nulls.
    """

    kind: str
    column: str
    values: tuple = ()

    def __post_init__(self):
        if self.kind not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(f"unknown kind of check: {self.kind}")
        if bool(self.values) != (self.kind == ACCEPTED_VALUES):
            raise ValueError(
                f"{ACCEPTED_VALUES} needs values, and no other kind takes them"
            )

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"


STAGING_CHECKS = (
    Check(NOT_NULL, "licitacao_id"),
    Check(UNIQUE, "licitacao_id"),
    Check(NOT_NULL, "numero_controle_pncp"),
    Check(NOT_NULL, "uf"),
    Check(NOT_NULL, "orgao_cnpj"),
    Check(NOT_NULL, "modalidade_nome"),
    Check(NOT_NULL, "valor_total_estimado"),
    Check(ACCEPTED_VALUES, "orgao_esfera", (*rules.SPHERES.values(), rules.NOT_STATED)),
    Check(ACCEPTED_VALUES, "orgao_poder", (*rules.BRANCHES.values(), rules.NOT_STATED)),
)
CHECKED_COLUMNS = tuple(dict.fromkeys(check.column for check in STAGING_CHECKS))


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    per: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Report ``checked_rows``, ``failures`` and ``passed`` for every check.

    ``per`` lists grouping columns; each group is checked separately. ``only`` filters the rows
    to check, but groups with no matching rows are still reported. All checks except uniqueness
    share a single scan.
    """
    in_scope = F.lit(True) if only is None else only
    count_dfs = [_count_row_level_failures(df, checks, per, in_scope)]
    for check in checks:
        if check.kind == UNIQUE:
            duplicates_df = find_duplicate_values(df.where(in_scope), check.column, per)
            count_dfs.append(
                duplicates_df.groupBy(*per).agg(F.count("*").alias(check.name))
            )

    check_names = [check.name for check in checks]
    counts_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ["checked_rows", *check_names]
    ]
    report_df = counts_df.groupBy(*per).agg(*totals)
    report_df = report_df.unpivot(
        [*per, "checked_rows"], check_names, "check_name", "failures"
    )
    passed = (F.col("failures") == 0).alias("passed")
    return report_df.select(*per, "check_name", "checked_rows", "failures", passed)


def split_by_checks(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames, adding ``failed_checks`` to the latter.

    All rows with a duplicate value fail a ``unique`` check, including the first occurrence.
    """
    flagged_df = df
    for check in checks:
        if check.kind == UNIQUE:
            flagged_df = flag_duplicates(flagged_df, check.column, check.name)
    failure_exprs = [
        F.when(F.col(c.name) if c.kind == UNIQUE else _violates_check(c), c.name)
        for c in checks
    ]
    is_valid = F.coalesce(*failure_exprs).isNull()
    failed_checks = F.array_compact(F.array(*failure_exprs)).alias("failed_checks")
    valid_df = flagged_df.where(is_valid).select(*df.columns)
    return valid_df, flagged_df.where(~is_valid).select(*df.columns, failed_checks)


def failing_rows(
    df: DataFrame, checks: Sequence[Check], output_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed check, with the given ``output_columns``."""
    _, invalid_df = split_by_checks(df, checks)
    return invalid_df.select(
        F.explode("failed_checks").alias("check_name"), *output_columns
    )


def _violates_check(check: Check) -> Column:
    value = F.col(check.column)
    return value.isNull() if check.kind == NOT_NULL else ~value.isin(*check.values)


def _count_row_level_failures(
    df: DataFrame, checks: Sequence[Check], per: Sequence[str], in_scope: Column
) -> DataFrame:
    """Count checked rows, nulls and distinct invalid values.

    The first aggregation groups by invalid value, so rows without one collapse into one group.
    """
    row_counts = {"checked_rows": F.count_if(in_scope)}
    invalid_values = {}
    for check in checks:
        if check.kind == NOT_NULL:
            row_counts[check.name] = F.count_if(in_scope & _violates_check(check))
        elif check.kind == ACCEPTED_VALUES:
            invalid_values[check.name] = F.when(
                in_scope & _violates_check(check), F.col(check.column)
            )
    grouped = df.withColumns(invalid_values).groupBy(*per, *invalid_values)
    counts_df = grouped.agg(*[count.alias(name) for name, count in row_counts.items()])
    return counts_df.groupBy(*per).agg(
        *[F.sum(name).alias(name) for name in row_counts],
        *[F.count_distinct(name).alias(name) for name in invalid_values],
    )
