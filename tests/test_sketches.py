"""Compare approximate and exact results on synthetic notices that exceed sketch capacity."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenderlake.analytics import queries, sketches
from tests.rows import landing, values


@pytest.fixture(scope="module")
def notices(spark):
    row_id = F.col("id")
    uniform = (F.pmod(F.xxhash64(row_id), F.lit(10**6)) + 1) / 10**6
    tax_id = F.floor(F.pow(10, uniform * 7)).cast("string")
    df = spark.range(120_000).select(
        F.get(F.lit(["SP", " sp", "AC"]), (row_id % 4).cast("int")).alias("uf"),
        F.nullif(row_id % 3, F.lit(0)).cast("int").alias("modalidade_id"),
        F.when(row_id % 50 == 7, "").when(row_id % 50 != 9, tax_id).alias("orgao_cnpj"),
        F.round(F.pow(10, uniform * 7) - 2, 2).alias("valor_total_estimado"),
    )
    return df.unionByName(landing(), allowMissingColumns=True)


@pytest.fixture(scope="module")
def exact(notices) -> pd.DataFrame:
    df = notices.withColumn("uf", F.upper(F.trim("uf"))).fillna(
        {"uf": "?", "modalidade_id": -1}
    )
    return df.select(
        "uf", "modalidade_id", "orgao_cnpj", "valor_total_estimado"
    ).toPandas()


def test_merged_batch_sketches_estimate_within_five_percent(notices, exact):
    is_low_value = F.col("valor_total_estimado") < 1_000
    sketch_dfs = [
        sketches.build_agency_sketches(notices.where(cond))
        for cond in (is_low_value, ~is_low_value)
    ]
    estimates = sketches.estimate_distinct_agencies(
        sketch_dfs[0].union(sketch_dfs[1])
    ).collect()
    assert len(estimates) == 9 + 3 + 3 + 1
    for row in estimates:
        group = exact.dropna()
        if "state" in row.level:
            group = group[group.uf == (row.uf or "?")]
        if "method" in row.level:
            group = group[group.modalidade_id == (row.modalidade_id or -1)]
        assert row.notices == len(group)
        assert row.approx_agencies == pytest.approx(
            group.orgao_cnpj.nunique(), rel=0.05
        )


def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(notices):
    baseline, with_duplicates = (
        values(
            sketches.estimate_distinct_agencies(
                sketches.build_agency_sketches(df)
            ).drop("notices")
        )
        for df in (notices.coalesce(1), notices.union(notices).repartition(5))
    )
    assert baseline == with_duplicates


def test_quantile_rank_error_is_within_tolerance(notices, exact):
    state_by_region = {"Sudeste": "SP", "Norte": "AC", "Não informado": "?"}
    groups = exact[exact.valor_total_estimado > 0].groupby(["uf", "modalidade_id"])
    quantiles = sketches.estimate_quantiles(notices).collect()
    assert len(quantiles) == groups.ngroups
    for row in quantiles:
        group = groups.get_group((state_by_region[row.regiao], row.modalidade_id or -1))
        amounts = group.valor_total_estimado
        assert row.notices == len(amounts)
        for probability, quantile in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (amounts == quantile).any()
            assert (amounts < quantile).mean() <= probability + 0.001
            assert (amounts <= quantile).mean() >= probability - 0.001


def test_frequent_agencies_include_all_heavy_hitters_and_exclude_rare_agencies(
    notices, exact
):
    shares = exact.groupby("uf").orgao_cnpj.value_counts(normalize=True)
    approx_shares = {
        (row.uf or "?", row.orgao_cnpj): row.approx_notices / row.state_notices
        for row in sketches.find_frequent_agencies(notices).collect()
    }
    assert (
        set(shares[shares >= 0.01].index)
        <= approx_shares.keys()
        <= set(shares[shares >= 0.008].index)
    )
    assert all(
        share == pytest.approx(shares[key], abs=0.002)
        for key, share in approx_shares.items()
    )


def test_stored_sketches_have_same_notice_total_at_every_grouping_level(
    spark, rough_dir
):
    levels_df = (
        queries.approx_distinct_agencies(spark, rough_dir)
        .groupBy("level")
        .sum("notices")
    )
    totals = dict(levels_df.collect())
    assert len(totals) == 4 and len(set(totals.values())) == 1
