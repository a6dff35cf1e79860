"""Reports on estimated and awarded amounts: largest notices, outliers and award savings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions import dates, numbers
from tenderlake.operators.ranking import top_n_with_ties, median_bounds
from tenderlake.operators.skew import null_safe_join, skew_join
from tenderlake.operators.snapshot import materialize
from tenderlake.plans import enrichment
from tenderlake.plans.staging import stage

ESTIMATE = "valor_total_estimado"


def award_savings(landing: DataFrame) -> DataFrame:
    """Compare awarded and estimated value by method and region, with the exact median ratio."""
    keys = ["modalidade_id", "regiao"]
    estimate = F.col(ESTIMATE)
    award = F.col("valor_total_homologado")
    awarded = stage(landing.where((estimate > 0) & (award > 0)))
    awarded = awarded.withColumn("regiao", enrichment.region())
    estimate_total = _sum_as_double(estimate)
    award_total = _sum_as_double(award)
    totals = awarded.groupBy(*keys).agg(
        F.count("*").alias("awards"),
        F.count_if(award > estimate).alias("over_estimate"),
        estimate_total.alias("estimate_total"),
        award_total.alias("award_total"),
        numbers.percentage(award_total, estimate_total).alias("award_pct"),
    )
    median = ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias("median_ratio")
    medians = median_bounds(awarded, keys, F.try_divide(award, estimate)).select(
        *keys, median
    )
    return null_safe_join(totals, medians, keys)


def largest_notices(landing: DataFrame, count: int = 10) -> DataFrame:
    """Return the top notices by estimate for each method and publication year, including ties."""
    keys = ["modalidade_id", "ano_publicacao"]
    output_cols = ["id", "orgao_cnpj", "objeto", ESTIMATE]
    year = dates.year_of(F.col("data_publicacao_pncp"))
    priced = landing.where(F.col(ESTIMATE) > 0).withColumn("ano_publicacao", year)
    top_notices = top_n_with_ties(
        priced.select(*keys, *output_cols), keys, ESTIMATE, count
    )
    return top_notices.select(*keys, F.col("rank").alias("value_rank"), *output_cols)


def estimate_outliers(landing: DataFrame, times_median: float = 100) -> DataFrame:
    """Find estimates over ``times_median`` times the method's median, which distort mart totals."""
    keys = ["modalidade_id"]
    estimate = F.col(ESTIMATE)
    median = F.col("lower_middle")
    priced = landing.where(estimate > 0).select("id", *keys, "orgao_cnpj", estimate)
    totals = priced.groupBy(*keys).agg(_sum_as_double(estimate).alias("method_total"))
    method_stats = materialize(
        null_safe_join(totals, median_bounds(priced, keys, estimate), keys)
    )
    outliers = skew_join(priced, method_stats, keys).where(
        estimate > median * times_median
    )
    return outliers.select(
        *priced.columns,
        median.alias("method_median"),
        (estimate / median).alias("times_median"),
        numbers.percentage(estimate, F.col("method_total")).alias("pct_of_method"),
    )


def _sum_as_double(amount: Column) -> Column:
    return numbers.to_double(numbers.unrounded_sum(amount))
