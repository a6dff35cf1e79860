"""Entry points that run the analytics reports on a dataset's landing table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake.analytics import (
    agencies,
    amounts,
    breakdowns,
    deadlines,
    keywords,
    sketches,
    trends,
)
from tenderlake.sources.dataset import AS_OF, landing, read_watched_terms
from tenderlake.sources.warehouse import Warehouse


def geo_rollup(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Roll up totals by town, state, region and country."""
    return breakdowns.by_place(landing(spark, data_dir), today)


def sphere_branch_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by government level, branch and price registration, with all subtotals."""
    return breakdowns.by_kind_of_buyer(landing(spark, data_dir))


def value_bands_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each method's distribution of notices across the seven value bands."""
    return breakdowns.by_value_band(landing(spark, data_dir))


def monthly_trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly notice volume and value for each state."""
    return trends.monthly_trend(landing(spark, data_dir))


def forecast_state_volume(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Forecast three months of notice volume per state from the trend of the last 24 months."""
    return trends.forecast_volume(landing(spark, data_dir), today)


def closing_soon(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return high-value notices that close within seven days."""
    return deadlines.closing_soon(landing(spark, data_dir), today)


def open_notices_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 1),
    last_day: date = AS_OF,
) -> DataFrame:
    """Return the historical daily count and value of open notices by region."""
    return deadlines.count_open_notices_by_day(
        landing(spark, data_dir), first_day, last_day
    )


def bid_window_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of bid window duration in days, by method and year."""
    return deadlines.bid_windows(landing(spark, data_dir))


def award_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare awarded and estimated value by method and region."""
    return amounts.award_savings(landing(spark, data_dir))


def largest_notices_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten notices by estimate for each method and year, including ties."""
    return amounts.largest_notices(landing(spark, data_dir))


def estimate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find estimates that exceed 100 times their method's median."""
    return amounts.estimate_outliers(landing(spark, data_dir))


def top_agencies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten agencies by estimated value."""
    return agencies.top_buyers(landing(spark, data_dir))


def agency_spend_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all agencies by estimated value, with their cumulative share."""
    return agencies.spend_concentration(landing(spark, data_dir))


def agency_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's notice count and value over a rolling 30-day window."""
    return agencies.rolling_spend(landing(spark, data_dir))


def agency_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each agency's publications, splitting on gaps longer than 30 days."""
    return agencies.activity_spells(landing(spark, data_dir))


def agency_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active agencies by month of first publication and months elapsed."""
    return agencies.cohorts(landing(spark, data_dir))


def text_fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove diacritics from the free-text columns."""
    return keywords.remove_accents(landing(spark, data_dir))


def keyword_alerts(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the open notices that match each profile's watched keywords."""
    return keywords.build_alerts(
        landing(spark, data_dir), read_watched_terms(spark, data_dir), today
    )


def top_object_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common words in each method's procurement object descriptions."""
    return keywords.top_words(landing(spark, data_dir))


def approx_distinct_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct agencies at four grouping levels from one persisted sketch table."""
    sketch_table = Warehouse.scratch(spark).table("agency_summaries")
    sketch_table.replace(sketches.build_agency_sketches(landing(spark, data_dir)))
    return sketches.estimate_distinct_agencies(sketch_table.read())


def approx_estimate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of estimated value by region and method."""
    return sketches.estimate_quantiles(landing(spark, data_dir))


def approx_heavy_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agencies with at least 1% of a state's notices, using approximate counts."""
    return sketches.find_frequent_agencies(landing(spark, data_dir))
