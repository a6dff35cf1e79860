"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.plans import enrichment
from tenderlake.plans.staging import stage

# A theta sketch retains the 2^13 lowest hashes: at most 64 kB, for a standard error near 1.1%.
_LG_NOMINAL_ENTRIES = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Counters per reportable agency. Keeps the count error below an eighth of the minimum share.
_COUNTERS_PER_AGENCY = 24


def build_agency_sketches(landing: DataFrame) -> DataFrame:
    """Build one theta sketch of agency tax IDs per state and method.

    Sketches of new notices can be appended to the stored ones. Unlike HyperLogLog, this sketch
    gives the same estimate regardless of row order, duplicates or partitioning.
    """
    # Hash first, because the sketch would skip an empty tax ID.
    agency_sketch = F.theta_sketch_agg(F.xxhash64("orgao_cnpj"), _LG_NOMINAL_ENTRIES)
    grouped = _stage_notices_with_agency(landing).groupBy("uf", "modalidade_id")
    return grouped.agg(F.count("*").alias("notices"), agency_sketch.alias("agencies"))


def estimate_distinct_agencies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct agencies by state, method, both and overall, using only the sketches."""
    levels = F.lit(["state_method", "state", "method", "total"])
    merged_sketch = F.theta_union_agg("agencies", _LG_NOMINAL_ENTRIES)
    # Add a zero-count row so that empty input still produces a grand total.
    zero_row = sketches.sparkSession.range(1).select(F.lit(0).alias("notices"))
    sketches = sketches.unionByName(zero_row, allowMissingColumns=True)
    estimates = sketches.cube("uf", "modalidade_id").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.sum("notices").alias("notices"),
        F.theta_sketch_estimate(merged_sketch).alias("approx_agencies"),
    )
    estimates = estimates.where("notices > 0 OR level = 'total'")
    return estimates.select(
        "level", "uf", "modalidade_id", "notices", "approx_agencies"
    )


def estimate_quantiles(
    landing: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Approximate the quantiles of positive estimates by region and method; robust to outliers."""
    priced = stage(landing.where(F.col("valor_total_estimado") > 0))
    fractions = [percent / 100 for percent in percents]
    quantiles = priced.groupBy(
        enrichment.region().alias("regiao"), "modalidade_id"
    ).agg(
        F.count("*").alias("notices"),
        F.percentile_approx(
            "valor_total_estimado", fractions, _QUANTILE_ACCURACY
        ).alias("found"),
    )
    quantile_cols = {
        f"p{percent}": F.col("found")[i] for i, percent in enumerate(percents)
    }
    return quantiles.withColumns(quantile_cols).drop("found")


def find_frequent_agencies(landing: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find agencies with at least ``min_percent`` of a state's notices.

    The frequent-items sketch never undercounts, so there are no false negatives, but agencies
    just below the threshold may appear as false positives.
    """
    max_reportable = math.ceil(100 / min_percent)
    counters = F.lit(_COUNTERS_PER_AGENCY * max_reportable)
    top_k = F.call_function(
        "approx_top_k", F.col("orgao_cnpj"), F.lit(2 * max_reportable), counters
    )
    return (
        _stage_notices_with_agency(landing)
        .groupBy("uf")
        .agg(top_k.alias("frequent"), F.count("*").alias("state_notices"))
        .select(
            "uf",
            F.inline("frequent").alias("orgao_cnpj", "approx_notices"),
            "state_notices",
        )
        .where(F.col("approx_notices") * 100 >= F.col("state_notices") * min_percent)
    )


def _stage_notices_with_agency(landing: DataFrame) -> DataFrame:
    return stage(landing).where(F.col("orgao_cnpj").isNotNull())
