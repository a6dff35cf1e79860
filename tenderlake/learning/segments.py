"""Segment agencies by purchasing behaviour."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake import rules
from tenderlake.learning.clustering import assign_clusters
from tenderlake.operators.snapshot import materialize
from tenderlake.plans import enrichment


def agency_segments(
    landing: DataFrame, segments: int = 5, min_notices: int = 5
) -> DataFrame:
    """Cluster agencies by their shares of auction, waiver, high-value and SRP notices."""
    feature_conditions = {
        "auction_share": F.col("modalidade_id") == rules.ELECTRONIC_AUCTION,
        "waiver_share": F.col("modalidade_id") == rules.WAIVER,
        "high_value_share": enrichment.is_high_value(),
        "srp_share": F.col("srp"),
    }
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in feature_conditions.items()
    ]
    agencies = materialize(
        landing.where(F.col("orgao_cnpj").isNotNull())
        .groupBy("orgao_cnpj")
        .agg(F.count("*").alias("notices"), *shares)
        .where(F.col("notices") >= min_notices)
    )
    clustering_cols = {
        "features": array_to_vector(F.array(*feature_conditions)),
        "weight": F.lit(1),
    }
    return assign_clusters(
        agencies.withColumns(clustering_cols), segments, "segment"
    ).drop(*clustering_cols)
