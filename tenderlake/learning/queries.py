"""Queries that train models on a dataset's earlier notices and score the rest."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.learning import predictors, segments, topics
from tenderlake.session import new_scratch_path
from tenderlake.sources import dataset

# Notices published on or after this date are held out of training.
HELD_OUT_FROM = date(2025, 12, 1)


def impute_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the estimate for notices that are held out, undated or missing one."""
    scored_df = _train_and_score(
        predictors.EstimatePredictor(), dataset.landing(spark, data_dir)
    )
    return scored_df.select(
        "id", "data_publicacao_pncp", "valor_total_estimado", "predicted_estimate"
    )


def predict_award_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the award value for held-out notices with a positive estimate."""
    score_filter = ~_is_before_holdout() & (F.col("valor_total_estimado") > 0)
    scored_df = _train_and_score(
        predictors.AwardPredictor(), dataset.landing(spark, data_dir), score_filter
    )
    return scored_df.select(
        "id", "valor_total_estimado", "valor_total_homologado", "predicted_award"
    )


def predict_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the procurement method for notices that are held out, undated or missing one."""
    scored_df = _train_and_score(
        predictors.MethodPredictor(), dataset.landing(spark, data_dir)
    )
    return scored_df.select("id", "modalidade_id", "predicted_id", "confidence")


def infer_agency_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the level of government for notices that are held out, undated or missing one."""
    scored_df = _train_and_score(
        predictors.SpherePredictor(), dataset.landing(spark, data_dir)
    )
    return scored_df.select(
        "id", "orgao_razao_social", "orgao_esfera", "predicted_esfera"
    )


def agency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agencies into five segments by purchasing behaviour."""
    return segments.agency_segments(dataset.landing(spark, data_dir))


def object_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procurement topics with their notice counts and total estimates."""
    return topics.object_topics(dataset.landing(spark, data_dir))


def _is_before_holdout() -> Column:
    return F.col("data_publicacao_pncp") < F.lit(HELD_OUT_FROM).cast("timestamp_ntz")


def _train_and_score(
    predictor: predictors.Predictor,
    landing: DataFrame,
    score_filter: Column | None = None,
) -> DataFrame:
    """Train and save a model on pre-holdout notices, then score rows matching ``score_filter``.

    By default, every notice that was not used in training is scored.
    """
    model_path = new_scratch_path(landing.sparkSession, "model")
    predictor.train(landing.where(_is_before_holdout()), model_path)
    is_unseen = (
        ~F.coalesce(_is_before_holdout(), F.lit(False)) | predictor.target().isNull()
    )
    return predictor.score(
        landing.where(is_unseen if score_filter is None else score_filter), model_path
    )
