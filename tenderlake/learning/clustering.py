"""Deterministic k-means that handles duplicate points and very small inputs."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.snapshot import materialize
from tenderlake.session import run_concurrently

_POINTS_PER_TASK = 50_000
_INIT_MODES = ("k-means||", "k-means||", "random")


def assign_clusters(df: DataFrame, k: int, output_col: str) -> DataFrame:
    """Cluster rows by ``features``, labeling clusters from 0 by descending total ``weight``.

    K-means can converge to a local optimum or leave a cluster empty, so the best of three runs
    is used.
    """
    points_df = materialize(df.groupBy("features").agg(F.sum("weight").alias("weight")))
    point_count = points_df.count()
    if min(k, point_count) < 2:
        return df.withColumn(output_col, F.lit(0))
    # Seeded sampling depends on row position, so make that independent of the input partitioning.
    points_df = points_df.repartition(4 + point_count // _POINTS_PER_TASK, "features")
    points_df = points_df.sortWithinPartitions("features")

    def fit(seed: int, init_mode: str) -> tuple[KMeansModel, list[int]]:
        # The block solver fails when initialization yields fewer than k centroids.
        kmeans = KMeans(
            k=k, initMode=init_mode, seed=seed, weightCol="weight", solver="row"
        )
        model = kmeans.setTol(1e-3).fit(points_df)
        weights_df = (
            model.transform(points_df)
            .groupBy("prediction")
            .agg(F.sum("weight").alias("total"))
        )
        ranked_clusters = weights_df.orderBy(F.desc("total"), "prediction").take(k)
        return model, [row.prediction for row in ranked_clusters]

    runs = run_concurrently(
        df.sparkSession, *[partial(fit, *args) for args in enumerate(_INIT_MODES)]
    )
    best_model, ranked_ids = min(
        runs, key=lambda run: (-len(run[1]), run[0].summary.trainingCost)
    )
    label = F.array_position(F.lit(ranked_ids), F.col("prediction")).cast("int") - 1
    return best_model.transform(df).withColumn(output_col, label).drop("prediction")
