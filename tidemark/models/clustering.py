"""Reproducible k-means clustering on standardized columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.models.layout import repeatable_layout
from tidemark.workspace import materialize, run_concurrently


def with_clusters(
    df: DataFrame,
    row_key: Sequence[str],
    columns: Sequence[str],
    k: int,
    restarts: int = 3,
) -> DataFrame:
    """Add a ``cluster`` label from 0 to ``k - 1``.

    Each column is scaled to mean 0 and variance 1. K-means only finds a local optimum, so several
    seeds are fitted concurrently and the model with the fewest empty clusters, then the lowest
    cost, is selected. Fewer than ``k`` clusters are used only with fewer than ``k`` distinct points.
    """
    input_df = materialize(df)
    n_rows, *moments = input_df.agg(
        F.count("*"), *[F.array(F.avg(name), F.stddev_pop(name)) for name in columns]
    ).first()
    if n_rows == 0:
        return input_df.withColumn("cluster", F.lit(0))
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(columns, moments)
    ]
    features_df = input_df.withColumn("features", array_to_vector(F.array(*scaled)))
    train_df = materialize(
        repeatable_layout(features_df, row_key, n_rows).select("features")
    )
    estimators = [
        KMeans(
            k=k, seed=seed, initSteps=4, maxIter=200, tol=1e-4, predictionCol="cluster"
        )
        for seed in range(restarts)
    ]
    models = run_concurrently(
        df.sparkSession, *[partial(kmeans.fit, train_df) for kmeans in estimators]
    )
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    return best_model.transform(features_df).drop("features")
