"""K-means clustering for audience segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, xxhash64

from pagetide.session import run_concurrently

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (7, 8, 9)


def with_cluster(df: DataFrame, num_clusters: int, output_col: str) -> DataFrame:
    """Cluster rows by `features` and add the cluster id as `output_col`. Ids are ordered by centroid coordinate sum.

    There are fewer than `num_clusters` clusters if there are too few distinct points.
    """
    if not df.agg(F.min(xxhash64("features")) < F.max(xxhash64("features"))).first()[0]:
        return df.withColumn(output_col, lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol=output_col
        ).fit(df)

    model = min(
        run_concurrently(df.sparkSession, fit, SEEDS).values(),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    sorted_ids = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    return model.transform(df).withColumn(
        output_col, array_position(lit(sorted_ids), col(output_col)).cast("int") - 1
    )
