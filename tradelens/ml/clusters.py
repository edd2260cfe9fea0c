"""Behavioural clustering of traders, used to cross-check the rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.ml.models import feature_vector
from tradelens.ml.preparation import SEED, in_repeatable_order, standardized
from tradelens.sources.scratch import materialize


def cluster_traders(
    metrics: DataFrame, num_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster traders by k-means on standardised recency, log trades and log fees. Clusters are numbered from 0."""
    traders = materialize(metrics)
    scaled_features = standardized(
        traders,
        {
            "z_recency": F.col("recency").cast("double"),
            "z_frequency": F.log1p("frequency"),
            "z_monetary": F.log1p(
                F.greatest(F.col("monetary").cast("double"), F.lit(0.0))
            ),
        },
    )
    points = traders.select(
        "user_id", *[value.alias(name) for name, value in scaled_features.items()]
    )
    # MLlib fails if k exceeds the number of distinct points.
    k = points.drop("user_id").distinct().limit(num_clusters).count()
    if k < 2:
        return points.withColumn("cluster", F.lit(0))

    vectors = points.withColumn(
        "features", feature_vector({name: F.col(name) for name in scaled_features})
    )
    estimator = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster")
    return (
        estimator.fit(in_repeatable_order(vectors, traders.count()))
        .transform(vectors)
        .drop("features")
    )
