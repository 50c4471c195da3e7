"""Unsupervised client segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit, log, stddev_pop

from finmart.functions.measures import safe_divide, total
from finmart.indicators.books import FactSource
from finmart.model import REVENUE
from finmart.runtime import checkpoint

# A standard deviation this small is floating-point noise in a constant feature.
_DEVIATION_EPSILON = 1e-12


def client_segments(
    fact_source: FactSource, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the clients with positive net revenue; segments are numbered by ascending revenue.

    K-means runs on the standardized logarithms of net revenue, active months and ticket size.
    """
    clients_df = checkpoint(
        fact_source.totals(REVENUE, "client", "month")
        .groupBy("client")
        .agg(
            total("net_revenue").alias("net_revenue"),
            count("*").alias("active_months"),
            F.sum("fact_rows").alias("fact_rows"),
        )
        .filter(col("net_revenue") > 0)
    )
    log_features = [
        log("net_revenue"),
        log("active_months"),
        log(safe_divide("net_revenue", "fact_rows")),
    ]
    stats = clients_df.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if (stddev or 0.0) > _DEVIATION_EPSILON
    ]
    if not scaled_features:
        return clients_df.withColumn("segment", lit(0))
    features_df = clients_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=2e-3).fit(features_df)
    centers = [tuple(center) for center in model.clusterCenters()]
    cluster_ranks = lit([sorted(centers).index(center) for center in centers])
    segment = get(cluster_ranks, "prediction").alias("segment")
    return model.transform(features_df).select(*clients_df.columns, segment)
