"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from orderlake.reports.customers import rfm_metrics
from orderlake.sources.scratch import save

_RFM_COLUMNS = ("recency_days", "total_orders", "net_revenue")


def segment_customers(
    items: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return `rfm_metrics` with each customer's k-means ``segment``, numbered from 0.

    The metrics are heavy-tailed and in different units, so they are log-transformed and
    standardized.
    """
    customers = save(rfm_metrics(items))
    log_metrics = [log1p(greatest(col(metric), lit(0))) for metric in _RFM_COLUMNS]
    stats = customers.agg(*(array(avg(x), stddev_pop(x)) for x in log_metrics)).first()
    z_scores = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_metrics, stats) if stddev
    ]
    if not z_scores:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn("features", array_to_vector(array(*z_scores)))
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=0.005, maxIter=100, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
