"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, lit

NUM_SEGMENTS = 5
SEED = 7
# Order count and spend are long-tailed, so they are log-transformed.
_FEATURES = ("recency_days", "ln(orders)", "ln(sales_amount)")


def segment_buyers(buyers: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segment`` to materialized buyer measures. Each feature is scaled to mean 0 and variance 1."""
    stat_exprs = [
        expr(f"struct(avg({feature}), stddev_pop({feature}))") for feature in _FEATURES
    ]
    buyer_count, *feature_stats = buyers.agg(count("*"), *stat_exprs).first()
    if not buyer_count:
        return buyers.withColumn("segment", lit(0))
    scaled_features = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        predictionCol="segment",
        k=num_segments,
        seed=SEED,
        maxIter=100,
        tol=0.005,
        solver="row",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
