"""Segment rows using k-means clustering on log-transformed, standardized features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    lit,
    log1p,
    stddev_pop,
    struct,
)

_MAX_ATTEMPTS = 8


def _with_scaled_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector: ln(1 + x) of each column, scaled to mean 0 and variance 1, or 0 if constant."""
    log_cols = [log1p(name) for name in feature_cols]
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.max(col) > F.min(col))
            for col in log_cols
        )
    ).first()
    scaled_cols = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    return df.withColumn("features", array_to_vector(array(*scaled_cols)))


def _fit_kmeans(
    features_df: DataFrame, feature_cols: Sequence[str], num_segments: int
) -> KMeansModel:
    """Fit k-means, retrying with new seeds if clusters are empty and there are distinct points to fill them."""

    def count_nonempty_clusters(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    kmeans = KMeans(k=num_segments, maxIter=100, tol=2e-3, seed=0)
    model = kmeans.fit(features_df)
    if count_nonempty_clusters(model) == num_segments:
        return model
    max_clusters = (
        features_df.select(*feature_cols).distinct().limit(num_segments).count()
    )
    for seed in range(1, _MAX_ATTEMPTS):
        if count_nonempty_clusters(model) >= max_clusters:
            break
        model = kmeans.setSeed(seed).setInitSteps(num_segments + seed).fit(features_df)
    return model


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int
) -> DataFrame:
    """Add ``segment``, numbered from 1 by descending cluster size. ``df`` is evaluated several times."""
    if df.isEmpty():
        return df.withColumn("segment", lit(1))
    features_df = _with_scaled_features(df, feature_cols)
    model = _fit_kmeans(features_df, feature_cols, num_segments)
    cluster_sizes = model.summary.clusterSizes
    clusters_by_size = sorted(
        range(len(cluster_sizes)), key=lambda cluster: -cluster_sizes[cluster]
    )
    segment = array_position(lit(clusters_by_size), F.col("prediction")).cast("int")
    return model.transform(features_df).select(*df.columns, segment.alias("segment"))
