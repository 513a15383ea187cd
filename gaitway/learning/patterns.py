"""Unsupervised clustering of motion patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitway.config import WINDOW_KEY
from gaitway.learning.features import motion_features
from gaitway.sources.files import checkpointed

_CLUSTER_FEATURES = ("mean_magnitude", "std_magnitude", "bias")
# Greater than the log of any finite double. Substituted when extreme readings overflow a feature.
_LOG_OVERFLOW_VALUE = 710.0


def cluster_motion_patterns(
    readings: DataFrame, num_clusters: int = 6, min_readings: int = 10, seed: int = 1
) -> DataFrame:
    """Run k-means on each window's log-scaled mean, standard deviation and bias; ``pattern`` is the cluster ID.

    Bias separates phones that include gravity from moving ones; standard deviation separates steady from jerky motion.
    """
    features = motion_features(readings).where(
        F.col("reading_count") >= max(min_readings, 2)
    )
    windows = checkpointed(features.select(*WINDOW_KEY, *_CLUSTER_FEATURES))
    if windows.isEmpty():
        return windows.withColumn("pattern", F.lit(0))
    log_features = F.array(
        *(
            F.least(F.log1p(name), F.lit(_LOG_OVERFLOW_VALUE))
            for name in _CLUSTER_FEATURES
        )
    )
    points = windows.withColumn("features", array_to_vector(log_features))
    model = KMeans(k=num_clusters, tol=1e-2, seed=seed, predictionCol="pattern").fit(
        points
    )
    return model.transform(points).drop("features")
