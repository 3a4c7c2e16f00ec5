"""K-means clustering of stocks by volatility and liquidity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bourselake.scratch import materialize

CLUSTERS = 4
MIN_OBSERVATIONS = 30
FEATURES = ("volatility", "log_volume")

_MAX_FIT_ATTEMPTS = 10
# A standard deviation this small relative to the mean is rounding error, so the feature is treated as constant.
_EPSILON = 1e-12


def cluster_stocks_by_behaviour(closing: DataFrame) -> DataFrame:
    """Return the two features and the assigned `cluster` for each stock with enough observations."""
    stock_features = materialize(
        closing.filter("percent_change IS NOT NULL AND volume > 0")
        .groupBy("stock_symbol")
        .agg(
            F.stddev_samp("percent_change").alias("volatility"),
            F.avg(F.log("volume")).alias("log_volume"),
            F.count("*").alias("observations"),
        )
        .filter(F.col("observations") >= MIN_OBSERVATIONS)
        .drop("observations")
    )
    moments = [
        F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread"))
        for name in FEATURES
    ]
    stock_count, *scales = stock_features.select(F.count("*"), *moments).first()
    if stock_count == 0:
        return stock_features.withColumn("cluster", F.lit(0))
    points = stock_features.withColumn(
        "features", array_to_vector(F.array(*map(_standardise, FEATURES, scales)))
    )
    return _fit_kmeans(points).transform(points).drop("features")


def _standardise(name: str, scale: Row) -> Column:
    if scale.spread <= _EPSILON * abs(scale.mean):
        return F.lit(0.0)
    return (F.col(name) - scale.mean) / scale.spread


def _fit_kmeans(points: DataFrame) -> KMeansModel:
    """Fit k-means, retrying until no cluster is empty or every point is a centroid.

    Random initialisation can find too few centroids when a few outliers dominate the distances, so each
    retry uses more initialisation steps.
    """
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=CLUSTERS,
            predictionCol="cluster",
            seed=attempt,
            initSteps=2 + 2 * attempt,
            maxIter=200,
        )
        model = kmeans.fit(points)
        if (
            sum(size > 0 for size in model.summary.clusterSizes) == CLUSTERS
            or model.summary.trainingCost < _EPSILON**2
        ):
            return model
    raise RuntimeError(
        f"{_MAX_FIT_ATTEMPTS} fits all left one of the {CLUSTERS} clusters empty"
    )
