"""Cluster tickers by their return and volatility profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_samp

from candlewick.operators.quantiles import with_percent_ranks
from candlewick.workspace import materialize

MEASURES = ("avg_return", "avg_abs_move", "volatility")


def cluster_by_risk(returns: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Profile each ticker with at least two returns and assign it a k-means ``cluster``.

    Features are percent ranks rather than raw values, so outliers caused by bad prints do not form
    their own clusters. Clusters are numbered from 0 in order of increasing volatility.
    """
    profiles = returns.groupBy("ticker").agg(
        avg("change").alias("avg_return"),
        avg(F.abs("change")).alias("avg_abs_move"),
        stddev_samp("change").alias("volatility"),
    )
    profiles = materialize(profiles.filter("volatility IS NOT NULL"), "profiles")
    features = array(*[f"{measure}_share" for measure in MEASURES])
    ranked = materialize(with_percent_ranks(profiles, "ticker", MEASURES), "positions")
    if ranked.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    ranked = ranked.withColumn("features", array_to_vector(features))
    model = KMeans(k=num_clusters, seed=0, maxIter=100, tol=1e-3).fit(ranked)
    volatilities = [
        centroid[MEASURES.index("volatility")] for centroid in model.clusterCenters()
    ]
    ids_by_volatility = sorted(range(len(volatilities)), key=volatilities.__getitem__)
    cluster_id = array_position(lit(ids_by_volatility), col("prediction")) - 1
    return model.transform(ranked).select(
        *profiles.columns, cluster_id.cast("int").alias("cluster")
    )
