"""Cluster airports by their distribution of delay causes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.reports.causes import CAUSE_SHARES, cause_shares
from aerotally.workspace import materialize_with_count


def cluster_airport_delay_profiles(
    flights: DataFrame, num_clusters: int = 4, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return each origin's share of delay minutes by cause, with its k-means ``cluster_id``.

    Airports are weighted equally. K-means finds only a local optimum, so it is run with several
    seeds. The model with the most non-empty clusters is selected, with ties broken by lowest cost.
    """
    valid_flights = flights.where("origin_airport IS NOT NULL")
    profiles, airport_count = materialize_with_count(
        cause_shares(valid_flights, ["origin_airport"]).select(
            "origin_airport", *CAUSE_SHARES
        )
    )
    if not airport_count:
        return profiles.withColumn("cluster_id", F.lit(0))

    features = VectorAssembler(inputCols=CAUSE_SHARES, outputCol="features").transform(
        profiles
    )
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster_id", initSteps=num_clusters, maxIter=100
    )
    models = [kmeans.setSeed(seed + run).fit(features) for run in range(num_runs)]
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(features).drop("features")
