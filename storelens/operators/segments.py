"""K-means segmentation of stores into peer groups with similar funnel, ad and search efficiency."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
)

from storelens.functions.columns import alias_columns
from storelens.functions.numbers import total
from storelens.operators.kpis import (
    PEER_RATIOS,
    RATIOS,
    sum_measures_on_common_dates,
    ratio_columns,
)
from storelens.session import cut_lineage, run_concurrently

NUM_SEGMENTS = 5
# K-means can converge to a poor local optimum, so fit it with several seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 100
# Convergence threshold: stop once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002
STORES_PER_TASK = 100_000


def compute_store_ratios(metrics: DataFrame) -> DataFrame:
    """Compute peer ratios over the dates covered by all four feeds, dropping stores with any undefined ratio."""
    measures = sorted({measure for name in PEER_RATIOS for measure in RATIOS[name]})
    totals = (
        sum_measures_on_common_dates(metrics, measures)
        .groupBy("store_id")
        .agg(*[total(name).alias(name) for name in measures])
    )
    return totals.select(
        "store_id", *alias_columns(ratio_columns(PEER_RATIOS))
    ).dropna()


def _mean_and_stddev(name: str) -> Column:
    """Aggregate a column to [mean, stddev], rounded because floating-point error depends on row order."""
    return array(F.round(avg(name), 12), F.round(stddev_pop(name), 12))


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means with one seed. Only the row solver handles fewer distinct stores than segments."""
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(points)


def segment_stores(store_ratios: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each store's `segment` and its Euclidean `distance` to the segment centroid, using standardized ratios."""
    stores = cut_lineage(store_ratios)
    num_stores, *stats = stores.agg(
        count("*"), *map(_mean_and_stddev, PEER_RATIOS)
    ).first()
    if num_stores == 0:
        return stores.withColumns({"segment": lit(0), "distance": lit(0.0)})
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(PEER_RATIOS, stats)
    ]
    # Initial centroids are sampled per partition. Partition and sort based on the data alone, so that the
    # segments are reproducible regardless of file layout or cluster configuration.
    partitioned = stores.repartition(
        math.ceil(num_stores / STORES_PER_TASK), "store_id"
    ).sortWithinPartitions("store_id")
    points = cut_lineage(
        partitioned.withColumn("features", array_to_vector(array(*z_scores)))
    )
    models = run_concurrently(
        stores.sparkSession,
        *[
            partial(_fit_kmeans, points, segments, seed)
            for seed in range(NUM_INITIALIZATIONS)
        ],
    )
    predictions = min(
        models, key=lambda model: round(model.summary.trainingCost / num_stores, 9)
    ).transform(points)
    centroids = predictions.groupBy("segment").agg(
        array(*map(avg, z_scores)).alias("mean")
    )
    distance = sqrt(
        sum((z_score - col("mean")[i]) ** 2 for i, z_score in enumerate(z_scores))
    )
    # Safe to broadcast: there is only one centroid per segment.
    return predictions.join(broadcast(centroids), "segment").select(
        *stores.columns, "segment", distance.alias("distance")
    )
