"""Deterministic k-means clustering over share (proportion) columns."""

from collections.abc import Mapping, Sequence
from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, greatest, least, lit, struct

from starwright.functions.rules import case_when

# The fit has converged once every centroid moves by less than one percentage point.
_CONVERGENCE_TOLERANCE = 0.01


def cluster_shares(
    df: DataFrame, share_columns: Sequence[str], max_iterations: int = 1000
) -> Column:
    """Fit up to one cluster per share column and return the cluster assignment expression.

    Clusters are initialized by each row's largest share, and the fit is never worse than that
    baseline, which Spark's randomly initialized k-means cannot guarantee. Centroids are aggregated
    as decimals, so the result is also independent of partitioning. `df` is scanned once per
    iteration. Raises RuntimeError if the fit does not converge within `max_iterations`.
    """
    is_largest_share = {
        cluster_id: col(name) == greatest(*share_columns)
        for cluster_id, name in enumerate(share_columns)
    }
    cluster = case_when(is_largest_share)
    means = [
        avg(col(name).cast("decimal(13,12)")).cast("double") for name in share_columns
    ]
    centroids: dict[int, list[float]] = {}
    for _ in range(max_iterations):
        centroid_rows = df.groupBy(cluster.alias("cluster")).agg(*means).collect()
        previous, centroids = centroids, {
            cluster_id: centroid for cluster_id, *centroid in centroid_rows
        }
        if len(centroids) < 2:
            return cluster
        cluster = _nearest_cluster(centroids, share_columns)
        if previous and all(
            dist(centroids[key], previous[key]) < _CONVERGENCE_TOLERANCE
            for key in centroids
        ):
            return cluster
    raise RuntimeError(
        f"the clusters have not settled after {max_iterations} iterations"
    )


def _nearest_cluster(
    centroids: Mapping[int, Sequence[float]], share_columns: Sequence[str]
) -> Column:
    distances = []
    for cluster_id, centroid in centroids.items():
        squared_diffs = (
            f"pow({name} - {value}D, 2)"
            for name, value in zip(share_columns, centroid, strict=True)
        )
        distances.append(
            struct(expr(" + ".join(squared_diffs)), lit(cluster_id).alias("cluster"))
        )
    return least(*distances)["cluster"]
