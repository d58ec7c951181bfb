"""Clustering of vectors round centroids, each vector compared with few of them.

Two inequalities rule a centroid out without looking at its components. With S the
sum of a vector's d components and W**2 = d * (sum of squares) - S**2, d times the
squared distance of two vectors is at least (difference of S)**2 + (difference of
W)**2: equal averages and equal variances are needed to be near. Centroids are
sorted by S. A vector starts at its own S and moves outward, the nearer side first.
It stops once the difference of S alone exceeds the best distance found, and skips
those that both differences rule out. The rest are measured exactly in whole
numbers; equal distances go to the smaller cluster number.

Each round reads all vectors. Tasks send one sum per cluster, whatever their rows.

Defined results for odd input: vectors that are null, hold null or non-finite
components or have another length than ``dimension`` are dropped; repeated rows get
equal results; with fewer vectors than clusters there are as many clusters as
vectors; an empty table gives an empty result; further columns are carried in
``row``, so their names cannot clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.vectors import group_sums, lists, matrix, seeds, usable, whole
from fleetlake.session import materialize

CLUSTERS = 40
ROUNDS = 5
DIMENSION = 64
SEED = 2
# Bounds are worked out in floating point; one counts only if it holds by this share.
_MARGIN = 1e-9


def _profile(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """S and W of each vector."""
    sums = vectors.sum(axis=1)
    return sums.astype(float), np.sqrt((vectors.shape[1] * (vectors * vectors).sum(axis=1) - sums * sums).astype(float))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid and the squared distance to it."""
    sums, spreads = _profile(centroids)
    order = np.argsort(sums, kind="stable")
    # Beyond both ends lies a centroid that is infinitely far.
    sums, spreads = np.concatenate(([-np.inf], sums[order], [np.inf])), np.concatenate(([0], spreads[order], [0]))
    order = np.concatenate(([0], order, [0]))
    own_sums, own_spreads = _profile(vectors)
    high = np.searchsorted(sums, own_sums)
    low = high - 1
    best, at = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), dtype=np.int64)
    live = np.arange(len(vectors))
    while len(live):
        down, up = own_sums[live] - sums[low[live]], sums[high[live]] - own_sums[live]
        lower = down <= up
        place, apart = np.where(lower, low[live], high[live]), np.minimum(down, up) ** 2
        limit = best[live] * float(vectors.shape[1])
        going = apart * (1 - _MARGIN) <= limit
        going &= np.isfinite(apart)
        live, place, apart, lower, limit = live[going], place[going], apart[going], lower[going], limit[going]
        unlike = np.abs(own_spreads[live] - spreads[place]) - _MARGIN * (own_spreads[live] + spreads[place])
        close = (apart + np.maximum(unlike, 0) ** 2) * (1 - _MARGIN) <= limit
        near, number = live[close], order[place[close]]
        gaps = vectors[near] - centroids[number]
        found = (gaps * gaps).sum(axis=1)
        better = (found < best[near]) | ((found == best[near]) & (number < at[near]))
        best[near[better]], at[near[better]] = found[better], number[better]
        low[live[lower]] -= 1
        high[live[~lower]] += 1
    return at, best


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the mean of its vectors, rounded down; those without vectors stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                found = matrix(batch.column(0))
                sums += group_sums(nearest(found, centroids)[0], found, len(centroids))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), lists(sums[used], pa.int64())], ["cluster", "sums"])

    totals = rows.select("v").mapInArrow(run, "cluster int, sums array<long>").groupBy("cluster").agg(
        *[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(centroids.shape[1] + 1)])
    found = centroids.copy()
    for cluster, n, *sums in totals.collect():
        found[cluster] = [int(x) // int(n) for x in sums]
    return found


def cluster(vectors: DataFrame, order: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            dimension: int = DIMENSION, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(row, cluster, distance) per vector, and the centroids by cluster number.

    ``row`` holds the columns beside the vector and ``distance`` the squared distance
    from the centroid. Centroids start as the vectors whose identifiers (column ``id``)
    come first in ``order``.
    """
    others = F.struct(*[vectors[f"`{c}`"].alias(c) for c in vectors.columns if c != vector_col])
    column = vectors[f"`{vector_col}`"]
    rows = materialize(vectors.where(usable(column) & (F.size(column) == dimension)).select(
        others.alias("row"), vectors[f"`{id_col}`"].alias("id"), whole(column).alias("v")), "vectors")
    centroids = seeds(rows, order, clusters)
    if not len(centroids):
        centroids = np.zeros((1, dimension), dtype=np.int64)
    for _ in range(rounds):
        centroids = _means(rows, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, v in (batch.columns for batch in batches if batch.num_rows):
            at, far = nearest(matrix(v), centroids)
            yield pa.RecordBatch.from_arrays([row, pa.array(at, pa.int32()), pa.array(far, pa.int64())],
                                             ["row", "cluster", "distance"])

    schema = T.StructType([rows.schema["row"], T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    return materialize(rows.select("row", "v").mapInArrow(run, schema), "clusters"), centroids


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, the inertia of the cluster and of all, and a digest of the centroid."""
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("id").cast("string")).cast("binary"), 256)
    found, centroids = cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), order)
    sums = {r.cluster: r.s for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(k, sums.get(k), sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for k, c in enumerate(centroids.tolist())]
    # One row per cluster, so this table is small whatever the number of vectors.
    clusters = F.broadcast(spark.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return found.select("row.vec_id", "cluster", "distance").join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
