"""Spherical k-means over word sets, deterministic regardless of partitioning.

Spark's k-means samples initial centroids per partition and sums floats. This implementation samples
them from the sets with the smallest hashes and uses fixed-point sums, which are order-independent.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    explode,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_HASH_BUCKETS = 2**16
_INIT_SAMPLE_SIZE = 2000
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 5
_FIXED_POINT_SCALE = 2**16


class _SparsePoints:
    """Word sets as unit vectors in COO format: ``values[n]`` is at ``(rows[n], slots[n])``."""

    def __init__(self, hashed_sets: pa.ListArray, idf: np.ndarray):
        self.count = len(hashed_sets)
        self.slots = hashed_sets.flatten().to_numpy()
        self.rows = np.repeat(np.arange(self.count), hashed_sets.value_lengths())
        values = idf[self.slots]
        self.values = values / np.sqrt(np.bincount(self.rows, values**2))[self.rows]

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per centroid and one column per point."""
        products = (centroid[self.slots] * self.values for centroid in centroids)
        return np.array(
            [np.bincount(self.rows, product, self.count) for product in products]
        )

    def sums(self, centroids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted fixed-point sum of the points nearest to each centroid."""
        assignments = self.cosines(centroids).argmax(axis=0)
        totals = np.zeros(centroids.shape, np.int64)
        weighted_values = (
            np.rint(self.values * _FIXED_POINT_SCALE).astype(np.int64)
            * weights[self.rows]
        )
        np.add.at(totals, (assignments[self.rows], self.slots), weighted_values)
        return totals


def _normalize_rows(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def _init_centroids(
    points: _SparsePoints, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several k-means++ runs on a small sample."""
    rng = np.random.default_rng(seed)

    def run_kmeans() -> np.ndarray:
        centroids = np.zeros((min(k, points.count), _NUM_HASH_BUCKETS))
        max_similarity = np.zeros(points.count)
        for centroid in centroids:
            sampling_weights = weights * (1.000001 - max_similarity) ** 2
            mask = points.rows == rng.choice(
                points.count, p=sampling_weights / sampling_weights.sum()
            )
            centroid[points.slots[mask]] = points.values[mask]
            max_similarity = np.maximum(max_similarity, points.cosines([centroid])[0])
        for _ in range(_MAX_ITERATIONS):
            centroids = _normalize_rows(points.sums(centroids, weights))
        return centroids

    runs = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return max(
        runs, key=lambda centroids: points.cosines(centroids).max(axis=0) @ weights
    )


def _update_centroids(
    hashed_sets: DataFrame, idf: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration over all sets and return the new centroids."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.size, np.int64)
        for buckets, weights in batches:
            totals += (
                _SparsePoints(buckets, idf).sums(centroids, weights.to_numpy()).ravel()
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "amount": totals[totals != 0]}
        )

    sums = (
        hashed_sets.mapInArrow(sum_partition, "cell long, amount long")
        .groupBy("cell")
        .sum("amount")
    )
    return _normalize_rows(
        np.bincount(*sums.toArrow().columns, centroids.size).reshape(centroids.shape)
    )


def cluster_sets(
    df: DataFrame, words_col: str, weight_col: str, output_col: str, k: int, seed: int
) -> DataFrame:
    """Add ``output_col``, the zero-based cluster id of each distinct word set, or null if empty.

    ``df`` is scanned several times, so it should be materialized. Data collected to the driver is
    bounded by ``k`` times the number of hash buckets, plus the initialization sample.
    """
    buckets = array_distinct(
        transform(words_col, lambda word: pmod(F.hash(word), lit(_NUM_HASH_BUCKETS)))
    )
    hashed_sets = df.filter(size(words_col) > 0).select(
        buckets.alias("slots"), weight_col
    )
    sample = (
        hashed_sets.orderBy(xxhash64(lit(seed), "slots"), weight_col)
        .limit(_INIT_SAMPLE_SIZE)
        .toArrow()
    )
    if not len(sample):
        return df.withColumn(output_col, lit(None).cast("int"))
    doc_freqs = (
        hashed_sets.select(explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    idf = np.log(
        (hashed_sets.count() + 1)
        / np.maximum(np.bincount(*doc_freqs.columns, _NUM_HASH_BUCKETS), 1)
    )

    points = _SparsePoints(sample[0].combine_chunks(), idf)
    centroids = _init_centroids(points, sample[1].to_numpy(), k, seed)
    for _ in range(_MAX_ITERATIONS):
        prev_centroids, centroids = centroids, _update_centroids(
            hashed_sets, idf, centroids
        )
        if np.abs(centroids - prev_centroids).max() < 0.01:
            break

    @arrow_udf("int")
    def assign_cluster(batch: pa.Array) -> pa.Array:
        return pa.array(
            _SparsePoints(batch, idf).cosines(centroids).argmax(axis=0), pa.int32()
        )

    return df.withColumn(output_col, when(size(words_col) > 0, assign_cluster(buckets)))
