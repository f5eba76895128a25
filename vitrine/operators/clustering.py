"""K-means with cosine similarity over sparse vectors, deterministic under any partitioning.

Spark's built-in k-means samples its initial centroids per partition. This implementation samples
rows by hash and computes centroids from integer sums. Only the initialization sample and the
centroid sums are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, xxhash64

from vitrine.session import register_module_by_value

ITERATIONS = 8
INIT_SAMPLE_ROWS = 1_000
SUM_SCALE = 2**20


class _SparseVectorBatch(NamedTuple):
    """A batch of L2-normalized vectors in coordinate (COO) format: row, feature and value."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def read(cls, vectors: pa.Array) -> Self:
        rows = np.repeat(
            np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy()
        )
        features, values = (column.to_numpy() for column in vectors.flatten().flatten())
        return cls(
            len(vectors),
            rows,
            features,
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )

    def similarities(self, centroid: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, centroid[self.features] * self.values, self.count)

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        return np.argmax(
            [self.similarities(centroid) for centroid in centroids], axis=0
        )

    def total(self, row_mask: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.features, self.values * row_mask[self.rows], num_features
        )


def fit_predict_clusters(
    df: DataFrame, vector_col: str, k: int, num_features: int
) -> Column:
    """Fit k-means on all rows and return an expression for each row's zero-based cluster id.

    Each vector must be a non-empty array of structs holding a feature index below `num_features`
    and a positive value.
    """
    vectors = df.select(vector_col)
    broadcast = df.sparkSession.sparkContext.broadcast
    centroids = _init_centroids(vectors, k, num_features)
    for _ in range(ITERATIONS):
        centroids_bc = broadcast(centroids)
        partial_sums = vectors.mapInArrow(
            partial(_sum_vectors_by_cluster, centroids_bc), "cell bigint, sum bigint"
        )
        flat_indices, sums = partial_sums.groupBy("cell").sum("sum").toArrow().columns
        centroids_bc.destroy()
        new_centroids = _normalize_rows(
            np.bincount(flat_indices, sums, centroids.size).reshape(centroids.shape)
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids

    centroids_bc = broadcast(centroids)

    def assign_clusters(batch: pa.Array) -> pa.Array:
        return pa.array(
            _SparseVectorBatch.read(batch).nearest(centroids_bc.value), pa.int32()
        )

    return arrow_udf(assign_clusters, "int")(vector_col)


def _init_centroids(vectors: DataFrame, k: int, num_features: int) -> np.ndarray:
    """Initialize centroids by grouping a sample of rows around greedily selected exemplars.

    The sample has at most `INIT_SAMPLE_ROWS` distinct rows. Similarity is based on shared
    neighbours, which keeps a cluster together even if its members share few features directly.
    """
    row_hash = xxhash64(*vectors.columns)
    stride = max(
        vectors.agg(approx_count_distinct(row_hash)).first()[0] // INIT_SAMPLE_ROWS, 1
    )
    sample_table = (
        vectors.filter(row_hash % stride == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(INIT_SAMPLE_ROWS)
        .toArrow()
    )
    sample = _SparseVectorBatch.read(sample_table[0].combine_chunks())
    if not sample.count:
        return np.zeros((1, num_features), np.float32)
    cosine_similarity = np.array(
        [
            sample.similarities(sample.total(row, num_features))
            for row in np.eye(sample.count)
        ]
    )
    neighbourhoods = _normalize_rows(cosine_similarity @ cosine_similarity)
    affinity = neighbourhoods @ neighbourhoods.T
    exemplars = []
    best_affinity = np.zeros(sample.count)
    for _ in range(k):
        exemplars.append(np.maximum(affinity, best_affinity).sum(axis=1).argmax())
        best_affinity = np.maximum(best_affinity, affinity[exemplars[-1]])
    assignments = affinity[exemplars].argmax(axis=0)
    cluster_sums = [
        sample.total(assignments == cluster_id, num_features) for cluster_id in range(k)
    ]
    return _normalize_rows(np.array(cluster_sums))


def _sum_vectors_by_cluster(
    centroids_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _SparseVectorBatch.read(batch[0])
        cluster_ids = vectors.nearest(centroids_bc.value)[vectors.rows]
        flat_indices = cluster_ids * centroids_bc.value.shape[1] + vectors.features
        sums = np.bincount(flat_indices, np.rint(vectors.values * SUM_SCALE)).astype(
            np.int64
        )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "sum": sums[sums > 0]})


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


register_module_by_value(__name__)
