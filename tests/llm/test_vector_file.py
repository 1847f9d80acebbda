"""k-means over the vector-approximation file equals a plain version, and reads few whole vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm.vector_file import cluster_vectors, fit_centroids, write_vector_file


def plain_clusters(vectors, start, rounds):
    centroids = np.array(start)
    for _ in range(rounds):
        nearest = ((vectors[:, None] - centroids)**2).sum(axis=2).argmin(axis=1)
        for c in range(len(centroids)):
            if (nearest == c).any():
                centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    distances = ((vectors[:, None] - centroids)**2).sum(axis=2)
    return centroids, distances.argmin(axis=1), distances.min(axis=1)


def table(spark, vectors):
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, cluster string")


@pytest.mark.parametrize("bits", [2, 8])
def test_clusters_equal_plain_k_means(spark, bits):
    draw = np.random.default_rng(4)
    vectors = np.r_[draw.normal(0, 300, (500, 6)).astype(int), np.full((40, 6), 7), draw.integers(0, 2, (60, 6))]
    got, centroids = cluster_vectors(table(spark, vectors).repartition(4), "vec_id", "vector", 6, 5, 6, F.col("vec_id"), bits)
    want, nearest, distances = plain_clusters(vectors, vectors[:5], 6)
    assert centroids == want.tolist()
    assert sorted(map(tuple, got.collect())) == [(i, int(c), int(d)) for i, (c, d) in enumerate(zip(nearest, distances))]


def test_whole_vectors_are_read_where_intervals_overlap(spark):
    draw = np.random.default_rng(5)
    middles = draw.integers(-5000, 5000, (4, 8))
    vectors = middles[np.arange(2000) % 4] + draw.normal(0, 200, (2000, 8)).astype(int)
    _, fetched = fit_centroids(write_vector_file(table(spark, vectors), "vec_id", "vector", 8), vectors[:4].tolist(), 4)
    assert fetched[0] == 2000 and max(fetched[1:]) < 20


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, None), (3, [1, None]), (4, [1]), (None, [5, 5]), (5, [9, 9])]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got, centroids = cluster_vectors(docs, "vec_id", "vector", 2, 8, 3, F.col("vec_id"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, 0), (1, 0, 0), (5, 2, 0)] and len(centroids) == 3
    empty, none = cluster_vectors(docs.limit(0), "vec_id", "vector", 2, 8, 3, F.col("vec_id"))
    assert empty.columns == ["vec_id", "cluster", "distance"] and empty.collect() == [] and none == []
    with pytest.raises(ValueError):
        write_vector_file(spark.createDataFrame([(1, [2**27])], docs.schema), "vec_id", "vector", 1)
