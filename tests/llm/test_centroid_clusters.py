"""Clusters compared with a plain version that measures every distance."""

from hashlib import sha256

import numpy as np
import pytest

from quayside.llm import centroid_clusters


def plain_clusters(rows):
    """{id: (cluster, distance)}, centroids; ``rows`` are (id, whole vector)."""
    vectors = np.array([vector for _, vector in rows], np.int64)
    first = sorted(range(len(rows)), key=lambda i: sha256(f"1:{rows[i][0]}".encode()).hexdigest())[:16]
    centroids = vectors[first].copy()
    for turn in range(4):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        if turn < 3:
            for i in set(nearest.tolist()):
                centroids[i] = vectors[nearest == i].sum(0) // int((nearest == i).sum())
    return {rows[i][0]: (int(nearest[i]), int(distances[i, nearest[i]])) for i in range(len(rows))}, centroids


def test_clusters_equal_a_comparison_with_every_centroid(spark):
    random = np.random.default_rng(4)
    centres = random.normal(0, 1, (9, 64))
    found = [(i, [float(np.float32(x)) for x in centres[i % 9] + random.normal(0, 0.3, 64)]) for i in range(500)]
    found += [(1000 + i, found[0][1]) for i in range(300)]  # one vector many times
    odd = [(2000, None), (2001, [0.5] * 63), (2002, [0.5] * 63 + [float("nan")]), (2003, [None] + [0.5] * 63), (2004, [float("-inf")] * 64), (2005, [])]
    table = spark.createDataFrame(found + odd, "vec_id long, embedding array<double>")
    expected, centroids = plain_clusters([(i, np.floor(64 * np.array(vector)).astype(int).tolist()) for i, vector in found])
    rows = centroid_clusters.cluster_vectors(centroid_clusters.whole_vectors(table)).collect()
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in rows} == expected and len(rows) == 800
    total = sum(distance for _, distance in expected.values())
    for row in rows:
        assert row["inertia"] == total
        assert row["cluster_inertia"] == sum(d for c, d in expected.values() if c == row["cluster"])
        assert row["centroid_sha256"] == sha256(",".join(map(str, centroids[row["cluster"]].tolist())).encode()).hexdigest()


def test_few_equal_and_missing_vectors(spark):
    rows = [(1, [0.1] * 64), (1, [0.1] * 64), (None, [0.1] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(row)[:5] for row in centroid_clusters.cluster_vectors(centroid_clusters.whole_vectors(table)).orderBy("vec_id").collect()] == [
        (None, 0, 0, 0, 0), (1, 0, 0, 0, 0), (1, 0, 0, 0, 0)]
    assert centroid_clusters.cluster_vectors(centroid_clusters.whole_vectors(table.limit(0))).count() == 0


def test_components_too_large_for_exact_distances_fail(spark):
    table = spark.createDataFrame([(1, [3e38] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="component beyond"):
        centroid_clusters.whole_vectors(table).collect()
