"""Clusters of embeddings against plain Lloyd rounds in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from fxloom.llm import clustering

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def made_up_vectors(n, size, seed=5):
    """Vectors made up for the test: a few dense groups, repeats and ties."""
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(7, size))
    rows = [(i, [float(np.float32(x)) for x in middles[i % 7] + draw.normal(scale=0.2, size=size)]) for i in range(n)]
    return rows + [(n + i, rows[0][1]) for i in range(n // 3)]


def lloyd(rows, count, rounds):
    """Every vector compared with every centroid in every round."""
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]
    centres = [whole[i] for i in first]
    for turn in range(rounds + 1):
        gaps = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for i, v in whole.items()}
        cluster = {i: g.index(min(g)) for i, g in gaps.items()}
        if turn == rounds:
            return cluster, {i: min(g) for i, g in gaps.items()}, centres
        for k in range(len(centres)):
            members = [whole[i] for i in whole if cluster[i] == k]
            if members:
                centres[k] = [sum(column) // len(members) for column in zip(*members)]


@pytest.mark.parametrize("count, rounds", [(1, 2), (5, 6), (16, 3)])
def test_clusters_equal_full_comparisons(spark, count, rounds):
    rows = made_up_vectors(300, 8)
    odd = [(9001, None), (9002, [0.5] * 7), (9003, [None] + [0.5] * 7), (9004, [float("nan")] * 8), (9005, [float("inf")] * 8),
           (9006, [3e38] * 8), (9007, [])]
    vectors = spark.createDataFrame([(i, v, 0, "x") for i, v in rows + odd], VECTORS).repartition(3)
    members, centres = clustering.cluster_vectors(spark, vectors, count, rounds, components=8)
    cluster, distance, expected = lloyd(rows, count, rounds)
    found = {r.id: r for r in members.collect()}
    assert {i: r.cluster for i, r in found.items()} == cluster
    assert {i: r.distance for i, r in found.items()} == distance
    centres = {r.cluster: r for r in centres.collect()}
    assert [centres[k]["items"] for k in range(count)] == expected
    assert centres[0].inertia == sum(distance.values())
    assert centres[0].cluster_inertia == sum(d for i, d in distance.items() if cluster[i] == 0)
    if rounds == 6:
        assert sum(r.scans for r in found.values()) < len(rows) * rounds  # settled vectors are not compared again


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(None, [1.0, 2.0], 0, ""), (3, [1.0, 2.0], 0, ""), (3, [5.0, 2.0], 0, "")], VECTORS)
    members, centres = clustering.cluster_vectors(spark, vectors, components=2)
    assert members.count() == 3 and centres.count() == 2
    members, centres = clustering.cluster_vectors(spark, vectors.limit(0), components=2)
    assert members.count() == 0 and centres.count() == 0
