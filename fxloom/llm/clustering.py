"""Centroid clustering of embeddings, exact, with few distance computations.

Vectors are turned into whole numbers, so distances, sums and means are exact
and do not depend on how Spark splits the rows.

A vector remembers how far its own centroid and the second nearest one were when
they were last evaluated, and in which round.  All earlier centroids are kept.
Since then a centroid has moved by the norm of its total displacement, which is
shorter than the sum of its steps; the two remembered distances are loosened
by that much.  If the own centroid is still nearer for certain, the vector
stays.  Otherwise its own distance is computed, and if that does not settle it,
the distances to all centroids are.

Every round writes its state into the shared folder.  Centroids move by what
the vectors that changed sides add and take away, so only those are summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.texts import stored
from fxloom.sources.tables import read_table

CENTROIDS = 16
ROUNDS = 3
COMPONENTS = 64
STEPS_PER_UNIT = 64
LARGEST_STEP = 1 << 20  # squared distances of 64 such components are exact in double precision

STATE = ("id long, items array<int>, cluster int, previous int, near double, near_round int, "
         "far double, far_round int, scans int, distance long")


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """id and items (whole numbers) of the vectors (vec_id, embedding) that can be clustered.

    Left out are null vectors, those of another length, and those with a component that is
    null, not finite or beyond LARGEST_STEP steps."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_STEP / STEPS_PER_UNIT))
    return vectors.where((F.size("embedding") == components) & usable).select(
        F.col("vec_id").cast("long").alias("id"), steps.cast("array<int>").alias("items"))


def first_centroids(whole: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id has the smallest hashes; rows without an id are never chosen."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = whole.where("id is not null").orderBy(order, "items").limit(count).collect()
    return np.array([row["items"] for row in rows], np.int64)


def squared_distances(items: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    a, b = items.astype(np.float64), centroids.astype(np.float64)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def assigned(state: DataFrame, history: np.ndarray, last: bool) -> DataFrame:
    """The state with every vector at the nearest centroid of history[-1]; ties go to the smaller number.

    `last` also gives the exact distance to it."""
    now, centroids = len(history) - 1, history[-1]
    moved = np.sqrt(((history - centroids) ** 2).sum(axis=2))  # by round and centroid, since then
    others = np.stack([np.delete(moved, i, axis=1).max(axis=1, initial=0) for i in range(len(centroids))], axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {name: batch.column(name) for name in batch.schema.names}
            items = rows["items"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            cluster, near, near_round, far, far_round, scans = (rows[name].to_numpy(zero_copy_only=False).copy() for name in
                                                               ("cluster", "near", "near_round", "far", "far_round", "scans"))
            previous = cluster.copy()

            def unsure() -> np.ndarray:
                apart = far - others[far_round, cluster]
                return near + moved[near_round, cluster] >= apart - 1e-9 * np.abs(far)

            check = np.arange(len(items)) if last else np.flatnonzero(unsure())
            gap = items[check] - centroids[cluster[check]]
            near[check], near_round[check] = np.sqrt((gap * gap).sum(axis=1)), now
            scan = np.flatnonzero(unsure() | (previous < 0))
            if len(scan):
                squares = squared_distances(items[scan], centroids)
                cluster[scan] = squares.argmin(axis=1)
                ordered = np.sqrt(np.partition(squares, min(1, len(centroids) - 1), axis=1))
                near[scan], near_round[scan] = ordered[:, 0], now
                far[scan], far_round[scan] = ordered[:, 1] if len(centroids) > 1 else 1e300, now
                scans[scan] += 1
            rows |= {name: pa.array(value) for name, value in
                     (("cluster", cluster), ("previous", previous), ("near", near), ("near_round", near_round), ("far", far),
                      ("far_round", far_round), ("scans", scans), ("distance", np.rint(near * near).astype(np.int64)))}
            yield pa.RecordBatch.from_pydict(rows, schema=batch.schema)
    return state.mapInArrow(assign, STATE)


def _changes(state: DataFrame, centroids: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """By how much every cluster's number of vectors and their sums changed."""
    sides = F.explode(F.array(F.struct(F.col("cluster").alias("at"), F.lit(1).alias("sign")),
                              F.struct(F.col("previous").alias("at"), F.lit(-1).alias("sign"))))
    moved = state.where("cluster != previous").select("items", sides.alias("side")).where("side.at >= 0")
    sums = [F.sum(F.col("items")[i].cast("long") * F.col("side.sign")) for i in range(components)]
    counts, totals = np.zeros(centroids, np.int64), np.zeros((centroids, components), np.int64)
    for row in moved.groupBy("side.at").agg(F.sum("side.sign"), *sums).collect():  # one row per centroid
        counts[row[0]], totals[row[0]] = row[1], row[2:]
    return counts, totals


def cluster_vectors(spark: SparkSession, vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Members (id, cluster, distance, scans) and centroids (cluster, items, cluster_inertia, inertia).

    `distance` is squared, `inertia` its sum over all members, and `scans` tells how often
    a vector was compared with every centroid.  An empty centroid stays where it was.
    Rows that repeat an id count each for itself.  Fewer usable vectors than `centroids` give as
    many centroids; none gives two empty tables.  Columns other than vec_id and embedding are ignored."""
    whole = stored(spark, whole_vectors(vectors, components), "vectors")
    found = first_centroids(whole, centroids, seed)
    known = "cluster int, items array<long>, cluster_inertia long, inertia long"
    blank = {"cluster": "-1", "previous": "-1", "near": "0D", "near_round": "0", "far": "0D", "far_round": "0",
             "scans": "0", "distance": "0L"}
    state = whole.select("*", *[F.expr(value).alias(name) for name, value in blank.items()])
    if not len(found):
        return state.select("id", "cluster", "distance", "scans").limit(0), spark.createDataFrame([], known)
    history = found[None]
    counts, totals = np.zeros(len(found), np.int64), np.zeros(found.shape, np.int64)
    for done in range(rounds + 1):
        state = stored(spark, assigned(state, history, done == rounds), "clusters")
        if done < rounds:
            more, added = _changes(state, *found.shape)
            counts, totals = counts + more, totals + added
            means = np.where(counts[:, None] > 0, totals // np.maximum(counts, 1)[:, None], history[-1])
            history = np.concatenate([history, means[None]])
    sums = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    rows = [(i, items.tolist(), sums.get(i, 0), sum(sums.values())) for i, items in enumerate(history[-1])]
    return state.select("id", "cluster", "distance", "scans"), spark.createDataFrame(rows, known)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, with the inertia and a digest of its centroid."""
    members, centres = cluster_vectors(spark, read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("items").cast("array<string>"), ","), 256)
    return members.join(F.broadcast(centres), "cluster").select(  # as many rows as centroids
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        digest.alias("centroid_sha256"), "scans")
