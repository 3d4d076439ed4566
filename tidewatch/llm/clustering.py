"""Clustering of whole-number vectors around centroids, without looking at most vectors in most rounds.

Vectors are kept in an *anchor* table with their cluster and ``margin``: how much farther the second
nearest centroid is than the nearest. Centroids then move, and a vector can only change its cluster if
its margin is below what the moves can take from it:

* its own centroid comes no more than the length of its move farther away;
* another centroid comes nearer by less than the length of its move, unless it moves straight at the
  vector. All vectors of a cluster lie in a sphere around the anchored centroid. In the plane of that
  centre and the other centroid's old and new place, the angle between the move and the sphere bounds
  the loss for the whole cluster (see ``greatest_approach``).

The rest of a cluster is certain. As the table is sorted by cluster and margin, the bound is a filter that
the scan itself applies: only ambiguous vectors are read, and compared with every centroid. What they
change is added to the anchored sums. The anchor is renewed after 1, 2, 4, ... rounds, when centroids
have settled more. All distances and means are exact whole numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import stage_table

#: Components stay below this, so that a squared distance of 64 of them fits 64 bits.
LARGEST = 1 << 27
_SUMS = "cluster int, at int, total long"


def whole_vectors(rows: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the vector in ``column`` times ``scale``, each component rounded down.

    Only vectors of exactly ``size`` components are kept, all of them finite and, once scaled, smaller
    than ``LARGEST``. Null vectors and vectors with nulls are left out; repeated rows stay.
    """
    scaled = F.transform(F.col(column), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(column), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return rows.where((F.size(column) == size) & fits).select("vec_id", scaled.cast("array<int>").alias("v"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The ``count`` vectors whose ids hash lowest with ``seed``, in the order of their hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [list(r["v"]) for r in vectors.orderBy(order, "v").limit(count).select("v").collect()]


def greatest_approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """The most by which a point moving from ``old`` to ``new`` can come nearer to anything in a sphere.

    For a place x with distances p and q to the old and new point and m their middle,
    p - q = 2 move (x - m) cos / (p + q) <= move cos, as p + q is at least twice the distance of x and m;
    cos is that of the angle between the move and the line from m to x. The sphere is seen from m under
    the angle asin(radius / distance) on either side of its centre, which bounds that angle from below.
    """
    move = float(np.linalg.norm(new - old))
    line = centre - (old + new) / 2
    far = float(np.linalg.norm(line))
    if not move or radius >= far:
        return move
    angle = math.acos(max(-1.0, min(1.0, float(line @ (new - old)) / (far * move))))
    return move * max(0.0, math.cos(max(0.0, angle - math.asin(radius / far))))


def lost_margins(anchored: np.ndarray, moved: np.ndarray, radii: list[float]) -> list[float]:
    """For each cluster the margin up to which its vectors may have changed cluster."""
    return [float(np.linalg.norm(moved[a] - anchored[a]))
            + max([greatest_approach(anchored[a], radii[a], anchored[j], moved[j])
                   for j in range(len(moved)) if j != a], default=0.0)
            + 1e-5 for a in range(len(moved))]  # the last is far more than rounding can add


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _assign(centroids: np.ndarray):
    """Rows of the anchor table from ``vec_id, v``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _squares(_matrix(batch.column("v"), centroids.shape[1]), centroids)
            nearest = far.argmin(axis=1)  # the first of equal ones
            two = np.sqrt(np.sort(far, axis=1)[:, :2].astype(float))
            margin = two[:, 1] - two[:, 0] if len(centroids) > 1 else np.full(len(far), np.inf)
            yield pa.record_batch([batch.column("vec_id"), batch.column("v"), pa.array(nearest.astype(np.int32)),
                                   pa.array(far[np.arange(len(far)), nearest]), pa.array(margin)],
                                  names=["vec_id", "v", "cluster", "distance", "margin"])
    return run


def _changes(centroids: np.ndarray | None, count: int, size: int):
    """What vectors add to the sums of clusters, with the number of vectors last (``at = size``).

    Without ``centroids`` every vector joins the cluster that it has; with them, vectors that are
    nearer to another one than their own leave the old cluster and join the new.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, size + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("v"), size)
            vectors = np.column_stack([vectors, np.ones(len(vectors), np.int64)])
            old = batch.column("cluster").to_numpy()
            new = old if centroids is None else _squares(vectors[:, :-1], centroids).argmin(axis=1)
            for k in range(count):
                total[k] += vectors[(new == k) & ((old != k) | (centroids is None))].sum(axis=0)
                total[k] -= vectors[(old == k) & (new != k)].sum(axis=0)
        cluster, at = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster.astype(np.int32)), pa.array(at.astype(np.int32)),
                               pa.array(total[cluster, at])], names=["cluster", "at", "total"])
    return run


def _sums(rows: DataFrame, centroids: np.ndarray | None, count: int, size: int) -> list[list[int]]:
    """Sums of components and numbers of vectors by cluster, or their changes, as Python's integers."""
    out = [[0] * (size + 1) for _ in range(count)]
    parts = rows.select("v", "cluster").mapInArrow(_changes(centroids, count, size), _SUMS)
    for r in parts.groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect():
        out[r["cluster"]][r["at"]] = r["total"]
    return out


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """``(vec_id, cluster, distance)`` after ``rounds`` rounds, and the final centroids.

    ``vectors`` has ``vec_id`` and ``v`` (see ``whole_vectors``). A round assigns every vector to its
    nearest centroid, the first of equal ones, and moves each centroid to the mean of its vectors,
    rounded down; a centroid without vectors stays. Then vectors are assigned once more; ``distance`` is
    squared. Without centroids the result is empty.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not centroids:
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), []
    count, size = len(centroids), len(centroids[0])
    table = f"vec_id {kind}, v array<int>, cluster int, distance long, margin double"
    now, anchor, renew = np.array(centroids, np.int64), None, 1
    for step in range(1, rounds + 1):
        if step == renew:
            rows = (vectors if anchor is None else anchor).select("vec_id", "v").mapInArrow(_assign(now), table)
            anchor = stage_table(rows.sortWithinPartitions("cluster", "margin"), "clustering")
            anchored, renew = now, 2 * renew
            sums = held = _sums(anchor, None, count, size)
            reach = {r["cluster"]: r["far"] for r in
                     anchor.groupBy("cluster").agg(F.max("distance").alias("far")).collect()}
            radii = [math.sqrt(reach.get(k, 0)) * (1 + 1e-9) for k in range(count)]
        else:
            ambiguous = F.lit(False)
            for k, most in enumerate(lost_margins(anchored, now, radii)):
                ambiguous |= (F.col("cluster") == k) & (F.col("margin") <= most)
            changes = _sums(anchor.where(ambiguous), now, count, size)
            sums = [[a + b for a, b in zip(*pair)] for pair in zip(held, changes)]
        now = np.array([[x // row[-1] for x in row[:-1]] if row[-1] else list(c) for row, c in zip(sums, now.tolist())],
                       np.int64)
    last = (vectors if anchor is None else anchor).select("vec_id", "v").mapInArrow(_assign(now), table)
    return last.select("vec_id", "cluster", "distance"), now.tolist()


def embedding_clusters(spark, tables_dir: str) -> DataFrame:
    """All ``embeddings`` of 64 components in 8 clusters, with the inertia of each and of all."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding", 64, 1024)
    found, centroids = cluster_vectors(vectors, first_centroids(vectors, 8, 3), 10)
    found = stage_table(found, "clustering")
    names = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids)]
    each = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    each = each.join(F.broadcast(spark.createDataFrame(names, "cluster int, centroid_sha256 string")), "cluster")
    inertia = found.select(F.coalesce(F.sum("distance"), F.lit(0))).scalar()
    return (found.join(F.broadcast(each), "cluster")  # a row for each cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256"))
