"""Clusters of vectors around centroids, found by exact integer distances.

Each vector looks for its nearest centroid by Orchard's search: it walks the
list of centroids sorted by distance from its current one, moves to the list of
any closer centroid it meets, and stops at the first one more than twice as far
from the current centroid as the vector itself, since no later one can be
closer. Only sums and counts of whole clusters leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored

#: Components are held to this range, so that four times any squared distance over 64 of them fits in a long.
LARGEST = (1 << 26) - 1


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and values: floor(``scale`` * x) of every component x, for the vectors with
    exactly ``size`` components, none of them null or non-finite."""
    x = F.col("embedding")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    values = F.transform(x, lambda v: F.least(F.greatest(F.floor(scale * v.cast("double")), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    return vectors.filter((F.size(x) == size) & ~broken).select("vec_id", values.alias("values"))


def first_centroids(vectors: DataFrame, k: int, seed: int = 1) -> np.ndarray:
    """The ``k`` vectors whose "seed:vec_id" has the smallest SHA-256, in that order; fewer if there are fewer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "values").limit(k).collect()
    return np.array([r["values"] for r in chosen], dtype=np.int64)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller number) and the squared distance.

    All vectors take one step of their search at a time, side by side.
    """
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    best, place = np.zeros(len(vectors), dtype=np.int64), np.zeros(len(vectors), dtype=np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), dtype=bool)
    visited[:, 0] = True
    searching = np.arange(len(vectors))
    while len(searching):
        now = best[searching]
        other = lists[now, place[searching]]
        near = between[now, other] <= 4 * distance[searching]  # of squares: at most twice as far
        searching, other = searching[near], other[near]
        place[searching] += 1
        new = ~visited[searching, other]
        who, other = searching[new], other[new]
        visited[who, other] = True
        found = ((vectors[who] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[who]) | ((found == distance[who]) & (other < best[who]))
        who = who[closer]
        best[who], distance[who], place[who] = other[closer], found[closer], 0
        searching = searching[place[searching] < len(centroids)]
    return best, distance


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("values").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid that has vectors, replaced by the floor of their componentwise mean."""
    k, size = centroids.shape

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                best, _ = nearest_centroids(rows, centroids)
                order = np.argsort(best, kind="stable")
                own, first = np.unique(best[order], return_index=True)
                sums[own] += np.add.reduceat(rows[order], first, axis=0)
                counts += np.bincount(best, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "n": counts, "sums": sums.tolist()},
                                         schema=pa.schema([("cluster", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = vectors.select("values").mapInArrow(apply, "cluster bigint, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    moved = centroids.copy()
    for row in totals.filter("n > 0").collect():  # one row per centroid
        moved[row["cluster"]] = [s // row["n"] for s in row["sums"]]
    return moved


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of moving them.

    Returns two tables: vec_id, cluster and (squared) distance of every vector;
    and cluster, centroid and inertia (summed distance) of every cluster that has
    vectors. Vectors take part as :func:`whole_vectors` gives them: null vectors
    and those of another size or with null or non-finite components are left
    out. Repeated rows count each time; rows without vec_id are assigned, but
    start a centroid only where other vectors are too few.
    """
    spark = vectors.sparkSession
    vectors = stored(whole_vectors(vectors, size, scale))
    centroids = first_centroids(vectors, k)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance = nearest_centroids(_matrix(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInArrow(apply, f"vec_id {id_type}, cluster int, distance bigint"))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    centres = [(c, centroids[c].tolist(), total) for c, total in sorted(inertia.items())]
    return assigned, spark.createDataFrame(centres, "cluster int, centroid array<bigint>, inertia bigint")
