"""Exact nearest vectors by inner product, a block of vectors at a time.

Vectors lie in blocks of consecutive ids. For each block the largest and
smallest value of every component are known, and their products with a query's
components sum up to a bound on any score in the block. Groups of queries visit
blocks in order of that bound; a query skips those whose bound is below the
k-th best score it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import stored

BLOCK, SHELF_BLOCKS, QUERY_GROUP = 128, 64, 4096
_EXACT, _EXACT_SINGLE = 2.0 ** 53, 2.0 ** 24


def _whole(vectors: list[list[float]], width: int) -> np.ndarray:
    """floor(256 x) of every component; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = np.floor(256 * np.array(vector, dtype=np.float64))
    return out


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held to the range of a long; as floats where these are exact."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(width, 1)
    if most < _EXACT_SINGLE:
        return queries.astype(np.float32) @ rows.astype(np.float32).T
    if most < _EXACT:
        return queries @ rows.T
    whole = np.vectorize(int, otypes=[object])
    found = whole(queries) @ whole(rows).T if width else np.zeros((len(queries), len(rows)), dtype=object)
    return np.clip(found, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k highest scores of each query among (query, vector, score) columns, ties to the smaller vector id."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    place = np.arange(found.shape[1])
    return found[:, place - np.searchsorted(found[0], found[0]) < k]


def _blocks(vectors: DataFrame, k: int, query_every: int) -> DataFrame:
    """Blocks of consecutive ids with their values; each query row in a block comes with the k-th best
    score it has there, below which nothing can matter to it."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK).to_pylist()
                rows = [r for r, before in zip(part, [last, *(p["vec_id"] for p in part)]) if r["vec_id"] != before]
                last = part[-1]["vec_id"]
                if not rows:
                    continue
                ids = np.array([r["vec_id"] for r in rows], dtype=np.int64)
                values = _whole([r["embedding"] for r in rows], max(len(r["embedding"]) for r in rows))
                asked = np.flatnonzero(ids % query_every == 0)
                scores = _products(values[asked], values)
                queries = [{"id": int(ids[a]), "values": values[a].tobytes(),
                            "floor": int(np.sort(np.delete(s, a))[-k]) if len(ids) > k else -(1 << 63)}
                           for a, s in zip(asked, scores)]
                yield pa.RecordBatch.from_pydict(
                    {"block": [int(ids[0])], "ids": [ids.tobytes()], "rows": [values.tobytes()], "queries": [queries]},
                    schema=pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("rows", pa.binary()), ("queries", pa.list_(
                        pa.struct([("id", pa.int64()), ("values", pa.binary()), ("floor", pa.int64())])))]))

    return vectors.mapInArrow(apply, "block bigint, ids binary, rows binary, "
                                     "queries array<struct<id:bigint,values:binary,floor:bigint>>")


def _search(blocks: list[dict], queries: list[dict], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of each query's best among the blocks, if they reach its floor."""
    ids = [np.frombuffer(b["ids"], dtype=np.int64) for b in blocks]
    rows = [np.frombuffer(b["rows"]).reshape(len(i), -1) for b, i in zip(blocks, ids)]
    asked = [np.frombuffer(q["values"]) for q in queries]
    width = max(map(len, asked))
    asked = np.array([np.pad(q, (0, width - len(q))) for q in asked])
    query_ids, floors = (np.array([q[c] for q in queries], dtype=np.int64) for c in ("id", "floor"))
    up, down = np.maximum(asked, 0), np.minimum(asked, 0)
    bounds = np.empty((len(asked), len(rows)))
    for b, values in enumerate(rows):
        n = min(width, values.shape[1])
        bounds[:, b] = up[:, :n] @ values.max(axis=0)[:n] + down[:, :n] @ values.min(axis=0)[:n]
    bounds += np.abs(bounds) * 1e-12  # covers rounding beyond 2**53
    best, fresh, n_fresh = np.empty((3, 0), dtype=np.int64), [], 0
    order = np.argsort(-bounds.max(axis=0), kind="stable")
    for b in order:
        open_to = np.flatnonzero(bounds[:, b] >= floors)
        if len(open_to):
            scores = _products(asked[open_to], rows[b])
            at, row = np.nonzero(scores >= floors[open_to, None].astype(scores.dtype))
            other = ids[b][row] != query_ids[open_to[at]]
            at, row = at[other], row[other]
            fresh.append(np.array([open_to[at], ids[b][row], scores[at, row].astype(np.int64)]))
            n_fresh += len(at)
        if n_fresh > 4 * len(asked) or b == order[-1]:
            best, fresh, n_fresh = _best(np.concatenate([best, *fresh], axis=1), k), [], 0
            full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
            last = np.searchsorted(best[0], full, side="right") - 1
            floors[full] = np.maximum(floors[full], best[2][last])
    return query_ids[best[0]], best[1], best[2]


def nearest(vectors: DataFrame, k: int = 5, query_every: int = 50) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` best other vectors for every ``query_every``-th id.

    ``vectors`` has vec_id and embedding. Components count as floor(256 x);
    the score is their integer inner product, ties going to the smaller
    vec_id. Rows without an id, and vectors that are null or hold a null or
    non-finite component, take no part. A repeated vec_id counts once, with
    the smallest of its vectors. Shorter vectors are filled up with zeros.

    Groups of queries meet shelves of blocks, so no task holds more than one
    of each, whatever the size of the table.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
        "vec_id is not null and embedding is not null and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    blocks = stored(_blocks(usable.repartitionByRange("vec_id").sortWithinPartitions("vec_id", "embedding"), k, query_every))
    n_blocks, n_queries = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("queries")), F.lit(0))).first()
    shelves, groups = 1 + n_blocks // SHELF_BLOCKS, 1 + n_queries // QUERY_GROUP
    shelved = (blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(shelves)).alias("shelf"))
               .agg(F.collect_list(F.struct("ids", "rows")).alias("blocks"))
               .withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = (blocks.select(F.explode("queries").alias("query"))
             .groupBy(F.pmod(F.xxhash64("query.id"), F.lit(groups)).cast("int").alias("query_group"))
             .agg(F.collect_list("query").alias("queries"))
             .withColumn("shelf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long")))))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in _search(row["blocks"], row["queries"], k)],
                                                 names=["query_id", "vec_id", "score"])

    # Both sides repeat their rows, so a broadcast would hold many copies of the queries in one place.
    found = shelved.join(asked.hint("merge"), ["shelf", "query_group"]).select("blocks", "queries").mapInArrow(
        apply, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
