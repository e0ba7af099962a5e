"""Near-duplicate documents by SimHash fingerprints.

Every word shingle of a text votes on 64 bits, so texts that share most of
their shingles get fingerprints that differ in few bits. Fingerprints within
``max_bits`` are found by pigeonhole: cut into ``max_bits + 2`` blocks, such a
pair agrees on at least two whole blocks, so rows are joined on each choice of
two blocks and the real distance is checked on what meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.storage import stored
from aerolake.llm.words import text_chunks

BITS = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased, repeats counting each time.

    A bit is set when over half the shingles' XXH64 (seed 42) have it. Fewer
    words than a shingle make one shingle of all of them; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    n = len(words) - shingle + 1
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype="<u8", count=n)
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, 1 << 14):
        part = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long whose bits are the SimHash) of every row; null texts count as empty."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            found = np.fromiter((fingerprint(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {id_type}, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _block_masks(max_bits: int) -> list[int]:
    """A mask for every choice of two among ``max_bits + 2`` blocks of bits."""
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(x | y) for x, y in combinations(blocks, 2)]


def _flips(bits: int) -> list[int]:
    """A mask for every choice of at most ``bits`` bits."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(bits + 1) for chosen in combinations(range(BITS), n)]


def _longs(values: list[int]) -> str:
    return f"array({', '.join(f'{v}L' if v != -(1 << 63) else 'cast(-9223372036854775808 as bigint)' for v in values)})"


def close_pairs(found: DataFrame, max_bits: int = 2, crowd: int = 50) -> DataFrame:
    """Links (a, b: doc_id) that connect all fingerprints at most ``max_bits`` (even) apart.

    ``found`` holds distinct fingerprints, each with one doc_id. Where more
    than ``crowd`` fingerprints meet on a key, listing their pairs would grow
    with the square of the crowd, so those are linked in another exact way:
    two fingerprints are within ``max_bits`` just when some value lies within
    half of that of both. Everything that meets at such a value is chained to
    the smallest doc_id there; no more can meet than there are masks.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    keyed = found.select("fingerprint", "doc_id", F.expr(
        f"posexplode(transform({_longs(_block_masks(max_bits))}, m -> fingerprint & m)) as (block, key)"))
    crowds = stored(keyed.groupBy("block", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > crowd))
    rare = keyed.join(crowds, ["block", "key"], "left_anti")
    x, y = rare.alias("x"), rare.alias("y")
    near = (x.join(y, (F.col("x.block") == F.col("y.block")) & (F.col("x.key") == F.col("y.key"))
                   & (F.col("x.doc_id") < F.col("y.doc_id")))
            .filter(F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits)
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
    crowded = keyed.join(crowds, ["block", "key"], "left_semi").select("fingerprint", "doc_id").distinct()
    meeting = crowded.select("doc_id", F.expr(f"explode(transform({_longs(_flips(max_bits // 2))}, m -> fingerprint ^ m)) as value"))
    chained = meeting.select("doc_id", F.min("doc_id").over(Window.partitionBy("value")).alias("first"))
    return near.unionByName(chained.filter(F.col("first") != F.col("doc_id"))
                            .select(F.col("first").alias("a"), F.col("doc_id").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id reachable over links, itself
    included. Null and empty texts have fingerprint 0 and link like others. A
    row without doc_id starts no group: it gets the component of its
    fingerprint, or null where no row with an id is linked to it.
    """
    found = stored(fingerprints(docs, shingle))
    classes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = connected_components(close_pairs(classes.filter(F.col("doc_id").isNotNull()), max_bits))
    named = stored(classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their group in ``groups`` (of :func:`near_duplicates`),
    once each. Rows without doc_id can't be named by a group and all stay; so do different texts that share such a doc_id."""
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = (docs.join(kept, "doc_id", "left_semi").withColumn("_text_hash", F.xxhash64("text"))
             .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))
    return named.unionByName(docs.filter(F.col("doc_id").isNull()))
