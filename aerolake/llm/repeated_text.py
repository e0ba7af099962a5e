"""Removing passages that occur more than once in a corpus.

A window of consecutive words is repeated if the same words in the same order
also start anywhere else. Comparing all windows of all texts would move many
times the corpus, so a count-min sketch first rules out nearly all that occur
once. Every window is counted under its anchor, the run of ``ANCHOR`` words in
it with the least hash: equal windows have equal anchors, so an anchor's count
is never below a window's, and neighbouring windows mostly share one. Windows
that the merged sketch can't rule out are then grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.llm.words import join_texts, mix, run_hashes, span_hashes, text_chunks, word_bounds

ANCHOR = 8
SKETCH_ROWS, SLICES = 2, 128


def _extremes(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest (``pick``) of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def _windows(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For every window its text, its first word in the text and among all ``texts``, and its anchor; then
    the anchors of all places that have one, and all word hashes."""
    data, text_starts = join_texts(texts)
    starts, ends = word_bounds(data)
    words = span_hashes(data, starts, ends)
    text = np.searchsorted(text_starts, starts, side="right") - 1
    first_word = np.searchsorted(text, np.arange(len(texts)))
    empty = np.empty(0, dtype=np.int64)
    if len(words) < length:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64), words
    grams = run_hashes(words, ANCHOR)
    span = length - ANCHOR + 1
    least = _extremes(grams, span, np.minimum)
    inside = text[:len(least)] == text[length - 1:]
    at = np.flatnonzero(inside)
    # A place anchors some window if the greatest of the least values around it is its own.
    around = np.concatenate([np.zeros(span - 1, dtype=np.uint64), np.where(inside, least, 0), np.zeros(span - 1, dtype=np.uint64)])
    anchors = grams[_extremes(around, span, np.maximum) == grams]
    return text[at], at - first_word[text[at]], at, least[at], anchors, words


def _cells(anchors: np.ndarray, width: int) -> np.ndarray:
    """Each anchor's cell in every row of the sketch."""
    return np.stack([(mix(anchors + np.uint64(r)) % np.uint64(width)).astype(np.int64) + r * width for r in range(SKETCH_ROWS)])


def _repeated_cells(docs: DataFrame, length: int, width: int) -> np.ndarray:
    """One bit per cell of the merged sketch: whether it counted at least two anchors."""
    part = width // SLICES

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            cells, counts = np.unique(_cells(np.concatenate([np.empty(0, dtype=np.uint64), *waiting]), width), return_counts=True)
            bounds = np.searchsorted(cells, np.arange(SKETCH_ROWS * SLICES + 1) * part)
            waiting.clear()
            inner, many = (cells % part).astype(np.int32), counts > 1
            return pa.RecordBatch.from_pydict({
                "slice": list(range(SKETCH_ROWS * SLICES)), "cells": [inner[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                "many": [many[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]},
                schema=pa.schema([("slice", pa.int32()), ("cells", pa.binary()), ("many", pa.binary())]))

        for _, texts in text_chunks(batches):
            waiting.append(_windows(texts, length)[4])
            if sum(map(len, waiting)) > 1 << 21:
                yield rows()
        yield rows()

    def merge(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(part, dtype=np.uint8)
        for frame in rows:
            for cells, many in zip(frame["cells"], frame["many"]):
                at = np.frombuffer(cells, dtype=np.int32)
                counts[at] = np.minimum(counts[at] + np.frombuffer(many, dtype=np.uint8) + 1, 2)
        yield pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(counts > 1, bitorder="little").tobytes()]})

    merged = docs.select("text").mapInArrow(sketch, "slice int, cells binary, many binary").groupBy("slice").applyInPandas(
        merge, "slice int, bits binary").toArrow().sort_by("slice")
    return np.frombuffer(b"".join(merged["bits"].to_pylist()) or bytes(SKETCH_ROWS * width // 8), dtype=np.uint8)


def _suspects(docs: DataFrame, length: int, width: int) -> DataFrame:
    """key, start and window (a hash) of every window that the sketch can't rule out."""
    bits = docs.sparkSession.sparkContext.broadcast(_repeated_cells(docs, length, width))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            text, start, place, anchors, _, words = _windows(texts, length)
            cells = _cells(anchors, width)
            left = np.flatnonzero(np.logical_and.reduce(bits.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1))
            if len(left):
                hashes = span_hashes(words, place[left], place[left] + length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(text[left])), pa.array(start[left].astype(np.int32)),
                     pa.array(hashes.view(np.int64))], names=["key", "start", "window"])

    return docs.mapInArrow(apply, "key bigint, start int, window bigint")


def remove_repeated(docs: DataFrame, length: int = 35, width: int = 1 << 26) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_words, n_removed, kept_sha256 and kept (the text left).

    Words are runs of anything but ASCII white space. A word goes if any
    window of ``length`` words around it also starts elsewhere, in the same
    text or another; all windows are judged on the texts as given. The words
    left are joined by single spaces. Null and empty texts keep nothing.

    ``width`` is the number of cells in a row of the sketch. A corpus too
    large for it makes the exact step slower, never the result different.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    suspects = stored(_suspects(keyed.select("key", "text"), length, width))
    repeated = stored(suspects.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window"))
    removed = stored(suspects.join(repeated, "window").groupBy("key").agg(F.collect_set("start").alias("starts")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            words = [t.split() for t in texts]
            gone = [_covered(len(w), s.as_py(), length) for w, s in zip(words, batch.column("starts"))]
            kept = [b" ".join(w if g is None else compress(w, ~g)) for w, g in zip(words, gone)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([0 if g is None else int(g.sum()) for g in gone], pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(removed, "key", "left").select("doc_id", "text", "starts").mapInArrow(
        apply, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_sha256 string, kept string")


def _covered(n: int, starts: list[int] | None, length: int) -> np.ndarray | None:
    """Which of ``n`` words lie in a window that starts at one of ``starts``; None if there are none."""
    if not starts:
        return None
    edges = np.zeros(n + 1, dtype=np.int32)
    edges[starts] += 1
    edges[np.array(starts) + length] -= 1
    return np.cumsum(edges[:-1]) > 0
