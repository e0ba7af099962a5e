"""Passages of a text that repeat one phrase over and over, and texts without the repeats.

A run of period p is a stretch of words in which words p apart are the same.
Periods are looked for an octave at a time: p from P up to 2P - 1, for P = 1, 2,
4 and so on. A run of four periods holds a multiple b of P after which 2P words
in a row match those p further on. So the text is laid out in overlapping tiles,
one around every such b. Hashes rule out tiles in which nothing matches, and the
Z-function of the words from b on gives the reach of every period at once.

A tile sees a run only as far as its own ends. What the tiles find is dealt out
by document and period, and fragments that touch are stitched together. Tiles of
long texts are spread over the cluster before they are solved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.llm.words import join_texts, mix, span_hashes, text_chunks, word_bounds

#: Words of a tile row, and the bytes from which on a text is cut into such rows.
TILE_WORDS, LONG_TEXT = 1 << 16, 1 << 20
REPEATS, LEAST_WORDS = 4, 6
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_FRAGMENT = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("period", pa.int64())])
FRAGMENTS = "array<struct<start:bigint,stop:bigint,period:bigint>>"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def z_function(values: list[int]) -> list[int]:
    """How many values from each place on equal those from the start on (0 at the start itself)."""
    n, reach = len(values), [0] * len(values)
    left = right = 0
    for i in range(1, n):
        size = min(right - i, reach[i - left]) if i < right else 0
        while i + size < n and values[size] == values[i + size]:
            size += 1
        reach[i] = size
        if i + size > right:
            left, right = i, i + size
    return reach


def _solve_tile(values: np.ndarray, b: int, octave: int) -> tuple[int, int, int] | None:
    """(start, stop, period): around ``b``, the places from start to stop match those one period
    later, for the smallest period of the octave that holds for two octaves of words from ``b`` on."""
    reach = z_function(values[b:b + 5 * octave].tolist())
    for period in range(octave, min(2 * octave, len(reach))):
        if reach[period] >= 2 * octave:
            low = max(0, b - octave)
            differ = np.flatnonzero(values[low:b] != values[low + period:b + period])
            return low + int(differ[-1]) + 1 if len(differ) else low, b + reach[period], period
    return None


def _joined(found: np.ndarray) -> np.ndarray:
    """Fragments (start, stop, period) with those of one period that touch made one."""
    found = found[np.lexsort((found[:, 0], found[:, 2]))]
    first = np.append(True, (found[1:, 2] != found[:-1, 2]) | (found[1:, 0] > found[:-1, 1]))[:len(found)]
    at = np.flatnonzero(first)
    last = np.append(at[1:], len(found))[:len(at)] - 1
    return np.column_stack([found[at, 0], found[last, 1], found[at, 2]])


def matches(values: np.ndarray, begin: int, end: int, lowest: int, highest: int) -> np.ndarray:
    """Fragments that the tiles around every multiple of an octave from ``begin`` to ``end`` show, for
    octaves from ``lowest`` to ``highest``.

    A tile inside a stretch of a smaller period holds no run of its own. To know
    those stretches up to their ends, the values around begin and end are searched as well.
    """
    n = len(values)
    up, down = np.full(n + 1, _BASE, dtype=np.uint64), np.full(n + 1, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * np.cumprod(up, dtype=np.uint64)[:n], dtype=np.uint64, out=sums[1:])
    down = np.cumprod(down, dtype=np.uint64)
    known, own, octave = [np.empty((0, 3), dtype=np.int64)], [np.empty((0, 3), dtype=np.int64)], lowest
    while octave <= highest and REPEATS * octave <= n:
        size = 2 * octave
        hashes = (sums[size:] - sums[:-size]) * down[:n - size + 1]
        later = hashes[octave:]
        same = np.repeat(hashes[::octave], octave)[:len(later)] == later
        at = np.unique(np.flatnonzero(same) // octave) * octave
        if len(at) and any(map(len, known)):
            covered = np.zeros(n + 1, dtype=np.int64)
            for found in known:
                np.maximum.at(covered, found[:, 0], found[:, 1] + found[:, 2])
            at = at[np.maximum.accumulate(covered)[at] < at + 3 * octave]
        new = [(b, f) for b in at.tolist() if (f := _solve_tile(values, b, octave))]
        for kept, fragments in ((known, [f for _, f in new]), (own, [f for b, f in new if begin <= b < end])):
            if fragments:
                kept.append(_joined(np.array(fragments, dtype=np.int64)))
        octave *= 2
    return np.concatenate(own)


def _word_values(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Hashes of all words with a value of its own after every text, where each text begins (and the end),
    and the texts with their words joined by one space."""
    data, bounds = join_texts(texts)
    starts, ends = word_bounds(data)
    firsts = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    values = mix(np.arange(1, len(starts) + len(texts) + 1, dtype=np.uint64) << np.uint64(20))
    values[np.arange(len(starts)) + owner] = span_hashes(data, starts, ends)
    plain = [b" ".join(t.split()) for t in texts]  # bytes.split() cuts at the same six characters
    return values, firsts + np.arange(len(firsts)), plain


def _short_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words and fragments, many texts side by side."""
    for batch, texts in text_chunks(batches):
        values, begins, plain = _word_values(texts)
        found = matches(values, 0, len(values), 1, len(values))
        found = found[np.argsort(found[:, 0], kind="stable")]
        owner = np.searchsorted(begins, found[:, 0], side="right") - 1
        found[:, :2] -= begins[owner][:, None]
        parts = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], fields=list(_FRAGMENT))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), parts)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(plain, pa.binary()).view(pa.string()), lists],
                                         names=["doc_id", "text", "fragments"])


def _tiles(size: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """(first word, end, lowest, highest octave) of every tile row of a text: rows grow with their octaves."""
    lowest, highest = 1, max(1, tile // 8)
    while REPEATS * lowest <= size:
        length = max(tile, 8 * highest)
        yield from ((at, min(size, at + length), lowest, highest) for at in range(0, size, length))
        lowest, highest = 2 * highest, 2 * highest


def _long_texts(docs: DataFrame, tile: int) -> DataFrame:
    """row, start, stop and period of the fragments in long texts, tile by tile."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, limit=1):
            values, _, _ = _word_values(texts)
            for first, end, lowest, highest in _tiles(len(values), tile):
                low = max(0, first - highest)
                yield pa.RecordBatch.from_pydict({"row": [batch.column("row")[0].as_py()], "low": [low], "first": [first], "end": [end], "lowest": [lowest],
                                                  "highest": [highest], "words": [values[low:end + 5 * highest].tobytes()]})

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                found = matches(np.frombuffer(t["words"], dtype=np.uint64), t["first"] - t["low"], t["end"] - t["low"], t["lowest"], t["highest"])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), t["row"])), pa.array(found[:, 0] + t["low"]),
                                                  pa.array(found[:, 1] + t["low"]), pa.array(found[:, 2])], names=["row", "start", "stop", "period"])

    rows = docs.select("row", "text").mapInArrow(cut, "row bigint, low bigint, first bigint, end bigint, lowest bigint, highest bigint, words binary")
    return rows.repartition("row", "first", "lowest").mapInArrow(solve, "row bigint, start bigint, stop bigint, period bigint")


def stitch(fragments: DataFrame) -> DataFrame:
    """row and runs (start, length, period; in order of start, then period) from fragments of one row and period.

    A fragment says that the places from start to stop match those one period
    later. A stretch that also has a smaller period is that period's run.
    """
    ordered = Window.partitionBy("row", "period").orderBy("start", "stop")
    before = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (fragments.select("*", before.alias("_before"))
                .select("*", F.count_if(F.col("_before").isNull() | (F.col("start") > F.col("_before"))).over(ordered).alias("_run")))
    whole = numbered.groupBy("row", "period", "_run").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    whole = whole.filter(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period")))
    return (whole.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that lie in a run after its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").cast(pa.binary()), batch.column("runs")):
            words, runs = (text.as_py() or b"").split(), runs.as_py() or []
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            texts.append(b" ".join(w for w, gone in zip(words, np.cumsum(change).tolist()) if not gone))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()).view(pa.string()), batch.column("runs")],
                                         names=["doc_id", "text", "runs"])


def collapse_runs(docs: DataFrame, tile: int = TILE_WORDS, long_text: int = LONG_TEXT) -> DataFrame:
    """doc_id, text and runs of every row of ``docs``.

    ``runs`` lists every stretch of at least four times its smallest period and
    six words, as (start, length, period) in words. ``text`` has the words that
    are in no run, or among the first period of each run they are in, joined
    by one space. Words end at ASCII white space. Null and empty texts give an
    empty text without runs; repeated rows and rows without doc_id are each
    treated alone. Texts of more than ``long_text`` bytes are cut into rows of
    about ``tile`` words (a power of two, 8 or more) before they are searched.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.octet_length("text") > long_text, F.lit(False))
    docs, row = docs.select("doc_id", "text"), F.monotonically_increasing_id()
    found = stored(docs.filter(~is_long).mapInArrow(_short_texts, f"doc_id {id_type}, text string, fragments {FRAGMENTS}").select("*", row.alias("row")))
    spread = stored(docs.filter(is_long).select("*", (-1 - row).alias("row")))
    some = F.size("fragments") > 0
    fragments = found.filter(some).select("row", F.inline("fragments")).unionByName(_long_texts(spread, tile))
    repeating = found.filter(some).select("row", "doc_id", "text").unionByName(spread.select("row", "doc_id", "text"))
    collapsed = repeating.join(stitch(fragments), "row", "left").select("doc_id", "text", "runs").mapInArrow(
        _collapse, f"doc_id {id_type}, text string, runs {RUNS}")
    return (found.filter(~some).select("doc_id", "text", F.lit(None).cast(RUNS).alias("runs")).unionByName(collapsed)
            .select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs")))
