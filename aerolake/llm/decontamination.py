"""Finding benchmark items inside documents.

Windows about as long as each benchmark item slide over every document. Those
with too many shingles that no item has can't hold a copy and are ruled out by
counting; the others are summarised by SimHash. Windows whose fingerprint is
close to one of an item's are then compared with the item itself, shingle by
shingle.

Windows are taken at every few words only. So that an item is met wherever it
starts, the item is fingerprinted at each offset between two such windows; an
exact copy thus always gives an equal fingerprint. How close a fingerprint must
be follows from the similarity asked for.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import LOWER, PUNCTUATION, join_texts, run_hashes, span_hashes, text_chunks, word_bounds

BITS = 64
#: Shingles in the largest window; longer items are held against it part by part, then verified whole.
MOST = 255
#: Standard deviations that a copy's fingerprint may lie beyond its expected distance.
MARGIN = 4


@dataclass
class _Windows:
    """Fingerprints of all items that windows of one size are held against.

    A copy's window has at most ``foreign`` shingles that its item lacks, and
    its fingerprint differs in at most ``radius`` bits.
    """
    stride: int
    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    foreign: int
    radius: int


@dataclass
class _Items:
    ids: list = field(default_factory=list)
    shingles: list[np.ndarray] = field(default_factory=list)
    distinct: list[frozenset[int]] = field(default_factory=list)
    windows: dict[tuple[int, int], _Windows] = field(default_factory=dict)
    known: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.uint64))
    longest: int = 0


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, start and end of every word, case and punctuation ignored."""
    data, text_starts = join_texts(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, PUNCTUATION)
    return (span_hashes(data, starts, ends), np.searchsorted(text_starts, starts, side="right") - 1,
            starts, ends)


def _votes(shingles: np.ndarray) -> np.ndarray:
    """Running counts of the shingles that have each fingerprint bit.

    A count takes one byte, eight to an integer. Counts carry into each other
    over a whole text, but the difference of two rows at most ``MOST``
    shingles apart is exact.
    """
    bits = np.unpackbits(shingles.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.zeros((len(shingles) + 1, 8), dtype=np.uint64)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums


def _prints(votes: np.ndarray, size: int, stride: int) -> np.ndarray:
    """Fingerprint of every ``stride``-th window of ``size`` shingles: the bits set in over half of them."""
    counts = votes[size::stride] - votes[:len(votes) - size:stride]
    return np.packbits(counts.view(np.uint8).ravel() > size // 2).view(np.uint64)


def _window_size(shingles: int) -> tuple[int, int]:
    """Window size and stride for an item: steps of a fifth, so that few sizes serve all items,
    and every place of the item holds a whole window."""
    size = step = 1
    while (following := size + step) + max(1, following // 5) - 1 <= shingles and following <= MOST:
        size, step = following, max(1, following // 5)
    return size, step


def _radius(share: float) -> int:
    """Bits in which fingerprints may differ when ``share`` of the shingles do: SimHash differs in each
    bit with a chance that grows with the angle between the two bags of shingles."""
    chance = math.acos(max(0.0, 1 - share)) / math.pi
    return math.ceil(BITS * chance + MARGIN * math.sqrt(BITS * chance * (1 - chance)))


def _index(ids: list, texts: list[bytes], shingle: int, threshold: float) -> _Items:
    items, found, foreign = _Items(), defaultdict(list), defaultdict(float)
    for item_id, text in zip(ids, texts):
        words = _word_hashes([text])[0]
        if not len(words):
            continue
        length = min(shingle, len(words))
        runs = run_hashes(words, length)
        size, stride = _window_size(len(runs))
        prints = _prints(_votes(runs), size, 1)
        # A copy lacks at most this many of the item's shingles, and one of the parts has no more than its share of them.
        parts = range(0, len(prints) - stride + 1, size)
        foreign[length, size, stride] = max(foreign[length, size, stride], (1 - threshold) * len(runs) / len(parts))
        for offset in (part + i for part in parts for i in range(stride)):
            found[length, size, stride].append((prints[offset], len(items.ids), offset))
        items.ids.append(item_id)
        items.shingles.append(runs)
        items.distinct.append(frozenset(runs.tolist()))
    for (length, size, stride), rows in found.items():
        prints, item, offset = (np.array(x) for x in zip(*rows))
        most = foreign[length, size, stride]
        items.windows[length, size] = _Windows(stride, prints.astype(np.uint64), item, offset, math.floor(most + 1e-9),
                                               _radius(most / size))
    if items.ids:
        items.known = np.unique(np.concatenate(items.shingles))
        items.longest = max(map(len, items.shingles))
    return items


def _similarity(item: np.ndarray, window: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles, each shingle weighing as often as it occurs."""
    a, b = Counter(item.tolist()), Counter(window.tolist())
    shared = (a & b).total()
    return shared / (len(item) + len(window) - shared)


def _is_known(shingles: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each shingle occurs in any item; the first bits of the hashes rule out most."""
    first_bits = np.zeros(1 << 20, dtype=bool)
    first_bits[known >> np.uint64(44)] = True
    found = first_bits[shingles >> np.uint64(44)]
    maybe = np.flatnonzero(found)
    found[maybe] = known[np.minimum(np.searchsorted(known, shingles[maybe]), len(known) - 1)] == shingles[maybe]
    return found


def _search(texts: list[bytes], items: _Items, threshold: float) -> dict[tuple[int, int], tuple]:
    """(text, item) -> (similarity, first byte, last byte) of the item's most similar place in the text."""
    words, text, starts, ends = _word_hashes(texts)
    best: dict[tuple[int, int], tuple] = {}
    for length in {length for length, _ in items.windows}:
        shingles = run_hashes(words, length)
        # Copies cut off at the first or last text's edge are met by windows that reach beyond it.
        beyond = np.zeros(items.longest, dtype=np.uint64)
        padded = np.concatenate([beyond, shingles, beyond])
        known = np.concatenate([[0], np.cumsum(_is_known(padded, items.known))])
        votes = None
        for (own, size), windows in items.windows.items():
            if own != length:
                continue
            close = np.flatnonzero(known[size::windows.stride] - known[:len(known) - size:windows.stride] >= size - windows.foreign)
            if not len(close):
                continue
            votes = _votes(padded) if votes is None else votes
            prints = _prints(votes, size, windows.stride)[close]
            places = set()
            for at, one in zip((close * windows.stride).tolist(), prints):
                held = padded[at:at + size].tolist()
                near = np.flatnonzero(np.bitwise_count(windows.prints ^ one) <= windows.radius)
                shared = {item for item in set(windows.item[near].tolist())
                          if sum(map(items.distinct[item].__contains__, held)) >= size - windows.foreign}
                places.update((item, at - offset - len(beyond)) for item, offset in zip(
                    windows.item[near].tolist(), windows.offset[near].tolist()) if item in shared)
            for item, place in places:
                wanted = items.shingles[item]
                middle = text[min(max(place + len(wanted) // 2, 0), len(text) - 1)]
                first = max(place, int(np.searchsorted(text, middle)))
                last = min(place + len(wanted), int(np.searchsorted(text, middle, side="right")) - length + 1)
                if last <= first:
                    continue
                similar = _similarity(wanted, shingles[first:last])
                found = (similar, -int(starts[first]), int(ends[last + length - 2]))
                if similar >= threshold and found > best.get((int(middle), item), (0,)):
                    best[int(middle), item] = found
    return {key: (similar, -first, last) for key, (similar, first, last) in best.items()}


def find_items(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8,
               pass_bytes: int = 4_000_000) -> DataFrame:
    """doc_id, item_id, similarity, start and end of every benchmark item found in a document.

    An item is found where its bag of ``shingle``-word shingles and that of an
    equally long part of the document have a Jaccard similarity of at least
    ``threshold``; case and punctuation don't matter, and shorter items are
    one shingle. Each pair is reported once, with its most similar place in
    code points, end exclusive. Exact copies are always found; an edited copy
    is missed only if its fingerprint lies ``MARGIN`` standard deviations
    beyond what its edits lead to.

    The benchmark (item_id, text) is sent to the executors in portions of
    about ``pass_bytes``, each held against all documents. Items without words
    and null or empty texts are never found.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + size // pass_bytes
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, similarity double, start bigint, end bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for portion in range(portions):
        rows = (benchmark.select("item_id", "text").distinct()
                .filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).toArrow())
        items = _index(rows["item_id"].to_pylist(), [(t or "").encode() for t in rows["text"].to_pylist()], shingle, threshold)
        shared = docs.sparkSession.sparkContext.broadcast(items)
        item_ids = rows.schema.field("item_id").type

        def apply(batches: Iterator[pa.RecordBatch], shared=shared, item_ids=item_ids) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_chunks(batches):
                hits = _search(texts, shared.value, threshold)
                if not hits:
                    continue
                text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
                place = lambda d, at: len(texts[d][:at - text_starts[d]].decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([d for d, _ in hits])),
                     pa.array([shared.value.ids[i] for _, i in hits], item_ids),
                     pa.array([s for s, _, _ in hits.values()]),
                     pa.array([place(d, a) for (d, _), (_, a, _) in hits.items()]),
                     pa.array([place(d, b) for (d, _), (_, _, b) in hits.items()])],
                    names=["doc_id", "item_id", "similarity", "start", "end"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(apply, schema))
    return found


def drop_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was ``found``; rows without doc_id stay."""
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")
