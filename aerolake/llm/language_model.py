"""How likely texts are, by a hashed maximum-entropy model and by word counts.

The next token depends on the one before it and on the one before that (a skip
feature). The softmax is factored into classes of classes:
a token is reached by a few choices among 16, fewer for frequent tokens. Every
counted token that occurs twice has a path of its own, so the tree grows with
the vocabulary. Each choice starts from the counts below it, and each feature
adds the weights of the row that the feature and the choice are hashed to; the
number of rows grows with the vocabulary too. Tokens counted once, and those
never counted, share one path and are weighted there by their counts, so that
the probabilities of all tokens sum to one.

Counting, training and scoring are one pass over the texts each. The most
frequent tokens' counts are sent to all tasks, up to a fixed number; the rest
are joined to the texts they occur in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.llm.words import LOWER, join_texts, mix, span_hashes, text_chunks, word_bounds

CHOICES, SLICES = 16, 64
END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class _Vocabulary:
    """Counts of frequent tokens by hash, in order of the hash, and the totals of all tokens.

    ``entries`` numbers the tokens' paths; 0 is the path that all others share. A
    path's steps are ``steps[first:first + length]``, each 16 times a choice's
    number plus what is chosen; ``start`` holds every choice's logits by counts.
    """
    tokens: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    steps: np.ndarray
    start: np.ndarray
    total: int
    distinct: int
    shared_mass: int


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from counting and training: CRC-32 of its id as text, modulo 7, is 2."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text's words, and each token's text."""
    data, text_starts = join_texts(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data)
    text = np.searchsorted(text_starts, starts, side="right") - 1
    after = np.searchsorted(text, np.arange(len(texts)), side="right")
    return np.insert(span_hashes(data, starts, ends), after, END), np.insert(text, after, np.arange(len(texts)))


def _count(docs: DataFrame) -> DataFrame:
    """token (a signed hash) and n of every distinct token."""
    def apply(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
        tokens, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        waiting: list[np.ndarray] = []

        def merge() -> None:
            nonlocal tokens, counts, waiting
            new = [np.unique(w, return_counts=True) for w in [np.concatenate(waiting)]][0] if waiting else (tokens[:0], counts[:0])
            tokens, which = np.unique(np.append(tokens, new[0]), return_inverse=True)
            counts = np.bincount(which, np.append(counts, new[1]), minlength=len(tokens)).astype(np.int64)
            waiting = []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], names=["token", "n"])

        for _, texts in text_chunks(batches):
            waiting.append(_tokens(texts)[0])
            if sum(map(len, waiting)) > most:
                merge()
                if len(tokens) > most:
                    yield rows()
                    tokens, counts = tokens[:0], counts[:0]
        merge()
        yield rows()

    return docs.select("text").mapInArrow(apply, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _paths(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """first, lengths, steps and start (see :class:`_Vocabulary`) of a tree whose leaves have these weights.

    A path's length follows from the logarithm of its weight, less the largest part of a step
    that still leaves every leaf a place. Leaves are placed in order of their lengths.
    """
    order = np.argsort(-weights, kind="stable")
    exact = np.log(weights.sum() / weights[order]) / np.log(CHOICES)
    low, high = 0.0, 1.0
    for _ in range(20):
        less = (low + high) / 2
        fits = (float(CHOICES) ** -np.maximum(np.ceil(exact - less), 1)).sum() <= 1
        low, high = (less, high) if fits else (low, less)
    sizes = np.maximum(np.ceil(exact - low), 1).astype(np.int64)
    width = np.uint64(1) << (64 - 4 * sizes).astype(np.uint64)
    codes = np.cumsum(width) - width
    ends = np.cumsum(sizes)
    leaf = np.repeat(np.arange(len(sizes)), sizes)
    level = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    steps = (codes[leaf] >> (60 - 4 * level).astype(np.uint64)).astype(np.int64)
    choices = 0
    for depth in range(sizes[-1]):
        here = level == depth
        lowest = steps[here].min() // CHOICES
        steps[here] += CHOICES * (choices - lowest)
        choices = steps[here].max() // CHOICES + 1
    with np.errstate(divide="ignore"):
        start = np.log(np.bincount(steps, weights[order][leaf], minlength=choices * CHOICES)).reshape(-1, CHOICES)
    first, lengths = np.empty_like(ends), np.empty_like(sizes)
    first[order], lengths[order] = ends - sizes, sizes
    return first.astype(np.int32), lengths.astype(np.int32), steps.astype(np.int32), start.astype(np.float32)


def _frequent(counts: DataFrame, most: int) -> tuple[_Vocabulary, int]:
    """The vocabulary for all tasks, and the count from which tokens are in it: the least power of
    two that at most ``most`` tokens reach."""
    size = F.floor(F.log2("n")).cast("int")
    sizes = {r[0]: r[1:] for r in counts.groupBy(size).agg(F.count(F.lit(1)), F.sum("n")).collect()}
    limit, reached = 64, 0
    while limit and reached + sizes.get(limit - 1, (0, 0))[0] <= most:
        limit -= 1
        reached += sizes.get(limit, (0, 0))[0]
    table = counts.filter(F.col("n") >= 1 << limit).toArrow() if limit < 63 else counts.limit(0).toArrow()
    tokens, n = table["token"].to_numpy().view(np.uint64), table["n"].to_numpy()
    total, distinct = sum(s[1] for s in sizes.values()), sum(s[0] for s in sizes.values())
    return _vocabulary(tokens, n, total, distinct), 1 << limit


def _vocabulary(tokens: np.ndarray, n: np.ndarray, total: int, distinct: int) -> _Vocabulary:
    by_hash = np.argsort(tokens)
    tokens, n = tokens[by_hash], n[by_hash]
    own = n > 1
    others = total - int(n[own].sum())
    return _Vocabulary(tokens, n, np.where(own, np.cumsum(own), 0).astype(np.int32),
                       *_paths(np.append(max(others, 1), n[own]).astype(np.float64)),
                       total, distinct, others + distinct - int(own.sum()) + 1)


def _look_up(known: _Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count (0 if not among the frequent) and path of every token."""
    distinct, which = np.unique(tokens, return_inverse=True)
    count, entry = np.zeros(len(distinct), dtype=np.int64), np.zeros(len(distinct), dtype=np.int32)
    if len(known.tokens):
        at = np.minimum(np.searchsorted(known.tokens, distinct), len(known.tokens) - 1)
        found = known.tokens[at] == distinct
        count[found], entry[found] = known.counts[at[found]], known.entries[at[found]]
    return count[which], entry[which]


def _features(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token's history: the token before and the one before that."""
    before = np.concatenate([[END], tokens[:-1]])
    skipped = np.where(before == END, END, np.concatenate([[END], before[:-1]]))
    return np.stack([mix(before), mix(skipped + np.uint64(1))])


def _choices(known: _Vocabulary, weights: np.ndarray, entries: np.ndarray,
             features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every choice on the tokens' paths: its token, the rows of its features, what is chosen, and all probabilities."""
    lengths = known.lengths[entries]
    token = np.repeat(np.arange(len(entries)), lengths)
    step = known.steps[np.arange(len(token)) + np.repeat(known.first[entries] - np.cumsum(lengths) + lengths, lengths)]
    choice = step // CHOICES
    hashed = (features.take(token, axis=1) + choice.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    rows = (hashed >> np.uint64(65 - len(weights).bit_length())).astype(np.int64)
    likely = known.start.take(choice, axis=0)
    for row in rows:
        likely += weights.take(row, axis=0)
    likely -= likely.max(axis=1, keepdims=True)
    np.exp(likely, out=likely)
    likely /= likely.sum(axis=1, keepdims=True)
    return token, rows, step % CHOICES, likely


class _Descent:
    """Weights under AdaGrad steps on the likelihood of what was chosen, and how often each row was used."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self.weights, self.rate = weights.copy(), rate
        self.seen, self.uses = np.full(len(weights), 0.01, dtype=np.float32), np.zeros(len(weights), dtype=np.int32)

    def step(self, known: _Vocabulary, entries: np.ndarray, features: np.ndarray) -> None:
        _, rows, chosen, likely = _choices(known, self.weights, entries, features)
        error = -likely
        error[np.arange(len(chosen)), chosen] += 1
        flat = rows.ravel()
        order = np.argsort(flat)
        flat = flat[order]
        first = np.flatnonzero(np.diff(flat, prepend=-1))
        used = flat[first]
        pairs = error.view(np.complex64)  # two values at a time add up faster
        slope = np.add.reduceat(pairs.take(order % len(error), axis=0), first, axis=0).view(np.float32)
        self.seen[used] += np.einsum("ij,ij->i", slope, slope) / CHOICES
        self.uses[used] += np.diff(first, append=len(flat)).astype(np.int32)
        slope *= (self.rate / np.sqrt(self.seen[used]))[:, None]
        self.weights[used] += slope


def _train(docs: DataFrame, shared, most_rows: int, rounds: int, rate: float, batch: int = 1 << 14) -> np.ndarray:
    """Weights of every row of features.

    Each round, every task descends from the common weights over its own share of the round's
    documents. A row's changes are then averaged by how often each task used it. Tasks get at least
    eight tokens a row, so that what they send back stays in proportion to the texts.
    """
    known, session = shared.value, docs.sparkSession
    size = min(max(1 << (known.distinct // 4).bit_length(), 1 << 10), most_rows)
    weights, part = np.zeros((size, CHOICES), dtype=np.float32), size // SLICES
    for turn in range(rounds):
        common = session.sparkContext.broadcast(weights)

        def apply(batches: Iterator[pa.RecordBatch], common=common) -> Iterator[pa.RecordBatch]:
            now = _Descent(common.value, rate)
            for _, texts in text_chunks(batches):
                tokens, _ = _tokens(texts)
                _, entries = _look_up(shared.value, tokens)
                features = _features(tokens)
                for a in range(0, len(tokens), batch):
                    now.step(shared.value, entries[a:a + batch], features[:, a:a + batch])
            for k in range(SLICES):
                rows = k * part + np.flatnonzero(now.uses[k * part:(k + 1) * part])
                if len(rows):
                    change = (now.weights[rows] - common.value[rows]).astype(np.float16)
                    yield pa.RecordBatch.from_pydict(
                        {"slice": [k], "rows": [(rows - k * part).astype(np.int32).tobytes()], "uses": [now.uses[rows].tobytes()],
                         "change": [change.tobytes()]},
                        schema=pa.schema([("slice", pa.int32()), ("rows", pa.binary()), ("uses", pa.binary()), ("change", pa.binary())]))

        def average(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, uses = np.zeros((part, CHOICES)), np.zeros(part)
            for frame in frames:
                for rows, n, change in zip(frame["rows"], frame["uses"], frame["change"]):
                    rows, n = np.frombuffer(rows, dtype=np.int32), np.frombuffer(n, dtype=np.int32)
                    total[rows] += np.frombuffer(change, dtype=np.float16).reshape(-1, CHOICES) * n[:, None].astype(np.float64)
                    uses[rows] += n
            yield pd.DataFrame({"slice": [key[0]], "change": [(total / np.maximum(uses, 1)[:, None]).astype(np.float16).tobytes()]})

        changes = (docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
                   .coalesce(1 + known.total // (8 * size * rounds))
                   .mapInArrow(apply, "slice int, rows binary, uses binary, change binary")
                   .groupBy("slice").applyInPandas(average, "slice int, change binary").toArrow())
        weights = weights.copy()
        for k, change in zip(changes["slice"].to_pylist(), changes["change"]):
            weights[k * part:(k + 1) * part] += np.frombuffer(change.as_buffer(), dtype=np.float16).reshape(-1, CHOICES)
        common.destroy()
    return weights


def score(docs: DataFrame, most: int = 1 << 20, most_rows: int = 1 << 19, rounds: int = 2, rate: float = 0.15) -> DataFrame:
    """One row for each row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words with A-Z lower-cased, then one end for each text; null
    and empty texts are an end alone. Documents that :func:`is_held_out` names
    are scored but not learned from. ``base_score`` sums log10((c + 1) / (N + V
    + 1)), with c a token's count among the N training tokens, V of them
    distinct; ``score`` is the model's log10 probability of the text.
    ``most`` bounds the counts sent to all tasks, not what is counted, and
    ``most_rows``, a power of two, the rows of weights (64 bytes each).
    """
    learned = docs.select("doc_id", "text").filter(~is_held_out())
    counts = stored(_count(learned))
    known, limit = _frequent(counts, most)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(known)
    weights = context.broadcast(_train(learned, shared, most_rows, rounds, rate))
    rare = pa.struct([("token", pa.int64()), ("n", pa.int64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            tokens, text = _tokens(texts)
            count, entries = _look_up(shared.value, tokens)
            features = _features(tokens)
            likely = np.zeros(len(tokens))
            for a in range(0, len(tokens), 1 << 12):
                part = slice(a, a + (1 << 12))
                token, _, chosen, chances = _choices(shared.value, weights.value, entries[part], features[:, part])
                likely[part] = np.bincount(token, np.log10(chances[np.arange(len(chosen)), chosen]))
            per_text = lambda values: np.bincount(text, values, minlength=len(texts))
            log_count = np.log10(count + 1.0)
            likely += np.where(entries == 0, log_count - np.log10(shared.value.shared_mass), 0)
            unknown = np.flatnonzero(count == 0)
            unknown = unknown[np.lexsort((tokens[unknown], text[unknown]))]
            first = np.flatnonzero((np.diff(tokens[unknown], prepend=~tokens[unknown][:1]) != 0) | (np.diff(text[unknown], prepend=-1) != 0))
            pairs = pa.StructArray.from_arrays([pa.array(tokens[unknown][first].view(np.int64)),
                                                pa.array(np.diff(np.append(first, len(unknown))))], fields=list(rare))
            bounds = np.searchsorted(text[unknown][first], np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(per_text(None).astype(np.int64)),
                 pa.array(per_text(count > 0).astype(np.int64)), pa.array(per_text(log_count)), pa.array(per_text(likely)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "likely", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", is_held_out().alias("held_out"), "text")
                    .mapInArrow(apply, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
                                       "log_counts double, likely double, rare array<struct<token:bigint,n:bigint>>"))
    shared.destroy()
    weights.destroy()
    found = (scored.select("row", F.explode("rare").alias("at")).select("row", "at.token", F.col("at.n").alias("times"))
             .join(counts.filter(F.col("n") < limit), "token")
             .groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    spread = F.log10(F.lit(float(known.total + known.distinct + 1)))
    return scored.drop("rare").join(stored(found), "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * spread).alias("base_score"), (F.col("likely") + more).alias("score"))
