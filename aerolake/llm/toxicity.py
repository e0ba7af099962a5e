"""Toxicity by multiple-instance learning: only whole documents carry labels,
yet the model scores sentences.

A sentence's probability is a logistic function of hashed words and word
beginnings; a document is toxic when at least one of its sentences is, so its
probability combines those of its sentences by noisy-or. Gradients of the
document's likelihood flow back to the sentences, which lets the trained model
point at the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import LOWER, PUNCTUATION, join_texts, span_hashes, text_chunks, word_bounds

FEATURE_BITS = 18
PREFIX_BYTES = (4, 5)
_SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word (one row each), the first word of every sentence, each
    sentence's text, and the bytes with their sentence ends; sentences without words are left out."""
    data, text_starts = join_texts(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, PUNCTUATION)
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    kinds = [span_hashes(data, starts, ends), *(span_hashes(data, starts, np.minimum(starts + k, ends)) + np.uint64(k)
                                                for k in PREFIX_BYTES)]
    features = np.stack([(h & mask).astype(np.int32) for h in kinds], axis=1)
    stops = np.flatnonzero(_SENTENCE_ENDS[data])
    sentence = np.searchsorted(stops, starts)
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    return features, first, np.searchsorted(text_starts, starts[first], side="right") - 1, data, stops[sentence[first]]


def _sentence_scores(features: np.ndarray, first: np.ndarray, model: ToxicityModel) -> np.ndarray:
    if not len(first):
        return np.empty(0)
    logits = np.add.reduceat(model.weights[features].sum(axis=1), first) + model.bias
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _noisy_or(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    return -np.expm1(np.bincount(text, np.log1p(-np.minimum(scores, 1 - 1e-12)), minlength=n))


def is_held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text (null: empty) is a multiple of ``folds``."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary")) % folds == 0


def train(docs: DataFrame, labels: DataFrame, max_per_label: int = 3000, folds: int = 5,
          epochs: int = 8, rate: float = 0.3) -> ToxicityModel:
    """Fit the model on labelled documents (``labels``: doc_id, toxic 0 or 1) outside the held-out fold.

    The fit uses at most ``max_per_label`` documents of each label, picked by
    a hash of their ids; Spark joins and featurises them, and only their
    feature numbers come to the driver. Rows with a null id or label are not
    used, and a repeated label counts once. Without labelled documents every
    text scores close to zero.
    """
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~is_held_out("doc_id", folds))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    picked = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label)
              for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            features, first, text, _, _ = _features(texts)
            sizes = np.diff(np.append(first, len(features)))
            at = np.searchsorted(text, np.arange(len(texts) + 1))
            words = np.append(first, len(features))[at]
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic"),
                "features": [features[a:b].tobytes() for a, b in zip(words, words[1:])],
                "sizes": [sizes[a:b].astype(np.int32).tobytes() for a, b in zip(at, at[1:])]},
                schema=pa.schema([("toxic", pa.int32()), ("features", pa.binary()), ("sizes", pa.binary())]))

    rows = sample.mapInArrow(featurise, "toxic int, features binary, sizes binary").toArrow().to_pylist()
    rows = sorted((r for r in rows if r["sizes"]), key=lambda r: (r["features"], r["toxic"]))
    return _fit(rows, epochs, rate)


def _log_odds(features: list[np.ndarray], toxic: np.ndarray, fewest: int = 3) -> np.ndarray:
    """How much more often toxic documents hold each feature than clean ones, as a log ratio,
    never under 0; features of under ``fewest`` documents count for nothing."""
    good, bad = np.zeros((2, 1 << FEATURE_BITS))
    for held, label in zip(features, toxic):
        (bad if label else good)[np.unique(held)] += 1
    ratio = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / (len(toxic) - toxic.sum() + 1))
    return np.where(bad + good >= fewest, np.maximum(ratio, 0), 0)


def _fit(rows: list[dict], epochs: int, rate: float, batch: int = 64) -> ToxicityModel:
    """AdaGrad on the likelihood of document labels, each feature valued by its log odds."""
    size = 1 << FEATURE_BITS
    model = ToxicityModel(np.zeros(size), -6.0)
    if not rows:
        return model
    width = 1 + len(PREFIX_BYTES)
    features = [np.frombuffer(r["features"], dtype=np.int32).reshape(-1, width) for r in rows]
    sizes = [np.frombuffer(r["sizes"], dtype=np.int32) for r in rows]
    toxic = np.array([r["toxic"] for r in rows])
    value = _log_odds(features, toxic)
    learned, seen, order = np.zeros(size), np.full(size + 1, 1e-6), np.random.default_rng(0)
    for _ in range(epochs):
        for part in np.array_split(order.permutation(len(rows)), -(-len(rows) // batch)):
            words, counts = np.concatenate([features[i] for i in part]), np.concatenate([sizes[i] for i in part])
            text = np.repeat(np.arange(len(part)), [len(sizes[i]) for i in part])
            scores = _sentence_scores(words, np.cumsum(counts) - counts, model)
            either = np.clip(_noisy_or(scores, text, len(part)), 1e-9, 1 - 1e-9)
            pull = np.where(toxic[part] == 1, (1 - either) / either, -1.0)[text] * scores
            slope = np.bincount(words.ravel(), np.repeat(np.repeat(pull, counts), width), minlength=size) * value
            step = np.append(slope, pull.sum()) / len(part)
            seen += step ** 2
            step *= rate / np.sqrt(seen)
            learned += step[:-1]
            model = ToxicityModel(learned * value, min(-4.0, model.bias + step[-1]))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), and the offending sentences of every document.

    ``sentences`` lists each sentence that alone scores 0.5 or more as (start,
    end, score), in code points of the text, end exclusive. Null and empty
    texts and texts without words score 0. One row comes back for each row
    given, whatever other columns it has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ToxicityModel(model.weights.astype(np.float32), model.bias))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            features, first, text, data, stops = _features(texts)
            scores = _sentence_scores(features, first, shared.value)
            found: list[list[dict]] = [[] for _ in texts]
            starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
            for k in np.flatnonzero(scores >= 0.5):
                d = text[k]
                begin = stops[k - 1] + 1 if k and text[k - 1] == d else starts[d]
                before = len(texts[d][:begin - starts[d]].decode())
                found[d].append({"start": before, "score": float(scores[k]),
                                 "end": before + len(texts[d][begin - starts[d]:stops[k] + 1 - starts[d]].decode())})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_noisy_or(scores, text, len(texts))), pa.array(found, span)],
                names=["doc_id", "score", "sentences"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        apply, f"doc_id {id_type}, score double, sentences array<struct<start:bigint,end:bigint,score:double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores under ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(ToxicityModel(model.weights.astype(np.float32), model.bias))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            features, first, text, _, _ = _features(texts)
            clean = _noisy_or(_sentence_scores(features, first, shared.value), text, len(texts)) < least
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(apply, docs.schema)
