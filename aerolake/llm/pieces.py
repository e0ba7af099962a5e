"""Encoding texts into the pieces of a SentencePiece model, with the n best ways to cut each text.

A text is a lattice whose edges are pieces, and its best path has the highest
sum of piece scores. No piece reaches over a word's start, so each distinct
word of a batch is solved once, all of them side by side in numpy, by forward
Viterbi. The forward scores say exactly how good a path can still become, which
makes them a perfect heuristic for A* from a text's end: paths come off the
heap in order of their score.

The n best cuts of a text differ from the best one only in its n - 1 words with
the closest second choice, since deviating anywhere else costs more than each
of those. The backward search therefore runs over these words alone.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from aerolake.llm.words import span_hashes, text_chunks

MODEL_FILE = "piece_bpe_32k.model"
MARK = 0x2581  # stands for a space in pieces
_LITERAL_MARK = 0x110000  # stands for that character itself; beyond Unicode, so in no piece
_NONE = np.float32(-np.inf)
_SLOTS = 1 << 20
#: Distinct words whose best segmentation a task remembers; beyond them it starts anew.
_REMEMBERED = 200_000
_STEP = 0x9E3779B97F4A7C15
CHANGES = "array<struct<at:int,dropped:int,ids:array<int>>>"


@dataclass
class PieceModel:
    """An open-addressed table of pieces and of the beginnings of pieces, by hash of their characters.

    ``keys`` holds the hashes (0: free), ``pieces`` the piece ids (-1: a beginning that is no piece).
    """
    keys: np.ndarray
    pieces: np.ndarray
    scores: np.ndarray
    probes: int
    longest: int
    byte_ids: np.ndarray
    texts: list[bytes]


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model file.

    Unigram models carry log probabilities. BPE models carry only the order
    in which pieces were merged, which is nearly that of their frequency, so
    Zipf's law gives a log probability for each rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {i: np.frombuffer(model.id_to_piece(i).encode("utf-32-le"), dtype=np.uint32) for i in usual}
    usual = [i for i in usual if not np.any((pieces[i][1:] == MARK) & (pieces[i][:-1] != MARK))]
    own = np.array([model.get_score(i) for i in range(size)])
    if all(float(s).is_integer() for s in own[usual]):
        ranks = np.arange(1, len(usual) + 1)
        own[np.array(usual)[np.argsort(-own[usual], kind="stable")]] = -np.log(ranks) - math.log(np.sum(1 / ranks))
    keys, found, probes = np.zeros(_SLOTS + 64, dtype=np.uint64), np.full(_SLOTS + 64, -1, dtype=np.int32), 1
    for i in usual:
        key = 0
        for n, character in enumerate(pieces[i].tolist(), 1):
            key = (key + character) * _STEP % (1 << 64)
            at = first = key >> 44
            while keys[at] not in (0, key):
                at += 1
            keys[at] = key
            probes = max(probes, at - first + 1)
        found[at] = i
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
    texts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace("▁", " ").encode()
             for i in range(size) for p in [model.id_to_piece(i)]]
    return PieceModel(keys, found, own.astype(np.float32), probes, max(map(len, pieces.values())), byte_ids, texts)


def decode_ids(model: PieceModel, ids: list[int]) -> str:
    """The text of a list of piece ids."""
    return b"".join(model.texts[i] for i in ids).decode(errors="replace")[1:]


def _characters(text: bytes) -> np.ndarray:
    found = np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), dtype=np.uint32)
    found = np.where(found == MARK, np.uint32(_LITERAL_MARK), found)
    return np.concatenate([[np.uint32(MARK)], np.where(found == 32, np.uint32(MARK), found)])


def _edges(model: PieceModel, chars: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and piece id of the piece of each length that starts at each character; ``room`` is what
    its word has left. A character without a piece of its own gets id -1 and is spelled in bytes."""
    scores = np.full((model.longest, len(chars)), _NONE)
    ids = np.full((model.longest, len(chars)), -1, dtype=np.int32)
    at, key = np.arange(len(chars)), np.zeros(len(chars), dtype=np.uint64)
    for n in range(1, model.longest + 1):
        key = (key + chars[at + n - 1]) * np.uint64(_STEP)
        slot = (key >> np.uint64(44)).astype(np.int64)
        for _ in range(model.probes - 1):
            slot += (model.keys[slot] != key) & (model.keys[slot] != 0)
        piece = np.where(model.keys[slot] == key, model.pieces[slot], -2)
        hit = piece >= 0
        ids[n - 1, at[hit]] = piece[hit]
        scores[n - 1, at[hit]] = model.scores[piece[hit]]
        more = (piece > -2) & (room[at] > n)
        at, key = at[more], key[more]
    scores[0, ids[0] < 0] = model.scores.min() - 10
    return scores, ids


@dataclass
class _Solved:
    """Forward scores of distinct words, side by side: word w takes length + 1 places from its start + w."""
    scores: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    forward: np.ndarray
    regret: np.ndarray
    pieces: np.ndarray
    piece_starts: np.ndarray

    def totals(self) -> np.ndarray:
        return self.forward[self.starts + np.arange(len(self.starts)) + self.lengths].astype(np.float64)


def _solve(model: PieceModel, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> _Solved:
    """Viterbi over all words at once, one character further at a time.

    ``regret`` is how much a word's second-best path loses: the least that any
    other edge loses into a place on the best path.
    """
    room = np.repeat(starts + lengths, lengths) - np.arange(len(chars))
    scores, ids = _edges(model, chars, room)
    base = starts + np.arange(len(starts))
    forward = np.full(len(chars) + len(starts), _NONE)
    forward[base] = 0
    back, second = np.zeros(len(forward), dtype=np.int16), np.full(len(forward), np.inf, dtype=np.float32)
    order = np.argsort(-lengths, kind="stable")
    falling = -lengths[order]
    for t in range(1, int(lengths.max(initial=0)) + 1):
        words = order[:np.searchsorted(falling, -t, side="right")]
        here, top, runner = base[words] + t, np.full(len(words), _NONE), np.full(len(words), _NONE)
        length = np.zeros(len(words), dtype=np.int16)
        for n in range(1, min(t, model.longest) + 1):
            found = forward[here - n] + scores[n - 1, starts[words] + t - n]
            better = found > top
            runner = np.where(better, top, np.maximum(runner, found))
            top, length = np.where(better, found, top), np.where(better, np.int16(n), length)
        forward[here], back[here], second[here] = top, length, top - runner
    # Walk every word's best path back from its end.
    word, left, regret = np.arange(len(starts)), lengths.copy(), np.full(len(starts), np.inf, dtype=np.float32)
    steps = []
    while len(word):
        at = base[word] + left[word]
        n = back[at]
        regret[word] = np.minimum(regret[word], second[at])
        left[word] -= n
        steps.append((word, ids[n - 1, starts[word] + left[word]], starts[word] + left[word]))
        word = word[left[word] > 0]
    owner, piece, place = (np.concatenate([s[i] for s in steps] or [np.empty(0, dtype=np.int64)]) for i in range(3))
    in_order = np.argsort(place)
    owner, piece, place = owner[in_order], piece[in_order], place[in_order]
    pieces, owner = _spell(model, piece, chars[place], owner)
    return _Solved(scores, ids, starts, lengths, forward, regret, pieces,
                   np.searchsorted(owner, np.arange(len(starts) + 1)))


def _spell(model: PieceModel, pieces: np.ndarray, chars: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each -1 by the ids of its character's bytes; ``owner`` is repeated alongside."""
    unknown = np.flatnonzero(pieces < 0)
    if not len(unknown):
        return pieces, owner
    kinds, which = np.unique(chars[unknown], return_inverse=True)
    spelled = [list(model.byte_ids[list(chr(MARK if c == _LITERAL_MARK else c).encode())]) for c in kinds.tolist()]
    width = np.ones(len(pieces), dtype=np.int64)
    width[unknown] = np.array([len(s) for s in spelled])[which]
    out = np.repeat(pieces, width)
    first = np.cumsum(width) - width
    for k, ids in enumerate(spelled):
        for i, one in enumerate(ids):
            out[first[unknown[which == k]] + i] = one
    return out, np.repeat(owner, width)


def _best_paths(solved: _Solved, words: list[int], n: int) -> list[tuple[float, list[list[tuple[int, int]]]]]:
    """The ``n`` best paths through the given words in a row: loss against the best, and for each word
    its (start, length) edges. A* backwards; the forward scores say what the rest will lose: nothing."""
    grids = [solved.scores[:, s:s + size].T.tolist() for s, size in ((solved.starts[w], solved.lengths[w]) for w in words)]
    forward = [solved.forward[solved.starts[w] + w:solved.starts[w] + w + solved.lengths[w] + 1].tolist() for w in words]
    heap, count, found = [(0.0, 0, len(words) - 1, len(forward[-1]) - 1, None)], 1, []
    while heap and len(found) < n:
        loss, _, word, at, path = heapq.heappop(heap)
        if at == 0:
            word -= 1
            if word < 0:
                edges: list[list[tuple[int, int]]] = [[] for _ in words]
                while path:
                    (k, start, size), path = path
                    edges[k].append((start, size))
                found.append((loss, edges))
                continue
            at = len(forward[word]) - 1
        best = forward[word]
        for start in range(max(0, at - len(grids[word][0])), at):
            score = grids[word][start][at - start - 1]
            if score > -math.inf:
                lost = max(0.0, best[at] - best[start] - score)
                heapq.heappush(heap, (loss + lost, count, word, start, ((word, start, at - start), path)))
                count += 1
    return found


class _Words:
    """Best segmentations of the distinct words a task has met so far."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.hashes, self.order = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self.totals, self.regret = np.empty(0), np.empty(0, dtype=np.float32)
        self.pieces, self.starts = np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def numbers(self, hashes: np.ndarray, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Numbers of distinct words, given by place in ``chars``; new ones are solved and remembered."""
        if len(self.hashes) + len(hashes) > _REMEMBERED:
            self.forget()
        new = np.flatnonzero(self._find(hashes) < 0)
        if len(new):
            solved, _ = _solve_words(self.model, chars, starts[new], lengths[new])
            every = np.concatenate([self.hashes[np.argsort(self.order)], hashes[new]])
            self.order = np.argsort(every)
            self.hashes = every[self.order]
            self.totals = np.append(self.totals, solved.totals())
            self.regret = np.append(self.regret, solved.regret)
            self.starts = np.append(self.starts, solved.piece_starts[1:] + len(self.pieces))
            self.pieces = np.append(self.pieces, solved.pieces)
        return self._find(hashes)


def _solve_words(model: PieceModel, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[_Solved, np.ndarray]:
    """Solve words given by place in ``chars``; also returns their characters side by side."""
    own = np.cumsum(lengths) - lengths
    letters = chars[np.repeat(starts - own, lengths) + np.arange(lengths.sum())]
    return _solve(model, letters, own, lengths), letters


def _encode(words: _Words, texts: list[bytes], n: int) -> Iterator[tuple[np.ndarray, float, list[dict]]]:
    """Ids, score and the n - 1 runners-up of every text."""
    chars = [_characters(t) for t in texts]
    text_starts = np.cumsum([0, *map(len, chars)])
    joined = np.concatenate(chars)
    begins = (joined == MARK) & (np.concatenate([[0], joined[:-1]]) != MARK)
    begins[text_starts[:-1]] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(starts, len(joined)))
    hashes, sample, which = np.unique(span_hashes(joined, starts, starts + lengths), return_index=True, return_inverse=True)
    number = words.numbers(hashes, joined, starts[sample], lengths[sample])[which]
    sizes = np.diff(words.starts)[number]
    regret, totals = words.regret[number], words.totals[number]
    bounds = np.searchsorted(starts, text_starts)
    close = [_closest(regret[a:b], n - 1) + a for a, b in zip(bounds, bounds[1:])]
    doubtful = np.unique(which[np.concatenate(close)])
    solved, letters = _solve_words(words.model, joined, starts[sample[doubtful]], lengths[sample[doubtful]])
    for a, b, places in zip(bounds, bounds[1:], close):
        ends_at = np.cumsum(sizes[a:b])
        at = ends_at - sizes[a:b]
        ids = words.pieces[np.repeat(words.starts[number[a:b]] - at, sizes[a:b]) + np.arange(ends_at[-1])]
        score = float(totals[a:b].sum())
        again = np.searchsorted(doubtful, which[places]).tolist()
        yield ids, score, _runners_up(words.model, solved, letters, again, at[places - a].tolist(), score, n)


def _closest(regret: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` least finite regrets, in order of place."""
    close = np.argpartition(regret, n - 1)[:n] if 0 < n < len(regret) else np.arange(len(regret))[:n * len(regret)]
    return np.sort(close[np.isfinite(regret[close])])


def _runners_up(model: PieceModel, solved: _Solved, letters: np.ndarray, words: list[int], at: list[int],
                score: float, n: int) -> list[dict]:
    """The next best segmentations of a text as changes to its best one: ``words`` are the ones in
    doubt, ``at`` where their pieces begin."""
    found = []
    for loss, paths in _best_paths(solved, words, n)[1:] if words else []:
        changes = []
        for place, word, edges in zip(at, words, paths):
            first = solved.starts[word]
            new = [int(solved.ids[size - 1, first + start]) for start, size in edges]
            if min(new) < 0:
                new = _spell(model, np.array(new), letters[[first + start for start, _ in edges]], np.array(new))[0].tolist()
            old = solved.pieces[solved.piece_starts[word]:solved.piece_starts[word + 1]].tolist()
            if new != old:
                changes.append({"at": place, "dropped": len(old), "ids": new})
        found.append({"score": score - loss, "changes": changes})
    return found


def _encoded(model: PieceModel, batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    change = pa.struct([("at", pa.int32()), ("dropped", pa.int32()), ("ids", pa.list_(pa.int32()))])
    runner = pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])
    words = _Words(model)
    for batch, texts in text_chunks(batches):
        found = list(_encode(words, texts, n))
        sizes = np.array([len(ids) for ids, _, _ in found])
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                       pa.array(np.concatenate([ids for ids, _, _ in found]), pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), ids, pa.array(sizes, pa.int64()), pa.array([s for _, s, _ in found]),
             pa.array([r for _, _, r in found], pa.list_(runner))],
            names=["doc_id", "ids", "n_pieces", "score", "runners_up"])


def _decoded(texts: list[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spelled = pa.array(texts, pa.large_binary())
    for batch in batches:
        ids = batch.column("ids")
        joined = spelled.take(ids.flatten())
        ends = np.append(0, np.cumsum(pc.binary_length(joined).to_numpy()))
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        bounds = ends[np.append(0, np.cumsum(sizes))].tolist()
        data = (joined.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        found = [data[a:b].decode(errors="replace")[1:] for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, "text"])


def _encoded_columns(docs: DataFrame) -> str:
    return (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_pieces bigint, score double, "
            f"runners_up array<struct<score:double,changes:{CHANGES}>>")


def encode(docs: DataFrame, model_path: str, n: int = 4) -> DataFrame:
    """doc_id, ids, n_pieces, score and runners_up of every row of ``docs``.

    ``ids`` is the best segmentation of the whole text. ``runners_up`` holds up
    to ``n - 1`` more, best first: each with its score and what it changes, as
    (at, dropped, ids): from place ``at`` of the best ids, ``dropped`` are replaced
    by others. Texts with fewer ways to cut them have fewer. Null and empty
    texts give the piece or pieces of a lone space. :func:`decode` restores the text.

    For BPE models the scores follow :func:`load_model`, so the best
    segmentation is often another than that of the merges.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(model.value, batches, n), _encoded_columns(docs))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (of :func:`encode`) with the text of each row's ``ids`` as a further column ``text``.

    Rows without ids get an empty text. Bytes that don't form a character become U+FFFD.
    """
    texts = encoded.sparkSession.sparkContext.broadcast(load_model(model_path).texts)
    return encoded.mapInArrow(lambda batches: _decoded(texts.value, batches), StructType([*encoded.schema, StructField("text", StringType())]))


def encode_and_decode(docs: DataFrame, model_path: str, n: int = 4) -> DataFrame:
    """What :func:`decode` makes of :func:`encode`, with both in one Python process for each task."""
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(model.value.texts, _encoded(model.value, batches, n)), _encoded_columns(docs) + ", text string")
