"""Token ids of a corpus in files that are compressed by grammar and open to random access.

A file row holds a shard: the ids of consecutive documents, about a million
of them. Each shard has its own Re-Pair grammar: pairs of symbols that occur
often are replaced by a new symbol, again and again. The pairs are kept as
rules with the number of ids each expands to, so that one document can be
decoded without the rest. No rule reaches over a document's end.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.llm.words import text_chunks

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_IDS = 1 << 20
_BUCKETS, _SPREAD = 1 << 20, 0x1E3779B97F4A7C15
#: Byte-level BPE never merges over a space between two other characters that aren't white space.
_JOINTS = re.compile(r"(?<=\S) (?=\S)")
_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
_SOLID = re.compile(r"\S+").fullmatch
#: Latin words, each with up to three marks behind it, on lines of their own. Byte-level BPE never merges letters with marks
#: or line feeds, so the ids of such a piece are those of its units. Apostrophes are no marks here: they may begin a contraction.
_LETTERS, _MARKS = r"[A-Za-zÀ-ÖØ-öø-ſ]+", r"[!-&(-/:-@\[-`{-~]{1,3}"
_WORDS = re.compile(f"{_LETTERS}(?:{_MARKS})?(?:\n{_LETTERS}(?:{_MARKS})?)*").fullmatch
_UNITS = re.compile(f"\n?{_LETTERS}|{_MARKS}").findall


def _wide_space(text: str) -> bool:
    """Whether a space stands next to other white space."""
    return any(c in text and (" " + c in text or c + " " in text) for c in _SPACES)


class _Encoder:
    """Encodes texts piecewise and remembers the ids of pieces seen before.

    Once it knows ``most`` pieces, it forgets those that it hasn't met since the last time.
    """

    def __init__(self, path: str, most: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.holds_special = re.compile("|".join(special) or r"(?!)").search
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.most = most

    def _ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        return [np.array(e.ids, dtype=np.int32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _unknown(self, pieces: set[str]) -> set[str]:
        """The pieces whose ids must be found; those forgotten last are remembered again."""
        new = pieces - self.known.keys()
        back = new & self.older.keys()
        self.known.update((p, self.older[p]) for p in back)
        return new - back

    def _learn_lines(self, pieces: list[str], before: str) -> None:
        """Remember the ids of pieces without inner white space, encoded as lines of one text: a line feed
        before a space or a letter is always a token of its own. ``before`` stands between line feed and piece."""
        if pieces:
            joined = np.frombuffer(self._ids(["".join([f"\n{before}{p.lstrip()}" for p in pieces])])[0], dtype=np.int32)
            starts = (np.flatnonzero(joined == self.line_feed[0]) * 4).tolist()
            data, skipped = joined.tobytes(), 4 if before else 0
            self.known.update(zip(pieces, (data[a + skipped:b] for a, b in zip(starts, [*starts[1:], len(data)]))))

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces that follow a space. Words are encoded once, whatever marks and lines follow them."""
        units = {p: _UNITS(p) for p in pieces if _WORDS(p)}
        parts = set(chain.from_iterable(units.values()))
        marks = [m for m in parts if not m[-1].isalpha()]
        unmet = [m for m in marks if m not in self.marks]
        self.marks.update(zip(unmet, self._ids(unmet)))
        words = self._unknown(parts.difference(marks))
        starts = [w for w in words if w[0] == "\n"]
        others = [p for p in pieces if p not in units]
        solid = [p for p in others if _SOLID(p)]
        self._learn_lines(starts, "")
        self._learn_lines([*words.difference(starts), *solid], " ")
        others = list(set(others).difference(solid))
        self.known.update(zip(others, self._ids([" " + p for p in others])))
        self.known.update((p, b"".join([self.marks.get(u) or self.known[u] for u in found]))
                          for p, found in units.items() if len(found) > 1)

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """Ids of each text, then ``end``. A text that names a special token is encoded in one piece."""
        split = [[t] if self.holds_special(t) else _JOINTS.split(t) if _wide_space(t) else t.split(" ") for t in texts]
        pieces = set(chain.from_iterable(parts[1:] for parts in split))
        if len(self.known) + len(pieces - self.known.keys()) > self.most:
            self.older, self.known = self.known, {}
        self._learn(self._unknown(pieces))
        last = np.int32(end).tobytes()
        return [np.frombuffer(b"".join((first, *map(self.known.__getitem__, parts[1:]), last)), dtype=np.int32)
                for first, parts in zip(self._ids([parts[0] for parts in split]), split)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One encoder for all tasks of a worker process, which keeps the pieces it knows."""
    return _Encoder(path)


def compress(ids: np.ndarray, end: int, first_symbol: int, rounds: int = 8, fewest: int = 16,
             symbols: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """The sequence after Re-Pair, and the rules: row r holds the pair that symbol ``first_symbol`` + r stands for.

    Each round replaces all frequent pairs at once, the most frequent first to
    get a symbol while symbols under ``symbols`` are left; where two such
    pairs overlap, the left one is replaced. Pairs are counted in buckets, one
    pair in each; others of the bucket wait for the next round, which deals
    the buckets anew.
    """
    rules = np.empty((0, 2), dtype=np.int32)
    for turn in range(rounds):
        pairs = ids[:-1].astype(np.int64) << 32 | ids[1:]
        bucket = (pairs * _SPREAD >> 36 + turn % 8) & (_BUCKETS - 1)
        often = np.flatnonzero((np.bincount(bucket, minlength=_BUCKETS) >= fewest)[bucket] & (ids[:-1] != end) & (ids[1:] != end))
        pairs, bucket = pairs[often], bucket[often]
        owner = np.zeros(_BUCKETS, dtype=np.int64)
        owner[bucket] = pairs
        owned = owner[bucket] == pairs
        often, bucket = often[owned], bucket[owned]
        counts = np.bincount(bucket, minlength=_BUCKETS)
        room = max(0, symbols - first_symbol - len(rules)) // (rounds - turn)
        chosen = np.flatnonzero(counts >= fewest)
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:room]]
        if not len(chosen):
            continue
        symbol = np.full(_BUCKETS, -1, dtype=np.int32)
        symbol[chosen] = first_symbol + len(rules) + np.arange(len(chosen))
        rules = np.concatenate([rules, np.stack([owner[chosen] >> 32, owner[chosen] & 0xFFFFFFFF], axis=1).astype(np.int32)])
        new = symbol[bucket]
        at, new = often[new >= 0], new[new >= 0]
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        free = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
        ids = ids.copy()
        ids[at[free]] = new[free]
        ids = np.delete(ids, at[free] + 1)
    return ids, rules


def _expansions(rules: np.ndarray, first_symbol: int) -> list[bytes]:
    """The ids, as 32-bit integers, that each rule expands to; rules only refer to earlier ones."""
    found: list[bytes] = []
    for pair in rules.tolist():
        found.append(b"".join(s.to_bytes(4, "little") if s < first_symbol else found[s - first_symbol] for s in pair))
    return found


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    rule_ids = _expansions(rules, first_symbol)
    ids = np.concatenate([np.arange(first_symbol, dtype="<u4"), np.frombuffer(b"".join(rule_ids), dtype="<u4")])
    sizes = np.concatenate([np.ones(first_symbol, dtype=np.int64), np.array([len(r) // 4 for r in rule_ids], dtype=np.int64)])
    starts, lengths = (np.cumsum(sizes) - sizes)[symbols], sizes[symbols]
    before = np.cumsum(lengths) - lengths
    return ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def write(docs: DataFrame, tokenizer_path: str, end: int = 2) -> DataFrame:
    """Encode all texts, in order of doc_id, and write the files; returns them as a table of shards.

    Columns: part and ids_before place a shard (ids of the same part before
    it), doc_ids; doc_symbols and doc_tokens count each document's symbols and
    ids; symbols, rules and rule_tokens hold the grammar as little-endian
    integers. ``first_symbol`` is the least symbol that stands for a rule. Null
    texts count as empty; rows with equal doc_id follow in order of text.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, size = _encoder(tokenizer_path), 0, 0
        first_symbol = encoder.tokenizer.get_vocab_size()
        waiting: list[np.ndarray] = []
        names: list[pa.Array] = []

        def shard() -> pa.RecordBatch:
            symbols, rules = compress(np.concatenate(waiting), end, first_symbol)
            stops = np.flatnonzero(symbols == end) + 1
            ends = np.cumsum([len(w) for w in waiting])
            if len(stops) != len(waiting):  # the end id also occurs inside texts, and always stands alone
                stops = stops[np.cumsum([np.count_nonzero(w == end) for w in waiting]) - 1]
            kind = np.uint16 if first_symbol + len(rules) <= 1 << 16 else np.uint32
            sizes = np.array([len(r) // 4 for r in _expansions(rules, first_symbol)], dtype=np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), pa.array([before]), pa.array([first_symbol]),
                 pa.array([pa.concat_arrays(names).to_pylist()], pa.list_(names[0].type)),
                 *(pa.array([np.diff(x, prepend=0).astype(np.int64).tolist()], pa.list_(pa.int64())) for x in (stops, ends)),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (symbols.astype(kind), rules, sizes))],
                names=["part", "ids_before", "first_symbol", "doc_ids", "doc_symbols", "doc_tokens", "symbols", "rules", "rule_tokens"])

        for batch, texts in text_chunks(batches):
            done = 0
            for i, ids in enumerate(encoder.encode([t.decode(errors="replace") for t in texts], end), 1):
                waiting.append(ids)
                size += len(ids)
                if size >= SHARD_IDS or i == len(texts):
                    names.append(batch.column("doc_id").slice(done, i - done))
                    done = i
                if size >= SHARD_IDS:
                    yield shard()
                    before, size = before + size, 0
                    waiting.clear()
                    names.clear()
        if waiting:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(
        apply, f"part bigint, ids_before bigint, first_symbol bigint, doc_ids array<{id_type}>, doc_symbols array<bigint>, "
               "doc_tokens array<bigint>, symbols binary, rules binary, rule_tokens binary"), "token-files")


def read_document(shard: dict, number: int) -> np.ndarray:
    """The ids of one document of a shard, given by its place there."""
    kind = np.uint16 if shard["first_symbol"] + len(shard["rules"]) // 8 <= 1 << 16 else np.uint32
    first = sum(shard["doc_symbols"][:number])
    symbols = np.frombuffer(shard["symbols"], dtype=kind)[first:first + shard["doc_symbols"][number]]
    return expand(symbols, np.frombuffer(shard["rules"], dtype=np.int32).reshape(-1, 2), shard["first_symbol"])


def checksums(shards: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files.

    ``start`` counts the ids of all documents before it; the checksum covers
    the decoded ids as little-endian unsigned 32-bit integers.
    """
    sizes = shards.groupBy("part").agg(F.sum(F.expr("aggregate(doc_tokens, 0L, (a, b) -> a + b)")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.join(F.broadcast(sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))), "part")
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                kind = np.uint16 if shard["first_symbol"] + len(shard["rules"]) // 8 <= 1 << 16 else np.uint32
                ids = expand(np.frombuffer(shard["symbols"], dtype=kind),
                             np.frombuffer(shard["rules"], dtype=np.int32).reshape(-1, 2), shard["first_symbol"])
                ends = np.cumsum(shard["doc_tokens"])
                starts = ends - shard["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(starts + shard["part_start"] + shard["ids_before"]),
                     pa.array(shard["doc_tokens"], pa.int64()),
                     pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(apply, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
