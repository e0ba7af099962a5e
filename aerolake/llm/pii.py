"""Personal data in documents: fixed formats, and identifiers learned from the words around them.

E-mail and IP addresses, card and phone numbers are found by their format.
They seed a bootstrap: the words around a seed form a pattern, and a pattern
whose identifiers are mostly known, and nearly all of one kind, vouches for the
rest of them. Those vouch for further patterns, and so on for a few rounds. The
graph of patterns and identifiers is scored with Spark joins.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Each of the next two starts at the first digit of a run, which keeps long runs of digits linear.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Groups of digits written apart, as in local phone numbers, or the rest of a word from its first digit or @.
_MARKED = re.compile(r"(?<![^\s(+])[0-9]++(?:(?: ?\(|\) ?|[ .-])[0-9]++(?!\w))++\S*+|[0-9@]\S*+")
_WORD_REST = re.compile(r"\S*+")
_EDGES = string.punctuation


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    doubled = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
    return 16 <= len(digits) <= 19 and doubled % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything that has one of the fixed formats, by kind, then start.

    Matches of a kind are leftmost and don't overlap; one that fails its
    kind's check (parts up to 255, Luhn and 16 to 19 digits, 8 to 15 digits)
    is dropped as a whole.
    """
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _identifiers(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds, other words with a digit or @ and groups of digits, each with its hash and those of the patterns around it."""
    places = {(a, b): kind for kind, a, b in reversed(spans)}
    covered, k, end = sorted(places), 0, 0
    while m := _MARKED.search(text, end):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        if k < len(covered) and covered[k][0] < end:
            # Groups of digits end before a seed; a word that a seed is part of is passed over.
            space = text.rfind(" ", start, max(start, covered[k][0]))
            end = space if space >= 0 else _WORD_REST.match(text, covered[k][1]).end()
            if space < 0:
                continue
        left = start + len(text[start:end]) - len(text[start:end].lstrip(_EDGES))
        right = max(left, start + len(text[start:end].rstrip(_EDGES)))
        if left > start and text[left - 1] == "(" and ")" in text[left:right]:
            left -= 1
        places.setdefault((left, right), None)
    found = []
    for (a, b), kind in sorted(places.items(), key=lambda p: p[0]):
        if a < b:
            left, right = text[max(0, a - 80):a].lower().split()[-2:], text[b:b + 40].lower().split()[:1]
            around = ["\x00".join(["before", *left]), "\x00".join(["around", *left[-1:], "", *right])]
            found.append({"kind": kind, "start": a, "end": b, "identifier": _hash(text[a:b].lower()),
                          "patterns": [_hash(p) for p in around]})
    return found


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


_IDENTIFIERS = "array<struct<kind:string,start:bigint,end:bigint,identifier:bigint,patterns:array<bigint>>>"
_ARROW_IDENTIFIERS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                         ("identifier", pa.int64()), ("patterns", pa.list_(pa.int64()))]))


def _scan(docs: DataFrame) -> DataFrame:
    """key (a hash of id and text), doc_id, base spans and identifiers of every row."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            spans = [base_spans(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"),
                 pa.array([[f"{kind}:{a}:{b}" for kind, a, b in s] for s in spans], pa.list_(pa.string())),
                 pa.array([_identifiers(t, s) for t, s in zip(texts, spans)], _ARROW_IDENTIFIERS)],
                names=["key", "doc_id", "spans", "identifiers"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text").mapInArrow(
        apply, f"key bigint, doc_id {id_type}, spans array<string>, identifiers {_IDENTIFIERS}")


def _learned(edges: DataFrame, rounds: int, fewest: int, least: float) -> DataFrame:
    """identifier and kind of those without a fixed format that patterns vouch for.

    ``edges`` (pattern, identifier, kind) holds each pair once. A pattern's
    score for a kind is the mean score of its known identifiers, seeds counting
    1 and those of other kinds 0. It needs a score of ``least`` and ``fewest``
    known identifiers, and more known than unknown ones. An identifier takes
    the score and kind of its best pattern.
    """
    known = edges.filter("kind is not null").select("identifier", "kind", F.lit(1.0).alias("score")).distinct()
    seeds = known = stored(known.groupBy("identifier").agg(F.min("kind").alias("kind"), F.max("score").alias("score")))
    pairs = edges.select("pattern", "identifier").distinct()
    for _ in range(rounds):
        sums = [F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(k) for k in KINDS]
        scored = pairs.join(known, "identifier", "left").groupBy("pattern").agg(
            F.count(F.lit(1)).alias("n"), F.count("score").alias("known"), *sums)
        best = F.greatest(*(F.struct((F.coalesce(k, F.lit(0.0)) / F.col("known")).alias("score"), F.lit(k).alias("kind"))
                            for k in KINDS))
        patterns = stored(scored.filter((F.col("known") >= fewest) & (2 * F.col("known") > F.col("n"))).select("pattern", best.alias("best"))
                          .filter(F.col("best.score") >= least))
        new = (pairs.join(patterns, "pattern").groupBy("identifier").agg(F.max("best").alias("best"))
               .join(seeds, "identifier", "left_anti").select("identifier", "best.kind", "best.score"))
        known = stored(seeds.unionByName(new))
    return known.join(seeds, "identifier", "left_anti").select("identifier", "kind")


def learned_spans(scanned: DataFrame, rounds: int = 2, fewest: int = 5, least: float = 0.8) -> DataFrame:
    """key and extra (array of kind:start:end) of the rows that hold identifiers learned from context."""
    places = scanned.select("key", F.explode("identifiers").alias("at")).select("key", "at.*")
    edges = stored(places.select(F.explode("patterns").alias("pattern"), "identifier", "kind").distinct())
    found = stored(_learned(edges, rounds, fewest, least))
    return stored(places.filter("kind is null").drop("kind").join(found, "identifier").groupBy("key").agg(
        F.collect_set(F.concat_ws(":", "kind", "start", "end")).alias("extra")))


def _in_order(spans: list[str]) -> list[tuple[str, int, int]]:
    split = ((kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in spans))
    return sorted(split, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the digest cover data of fixed formats; ``spans`` lists
    them and those learned from context as kind:start:end in code points, end
    exclusive, by kind, then start, joined by commas. Null and empty texts
    hold nothing. Learned spans never overlap those of a fixed format.
    """
    scanned = stored(_scan(docs))
    joined = scanned.drop("identifiers").join(learned_spans(scanned), "key", "left")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, extra = batch.column("spans").to_pylist(), batch.column("extra").to_pylist()
            everything = [",".join("%s:%d:%d" % s for s in _in_order([*b, *(e or [])])) for b, e in zip(base, extra)]
            counts = [pa.array([sum(s.startswith(kind) for s in b) for b in base], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(",".join(b).encode()).hexdigest() for b in base]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(digests, pa.string()),
                                              pa.array(everything, pa.string())],
                                             names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(apply, f"doc_id {id_type}, " + ", ".join(f"n_{k} bigint" for k in KINDS)
                             + ", base_sha256 string, spans string")


def _masked(text: str | None, extra: list[str] | None) -> str | None:
    """The text with every span of personal data replaced by its kind in brackets; spans that overlap become one."""
    if text is None:
        return None
    parts, done = [], 0
    for kind, a, b in sorted([*base_spans(text), *_in_order(extra or [])], key=lambda s: (s[1], -s[2])):
        if a >= done:
            parts += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by [EMAIL], [IP], [CARD] or [PHONE].

    Other columns stay, but n_chars, if there, becomes the new text's length.
    Null texts stay null.
    """
    extra = learned_spans(stored(_scan(docs)))
    columns, key = docs.columns, "key of text"
    joined = (docs.withColumn(key, F.xxhash64("doc_id", "text"))
              .join(extra.select(F.col("key").alias(key), F.col("extra").alias("spans of text")), key, "left"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_masked(t.as_py(), e.as_py()) for t, e in zip(batch.column("text"), batch.column("spans of text"))]
            new = {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                new["n_chars"] = pa.array([None if t is None else len(t) for t in texts], batch.column("n_chars").type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in columns], names=columns)

    return joined.mapInArrow(apply, docs.schema)
