"""The text operators against plain brute-force versions, on small rows made up for the tests.

All e-mail addresses, numbers and texts here are invented.
"""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from aerolake.llm import (decontamination, html_text, jobs, language_model, pieces, pii, repeated_text, simhash, token_files,
                          toxicity, vector_search)
from aerolake.llm.components import connected_components

SCHEMA = "doc_id long, text string, score double, key string"
RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randint(2, 7))) for _ in range(300)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


PASSAGE, LONG = prose(50), prose(6000)
TEXTS = [None, "", " \n\t ", "One", LONG, LONG + " end", prose(80) + " " + PASSAGE + "\n" + prose(9), PASSAGE,
         prose(40), prose(40).upper(), "x " * 200, "same text", "same text", "mail ann.b@ex-1.example.org or 10.0.0.1,▁ +44 (20) 7946-0000"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with other columns whose names operators also use, and one row without an id."""
    rows = [(i, t, 1.0, "k") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_words_go_and_the_rest_stays(docs, none):
    length, rows = 35, [*TEXTS, "no id"]
    starts = Counter(tuple(w[i:i + length]) for w in map(words_of, rows) for i in range(len(w) - length + 1))
    found = by_id(repeated_text.remove_repeated(docs, length, width=1 << 16))
    assert len(found) == len(rows)
    for i, text in enumerate(TEXTS):
        w = words_of(text)
        gone = {k for s in range(len(w) - length + 1) if starts[tuple(w[s:s + length])] > 1 for k in range(s, s + length)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(w), len(gone), kept)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert repeated_text.remove_repeated(none).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, none):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 40)
    prints = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (12, 2))})
    links = simhash.close_pairs(spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long"), crowd=4)
    parts = {r.node: r.component for r in connected_components(links).collect()}
    want = list(range(len(prints)))
    for _ in prints:
        before = list(want)
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                want[a] = want[b] = min(want[a], want[b])
        if want == before:
            break
    assert [parts.get(i, i) for i in range(len(prints))] == want

    found = by_id(simhash.near_duplicates(docs))
    assert found[0].fingerprint == found[1].fingerprint == found[2].fingerprint == 0
    assert found[2].component_id == 0 and found[12].component_id == 11 and found[None].component_id is None
    assert found[3].fingerprint % (1 << 64) == xxhash.xxh64_intdigest(b"one", 42)
    kept = {r.doc_id for r in simhash.keep_one_of_each(docs, simhash.near_duplicates(docs)).collect()}
    assert 11 in kept and 12 not in kept and None in kept
    assert simhash.near_duplicates(none).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    table = spark.createDataFrame([(1, PASSAGE), (1, LONG), (1, LONG), (2, PASSAGE)], "doc_id long, text string")
    kept = simhash.keep_one_of_each(table, simhash.near_duplicates(table))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, PASSAGE), (1, LONG)])


def test_a_long_chain_is_one_component(spark):
    order = RANDOM.sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a long, b long")
    assert Counter(r.component for r in connected_components(links).collect()) == {0: 200, 500: 2}


def test_benchmark_items_are_found_where_they_are(spark, docs, none):
    items = spark.createDataFrame([(1, re.sub("[a-z]", lambda m: m[0].upper(), PASSAGE).replace(" ", ", ")), (2, prose(30)), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_items(docs, items).collect()}
    assert set(found) == {(6, 1), (7, 1)}
    assert TEXTS[6][found[6, 1].start:found[6, 1].end] == PASSAGE
    assert decontamination.find_items(none, items).count() == decontamination.find_items(docs, items.limit(0)).count() == 0


def test_edited_copies_of_benchmark_items_are_found(spark):
    """Copies with one to three replaced words, made up here, are found wherever their similarity is 0.8 or more."""
    pick, items, copies = random.Random(5), [], []
    for i in range(300):
        item = [f"w{i}x{k}" for k in range(pick.randint(46, 130))]
        shingles, words = {tuple(item[k:k + 5]) for k in range(len(item) - 4)}, list(item)
        for place in pick.sample(range(len(item)), pick.randint(1, 3)):
            words[place] = "edited"
        kept = len(shingles & {tuple(words[k:k + 5]) for k in range(len(words) - 4)})
        items.append((i, " ".join(item)))
        if kept / (2 * len(shingles) - kept) >= 0.8:
            copies.append((i, " ".join([prose(pick.randint(0, 90)), *words, prose(20)])))
    found = decontamination.find_items(spark.createDataFrame(copies, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(copies) > 150 and {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in copies}


def test_personal_data_by_format_and_context(spark, docs, none):
    found = by_id(pii.find_personal_data(docs))
    text = TEXTS[13]
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in found[13].spans.split(","))] == [
        "ann.b@ex-1.example.org", "10.0.0.1", "+44 (20) 7946-0000"]
    assert found[0].spans == "" and found[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[13] == "mail [EMAIL] or [IP],▁ [PHONE]" and masked[0] is None and masked[4] == LONG
    calls = [(i, f"call me at +1 555 010 {i:04d} now", None, None) for i in range(20)] + [(99, "call me at ext-7781 now", None, None)]
    assert by_id(pii.find_personal_data(spark.createDataFrame(calls, SCHEMA)))[99].spans == "phone:11:19"
    assert pii.find_personal_data(none).count() == 0


def test_numbers_of_an_unseen_format_are_learned_whole(spark):
    """Two thirds of the numbers have a known format; all are made up."""
    local = ["020 7946 0958", "(020) 7946 0{:03d}", "555.010.{:04d}", "020-7946 1{:03d}"]
    numbers = [f"+1 555 010 {i:04d}" if i % 3 else local[i // 3 % 4].format(i) for i in range(60)]
    calls = spark.createDataFrame([(i, f"call me at {n}, 7 days", None, None) for i, n in enumerate(numbers)], SCHEMA)
    assert {r.text for r in pii.mask_personal_data(calls).collect()} == {"call me at [PHONE], 7 days"}
    spans = pii.base_spans(text := "port 5 10.0.0.1 443 and (020) 7946 0958.")
    assert [text[i["start"]:i["end"]] for i in pii._identifiers(text, spans)] == ["5", "10.0.0.1", "443", "(020) 7946 0958"]


def test_best_segmentations_match_all_paths(docs):
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    rows = by_id(pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))
    for i, text in enumerate(TEXTS):
        assert pieces.decode_ids(model, rows[i].ids) == (text or "")
        scores = [rows[i].score, *(r.score for r in rows[i].runners_up)]
        assert scores == sorted(scores, reverse=True) and (len(scores) == 4 or len(text or "") < 5)
        for runner in rows[i].runners_up:
            ids = list(rows[i].ids)
            for change in reversed(runner.changes):
                ids[change.at:change.at + change.dropped] = change.ids
            assert ids != rows[i].ids and pieces.decode_ids(model, ids) == text


def every_cut(model, ids_of, text):
    """Scores of all ways to cut a text into pieces; a character without a piece is spelled in bytes."""
    text = "▁" + text.replace(" ", "▁")
    worst, found = float(model.scores.min()) - 10, []

    def cut(at, score):
        if at == len(text):
            found.append(score)
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in ids_of and not re.search("[^▁]▁", text[at:end]):
                cut(end, score + float(model.scores[ids_of[text[at:end]]]))
            elif end == at + 1:
                cut(end, score + worst)

    cut(0, 0.0)
    return sorted(found, reverse=True)


def test_best_scores_match_a_list_of_all_cuts(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    own, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_model(path)
    ids_of = {own.id_to_piece(i): i for i in range(own.get_piece_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))}
    texts = ["".join(RANDOM.choices("theanr sio é𝄞", k=RANDOM.randint(1, 11))) for _ in range(150)]
    for row in pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect():
        want = every_cut(model, ids_of, texts[row.doc_id])[:4]
        assert [row.score, *(r.score for r in row.runners_up)] == pytest.approx(want, abs=1e-3), texts[row.doc_id]


def test_pieces_decode_to_the_texts(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    found = by_id(pieces.decode(pieces.encode(docs, path), path))
    assert {i: r.text for i, r in found.items()} == {None: "no id", **{i: t or "" for i, t in enumerate(TEXTS)}}
    assert by_id(pieces.encode_and_decode(docs, path)) == found
    assert pieces.decode(pieces.encode(none, path), path).count() == pieces.encode_and_decode(none, path).count() == 0


def test_piece_encoding_job_gives_digests_of_the_texts(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = {r.doc_id: r.text_sha256 for r in jobs.piece_encoding(spark, sf001).select("doc_id", "text_sha256").collect()}
    assert found == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_token_files_give_back_the_ids(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    plain, at = Tokenizer.from_file(path), 0
    found = by_id(token_files.checksums(token_files.write(docs, path)))
    for i, text in [(None, "no id"), *enumerate(TEXTS)]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_files.checksums(token_files.write(none, path)).count() == 0


def test_special_tokens_in_texts_and_forgotten_pieces():
    """Names of special tokens in a text give what the library gives, and so do pieces met again after they were forgotten."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    plain, encoder = Tokenizer.from_file(path), token_files._Encoder(path, most=40)
    names = [t.content for t in plain.get_added_tokens_decoder().values() if t.special]
    assert names
    for text in [f"a b{names[0]} c", f"{names[0]}", *(prose(30) for _ in range(20))] * 2:
        assert encoder.encode([text], 2)[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]


def test_words_are_encoded_apart_from_their_marks():
    """Marks, line feeds and contractions behind a word give what the library gives; a word is remembered whatever follows it."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    plain, encoder, draw = Tokenizer.from_file(path), token_files._Encoder(path, most=300), random.Random(3)
    bits = [*WORDS[:9], "Be", "ß", "ª", "'s", "'", ".", ",", "...", "$$$$", "_", "1", "\n", "\n\n", "\t", "\xa0", "я", "—", *" " * 9]
    for text in ("".join(draw.choices(bits, k=40)) for _ in range(2000)):
        assert encoder.encode([text], 2)[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
    encoder = token_files._Encoder(path)
    encoder.encode(["a eadbc,"], 2)
    assert "eadbc" in encoder.known


def test_likelihoods_count_every_token(docs, none):
    found = by_id(language_model.score(docs, most=20))
    rows = {**dict(enumerate(TEXTS)), None: "no id"}
    tokens = {i: [*words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in rows.items()}
    held = {i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2 for i in rows}
    counts = Counter(t for i in rows if not held[i] for t in tokens[i])
    total = counts.total()
    for i in rows:
        want = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i])
        assert (found[i].held_out, found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            held[i], len(tokens[i]), sum(t in counts for t in tokens[i]), total)
        assert found[i].base_score == pytest.approx(want) and found[i].score < 0
    assert language_model.score(none).count() == 0


def test_token_probabilities_sum_to_one():
    """Over all counted tokens and one never seen, with any weights."""
    rng = np.random.default_rng(5)
    tokens, n = rng.integers(1, 1 << 63, 900).astype(np.uint64), np.sort(rng.zipf(1.5, 900).clip(max=10 ** 6))
    known = language_model._vocabulary(tokens, n, int(n.sum()), len(n))
    entries = np.append(known.entries, 0)
    features = np.tile(rng.integers(1, 1 << 63, (2, 1)).astype(np.uint64), len(entries))
    weights = rng.normal(size=(1 << 10, language_model.CHOICES)).astype(np.float32)
    token, _, chosen, chances = language_model._choices(known, weights, entries, features)
    logs = np.bincount(token, np.log(chances[np.arange(len(chosen)), chosen]))
    share = np.where(entries == 0, (np.append(known.counts, 0) + 1) / known.shared_mass, 1)
    assert (np.exp(logs) * share).sum() == pytest.approx(1, abs=1e-4)
    plain = known.start - np.log(np.exp(known.start).sum(axis=1, keepdims=True))
    common = int(np.argmax(known.counts))
    at = known.first[known.entries[common]] + np.arange(known.lengths[known.entries[common]])
    assert np.exp(plain.ravel()[known.steps[at]].sum()) == pytest.approx(known.counts[common] / known.total, rel=1e-3)


def test_context_is_learned_for_rare_words_too(spark):
    """Each of 600 words is always followed by the same one; plain counts can't tell which."""
    words = RANDOM.sample([a + b for a in WORDS[:40] for b in WORDS[40:80]], 600)
    def walk():
        at = RANDOM.randrange(600)
        return " ".join(words[(at + i) % 600] for i in range(150))
    table = spark.createDataFrame([(i, walk()) for i in range(400)], "doc_id long, text string").repartition(4)
    held = language_model.score(table).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)], 0) for i in range(700)]
    odd = [(50, [0.0] * 6, 1), (701, None, 0), (702, [None, 1.0], 0), (703, [float("nan")] * 6, 0), (704, [3.0], 0), (None, [1.0], 0), (705, [], 0)]
    rows[50] = (50, [0.5] * 6, 0)
    vectors = {i: np.floor(256 * np.float32(np.pad(v, (0, 6 - len(v)))).astype(float)) for i, v, _ in [*rows, (704, [3.0], 0), (705, [], 0)]}
    vectors[50] = np.zeros(6)  # the smaller of the two
    want = {(q, n + 1, i, int(vectors[q] @ vectors[i])) for q in range(0, 701, 50) if q in vectors for n, i in enumerate(
        sorted((i for i in vectors if i != q), key=lambda i: (-(vectors[q] @ vectors[i]), i))[:5])}
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, rank int")
    assert {tuple(r) for r in vector_search.nearest(table).collect()} == want
    assert vector_search.nearest(table.limit(0)).count() == 0


def test_vector_search_broadcasts_no_queries(spark):
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(*[F.rand(i) for i in range(4)]).alias("embedding"))
    found = vector_search.nearest(table, query_every=5)
    assert found.count() == 300
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_article_text_of_pages(spark):
    page = ("<html><head><title>No</title><script>var a = '</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            "<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>\n  part<br>goes on.<p>Last.<div class='ad'>Buy</div></article>"
            "<div id=comments><p>Nice one, thank you for writing all of this down.</p></div><footer>&copy;</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(pages).collect()}
    assert found[1] == ("A & B\nFirst bold part goes on.\nLast.", 36) and found[2] == found[3] == ("", 0)


@pytest.mark.parametrize("start, end", [
    ('<form id="aspnetForm"><div>', "</div></form>"), ('<div class="layout has-sidebar">', "</div>"),
    ('<form><div class="page search-layout"><article>', "</article></div></form>"), ('<div class="sidebar-layout">', "</div>")])
def test_articles_inside_marked_wrappers_are_kept(start, end):
    """Pages made up for the test."""
    title, body, comments = "A title of six words here", [prose(60), prose(45)], [prose(50) for _ in range(9)]
    menu = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/b">More news</a></li></ul>'
    article = f'<div class="entry-header"><h1>{title}</h1></div>' + "".join(f"<p>{b}</p>" for b in body)
    page = f"<body>{menu}{start}{menu}{article}{end}<footer>All rights reserved</footer></body>"
    assert html_text.main_text(page, html_text.train()) == "\n".join([title, *body])
    below = '<div id="comments">' + "".join(f"<p>{c}</p>" for c in comments) + "</div>"
    for page in (f"<body>{menu}{article}{below}</body>", f"<body>{start}{menu}{article}{below}{end}</body>"):
        assert html_text.main_text(page, html_text.train()) == "\n".join([title, *body])


def test_sections_named_for_their_subject_are_kept():
    """Class names of an article's own sections may hold words that elsewhere mark adverts or menus. The page is made up."""
    sections = {'class="related-work"': prose(40), 'class="social-history wide"': prose(40), 'id="form-and-function"': prose(40)}
    around = {'class="related-posts"': prose(12), 'class="ad-slot-3"': prose(30), 'id="comment-list"': prose(50), "class='share'": "Share this"}
    parts = [f"<section {name}><p>{text}</p></section>" for name, text in (sections | around).items()]
    page = f"<body><nav><a href=/>Home</a></nav><article><h1>A title</h1><p>{PASSAGE}</p>{''.join(parts)}</article></body>"
    assert html_text.main_text(page, html_text.train()) == "\n".join(["A title", PASSAGE, *sections.values()])


def test_no_and_repeated_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>" + PASSAGE)] * 2 + [(None, None, "<p>" + PASSAGE)], "page_id long, url string, html string")
    assert sorted((r.page_id or 0, r.text) for r in html_text.extract(pages).collect()) == [(0, PASSAGE), (1, PASSAGE), (1, PASSAGE)]
    assert html_text.extract(pages.limit(0)).count() == 0


def test_toxicity_is_learned_from_document_labels(spark, docs, none):
    bad = [prose(30) + ". " + ("You vile gorf! " if i % 3 == 0 else "") + prose(30) + "." for i in range(400)]
    table = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(bad)], SCHEMA)
    labels = table.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train(table, labels)
    for row in toxicity.score(table, model).filter(toxicity.is_held_out("doc_id")).collect():
        assert (row.score >= 0.5) == (row.doc_id % 3 == 0)
        assert all("gorf" in bad[row.doc_id][s.start:s.end] for s in row.sentences)
    assert by_id(toxicity.score(docs, model))[0].score == 0
    assert toxicity.score(docs, model).select(toxicity.is_held_out("doc_id").alias("h")).filter("h is null").count() == 0
    assert toxicity.score(docs, toxicity.train(none, labels)).filter("score >= 0.5").count() == 0


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    encoded = corpus_pipeline.run(spark, folder)
    assert 0.6 * spark.read.parquet(f"{folder}/documents.parquet").count() < encoded.count()
