"""Text operators against brute force, the tokenizer libraries and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS, prose
from wattcast.llm import (byte_bpe, domain_score, fingerprints, jaccard_join, licenses, packing, quality, secrets,
                          token_counts, toxicity)
from wattcast.llm import text as text_tools
from wattcast.llm.text import tokenizer_file
from wattcast.llm.token_counts import SPLIT


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


# Quality rules

def brute_quality(text):
    words = [m.group() for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated))


def test_quality_measures_match_brute_force(documents):
    texts = [*ODD_TEXTS, "a b c a b c a b c x", "a b a b a b", "p q r\x1cs\n#|<x>\n#|<x>", prose(3, 200) + " # $ $"]
    rows = by_id(quality.score_documents(documents(texts)))
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_quality(text), i


def test_quality_thresholds_follow_the_group(spark, documents):
    plain = [prose(i, 120) for i in range(150)]
    marked = [" ".join(w + "#" for w in prose(1000 + i, 120).split()) for i in range(150)]
    odd_one = " ".join(w + "#" for w in prose(5000, 120).split())
    docs = documents([*plain, odd_one]).unionAll(
        documents(marked, source="tables").withColumn("doc_id", F.col("doc_id") + 1000))
    rows = by_id(quality.score_documents(docs))
    assert all(rows[i].kept for i in range(150)) and not rows[150].kept
    assert all(rows[1000 + i].kept for i in range(150))


def test_quality_filter_keeps_columns(documents):
    docs = documents([prose(1, 100), "short", None])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]
    assert quality.keep_good(docs.limit(0)).count() == 0


# Toxicity

def toxic_corpus():
    """Invented prose, a fifth of it sprinkled with two made-up insults and their derived forms."""
    texts, labels = [], []
    for i in range(400):
        words = prose(i, 80).split()
        if i % 5 == 0:
            for k in range(4):
                words.insert(7 * k + 3, ("grumbolt", "snarvik")[k % 2] + ("", "en", "sch")[(i + k) % 3])
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    return texts, labels


def test_toxic_documents_are_found_by_held_out_accuracy(documents):
    texts, labels = toxic_corpus()
    tagger = toxicity.fit(texts[:300], labels[:300])
    rows = by_id(documents(texts[300:]).select("doc_id", toxicity.tag(F.col("text"), tagger).alias("r")).select("doc_id", "r.*"))
    assert all((rows[i].score >= 0.5) == bool(labels[300 + i]) for i in range(100))
    text = texts[300]
    assert {text[s.start:s.end][:7] for s in rows[0].spans} == {"grumbol", "snarvik"}


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    emissions, moves = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    weights = {}
    for code in range(32):
        labels = [code >> i & 1 for i in range(5)]
        weights[tuple(labels)] = np.exp(emissions[0] @ labels + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
    total = sum(weights.values())
    expected = [sum(w for k, w in weights.items() if k[i]) / total for i in range(5)]
    assert np.allclose(toxicity.marginals(emissions, moves)[0][0], expected)


def test_toxic_marginals_do_not_depend_on_the_place_in_the_text():
    # Made-up words: a weak one between two strong ones is toxic by its neighbours only.
    strength = {"grumbolt": 3.0, "snarvik": -1.0}
    moves = np.array([[1.0, -2.0], [-2.0, 2.0]])
    span, found = "grumbolt snarvik snarvik grumbolt".split(), []
    texts = [" ".join(["plain"] * at + span + ["plain"] * (150 - at)) for at in range(40, 110)]
    _, probability, lengths = toxicity.expected_toxic(texts, lambda w: strength.get(w, -3.0), moves)
    for i, at in enumerate(range(40, 110)):
        found.append(probability[i * lengths[0] + at:][:4])
    assert np.allclose(found, found[0], atol=1e-6)
    whole = np.array([[strength.get(w, -3.0) for w in texts[0].split()] + [-30.0]])
    assert np.allclose(probability[:lengths[0]], toxicity.marginals(whole, moves)[0][0, :-1])


def test_toxicity_of_odd_texts(documents):
    texts, labels = toxic_corpus()
    rows = by_id(documents(ODD_TEXTS).select(
        "doc_id", toxicity.tag(F.col("text"), toxicity.fit(texts, labels))["score"].alias("s")))
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.s < 0.5 for r in rows.values())
    one_class = toxicity.fit(texts[1:4], [0, 0, 0])
    assert one_class.score(np.array([0.0, 50.0])).max() < 1e-9


# Similarity join

def brute_links(texts):
    words = jaccard_join.word_hashes().__getitem__
    sets = [set(jaccard_join.run_hashes(t or "", words, 5).tolist()) for t in texts]
    return [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]


def test_join_finds_every_link(documents):
    texts = [*ODD_TEXTS]
    for i in range(12):
        words = prose(50 + i, 150).split()
        texts.append(" ".join(words))
        for k in range(i):
            changed = list(words)
            changed[10 * k % 150] = "altered"
            texts.append(" ".join(changed))
        texts.append(" ".join(words))
    shared = prose(9, 60)
    texts += [f"{prose(900 + i, 50)} {shared}" for i in range(80)]
    rows = by_id(jaccard_join.join_similar(documents(texts), small=8, block=16))
    assert [rows[i].n_links for i in range(len(texts))] == brute_links(texts)
    assert rows[5].class_id == rows[6].class_id == 5
    assert [rows[i].class_id for i in (0, 1, 2)] == [0, 1, 2]


def test_join_keeps_one_of_each_class(documents):
    docs = documents([prose(1, 60), prose(1, 60), prose(2, 60), None, None])
    kept = jaccard_join.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0


def test_repeated_rows_count_as_one_document(documents):
    words = prose(1, 150).split()
    docs = documents([" ".join(words), " ".join([*words[:-1], "altered"]), " ".join(words), prose(2, 60), None])
    repeated = docs.unionAll(docs).unionAll(docs.where("doc_id < 2"))
    rows = jaccard_join.join_similar(repeated).collect()
    assert len(rows) == 12
    assert {(r.doc_id, r.class_id, r.n_links) for r in rows} == {(0, 0, 2), (1, 0, 2), (2, 0, 2), (3, 3, 0), (4, 4, 0)}
    assert sorted(r.doc_id for r in jaccard_join.keep_one(repeated).collect()) == [0, 3, 4]


# Secrets

# These credentials are made up for the test.
SECRET_TEXTS = [None, "", "token = \"ab12cd34\" and password:x", "TOKEN=token=abcdef API_KEY: 'zzzzzz'", "AKIA" + "B" * 16 + " AKIASHORT",
                "é\U0001F600 " + "0123456789abcdef" * 2 + "\npasswd='hunter22'", "secret  =  aaaaa", "apikey=" + "a1" * 15]


def brute_spans(text):
    text = text or ""
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text, re.I | re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_fixed_forms_match_brute_force(documents):
    rows = by_id(secrets.scan(documents(SECRET_TEXTS + ODD_TEXTS)))
    for i, text in enumerate(SECRET_TEXTS + ODD_TEXTS):
        assert rows[i].base_sha256 == hashlib.sha256(brute_spans(text).encode()).hexdigest(), text
        assert set(filter(None, brute_spans(text).split(","))) <= set(rows[i].spans.split(","))


def test_each_form_is_counted_by_its_kind(documents):
    # Made-up credentials: counts differ from form to form, and kinds don't come in the order of their numbers.
    texts = ["0123456789abcdef" * 2 + " token=abcdef", " ".join(["AKIA" + "A1B2" * 5] * 3), "token=abcdef " * 4]
    rows = by_id(secrets.scan(documents(texts)))
    assert [(rows[i].n_assign, rows[i].n_access, rows[i].n_hex) for i in range(3)] == [(1, 0, 1), (0, 3, 0), (4, 0, 0)]


def test_random_strings_are_told_from_identifiers(spark, documents):
    chance = [(hashlib.sha256(str(i).encode()).hexdigest(), True) for i in range(100)]
    ordinary = [(w, False) for w in prose(4, 3000).split() if len(w) > 5]
    ratio = secrets.fit_ratio(spark.createDataFrame(chance + ordinary, "string string, random boolean"))
    unseen = hashlib.sha256(b"unseen").hexdigest()[:22]
    docs = documents([f"see {unseen} here", "see " + "bacedifogu" * 3 + " here"])
    found = by_id(docs.select("doc_id", secrets.written(secrets.find_secrets(F.col("text"), ratio)).alias("s")))
    assert (found[0].s, found[1].s) == ("random:4:26", "")


def test_redaction_keeps_documents(documents):
    docs = documents(SECRET_TEXTS)
    rows = by_id(secrets.redact(docs))
    assert secrets.redact(docs).columns == docs.columns and len(rows) == len(SECRET_TEXTS)
    assert rows[0].text is None and rows[2].text == '[secret]" and password:x'
    assert rows[2].n_chars == len(rows[2].text)


# Tokens

@pytest.fixture(scope="module")
def mixed_texts():
    return [t or "" for t in ODD_TEXTS] + ["It's  we'll\n\n x 12١ <|endoftext|> end ", "Ᲊ՘ new letters \U00010D4A",
                                         "tab\t\t x\r\n  y", "中文" * 40, "a" * 90 + "b" * 70,
                                         "".join(map(chr, range(256))) * 2, "caf\xe9\xa0\x85 \x1c\x1d 1\xb2\xbd \xaa\xb5 "]


def test_token_counts_match_the_library(documents, mixed_texts):
    from tokenizers import Tokenizer

    path = tokenizer_file(None, "byte_bpe_50k.json")
    rows = by_id(token_counts.count_tokens(documents(mixed_texts), path))
    encoded = Tokenizer.from_file(path).encode_batch(mixed_texts, add_special_tokens=False)
    assert [rows[i].n_tokens for i in range(len(mixed_texts))] == [len(e.ids) for e in encoded]


def test_encoding_matches_the_library_and_decodes(documents, mixed_texts):
    import tiktoken

    path = tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = by_id(byte_bpe.round_trip(byte_bpe.encode(documents(mixed_texts), path, frequent=50, counted=1.0), path))
    for i, text in enumerate(mixed_texts):
        ids = library.encode_ordinary(text)
        assert rows[i].n_tokens == len(ids), text[:50]
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_encoding_takes_long_unbroken_strings_and_empty_tables(documents):
    import tiktoken

    path = tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = ["abcdefghij" * 100_000, "漢字仮名" * 5_000, *("xq" * 29 + "z" * n for n in range(1, 8))]
    rows = by_id(byte_bpe.round_trip(byte_bpe.encode(documents(texts), path), path))
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.round_trip(byte_bpe.encode(documents(texts).limit(0), path), path).count() == 0


def test_ranks_out_of_order_are_refused():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"abc": 3, b"ab": 4}
    with pytest.raises(ValueError):
        byte_bpe.check_ranks(ranks)


# Packing

def test_packing_is_whole_and_gapless(documents, mixed_texts):
    from tokenizers import Tokenizer

    texts = mixed_texts + [prose(i, 20 * i % 900) for i in range(120)]
    path = tokenizer_file(None, "word_bpe_49k.json")
    rows = packing.pack(documents(texts).repartition(3), path, end_id=2, size=512, windows=4).collect()
    ids = [[*e.ids, 2] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
    for doc, own in pieces.items():
        assert sorted(i for r in own for i in range(r.start, r.start + r.length)) == list(range(len(ids[doc])))
    assert len(pieces) == len(texts)
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        used = sum(r.length for r in own)
        assert used <= 512
        padding += 0 if used & (used - 1) == 0 else 512 - used
    assert padding < 0.01 * sum(map(len, ids))


# Licences

def test_licence_phrases_and_edited_notices(documents):
    texts = [*ODD_TEXTS, "The MIT\nLicense, or the mit-license; not SMIT license", "Licenced under teh Apache Licence, version 2.0",
             "cc by cc by", "GNU General Public License"]
    at = len(ODD_TEXTS)
    rows = by_id(licenses.summarise(licenses.find_notices(documents(texts))))
    assert all(rows[i].n_base == 0 and rows[i].labels == "" and rows[i].first_word is None for i in range(at))
    assert (rows[at].n_base, rows[at].first_word, rows[at].last_word, rows[at].base_labels) == (2, 1, 5, "mit")
    assert (rows[at + 1].base_labels, rows[at + 1].labels) == ("", "apache") and 0.8 < rows[at + 1].score < 1
    assert (rows[at + 2].n_base, rows[at + 2].last_word) == (2, 2)
    assert rows[at + 3].spans.startswith("gpl:0:26") and rows[at + 3].n_words == 4


def test_edited_notice_before_an_exact_one_is_found():
    find = licenses.Finder(licenses.NOTICES)
    edited, exact = "released under thx mit license", "released under the mit license"
    for text in (f"{edited} or {exact}", f"{exact} or {edited}", f"{edited} {exact} {edited}"):
        starts = [m.start() for m in re.finditer("released", text)]
        assert [(m["start"], m["end"]) for m in find(text)[1]] == [(a, a + len(exact)) for a in starts]


# Fingerprints

def test_winnowing_keeps_the_rightmost_least_hash():
    text = prose(8, 300) + "z" * 300
    hashes = fingerprints.gram_hashes(text).tolist()
    expected = []
    for low in range(len(hashes) - fingerprints.WINDOW + 1):
        part = hashes[low:low + fingerprints.WINDOW]
        place = low + max(i for i, h in enumerate(part) if h == min(part))
        if not expected or expected[-1] != place:
            expected.append(place)
    assert fingerprints.winnow(text) == ([hashes[p] for p in expected], expected)


def test_shared_passages_share_fingerprints(documents):
    passage = prose(20, 60)[:fingerprints.GRAM + fingerprints.WINDOW - 1]
    a, b = (fingerprints.winnow(prose(i, 90) + passage + prose(i + 1, 70))[0] for i in (31, 41))
    assert set(a) & set(b)
    docs = documents(ODD_TEXTS).select("doc_id", fingerprints.fingerprints(F.col("text"), F.lit("one")).alias("p"))
    rows = by_id(docs.select("doc_id", fingerprints.written(F.get("p", F.lit(0))).alias("w"),
                             fingerprints.likeness(F.get("p", F.lit(0)), F.get("p", F.lit(1))).alias("near")))
    assert rows[0].w == rows[1].w == "" and rows[5].w == rows[6].w and rows[3].near == 1.0 and rows[0].near == 0.0


def test_short_texts_keep_fingerprints_when_a_quarter_is_replaced():
    for size in range(30, 201):
        text = prose(size, 200)
        own, edited, inside = (set(fingerprints.winnow(t)[0]) for t in (
            text[:size], text[:size - size // 4] + prose(size + 500, 200)[:size // 4], prose(7, 90) + text[:size] + prose(8, 90)))
        assert own & edited and own & inside, size


# Language-model scores

def test_documents_like_the_target_score_lower(documents):
    def text(seed, first):
        own = prose(first, 150).split()
        return " ".join(random.Random(seed).choices(own, k=200))

    docs = documents([*[text(i, 1) for i in range(30)], *[text(i, 2) for i in range(30)], *ODD_TEXTS])
    rows = by_id(domain_score.score_documents(docs, docs.where("doc_id < 20")))
    assert max(rows[i].score for i in range(20, 30)) < min(rows[i].score for i in range(30, 60))
    assert (rows[60].n_words, rows[60].target_loss, rows[60].score) == (0, None, 0.0)
    assert domain_score.score_documents(docs.limit(0), docs).count() == 0


def test_domain_scores_do_not_depend_on_blocks(documents, monkeypatch):
    docs = documents([*[prose(i % 9, 60) for i in range(40)], *ODD_TEXTS])
    whole = by_id(domain_score.score_documents(docs, docs.where("doc_id < 9")))
    monkeypatch.setattr(domain_score, "BLOCK", 2000)
    parts = by_id(domain_score.score_documents(docs, docs.where("doc_id < 9")))
    assert len(parts) == len(whole) == docs.count()
    assert all(parts[i].score == pytest.approx(whole[i].score) for i in whole)


def test_losses_match_a_brute_force_bigram_model(documents, monkeypatch):
    monkeypatch.setattr(domain_score, "BLOCK", 1500)
    texts = ["a b a b c", "a b", "c a  b\tB", "x y z", None, "é é a", *[prose(i % 7, 40) for i in range(30)]]
    docs = documents(texts)
    rows = by_id(domain_score.score_documents(docs, docs.where("doc_id < 12")))
    words = [(t or "").lower().split() for t in texts]

    def loss(number, members):
        others = [words[i] for i in members if i != number]
        every = [words[i] for i in range(len(texts)) if i != number]
        single, pairs, before = Counter(), Counter(), Counter()
        for own in others:
            single.update(own)
            pairs.update(zip([None, *own], own, strict=False))
            before.update([None, *own])
        shared, n = Counter(w for own in every for w in own), sum(map(len, every))
        total = 0.0
        for first, second in zip([None, *words[number]], words[number], strict=False):
            base = (single[second] + domain_score.WORD_PRIOR * (shared[second] + 0.5) / (n + 1)) / (single.total() + domain_score.WORD_PRIOR)
            total -= np.log((pairs[first, second] + domain_score.PAIR_PRIOR * base) / (before[first] + domain_score.PAIR_PRIOR))
        return total / len(words[number])

    for i in range(len(texts)):
        if words[i]:
            assert rows[i].target_loss == pytest.approx(loss(i, range(12))), i
            assert rows[i].background_loss == pytest.approx(loss(i, range(len(texts)))), i


# Very long strings

def test_a_million_characters_take_time_in_proportion(documents):
    started = time.monotonic()
    rng = random.Random(1)
    unbroken, *keys = ("".join(rng.choices("ghijkqxz0123XYZ", k=n)) for n in (1_000_000, *[30] * 20))
    # The keys are made up; they show what a random string looks like.
    docs = documents([f"token = {keys[0]} {unbroken}", "released under thx mit license or " * 30_000, *[f"token = {k}" for k in keys],
                      "_".join(prose(1, 3000).split()).replace("_ba", " ba")])
    found = by_id(secrets.scan(docs))
    assert found[0].spans == "assign:0:38,random:39:1000039" and found[2].n_assign == 1
    notices = by_id(licenses.summarise(licenses.find_notices(docs)))
    assert notices[1].n_base == 30_000 and notices[1].spans.count("mit:") == 60_000 and notices[0].n_words == 3
    assert time.monotonic() - started < 60


def test_results_of_texts_leave_in_slices(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(text_tools.F, "arrow_udf", lambda run, kind: lambda column: run)
    run = text_tools.per_text(None, "n int", lambda: lambda rows: [(len(t),) for t in rows])
    for part in run(iter([pa.array(["ab"] * 1200), pa.array([], pa.string())])):
        sizes.append(len(part))
    assert sizes == [512, 512, 176]


# Neighbouring documents

def test_each_text_meets_the_next_one(documents, monkeypatch):
    from wattcast.llm import neighbours

    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    texts = [prose(i, i % 5) or None for i in range(90)]
    docs = documents(texts).where("doc_id % 10 <> 3")
    ids = [i for i in range(90) if i % 10 != 3]
    found = {r.doc_id: (r.text, r.next_text) for r in neighbours.with_next_text(docs).collect()}
    assert found == {a: (texts[a] or "", texts[b] or "") for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}
    assert neighbours.with_next_text(docs.limit(0)).count() == 0
