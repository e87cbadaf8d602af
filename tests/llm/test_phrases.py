"""Phrase mining against a brute-force count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.conftest import ODD_TEXTS
from wattcast.llm import phrases


def brute_phrases(rows, least=10, contained=50, most=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for p, a in candidates.items():
            if longer[p] * 100 < contained * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_phrases_match_brute_force(spark, monkeypatch, small):
    if small:
        for name, value in {"CHUNK": 900, "SLICE": 50, "BUCKET": 700, "TILE": 4, "CROWDED": 30, "CROWDED_SIDE": 3}.items():
            monkeypatch.setattr(phrases, name, value)
    rng = random.Random(5)
    # Made-up words; breaks, tabs and other white space between them.
    words = ["the", "Sea", "of", "é", " x", "中文", "a", "go", "\x1c", "new", "York", "york", "city"]
    rows = []
    for i in range(60):
        text = "".join(rng.choices(words, weights=range(13, 0, -1))[0] + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","])
                       for _ in range(rng.randint(0, 150)))
        rows.append((rng.choice(["en", "fr", None]), text + " new york city" * (i % 3)))
    rows += [("en", t) for t in ODD_TEXTS[:-1]]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == brute_phrases(rows)
    assert sorted(map(tuple, phrases.collocations(docs, most=7).collect())) == brute_phrases(rows, most=7)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    row = spark.range(1).selectExpr(f"{a}L a", f"{left}L l", f"{right}L r").select(phrases.cut_score("a", "l", "r").alias("s")).first()
    assert row.s == 1_000_000 * a * a // (left * right)


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
