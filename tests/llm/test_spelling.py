"""Spelling variants against a brute-force grouping."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.conftest import ODD_TEXTS, prose
from wattcast.llm import spelling


def edits(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character, by trying them all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def brute_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    best = {w: min(((-counts[v], v) for v in near[w]), default=(0, None)) for w in counts}
    form = {w: v if -n >= 2 * counts[w] else None for w, (n, v) in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("largest", [spelling.LARGEST, 7])
def test_variants_match_brute_force(documents, monkeypatch, largest):
    monkeypatch.setattr(spelling, "LARGEST", largest)
    rng = random.Random(3)
    # Made-up words over few letters, so that many are one edit apart, runs of one letter included.
    words = ["".join(rng.choices("aabÉÀ", k=rng.randint(4, 8))) for _ in range(120)] + ["aaaaa", "aaaaaa", "Aaaaaaa"]
    texts = [" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=300)) for _ in range(8)]
    texts += [*ODD_TEXTS[:-1], prose(4, 400)]
    rows = spelling.group_variants(documents(texts)).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows) and found == brute_variants(texts)


def test_empty_table_gives_no_words(documents):
    assert spelling.group_variants(documents(["a b"]).limit(0)).count() == 0
