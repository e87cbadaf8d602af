"""Small tables of documents for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def prose(seed: int, words: int) -> str:
    """Invented words, the same for a seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "same text here", "same text here", "x" * 3000, "é ß 中文 \U0001F600 ́a",
             "line\n" * 400, prose(1, 30_000)]


@pytest.fixture
def documents(spark):
    """Builds documents from texts; ids count from 0, and the table has columns named like results."""

    def build(texts, lang="en", source="web"):
        rows = [(i, t, lang, source, len(t or ""), "mine", 7) for i, t in enumerate(texts)]
        kind = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words int"
        return spark.createDataFrame(rows, kind)

    return build
