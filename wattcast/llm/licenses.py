"""Licence notices in texts, exact phrases and notices with small edits.

Texts are compared as lower-case words parted by single spaces, so line breaks
and punctuation don't matter. A notice that may differ by k edits is cut into
k + 1 pieces; by the pigeonhole principle one of them is present unchanged. One
automaton finds the pieces of all notices, and bounded-error matching checks
each place where a piece was found. A phrase that allows no edits is its own piece.

Edge cases: NULL and empty texts have no words and no matches; of several places
of a notice that overlap, the first is reported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import per_text, prepare

# Words are runs of digits, letters and anything beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


@dataclass(frozen=True)
class Notice:
    """Words that announce a licence, and how many characters may be edited."""

    label: str
    words: str
    edits: int = 0


# Phrases that must stand exactly, each naming its licence.
PHRASES = (Notice("gpl", "gnu general public license"), Notice("apache", "apache license"),
           Notice("cc-by", "cc by"), Notice("mit", "mit license"))

# Short notices that are recognised with edits.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("cc-by-nc", "licensed under cc by nc", 1),
    Notice("cc-by-sa", "licensed under cc by sa", 1),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    Notice("mpl", "subject to the terms of the mozilla public license", 5),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 7),
)


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """``edits + 1`` parts of nearly equal length, each with its place in the notice."""
    text = f" {notice.words} " if not notice.edits else notice.words
    n = notice.edits + 1
    cuts = [len(text) * i // n for i in range(n + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


class Finder:
    """Finds notices in texts; built once in each task."""

    def __init__(self, notices: tuple[Notice, ...]):
        import ahocorasick
        import regex

        self.notices = notices
        found: dict[str, list[tuple[int, int]]] = {}
        for i, notice in enumerate(notices):
            for at, piece in pieces(notice):
                found.setdefault(piece, []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()
        self.verify = [regex.compile(rf"(?<![^ ])(?b:(?:{regex.escape(n.words, literal_spaces=True)}){{e<={n.edits}}})(?![^ ])")
                       for n in notices]

    def places(self, i: int, line: str, low: int, high: int) -> list:
        """Matches of a notice between two places: the best one, then those before and after it."""
        parts, found = [(low, high)], []
        while parts:
            low, high = parts.pop()
            if match := self.verify[i].search(line, low, high):
                found.append(match)
                parts += [(low, match.start()), (match.end(), high)]
        return found

    def __call__(self, text: str) -> tuple:
        """Word count and matches (label, exact phrase, first word, end word, start, end, likeness)."""
        words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        line = b" ".join([b"", *words, b""]).decode("latin-1")  # one character a byte: places stay cheap
        windows: dict[int, list[list[int]]] = {}
        for end, (length, places) in self.automaton.iter(line):
            for i, at in places:
                edits, start = self.notices[i].edits, end + 1 - length - at
                low, high = max(0, start - edits), start + len(self.notices[i].words) + edits + 2
                spans = windows.setdefault(i, [])
                # Neighbouring windows are searched together, up to a few notices: a search rereads its window for every match.
                if edits and spans and low <= spans[-1][1] and high - spans[-1][0] <= TOGETHER * len(self.notices[i].words):
                    spans[-1] = [min(low, spans[-1][0]), max(high, spans[-1][1])]
                else:
                    spans.append([low, high])
        matches = []
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32) if windows else []
        for i, spans in windows.items():
            notice = self.notices[i]
            for low, high in spans:
                for m in self.places(i, line, low, min(high, len(line))):
                    first, last = (int(n) - 1 for n in np.searchsorted(spaces, (
                        m.start() + (line[m.start()] == " "), m.end() - (line[m.end() - 1] == " "))))
                    matches.append((notice.label, not notice.edits, first, last + 1,
                                    1 - sum(m.fuzzy_counts) / len(notice.words)))
        if matches:
            at = [m.span() for m in WORD.finditer(text)]
            matches = [(label, exact, a, b, at[a][0], at[b - 1][1], like) for label, exact, a, b, like in
                       sorted(set(matches), key=lambda m: (m[2], m[3], m[0]))]
        return len(words), [dict(zip(FIELDS, m)) for m in matches]


# Length of a joint search window, in lengths of the notice.
TOGETHER = 8
FIELDS = ("label", "exact", "first_word", "end_word", "start", "end", "likeness")
RESULT = ("n_words long, matches array<struct<label:string,exact:boolean,first_word:long,end_word:long,"
          "start:long,end:long,likeness:double>>")


def find_notices(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """``key``, ``n_words`` and ``matches`` with word positions and character spans of each text."""
    prepare(docs.sparkSession)

    def start():
        find = Finder(notices)
        return lambda texts: [find(t) for t in texts]

    return docs.select(F.col(key).alias(key), per_text(F.col(text), RESULT, start).alias("found")).select(key, "found.*")


def summarise(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and labels of each text's matches; exact phrases are also counted on their own."""
    exact = F.filter("matches", lambda m: m["exact"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(exact, lambda m: m["first_word"])
    return found.select(
        key, "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["likeness"])), F.lit(0.0)).alias("score"),
        F.array_join(F.transform("matches", lambda m: F.concat_ws(":", m["label"], m["start"], m["end"])), ",")
        .alias("spans"))
