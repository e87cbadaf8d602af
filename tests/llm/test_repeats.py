"""Repeated passages and the sorting of suffixes, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS, prose
from wattcast.llm import repeats
from wattcast.llm.suffix_sort import deep_shallow, lead


def test_deep_shallow_order_and_shared_prefixes():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"ab\0\xff", k=56))]
    for _ in range(400):
        base, keep = rng.choice(strings), rng.choice([0, 3, 8, 23, 24, 25, 40, 55, 56])
        strings.append(base[:keep] + bytes(rng.choices(b"ab\0\xff", k=56 - keep)))
    order, shared = deep_shallow(np.frombuffer(b"".join(strings), ">u8").reshape(-1, 7))
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings)
    assert shared.tolist() == [0, *[lead(a, b) for a, b in zip(ordered, ordered[1:], strict=False)]]


def brute_kept(texts, size):
    seen, out = {}, []
    for number, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - size + 1):
            if seen.setdefault(raw[at:at + size], number) != number:
                gone[at:at + size] = b"x" * size
        out.append(bytes(c for c, g in zip(raw, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize(("size", "chunk", "bucket"), [(50, repeats.CHUNK, repeats.BUCKET), (50, 900, 5000), (16, 2000, 9000), (128, 1500, 9000)])
def test_kept_bytes_match_brute_force(documents, monkeypatch, size, chunk, bucket):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    monkeypatch.setattr(repeats, "BUCKET", bucket)
    passages = [prose(500 + i, 40) for i in range(5)] + ["é" * 60, "ab" * 50]
    texts = [*ODD_TEXTS[:-1]]
    rng = random.Random(2)
    for i in range(60):
        own = prose(i, rng.randint(3, 60))
        passage = rng.choice(passages)
        low = rng.randrange(len(passage))
        texts.append(own + passage[low:low + rng.randint(size - 3, 200)] + prose(i + 99, 9))
    texts += texts[20:30] + ["\0" * 70, "\0" * 49, "z" + "\0" * 70]
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents(texts).repartition(5), size=size).collect()}
    assert [rows[i].kept for i in range(len(texts))] == brute_kept(texts, size)
    for i, text in enumerate(texts):
        raw, at = (text or "").encode(), 0
        pieces = b""
        for span in rows[i].removed:
            assert at <= span.start < span.end
            pieces, at = pieces + raw[at:span.start], span.end
        assert pieces + raw[at:] == rows[i].kept and rows[i].n_bytes == len(raw)


def test_repeated_and_missing_ids(spark):
    same, other = prose(1, 40), prose(2, 40)
    rows = [(1, same), (1, same), (2, same), (2, other), (None, same), (3, other)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((str(r.doc_id), len(r.kept)) for r in found)
    assert kept == sorted([("1", len(same)), ("1", len(same)), ("2", 0), ("2", len(other)), ("None", len(same)), ("3", 0)])
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
