"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of each ``window`` consecutive
hashes the smallest is kept, the rightmost where several are equal. Two texts
that share ``window + gram - 1`` characters in a row share a fingerprint.
Positions are kept beside the hashes. The window is small, so that an edit leaves
some hashes of short texts too, and the same for all texts, so that likenesses of
short and long ones mean the same.

Edge cases: NULL and empty texts have no fingerprints and are alike only among
themselves; a text shorter than ``gram`` is hashed whole; equal texts have equal
fingerprints.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcast.llm.text import WordCache, per_text

# Characters in a hashed run, and hashes in a window; powers of two let both be built by doubling.
GRAM, WINDOW = 8, 8
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    gram = min(gram, 1 << (len(codes).bit_length() - 1)) if len(codes) >= gram else 1
    if gram == 1 and len(codes):  # shorter than a run: one polynomial over the whole text
        value = 0
        for code in codes.tolist():
            value = (value * BASE + code + 1) & 0xFFFFFFFFFFFFFFFF
        sums = np.array([value], np.uint64)
    else:
        sums, factor, done = codes + np.uint64(1), BASE, 1
        while done < gram:
            sums = sums[:-done] * np.uint64(factor) + sums[done:]
            factor, done = factor * factor & 0xFFFFFFFFFFFFFFFF, done * 2
    sums = (sums ^ (sums >> np.uint64(32))) * np.uint64(MIX)
    return (sums ^ (sums >> np.uint64(29))) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[list[int], list[int]]:
    """Kept hashes and their positions, in order."""
    if not text:
        return [], []
    hashes = gram_hashes(text, gram)
    window = min(window, len(hashes))
    # The hash above, the distance from the far end below: a minimum takes the rightmost of equal hashes.
    least = (hashes << np.uint64(32)) | np.arange(0xFFFFFFFF, 0xFFFFFFFF - len(hashes), -1, dtype=np.uint64)
    done = 1
    while done < window:
        step = min(done, window - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (kept >> np.uint64(32)).tolist(), (0xFFFFFFFF - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)).tolist()


def fingerprints(*texts: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Array with a struct of ``hashes`` and ``positions`` for each of the given texts of a row."""

    def start():
        # A text may come again in another column of the next rows.
        known = WordCache(lambda t: dict(zip(("hashes", "positions"), winnow(t, gram, window))), limit=64, keep=1 << 18)
        return lambda rows: [([known[t or ""] for t in row],) for row in rows]

    kind = "prints array<struct<hashes:array<long>,positions:array<int>>>"
    return per_text(F.array(*texts), kind, start)["prints"]


def likeness(a: Column, b: Column) -> Column:
    """Shared distinct hashes over all distinct hashes of two fingerprints; two empty ones are alike."""
    every = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / every)


def written(print_: Column) -> Column:
    """A fingerprint as hash@position in hexadecimal and decimal, parted by spaces."""
    pairs = F.zip_with(print_["hashes"], print_["positions"], lambda h, p: F.concat_ws("@", F.hex(h), p))
    return F.array_join(pairs, " ")
