"""Groups spelling variants: words one edit apart, each pointing at a far more frequent form.

Words are counted over all texts. Two words are near when exactly one inserted,
deleted or replaced character turns one into the other. Such words lie in the
same or in neighbouring length blocks, and their letter counts have a squared
distance of at most two. Length blocks are parted further: cut the shorter word
into three pieces, and at least two of them are the same in both words. So only
words that share two pieces meet, in blocks of bounded size; a NumPy product of
their letter counts gives all squared distances at once, and only pairs at most
two apart are compared letter by letter. A pair that could meet in several
blocks counts in one of them.

Edge cases: NULL and wordless texts add no words; repeated rows count each time;
of equally frequent forms the first in code-point order is taken; a word without
near words has no form and is its own root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import prepare

# Latin letters with and without accents.
WORD = r"[A-Za-zÀ-ÿ]+"
PIECES = 3
# Rows of a letter-count matrix: whole groups are put together up to the first number, larger groups are cut at the second.
TOGETHER, LARGEST = 256, 1024
COUNTED = pa.schema([("word", pa.string()), ("n", pa.int64())])
NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def lower_ascii(text: str) -> str:
    """Lower case for A-Z only."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, text: str = "text", pattern: str = WORD, held: int = 500_000) -> DataFrame:
    """(word, n): occurrences of every word; a task adds up to ``held`` words before it passes them on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = re.compile(pattern).findall, Counter()

        def out() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              schema=COUNTED)
            counts.clear()
            return rows

        for batch in batches:
            for content in batch.column(0):
                counts.update(words(lower_ascii(content.as_py() or "")))
                if len(counts) >= held:
                    yield out()
        yield out()

    partial = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def cuts(size: int) -> list[int]:
    return [size * i // PIECES for i in range(PIECES + 1)]


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def shared_first(a: str, b: str, piece: int) -> bool:
    """Whether leaving out ``piece`` is the first way in which the rest of both words is the same."""
    size = min(len(a), len(b))
    for at, (low, high) in enumerate(pairwise(cuts(size))):
        if at == piece:
            return True
        if a[:low] == b[:low] and a[len(a) - size + high:] == b[len(b) - size + high:]:
            return False
    return True


def near_words(rows: list[dict]) -> list[tuple]:
    """(word, near words here, count of the most frequent one, that word) of rows that hold whole groups, in order."""
    words = [r["word"] for r in rows]
    sizes = np.array([len(w) for w in words])
    letters, column = np.unique(np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4"), return_inverse=True)
    cells = np.repeat(np.arange(len(words)), sizes) * len(letters) + column
    counts = np.bincount(cells, minlength=len(words) * len(letters)).reshape(len(words), -1).astype(np.float32)
    squares = (counts * counts).sum(1)
    close = squares[:, None] + squares - 2 * (counts @ counts.T) < 2.5
    group = np.array([r["group"] for r in rows])
    part = np.array([r["part"] for r in rows])
    close &= (group[:, None] == group) & ((part[:, None] != part) | ~np.array([r["across"] for r in rows]))
    # Two words of the longer length meet in their own length block.
    longer = sizes > np.array([r["size"] for r in rows])
    close &= ~(longer[:, None] & longer)
    found: dict[int, list] = {}
    for i, j in np.argwhere(np.triu(close, 1)).tolist():
        if one_edit(words[i], words[j]) and shared_first(words[i], words[j], rows[i]["piece"]):
            for one, other in ((i, j), (j, i)):
                best = found.setdefault(one, [0, (1, "")])
                best[0] += 1
                best[1] = min(best[1], (-rows[other]["n"], words[other]))
    return [(words[i], n, -form_n, form) for i, (n, (form_n, form)) in found.items()]


def compare_blocks(rows: DataFrame) -> DataFrame:
    """Near words of every block; a task holds a few small groups or one part of a large one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, group = [], None, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                own = (row["size"], row["piece"], row["rest"], row["block"])
                if own != key:
                    if len(held) >= TOGETHER:
                        out += near_words(held)
                        held = []
                    key, group = own, group + 1
                held.append(row | {"group": group})
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), NEAR, strict=True)],
                                                 schema=NEAR)
        if held and (out := near_words(held)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), NEAR, strict=True)],
                                             schema=NEAR)

    place = ["size", "piece", "rest", "block"]
    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, "word string, n_near long, form_n long, form string")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from every word that has one; each round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")).checkpoint()
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def group_variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of that length and count.

    A word's form is its most frequent near word, if that is at least ``ratio`` times as frequent.
    """
    prepare(docs.sparkSession)
    words = count_words(docs, text).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()

    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(F.col("size") >= least_length)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"))
    low, high = (F.floor(F.col("size") * (F.col("piece") + i) / PIECES).cast("int") for i in (0, 1))
    after = F.col("size") - high
    rows = rows.withColumn("rest", F.concat_ws(" ", F.substring("word", F.lit(1), low), F.substring("word", length - after + 1, after)))
    place = ["size", "piece", "rest"]
    sizes = rows.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / LARGEST).cast("int").alias("parts"), F.count(F.lit(1)).alias("members"))
    rows = rows.join(sizes.where("members > 1"), place)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    rows = rows.select("word", "n", *place, "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    rows = rows.select("word", "n", *place, "part", (F.col("part") != F.col("other")).alias("across"),
                       F.concat_ws("-", F.least("part", "other"), F.greatest("part", "other")).alias("block"))

    near = compare_blocks(rows).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best")).alias("best")).checkpoint()
    found = found.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))
    return (found.join(roots(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
