"""Similarity self-join of texts on word n-grams, by chosen paths.

Texts are sets of five-word runs, and two texts are linked when their sets have a
Jaccard similarity of 0.8 or more. Texts with equal sets are folded into one
representative first. A minimum-hash signature stands for each set. In every run
the representatives are split by the signature values at sampled places: those
that share a value stay together, and a bucket that is still large is split again
on further places. Small buckets, and large ones at the last level in blocks, are
compared exactly. Runs are repeated until a pair at the threshold is met with the
target probability. A pair met in several buckets counts only in the lowest one.

Nothing grows with the square of a group but the comparisons inside it: buckets
return a link count and one edge per text, never pairs.

Edge cases: NULL and wordless texts form a class of their own each; a text of
fewer than five words is one run; a row that is repeated with its id and text
counts as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.components import components
from wattcast.llm.text import WordCache, per_text, prepare

PLACES = 64
ODD = (np.random.default_rng(7).integers(1, 1 << 32, PLACES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
SHIFT = np.random.default_rng(8).integers(1, 1 << 32, PLACES, dtype=np.uint64).astype(np.uint32)
FACTORS = np.random.default_rng(9).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def run_hashes(text: str, word_hash, n: int) -> np.ndarray:
    """Distinct hashes of the runs of ``n`` words, in order."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint32)
    codes = np.fromiter(map(word_hash, words), np.uint64, len(words))
    n = min(n, len(codes))
    sums = sum(codes[i:len(codes) - n + 1 + i] * FACTORS[i] for i in range(n))
    return np.unique((sums ^ (sums >> np.uint64(29))) * FACTORS[-1] >> np.uint64(32)).astype("<u4")


def word_hashes() -> WordCache:
    return WordCache(lambda word: xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")))


def sets(text: Column, n: int) -> Column:
    """Struct: ``key``, 128 bits that are equal for equal sets (NULL for none), and the minimum-hash ``signature``."""

    def start():
        words = word_hashes().__getitem__

        def one(content: str) -> tuple:
            hashes = run_hashes(content, words, n)
            if not len(hashes):
                return None, None
            least = np.full(PLACES, 0xFFFFFFFF, np.uint32)
            for at in range(0, len(hashes), 4096):
                part = hashes[at:at + 4096, None] * ODD
                least = np.minimum(least, ((part ^ (part >> np.uint32(15))) * SHIFT).min(0))
            return xxhash.xxh3_128_digest(hashes.tobytes()), least.view(np.int32)

        return lambda texts: [one(t) for t in texts]

    return per_text(text, "key binary, signature array<int>", start)


def runs_needed(similarity: float, recall: float, depth: int = 2) -> int:
    """Runs after which a pair at the threshold has shared a bucket ``depth`` levels down with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def buckets(reps: DataFrame, runs: int, small: int, levels: int, similarity: float) -> DataFrame:
    """(path, rep, n): every bucket of at least two representatives that isn't split further."""
    frontier = reps.select("rep", "signature", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("path"))
    found = None
    for level in range(1, levels + 1):
        # One place always and a second one now and then: 1 / similarity places on average keep a close pair together.
        place = F.pmod(F.xxhash64("path", F.lit(level)), F.lit(PLACES)).cast("int")
        other = F.when(F.pmod(F.xxhash64("path", F.lit(-level)), F.lit(1000)) < 1000 * (1 / similarity - 1),
                       F.pmod(place + 1 + F.pmod(F.xxhash64("path"), F.lit(PLACES - 1)), F.lit(PLACES)).cast("int"))
        rows = frontier.select("rep", "path", "signature", F.explode(F.array_compact(F.array(place, other))).alias("place"))
        rows = rows.select("rep", F.xxhash64("path", "place", F.get("signature", F.col("place"))).alias("path"))
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = rows.join(sizes, "path").checkpoint()
        last = level == levels
        leaves = rows if last else rows.where(F.col("n") <= small)
        found = leaves if found is None else found.unionAll(leaves)
        large = rows.where(F.col("n") > small)
        if last or large.isEmpty():
            break
        frontier = large.select("rep", "path").join(reps, "rep")
    return found


def compare(members: list[dict], similarity: float) -> list[tuple]:
    """(rep, smallest rep reached, links counted here) of the members of one bucket that have a link."""
    path, n = members[0]["path"], len(members)
    ids = np.array([m["rep"] for m in members])
    parts = np.array([m["part"] for m in members])
    hashes = [np.frombuffer(m["hashes"], "<u4") for m in members]
    sizes = np.array([len(h) for h in hashes])
    owner = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 8192
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        grid = np.zeros((n, width), np.float32)
        grid[owner[a:b], column[a:b] - low] = 1
        common += grid @ grid.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    if members[0]["across"]:
        linked &= parts[:, None] != parts
    if not linked.any():
        return []
    root = np.arange(n)
    order = np.argsort(ids)
    rank = np.empty(n, int)
    rank[order] = np.arange(n)
    root = rank.copy()
    while True:
        least = np.minimum(root, np.where(linked, root, n).min(1))
        if (least == root).all():
            break
        root = least
    # Pairs that also meet in a bucket of lower path are counted there.
    counted = linked.copy()
    lower: dict[int, list[int]] = {}
    for i, m in enumerate(members):
        for other in m["paths"]:
            if other < path:
                lower.setdefault(other, []).append(i)
    for places in lower.values():
        if len(places) > 1:
            counted[np.ix_(places, places)] = False
    links = counted @ np.array([m["copies"] for m in members], np.int64)
    return [(int(ids[i]), int(ids[order[root[i]]]), int(links[i])) for i in np.flatnonzero(linked.any(1))]


def compare_buckets(rows: DataFrame, similarity: float) -> DataFrame:
    """Link counts and edges of all buckets; a task holds one bucket or block at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("rep", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])
        held, key, out = [], None, []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in batch.slice(at, 256).to_pylist():
                    if (row["path"], row["block"]) != key:
                        if len(held) > 1:
                            out += compare(held, similarity)
                        held, key = [], (row["path"], row["block"])
                    held.append(row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=schema)
                out = []
        if len(held) > 1 and (out := compare(held, similarity)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=schema)

    dealt = rows.repartition("path", "block").sortWithinPartitions("path", "block")
    return dealt.mapInArrow(run, "rep long, root long, links long")


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8,
                 recall: float = 0.999, small: int = 64, levels: int = 3, block: int = 512) -> DataFrame:
    """``key``, ``class_id`` (the class's smallest id) and ``n_links``, the other documents at the similarity or above."""
    prepare(docs.sparkSession)
    content = F.col(text)
    signed = docs.select(F.col(key).cast("long").alias("id"), sets(content, n).alias("s")).select("id", "s.*").checkpoint()
    groups = signed.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("rep"), F.count_distinct("id").alias("copies"))
    groups = groups.checkpoint()
    reps = signed.join(groups.select(F.col("rep").alias("id")), "id", "left_semi").select(F.col("id").alias("rep"), "signature")
    found = buckets(reps.dropDuplicates(["rep"]), runs_needed(similarity, recall), small, levels, similarity)

    paths = found.groupBy("rep").agg(F.collect_set("path").alias("paths")).join(groups.select("rep", "copies"), "rep")

    def start():
        words = word_hashes().__getitem__
        return lambda texts: [(run_hashes(t, words, n).tobytes(),) for t in texts]

    hashes = (docs.select(F.col(key).cast("long").alias("rep"), per_text(content, "hashes binary", start)["hashes"].alias("hashes"))
              .join(paths, "rep").dropDuplicates(["rep", "hashes"]))
    split = F.ceil(F.col("n") / block).cast("int")
    part = F.pmod(F.xxhash64("rep"), split).cast("int")
    rows = found.distinct().select("path", "rep", part.alias("part"), F.explode(F.sequence(F.lit(0), split - 1)).alias("other"))
    rows = rows.select("path", "rep", "part", (F.col("part") != F.col("other")).alias("across"),
                       F.concat_ws("-", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    linked = compare_buckets(rows.join(hashes, "rep"), similarity).checkpoint()

    roots = components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (groups.join(roots.withColumnRenamed("node", "rep"), "rep", "left").join(links, "rep", "left")
               .select("key", F.coalesce("root", "rep").alias("class"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (signed.select("id", "key").join(classes, "key", "left")
            .select(F.col("id").alias(key), F.coalesce("class", "id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each class of similar texts, the one with the smallest id; a repeated row is kept once."""
    extra = join_similar(docs).where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    # Only repeated ids call for a shuffle of the texts.
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
