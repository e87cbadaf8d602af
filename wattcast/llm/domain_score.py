"""Cross-entropy difference between a target and a background language model.

Both are bigram models over one vocabulary, all words of all documents, with the
same smoothing. The target model is counted over chosen documents, the background
model over all of them. A document's score is its mean loss per word under the
target model less that under the background model: the lower, the more the
document resembles the target. A document's own counts are left out of the models
that score it, so that none does well by being remembered.

The models hold every word and pair of words of the corpus and grow with it, so
they are never gathered in one place. Documents are dealt into blocks of bounded
size; each block counts its words and pairs. The counts meet in as many ranges of
keys as there are blocks, packed, and each block gets back the sums of what other
blocks have too.

Edge cases: NULL and empty texts have no words, NULL losses and a score of 0;
rows with equal keys are targets alike and lie in one block;
without target documents all losses are alike and scores are near 0.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import prepare

# Bytes of text in a block, on average, and characters hashed at once.
BLOCK = 12 << 20
SLICE = 1 << 20
# Weight, in words, of the background in the target's word frequencies, and of
# the word frequencies in those of pairs.
WORD_PRIOR = 10_000
PAIR_PRIOR = 10
# Keys that stand for the start of a text and for the number of words.
START, TOTAL = 0xD1B54A32D192ED03, 0xAEF17502108EF2D9
# Bits of a key, and of its beginning that places it in a range of keys.
KEY_BITS, RANGE_BITS = 48, 30
# Words are polynomials of their bytes in this odd base, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
COUNTED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()), ("target", pa.binary()), ("every", pa.binary())])
SUMMED = pa.schema([f for f in COUNTED if f.name != "part"])
RESULT = [("n_words", pa.int64()), ("target_loss", pa.float64()), ("background_loss", pa.float64()), ("score", pa.float64())]


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of all texts in order, and each text's number of words."""
    raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)))
    keys = (sums[ends - 1] - sums[starts - 1]) * powers(pow(BASE, -1, 1 << 64), len(data))[starts]
    before = np.searchsorted(starts, np.cumsum([1, *[len(r) + 1 for r in raw]]))
    # Mixed, so that the upper bits tell short words apart too.
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29)), np.diff(before)


def documents_of(rows: pa.Table) -> pa.Table:
    """A block's documents, with ``target`` saying whether a row without text names them as targets."""
    names = pc.is_null(rows["text"])
    documents = rows.filter(pc.invert(names))
    return documents.append_column("target", pc.is_in(documents["key"], rows.filter(names)["key"].combine_chunks()))


def block_counts(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Places of each document's keys among the block's, these keys in order, and their counts.

    A document's keys are the start, its words, and then each word with what stands
    before it. Counts are those in the block's target documents and in all of them.
    """
    found, sizes, part, held = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], 0
    for text in [*rows["text"], None]:
        if part and (text is None or held > SLICE):
            keys, n = word_keys(part)
            found.append(keys)
            sizes.append(n)
            part, held = [], 0
        if text is not None:
            part.append(text.as_py())
            held += len(part[-1])
    sizes = np.concatenate(sizes)
    # Every document's words follow a start of their own.
    words = np.insert(np.concatenate(found), np.cumsum(sizes) - sizes, np.uint64(START))
    first = np.cumsum(sizes + 1) - sizes - 1
    pairs = np.concatenate([[np.uint64(0)], words[:-1]]) * np.uint64(BASE) + words
    pairs = np.delete((pairs ^ (pairs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9), first)
    keys = np.concatenate([[np.uint64(TOTAL)], words, pairs]) >> np.uint64(64 - KEY_BITS)
    seen, places = np.unique(keys.astype(np.int64), return_inverse=True)
    target = rows["target"].to_numpy()
    chosen = np.concatenate([[False], np.repeat(target, sizes + 1), np.repeat(target, sizes)])
    counts = np.stack([np.bincount(places[chosen], minlength=len(seen)), np.bincount(places, minlength=len(seen))])
    counts[:, places[0]] = sizes[target].sum(), sizes.sum()
    words, pairs = np.split(places[1:], [len(words)])
    at = np.cumsum(sizes) - sizes
    documents = [np.concatenate([words[f:f + n + 1], pairs[p:p + n]]) for f, p, n in zip(first, at, sizes, strict=True)]
    return documents, seen, counts


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in little space: small ones leave most byte planes empty."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(value: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(value.as_py()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8")[:, 0].astype(np.int64)


def packed_counts(place: str, number: int, seen: np.ndarray, counts: np.ndarray) -> dict:
    """A row of sorted keys, as steps from one to the next, and their counts."""
    return {place: number, "grams": packed(np.diff(seen, prepend=0)), "target": packed(counts[0]), "every": packed(counts[1])}


def count_block(rows: pa.Table) -> pa.Table:
    """How often each key occurs in a block's target documents and in all of them, cut into ranges of keys."""
    _, seen, counts = block_counts(documents_of(rows))
    parts, block = rows["parts"][0].as_py(), rows["block"][0].as_py()
    part = (seen >> KEY_BITS - RANGE_BITS) * parts >> RANGE_BITS
    bounds = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    return pa.Table.from_pylist([{"block": block} | packed_counts("part", int(part[a]), seen[a:b], counts[:, a:b])
                                 for a, b in zip(bounds, np.append(bounds, len(seen))[1:], strict=True)], COUNTED)


def sum_range(rows: pa.Table) -> pa.Table:
    """For each block the sums over all blocks of those keys of one range that other blocks have too."""
    grams = [unpacked(g).cumsum() for g in rows["grams"]]
    seen, places, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    sums = np.zeros((2, len(seen)), np.int64)
    for row, name in enumerate(("target", "every")):
        np.add.at(sums[row], places, np.concatenate([unpacked(c) for c in rows[name]]))
    out, ends = [], np.cumsum([len(g) for g in grams])
    for block, end, own in zip(rows["block"].to_pylist(), ends, grams, strict=True):
        found = places[end - len(own):end]
        found = found[times[found] > 1]
        if len(found):
            out.append(packed_counts("block", block, seen[found], sums[:, found]))
    return pa.Table.from_pylist(out, SUMMED)


def losses(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Mean loss per word under both models, from counts (target, all) in the order of a document's keys."""
    n = counts.shape[1] // 2
    before, words, pairs = counts[:, :n], counts[:, 1:n + 1], counts[:, n + 1:]
    # Half a count keeps words possible that no other document has.
    shared = (words[1] + 0.5) / (totals[1] + 1)
    single = (words + WORD_PRIOR * shared) / (totals[:, None] + WORD_PRIOR)
    return -np.log((pairs + PAIR_PRIOR * single) / (before + PAIR_PRIOR)).mean(1)


def score_block(rows: pa.Table, sums: pa.Table) -> pa.Table:
    """Scores of a block's documents; ``sums`` has the counts of those keys that other blocks have too."""
    rows = documents_of(rows)
    documents, seen, counts = block_counts(rows)
    for row in range(sums.num_rows):
        shared = np.searchsorted(seen, unpacked(sums["grams"][row]).cumsum())
        counts[0, shared], counts[1, shared] = unpacked(sums["target"][row]), unpacked(sums["every"][row])
    totals = counts[:, np.searchsorted(seen, TOTAL >> 64 - KEY_BITS)]
    out = []
    for places, target in zip(documents, rows["target"].to_pylist(), strict=True):
        n = len(places) // 2
        if not n:
            out.append((0, None, None, 0.0))
            continue
        _, which, times = np.unique(places, return_inverse=True, return_counts=True)
        held = np.array([target, 1])
        near, far = losses(counts[:, places] - held[:, None] * times[which], totals - held * n).tolist()
        out.append((n, near, far, near - far))
    return pa.table({"key": rows["key"], **{name: pa.array([o[i] for o in out], kind) for i, (name, kind) in enumerate(RESULT)}})


def score_documents(docs: DataFrame, targets: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, word count, both losses and their difference ``score`` for all documents.

    Those whose ``key`` is in ``targets`` make up the target model.
    """
    prepare(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(content))).first()[0] or 0
    texts = docs.select(F.col(key).alias("key"), content.alias("text"))
    # Targets travel as rows without text to the blocks of their documents, which saves a join of all texts.
    names = targets.where(F.col(key).isNotNull()).select(F.col(key).cast(texts.schema["key"].dataType).alias("key"),
                                                         F.lit(None).cast("string").alias("text"))
    spread = F.when(F.col("key").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("key"))
    blocks = math.ceil(size / BLOCK) or 1
    rows = texts.unionAll(names).withColumn("block", F.pmod(spread, F.lit(blocks))).withColumn("parts", F.lit(blocks))
    packed_rows = "block long, grams binary, target binary, every binary"
    counted = rows.groupBy("block").applyInArrow(count_block, f"part long, {packed_rows}")
    sums = counted.groupBy("part").applyInArrow(sum_range, packed_rows)
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        score_block, f"key {kind}, n_words long, target_loss double, background_loss double, score double")
    return scored.withColumnRenamed("key", key)
