"""Finds phrases of two and three words that stand together more often than their parts suggest.

Words are numbered by frequency, so that frequent pairs crowd into few tiles of
the table of all pairs. A task counts a crowded tile in place, with one dense
count per cell, and all other pairs as sorted coordinates. The counts of all
tasks meet in buckets of a few neighbouring cells each. Pairs that are frequent
enough are numbered by frequency in their turn, and pairs of such a pair and the
word after it are counted the same way: those are the phrases of three words.

Texts are encoded once. Each task keeps its own numbering of words, and a join
with the table of frequent words tells every task the common numbers, so no
vocabulary has to fit into one process.

Everything holds within one language. Edge cases: NULL languages are read as
``und`` and NULL texts as empty; repeated rows count each time; a phrase never
reaches over punctuation, a line end or the end of a text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.text import prepare

BREAKS = ".,;:!?\n\x0b\x0c\r"
# All breaks read as a full stop, which is then a word of its own; A-Z in lower case, tabs as spaces.
READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS.encode(), b"abcdefghijklmnopqrstuvwxyz " + b"." * len(BREAKS))
# Words encoded together in a task, bytes split at once, and counts per bucket.
CHUNK, SLICE, BUCKET = 3_000_000, 1 << 20, 2_000_000
# Side of a tile, tiles that may be crowded along each side, and pairs from which a tile is.
TILE, CROWDED_SIDE, CROWDED = 1024, 64, 1 << 17
# Parts that are ranked apart before a language's final order.
PARTS = 64
# Bits of the filter that tells tasks which pairs may be frequent: 8 MB.
FILTER_BITS = 26
MIX = np.uint64(0x9E3779B97F4A7C15)
SLOT_LEFT, SLOT_RIGHT = 39_916_801, 27_644_437


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int64).tobytes(), 1)


def unpacked(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value.as_py()), np.int64)


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def words_of(text: str) -> Iterator[list[bytes]]:
    """Words and full stops of a text in slices, with a full stop at the end."""
    raw = text.encode("utf-8", "surrogatepass").translate(READ)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + SLICE)
        end = len(raw) if end < 0 else end
        yield raw[start:end].replace(b".", b" . ").split(b" ")
        start = end
    yield [b"."]


def encode(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """(chunk, lang, words, counts, codes): texts of a task as its own word numbers; 0 is a full stop, 1 nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[Numbers, list]] = {}
        volume = 0

        def out() -> Iterator[pa.RecordBatch]:
            for language, (numbers, parts) in held.items():
                codes = np.concatenate(parts)
                codes = codes[codes != 1]
                counts = np.bincount(codes, minlength=len(numbers))
                words, whole = pa.array(list(numbers), pa.binary()).cast(pa.string()), pa.array([0, len(numbers)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().hex]), pa.array([language]), pa.ListArray.from_arrays(whole, words),
                    pa.ListArray.from_arrays(whole, pa.array(counts)), pa.array([packed(codes.astype(np.int64))])],
                    names=["chunk", "lang", "words", "counts", "codes"])

        for batch in batches:
            for language, content in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                if language not in held:
                    held[language] = Numbers({b".": 0, b"": 1}), []
                numbers, parts = held[language]
                for words in words_of(content.as_py()):
                    parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                    volume += len(words)
                if volume >= CHUNK:
                    yield from out()
                    held, volume = {}, 0
        yield from out()

    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "chunk string, lang string, words array<string>, counts array<long>, codes binary")


def numbered(rows: DataFrame, order: Column) -> DataFrame:
    """Adds ``id``, the rank from 0 in each language, without bringing a language into one task."""
    place = F.monotonically_increasing_id()
    rows = rows.orderBy("lang", order).checkpoint().withColumn("place", place).withColumn("part", F.shiftright("place", 33))
    sizes = rows.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per language and partition.
    offsets = sizes.select("lang", "part", (before - F.col("first")).alias("offset"))
    return rows.join(F.broadcast(offsets), ["lang", "part"]).withColumn("id", F.col("place") + F.col("offset")).drop("place", "part", "offset")


def relabel(chunks: DataFrame, symbols: str, table: DataFrame, name: str) -> DataFrame:
    """Replaces the list of a chunk's symbols by ``ids``, the places and common numbers of those found in the table."""
    wanted = chunks.select("chunk", "lang", F.posexplode(symbols).alias("place", name))
    found = wanted.join(table.select("lang", name, "id"), ["lang", name])
    ids = found.groupBy("chunk").agg(F.collect_list(F.struct("place", "id")).alias("ids"))
    return chunks.drop(symbols).join(ids, "chunk")


def common_ids(ids: pa.ListScalar, codes: np.ndarray) -> np.ndarray:
    """Common numbers of the codes, -1 for symbols without one."""
    places, numbers = (ids.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    table = np.full(max(int(codes.max(initial=0)), int(places.max(initial=0))) + 1, -1, np.int64)
    table[places] = numbers
    return table[codes]


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as left * 2^32 + right, and their counts."""
    near = (left < TILE * CROWDED_SIDE) & (right < TILE * CROWDED_SIDE)
    tile = np.where(near, left // TILE * CROWDED_SIDE + right // TILE, CROWDED_SIDE ** 2)
    crowded = np.bincount(tile, minlength=CROWDED_SIDE ** 2 + 1) >= CROWDED
    crowded[-1] = False
    codes, counts = [], []
    for number in np.flatnonzero(crowded):
        rows = tile == number
        cells = np.bincount(left[rows] % TILE * TILE + right[rows] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        codes.append((used // TILE + number // CROWDED_SIDE * TILE << 32) + used % TILE + number % CROWDED_SIDE * TILE)
        counts.append(cells[used])
    rest = ~crowded[tile]
    own, times = np.unique((left[rest] << 32) + right[rest], return_counts=True)
    return np.concatenate([*codes, own]), np.concatenate([*counts, times])


def sum_counts(parts: DataFrame, least: int) -> DataFrame:
    """(lang, code, a) of all pairs counted at least ``least`` times in total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, waiting = [], None, 0

        def merged() -> np.ndarray:
            both = np.concatenate(held, axis=1)
            codes, place = np.unique(both[0], return_inverse=True)
            sums = np.zeros(len(codes), np.int64)
            np.add.at(sums, place, both[1])
            return np.stack([codes, sums])

        def out() -> pa.RecordBatch:
            codes, sums = merged()
            codes, sums = codes[sums >= least], sums[sums >= least]
            return pa.RecordBatch.from_arrays([pa.array([key[0]] * len(codes), pa.string()), pa.array(codes), pa.array(sums)],
                                              names=["lang", "code", "a"])

        for batch in batches:
            for at in range(batch.num_rows):
                own = (batch["lang"][at].as_py(), batch["bucket"][at].as_py())
                if own != key:
                    if held:
                        yield out()
                    held, key, waiting = [], own, 0
                steps, counts = unpacked(batch["counts"][at]).reshape(2, -1)
                held.append(np.stack([steps.cumsum(), counts]))
                waiting += len(counts)
                if waiting > 2 * BUCKET:
                    held = [merged()]
                    waiting = held[0].shape[1] // 2
        if held:
            yield out()

    return (parts.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
            .mapInArrow(run, "lang string, code long, a long"))


def dealt(lang: str, left: np.ndarray, right: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts of pairs, dealt to buckets by runs of 64 neighbouring cells."""
    codes, counts = tile_counts(left, right)
    bucket = ((codes >> 6).astype(np.uint64) * MIX >> np.uint64(32)) % np.uint64(buckets)
    order = np.lexsort((codes, bucket))
    bucket, codes, counts = bucket[order], codes[order], counts[order]
    bounds = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
    rows = [(lang, int(bucket[a]), packed(np.stack([np.diff(codes[a:b], prepend=0), counts[a:b]])))
            for a, b in pairwise([*bounds, len(bucket)])]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["lang", "bucket", "counts"])


def per_chunk(rows: DataFrame, columns: str, work: Callable[[dict], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Runs ``work`` on one row at a time, as a chunk may be large."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield from work({name: batch[name][at] for name in batch.schema.names})

    return rows.mapInArrow(run, columns)


def common_sequences(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """(chunk, lang, ids): texts as ranks of their words; -1 stands for breaks and words that aren't in the table."""

    def work(row: dict) -> Iterator[pa.RecordBatch]:
        ids = common_ids(row["ids"], unpacked(row["codes"]))
        yield pa.RecordBatch.from_arrays([pa.array([row["chunk"].as_py()]), pa.array([row["lang"].as_py()]), pa.array([packed(ids)])],
                                         names=["chunk", "lang", "ids"])

    labelled = relabel(chunks.select("chunk", "lang", "codes", "words"), "words", words, "word")
    return per_chunk(labelled, "chunk string, lang string, ids binary", work)


def count_pairs(sequences: DataFrame, buckets: int, least: int) -> DataFrame:
    """(lang, code, a): neighbouring words that occur at least ``least`` times."""

    def work(row: dict) -> Iterator[pa.RecordBatch]:
        ids = unpacked(row["ids"])
        left, right = ids[:-1], ids[1:]
        both = (left >= 0) & (right >= 0)
        yield from dealt(row["lang"].as_py(), left[both], right[both], buckets)

    return sum_counts(per_chunk(sequences, "lang string, bucket long, counts binary", work), least)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits of a fixed number of slots; the slot of every frequent pair is set."""
    slot = (F.shiftright("code", 32) * SLOT_LEFT + F.col("code").bitwiseAND(0xFFFFFFFF) * SLOT_RIGHT) % (1 << FILTER_BITS) + 1
    rows = pairs.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows.collect():
        bits[(row.part - 1) * 4096:row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def count_followed(sequences: DataFrame, pairs: DataFrame, buckets: int, least: int) -> DataFrame:
    """(lang, code, a): a frequent pair's rank and the word after it, where they occur at least ``least`` times."""
    known = sequences.sparkSession.sparkContext.broadcast(pair_filter(pairs))

    def starts(row: dict) -> Iterator[pa.RecordBatch]:
        ids = unpacked(row["ids"])
        left, right = np.maximum(ids[:-1], 0), np.maximum(ids[1:], 0)
        slot = (left * SLOT_LEFT + right * SLOT_RIGHT) % (1 << FILTER_BITS)
        frequent = (known.value[slot >> 3] >> (slot & 7) & 1).astype(bool) & (ids[:-1] >= 0) & (ids[1:] >= 0)
        at = np.flatnonzero(frequent[:-1] & frequent[1:])
        codes, firsts = np.unique((left[at] << 32) + right[at], return_inverse=True)
        yield pa.RecordBatch.from_arrays([
            pa.array([row["chunk"].as_py()]), pa.array([row["lang"].as_py()]), pa.array([codes], pa.list_(pa.int64())),
            pa.array([packed(firsts)]), pa.array([packed(ids[at + 2])])], names=["chunk", "lang", "codes", "firsts", "thirds"])

    def work(row: dict) -> Iterator[pa.RecordBatch]:
        left, right = common_ids(row["ids"], unpacked(row["firsts"])), unpacked(row["thirds"])
        yield from dealt(row["lang"].as_py(), left[left >= 0], right[left >= 0], buckets)

    chunks = per_chunk(sequences, "chunk string, lang string, codes array<long>, firsts binary, thirds binary", starts).checkpoint()
    return sum_counts(per_chunk(relabel(chunks, "codes", pairs, "code"), "lang string, bucket long, counts binary", work), least)


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a^2 / (left right)), exact for counts up to 10^15."""
    return F.expr(f"(cast({a} as decimal(16,0)) * cast({a} as decimal(16,0)) * 1000000BD)"
                  f" div (cast({left} as decimal(16,0)) * cast({right} as decimal(16,0)))")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, contained: int = 50,
                 most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose words keep together best.

    A phrase has to occur ``least`` times. Each cut into two parts scores the squared count ``a`` of the phrase by
    those of the parts, ``l`` and ``r``, and the lowest cut counts. A phrase is left out if a longer one around it
    makes up ``contained`` percent of its places or more. ``n`` is the number of words in the language.
    """
    prepare(docs.sparkSession)
    chunks = encode(docs, lang, text).checkpoint()
    counted = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("lang", "w.*").where("words NOT IN ('', '.')")
    counted = counted.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("n"))
    real = F.aggregate(F.slice("counts", 3, F.greatest(F.size("counts") - 2, F.lit(0))), F.lit(0).cast("long"), lambda x, y: x + y)
    totals = chunks.groupBy("lang").agg(F.sum(real).alias("n"))
    buckets = max(1, (totals.agg(F.sum("n")).first()[0] or 0) // BUCKET)

    words = numbered(counted.where(F.col("n") >= least), F.desc("n"))
    sequences = common_sequences(chunks, words).checkpoint()
    pairs = numbered(count_pairs(sequences, buckets, least), F.desc("a"))
    triples = count_followed(sequences, pairs, buckets, least).checkpoint()

    first, second = F.shiftright("code", 32), F.col("code").bitwiseAND(0xFFFFFFFF)
    named = [words.select("lang", F.col("id").alias(side), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n"))
             for side in ("left", "right")]
    twos = pairs.select("lang", "id", "code", "a", first.alias("left"), second.alias("right"))
    twos = twos.join(named[0], ["lang", "left"]).join(named[1], ["lang", "right"]).select(
        "lang", "id", "code", "right", "a", F.concat_ws(" ", "left_word", "right_word").alias("phrase"),
        F.col("left_n").alias("l"), F.col("right_n").alias("r")).checkpoint()
    begin = twos.select("lang", F.col("id").alias("begin"), F.col("right").alias("middle"), "phrase", F.col("a").alias("begin_n"),
                        F.col("l").alias("first_n"))
    end = twos.select("lang", F.col("code").alias("end"), F.col("id").alias("end_id"), F.col("a").alias("end_n"))
    threes = triples.select("lang", first.alias("begin"), second.alias("right"), "a").join(begin, ["lang", "begin"])
    threes = threes.withColumn("end", F.shiftleft("middle", 32) + F.col("right")).join(end, ["lang", "end"]).join(named[1], ["lang", "right"])
    threes = threes.withColumn("early", cut_score("a", "first_n", "end_n")).withColumn("late", cut_score("a", "begin_n", "right_n"))
    early = F.col("early") <= F.col("late")
    threes = threes.select("lang", "begin", "end_id", "a", F.concat_ws(" ", "phrase", "right_word").alias("phrase"),
                           F.when(early, F.col("first_n")).otherwise(F.col("begin_n")).alias("l"),
                           F.when(early, F.col("end_n")).otherwise(F.col("right_n")).alias("r"),
                           F.least("early", "late").alias("score")).checkpoint()

    around = threes.select("lang", F.explode(F.array("begin", "end_id")).alias("id"), "a").groupBy("lang", "id").agg(F.max("a").alias("longer"))
    alone = twos.join(around, ["lang", "id"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("a"), F.lit(True)))
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    found = alone.withColumn("score", cut_score("a", "l", "r")).select(columns).unionAll(threes.select(columns))
    # First the best of each of a fixed number of parts, so that the final order meets a bounded number of phrases.
    best = [Window.partitionBy("lang", *part).orderBy(F.desc("score"), F.desc("a"), "phrase") for part in (["part"], [])]
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    found = found.withColumn("rank", F.row_number().over(best[0])).where(F.col("rank") <= most)
    ranked = found.withColumn("rank", F.row_number().over(best[1])).where(F.col("rank") <= most)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
