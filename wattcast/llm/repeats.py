"""Removes passages that an earlier document has too, found by sorting suffixes.

A byte goes when a string of ``size`` bytes covers it that also starts in a
document with a smaller id. To find such strings without sorting a suffix for
every byte, each string is filed under an anchor: of all its eight-byte runs the
one with the least hash. Equal strings have equal anchors at the same offset, and
neighbouring strings mostly share one, so only about every twentieth byte is one.

Strings with one anchor make a piece of text. Pieces meet in buckets by anchor.
There the suffixes that start at the anchors are sorted deep-shallow, and so is
what stands before the anchors, read backwards. Shared prefixes of both orders
tell which strings are equal. Every task does this among its own texts first and
passes on only strings that no smaller id has there, so a passage that stands in
a third of all documents leaves a task once. Runs of bytes that a bounded sample
of documents shows to be very common become anchors only where a string has no
others, which spreads what stands around such passages over many buckets.

Edge cases: NULL texts are empty; documents without an id keep everything and
count for nothing; rows that share an id never match each other; texts shorter
than ``size`` stay whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.suffix_sort import deep_shallow
from wattcast.llm.text import prepare, sample_by_id, shuffles_freed

ANCHOR = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
# Hash bits that tell common runs, documents of the sample, and the share of them from which a run is common.
COMMON_BITS, SAMPLE, COMMON = 22, 2000, 0.02
# Bytes of text handled at once in a task, and bytes of text per bucket.
CHUNK, BUCKET = 4 << 20, 6 << 20
SPANS = pa.schema([("key", pa.int64()), ("mark", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
PACKED = pa.schema([("bucket", pa.int64()), ("pieces", pa.int64()), ("size", pa.int64()), ("packed", pa.binary())])
# Columns of packed pieces: document, its checksum, start, bytes before the anchor, number of strings.
LAYOUT = (("key", "<i8"), ("mark", "<u4"), ("start", "<i8"), ("before", "u1"), ("strings", "u1"))


def run_codes(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from every place as a mixed 64-bit number; zeros follow the end."""
    padded = np.concatenate([raw, np.zeros(2 * ANCHOR, np.uint8)])
    codes = np.empty((len(raw) + ANCHOR) // ANCHOR * ANCHOR, np.uint64)
    for at in range(ANCHOR):
        part = codes[at::ANCHOR]
        part[:] = np.frombuffer(padded, "<u8", len(part), at)
    codes = codes[:len(raw)] * MIX
    return (codes ^ (codes >> np.uint64(31))) * MIX


def common_runs(docs: DataFrame) -> np.ndarray:
    """Marks hashes of runs that a large share of a sample of documents has."""
    sample = docs.join(F.broadcast(sample_by_id(docs.where("key IS NOT NULL"), "key", SAMPLE)), "key", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(1 << COMMON_BITS, np.uint16), 0
        for batch in batches:
            for text in batch.column("text"):
                n += 1
                found[np.unique(run_codes(np.frombuffer(text.as_py(), np.uint8)) >> np.uint64(64 - COMMON_BITS))] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([held.astype("<u4").tobytes()]), pa.array([found[held].tobytes()])],
                                         names=["n", "places", "counts"])

    total, documents = np.zeros(1 << COMMON_BITS, np.int64), 0
    for row in sample.coalesce(1).mapInArrow(run, "n long, places binary, counts binary").collect():
        total[np.frombuffer(row.places, "<u4")] += np.frombuffer(row.counts, np.uint16)
        documents += row.n
    return total > max(2, COMMON * documents)


class Pieces:
    """Pieces of text as parallel arrays; ``text`` holds them one after another."""

    def __init__(self, columns: dict[str, np.ndarray], text: np.ndarray, size: int):
        self.columns, self.text, self.size = columns, text, size
        self.lengths = columns["strings"].astype(np.int64) + size - 1
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def take(self, chosen: np.ndarray) -> Pieces:
        lengths = self.lengths[chosen]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[chosen] - ends + lengths, lengths)
        return Pieces({k: v[chosen] for k, v in self.columns.items()}, self.text[places], self.size)

    def pack(self) -> bytes:
        return b"".join(self.columns[name].astype(kind).tobytes() for name, kind in LAYOUT) + self.text.tobytes()

    @classmethod
    def unpack(cls, parts: list[tuple[int, bytes]], size: int) -> Pieces:
        columns: dict[str, list] = {name: [] for name, _ in LAYOUT}
        texts = []
        for count, raw in parts:
            at = 0
            for name, kind in LAYOUT:
                columns[name].append(np.frombuffer(raw, kind, count, at))
                at += count * np.dtype(kind).itemsize
            texts.append(np.frombuffer(raw, np.uint8, -1, at))
        return cls({k: np.concatenate(v) for k, v in columns.items()}, np.concatenate(texts), size)

    def around(self) -> tuple[np.ndarray, np.ndarray]:
        """Characters from each anchor on, and those before it read backwards; zeros fill up."""
        padded = np.concatenate([self.text, np.zeros(1, np.uint8)])
        place, before = self.offsets + self.columns["before"], self.columns["before"].astype(np.int64)
        width = -(-self.size // 8) * 8
        step = np.arange(width)
        after = (self.lengths - before)[:, None] > step
        right = padded[np.where(after, place[:, None] + step, -1)].view(">u8")
        left = padded[np.where(before[:, None] > step, place[:, None] - 1 - step, -1)].view(">u8")
        return right, left


def cut_pieces(keys: np.ndarray, marks: np.ndarray, starts: np.ndarray, texts: list[bytes], size: int,
               common: np.ndarray) -> tuple[Pieces, np.ndarray]:
    """Pieces of the texts, and the hash of each piece's anchor."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    codes = run_codes(raw)
    # Half of the range is for common runs, so that all others come first.
    least = codes >> np.uint64(33) << np.uint64(32) | np.arange(len(raw), dtype=np.uint64)
    least |= common[codes >> np.uint64(64 - COMMON_BITS)].astype(np.uint64) << np.uint64(63)
    window, reach = size - ANCHOR + 1, 1
    while 2 * reach <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if window > reach:
        least = np.minimum(least[:reach - window], least[window - reach:])
    owner = np.repeat(np.arange(len(texts)), np.maximum(lengths - size + 1, 0))
    first = np.cumsum(np.maximum(lengths - size + 1, 0)) - np.maximum(lengths - size + 1, 0)
    place = np.arange(len(owner)) - first[owner] + (ends - lengths)[owner]
    anchor = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
    strings = np.diff(np.append(begin, len(anchor)))
    owner, place, anchor = owner[begin], place[begin], anchor[begin]
    whole = Pieces({"key": keys[owner], "mark": marks[owner], "start": place - (ends - lengths)[owner] + starts[owner],
                    "before": anchor - place, "strings": strings}, raw, size)
    whole.offsets = place
    return whole, codes[anchor]


def seen_before(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece the first and last string that a smaller key has too, and the number of such strings (0: none)."""
    count, size = len(pieces), pieces.size
    low, high, found = np.full(count, 255), np.full(count, -1), np.zeros(count, np.int64)
    if count < 2:
        return low, high, found
    before = pieces.columns["before"].astype(np.int64)
    least = before - pieces.columns["strings"] + 1
    orders = []
    for words in pieces.around():
        order, shared = deep_shallow(words)
        rank = np.empty(count, np.int64)
        rank[order] = np.arange(count)
        orders.append((shared, rank, np.maximum(shared, np.append(shared[1:], 0))[rank]))
    (right, right_rank, most_right), (left, left_rank, most_left) = orders
    # A string that starts ``back`` bytes before the anchor needs that much in common before it, and the rest from it on.
    least, most = np.maximum(least, size - most_right), np.minimum(before, most_left)
    rows = np.flatnonzero(least <= most)
    rows = rows[np.argsort(pieces.columns["key"][rows], kind="stable")]
    keys = pieces.columns["key"][rows]
    for back in range(int(least[rows].min()) if len(rows) else 0, int(most[rows].max()) + 1 if len(rows) else 0):
        chosen = np.flatnonzero((least[rows] <= back) & (back <= most[rows]))
        if len(chosen) < 2:
            continue
        own = rows[chosen]
        group = np.cumsum(right < size - back)[right_rank[own]] * np.int64(count + 1) + np.cumsum(left < back)[left_rank[own]]
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        own = own[keys[chosen] > keys[chosen][first][group]]
        string = before[own] - back
        low[own], high[own] = np.minimum(low[own], string), np.maximum(high[own], string)
        found[own] += 1
    return low, high, found


def spans_of(pieces: Pieces, low: np.ndarray, high: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """Bytes that the found strings cover; strings of one piece always overlap or touch."""
    rows = np.flatnonzero(found)
    start = pieces.columns["start"][rows]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (
        pieces.columns["key"][rows], pieces.columns["mark"][rows].astype(np.int64), start + low[rows],
        start + high[rows] + pieces.size)], schema=SPANS)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """(key, mark, spans): byte ranges of every document that has strings of an earlier one; they may overlap.

    ``mark`` is 0, or the text's checksum if the table repeats ids. ``size`` may be 16 to 128.
    """
    if not 2 * ANCHOR <= size <= 128:
        raise ValueError("size must be 16 to 128 bytes")
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    volume, ids, distinct = rows.agg(F.sum(F.octet_length("text")), F.count("key"), F.count_distinct("key")).first()
    buckets = max(1, (volume or 0) // BUCKET)
    rows = rows.where("key IS NOT NULL").where(F.octet_length("text") >= size)
    common = spark.sparkContext.broadcast(np.packbits(common_runs(rows)))
    repeated = ids != distinct
    codec = "zstd"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(common.value).astype(bool)
        held, volume, turn = [], 0, 0

        def out() -> pa.RecordBatch:
            keys, marks, starts, texts = zip(*held, strict=True)
            pieces, anchors = cut_pieces(np.array(keys), np.array(marks, np.uint32), np.array(starts), list(texts), size, marked)
            order = np.argsort(anchors % np.uint64(buckets), kind="stable")
            anchors, pieces = anchors[order], pieces.take(order)
            low, high, found = seen_before(pieces)
            spans = spans_of(pieces, low, high, found)
            left = np.flatnonzero(found < pieces.columns["strings"])
            place = (anchors[left] % np.uint64(buckets)).astype(np.int64)
            results = [(turn % buckets, 0, spans.num_rows, b"".join(c.to_numpy().tobytes() for c in spans.columns))]
            bounds = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else []
            for a, b in zip(bounds, np.append(bounds, len(place))[1:], strict=True):
                results.append((place[a], b - a, 0, pieces.take(left[a:b]).pack()))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*[
                (bucket, n, len(raw), pa.compress(raw, codec, asbytes=True)) for bucket, n, _, raw in results], strict=True), PACKED,
                strict=True)], schema=PACKED)

        for batch in batches:
            for number, raw in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                content = raw.as_py()
                mark = zlib.crc32(content) if repeated else 0
                # Long texts are handed on in parts that overlap by one byte less than a string.
                for start in range(0, len(content) - size + 1, CHUNK):
                    held.append((number, mark, start, content[start:start + CHUNK + size - 1]))
                    volume += len(held[-1][3])
                    if volume >= CHUNK:
                        yield out()
                        held, volume, turn = [], 0, turn + 1
        if held:
            yield out()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None

        def out() -> pa.RecordBatch:
            pieces = Pieces.unpack(held, size)
            return spans_of(pieces, *seen_before(pieces))

        for batch in batches:
            for at in range(batch.num_rows):
                place, count, length, packed = (c[at].as_py() for c in batch.columns)
                raw = pa.decompress(packed, length, codec, asbytes=True)
                if place != bucket:
                    if held:
                        yield out()
                    held, bucket = [], place
                if count:
                    held.append((count, raw))
                elif raw:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.frombuffer(raw, "<i8").reshape(4, -1)], schema=SPANS)
        if held:
            yield out()

    with shuffles_freed(spark):
        packed = rows.mapInArrow(cut, "bucket long, pieces long, size long, packed binary")
        spans = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(match, "key long, mark long, start long, end long")
        return spans.groupBy("key", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """``key``, n_bytes, the bytes that are ``kept`` and the ``removed`` ranges (start, end) of every document."""
    spans = repeated_spans(docs, key, text, size)
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("id"), content.alias("content")).withColumn("sum", F.crc32("content"))
    rows = rows.join(spans, (F.col("id").cast("long") == F.col("key")) & F.col("mark").isin(0, F.col("sum")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                results = [cut_out(c.as_py(), s or []) for c, s in zip(part["content"], part["spans"].to_pylist(), strict=True)]
                kept, removed = zip(*results, strict=True)
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([len(c.as_py()) for c in part["content"]], pa.int64()),
                                                  pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                                 names=["id", "n_bytes", "kept", "removed"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.select("id", "content", "spans").mapInArrow(
        run, f"id {kind}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    return out.withColumnRenamed("id", key)


def cut_out(content: bytes, spans: list[dict]) -> tuple[bytes, list[dict]]:
    """The bytes outside all spans, and the spans merged where they overlap or touch."""
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    edges = [0, *[e for s in merged for e in (s["start"], s["end"])], len(content)]
    return b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), merged
