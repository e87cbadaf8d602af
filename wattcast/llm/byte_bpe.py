"""Byte-level BPE encoding and decoding from a table of ranked tokens.

Texts are parted by the split pattern, and the distinct pieces are merged by
Spark's higher-order functions: every stretch of a piece that is a token is
looked up in a literal rank map, and a fold over these merges in rank order
removes the cut between two parts wherever both ends of the merge still stand.
That gives the same ids as merging the best pair again and again, because no
token is built from merges that rank after it (``check_ranks`` proves it for a
vocabulary before it is used).

The most frequent pieces of the table are merged once and looked up; a text's
other pieces are merged beside the text, each once. So memory is bounded by the
number of frequent pieces, and no piece is left out. Pieces of more than 61 bytes,
such as text in scripts without spaces, are merged with a heap of pairs.

Edge cases: NULL and empty texts have no ids and decode to no bytes; special
tokens' strings are ordinary text; decoding gives the text's exact bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import prepare
from wattcast.llm.token_counts import SPLIT, recent_characters

SLOTS = 1 << 15
# Bytes by which the longest token that may begin at a place is looked up.
START = 4
# Pieces up to this many bytes keep their cuts in one 64-bit number.
SHORT = 61
# Share of the texts in which frequent pieces are counted. It decides which pieces are looked up, never their ids.
COUNTED = 0.25


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks from lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[list[int], int]:
    """Ids of a piece, and the highest rank among the merges that lead to them.

    The best pair is merged first, the leftmost of equals. A heap holds the pairs,
    so the time grows with the length, not with its square.
    """
    size = len(piece)
    ends, before, pairs, highest = list(range(1, size + 1)), list(range(-1, size)), [], -1

    def offer(start: int, end: int) -> None:
        rank = ranks.get(piece[start:end])
        if rank is not None:
            heapq.heappush(pairs, (rank, start, end))

    for i in range(size - 1):
        offer(i, i + 2)
    while pairs:
        rank, start, end = heapq.heappop(pairs)
        middle = ends[start]
        # A part that was merged into the one before it has end 0.
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle], before[end], highest = end, 0, start, max(highest, rank)
        if end < size:
            offer(start, ends[end])
        if start:
            offer(before[start], end)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids, highest


def check_ranks(ranks: dict[bytes, int]) -> None:
    """Raise unless every token is reached by merges that rank no later than itself."""
    for token, rank in ranks.items():
        if len(token) > 1 and merge(token, ranks) != ([rank], rank):
            raise ValueError(f"token {token!r} isn't reached by merges in rank order")


class Ranks:
    """The rank map: slots by checksum, each a small map from token to rank, or NULL.

    Empty slots are NULL, so that a string that falls there isn't compared with any token.
    Bytes are written as the characters U+0000 to U+00FF, so that pieces are strings.
    """

    def __init__(self, slots: Column, reach: Column):
        self.slots, self.reach = slots, reach

    @staticmethod
    def literal(numbers: dict[bytes, int]) -> Column:
        slots: list[dict[str, int] | None] = [None] * SLOTS
        for token, number in numbers.items():
            name = token.decode("latin-1")
            at = zlib.crc32(name.encode()) % SLOTS
            slots[at] = (slots[at] or {}) | {name: number}
        return F.from_json(F.lit(json.dumps(slots)), "array<map<string,int>>")

    @staticmethod
    def bind(ranks: dict[bytes, int], build: Callable[[Ranks], Column]) -> Column:
        """What ``build`` returns for the map as a literal, which then stands once in the plan."""
        reach: dict[bytes, int] = {}
        for token in ranks:
            if len(token) >= START:
                reach[token[:START]] = max(reach.get(token[:START], 0), len(token))
        longest = Ranks.literal(reach)
        return F.get(F.transform(F.array(Ranks.literal(ranks)), lambda table: build(Ranks(table, longest))), F.lit(0))

    @staticmethod
    def find(slots: Column, name: Column) -> Column:
        return F.get(slots, (F.crc32(name.cast("binary")) % SLOTS).cast("int"))[name]

    def of(self, token: Column) -> Column:
        """A token's rank, or NULL."""
        return self.find(self.slots, token)

    def longest(self, start: Column) -> Column:
        """Length of the longest token that begins with these ``START`` bytes; shorter tokens may begin anywhere."""
        return F.coalesce(self.find(self.reach, start), F.lit(START - 1))


def merged(piece: Column, ranks: Ranks) -> Column:
    """Ids of a piece of at most ``SHORT`` bytes."""
    size = F.length(piece)

    def stretch(i: Column, j: Column) -> Column:
        rank = ranks.of(F.substring(piece, i + 1, j - i)).cast("long")
        return rank * 4096 + i * 64 + j

    merges = F.flatten(F.transform(F.sequence(F.lit(0), size - 2), lambda i: F.transform(
        F.sequence(i + 2, F.least(size, i + ranks.longest(F.substring(piece, i + 1, F.lit(START))))), lambda j: stretch(i, j))))
    merges = F.when(size > 1, F.sort_array(F.array_compact(merges))).otherwise(F.array().cast("array<long>"))

    def bit(at: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int"))

    def step(cuts: Column, entry: Column) -> Column:
        first, last = bit(F.shiftright(entry, 6).bitwiseAND(F.lit(63))), bit(entry.bitwiseAND(F.lit(63)))
        ends, inside = first.bitwiseOR(last), last - first - first
        one = (cuts.bitwiseAND(ends) == ends) & (F.bit_count(cuts.bitwiseAND(inside)) == 1)
        return F.when(one, cuts.bitwiseAND(F.bitwise_not(inside))).otherwise(cuts)

    def read(cuts: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), size), lambda i: cuts.bitwiseAND(bit(i)) != 0)

    places = F.aggregate(merges, bit(size + 1) - 1, step, read)
    # A one-element array binds the places, so that the fold runs once.
    return F.flatten(F.transform(F.array(places), lambda p: F.transform(
        F.slice(p, F.lit(1), F.size(p) - 1), lambda a, k: ranks.of(F.substring(piece, a + 1, F.get(p, k + 1) - a)))))


def merge_piece(piece: Column, ranks: Ranks) -> Column:
    """Ids of one piece of at most ``SHORT`` bytes, written as byte characters."""
    whole = ranks.of(piece)
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(merged(piece, ranks))


def latin_split() -> str:
    """The split pattern for texts of Latin-1 characters, which Python's faster ``re`` can run."""
    letters, digits, spaces = ("".join(re.escape(c) for c in map(chr, range(256)) if regex.match(kind, c))
                               for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
            rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


class Splitter:
    """Pieces of a text as the tokenizer library parts it."""

    def __init__(self, recent: str, unknown: str):
        self.find, self.find_latin = regex.compile(SPLIT).findall, re.compile(latin_split()).findall
        self.recent = regex.compile(recent).search
        letter, digit = (rf"[\p{{{c}}}--[{unknown}]]" if unknown else rf"\p{{{c}}}" for c in "LN")
        self.exact = regex.compile("(?V1)" + SPLIT.replace(r"\p{L}", letter).replace(r"\p{N}", digit)).findall

    def __call__(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.exact(text) if self.recent(text) else self.find(text)
        return self.find_latin(text)


def unknown_characters() -> str:
    """Recent letters and digits that the tokenizer library doesn't know as such."""
    import tiktoken

    bytes_only = {bytes([b]): b for b in range(256)}
    known = tiktoken.Encoding("classes", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=bytes_only, special_tokens={})
    recent = regex.compile(recent_characters())
    return "".join(c for c in map(chr, range(0x80, 0x110000)) if recent.match(c) and not known.encode_ordinary(c))


def frequent_pieces(texts: DataFrame, classes: tuple[str, str], most: int) -> DataFrame:
    """The ``most`` frequent pieces of at most ``SHORT`` bytes in column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = Splitter(*classes), Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p.encode().decode("latin-1") for p in counts], pa.string()),
                                               pa.array(counts.values(), pa.int64())], ["piece", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(split(text.as_py()))
                if len(counts) > 500_000:
                    yield out()
                    counts.clear()
        if counts:
            yield out()

    short = texts.mapInArrow(run, "piece string, n long").where(F.length("piece") <= SHORT)
    counted = short.groupBy("piece").agg(F.sum("n").alias("n"))
    return counted.where("n > 1").orderBy(F.desc("n"), "piece").limit(most).select("piece")


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
           frequent: int = 400_000, counted: float = COUNTED) -> DataFrame:
    """``key``, ``known`` ids with gaps, and ``merged`` ids of the pieces that fill the gaps.

    A negative number -k in ``known`` stands for the k-th entry of ``merged``;
    ``whole`` puts them together. ``frequent`` pieces, counted in a share ``counted``
    of the texts, are looked up; both settings change the time taken, not the ids.
    """
    spark = docs.sparkSession
    prepare(spark)
    table = read_ranks(ranks_path)
    check_ranks(table)
    classes = recent_characters(), unknown_characters()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pieces = frequent_pieces(rows.sample(counted, seed=0), classes, frequent).repartition(spark.sparkContext.defaultParallelism * 4)
    known = pieces.select("piece", Ranks.bind(table, lambda ranks: merge_piece(F.col("piece"), ranks)).alias("ids")).toArrow()
    ids = known["ids"].combine_chunks()
    shared = spark.sparkContext.broadcast((known["piece"].to_pylist(), ids.flatten().to_numpy().astype("<i4").tobytes(),
                                           np.diff(ids.offsets.to_numpy()).astype(np.int32), classes, table))
    del known, ids
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, raw, sizes, classes, table = shared.value
        ends = np.cumsum(sizes) * 4
        known = {n.encode("latin-1").decode(): raw[e - 4 * s:e] for n, s, e in zip(names, sizes, ends, strict=True)}
        split = Splitter(*classes)

        class Found(dict):
            def __missing__(self, piece: str) -> bytes:
                if piece in known:
                    return known[piece]
                if len(piece) * 4 > SHORT and len(raw := piece.encode()) > SHORT:
                    return np.array(merge(raw, table)[0], "<i4").tobytes()
                self[piece] = gap = (-len(self) - 1).to_bytes(4, "little", signed=True)
                return gap

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, out, rest = batch.slice(at, 512), [], []
                for content in part.column("text"):
                    found = Found()
                    out.append(np.frombuffer(b"".join([found[p] for p in split(content.as_py())]), "<i4"))
                    rest.append([p.encode().decode("latin-1") for p in found])
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(out, pa.list_(pa.int32())),
                                                  pa.array(rest, pa.list_(pa.string()))], ["key", "known", "rest"])

    looked_up = rows.mapInArrow(run, f"key {kind}, known array<int>, rest array<string>")
    return looked_up.select(F.col("key").alias(key), "known",
                            Ranks.bind(table, lambda ranks: F.transform("rest", lambda p: merge_piece(p, ranks))).alias("merged"))


def whole(known: np.ndarray, merged_ids: list[np.ndarray]) -> np.ndarray:
    """All ids of a text in order, gaps filled."""
    gaps = np.flatnonzero(known < 0)
    if not len(gaps):
        return known
    parts, at = [], 0
    for gap in gaps.tolist():
        parts += [known[at:gap], merged_ids[-known[gap] - 1]]
        at = gap + 1
    return np.concatenate([*parts, known[at:]])


def decode(ids: np.ndarray, tokens: np.ndarray) -> bytes:
    """The bytes of all ids, put together."""
    return b"".join(tokens[ids].tolist())


def round_trip(encoded: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """Digests of every text's ids and of the bytes they decode to."""
    table = read_ranks(ranks_path)
    tokens = np.full(max(table.values()) + 1, b"", object)
    for token, rank in table.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    kind = encoded.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        # Each id's decimal text with its comma, filled up with zero bytes, which are taken out again.
        numbers = np.array([f"{i}," for i in range(len(tokens))], "S")
        for batch in batches:
            out = []
            for doc, known, rest in zip(*(batch.column(i) for i in range(3)), strict=True):
                ids = whole(known.values.to_numpy(), [r.values.to_numpy() for r in rest])
                listed = numbers[ids].tobytes().translate(None, b"\0")[:-1]
                out.append((doc.as_py(), len(ids), hashlib.sha256(listed).hexdigest(),
                            hashlib.sha256(decode(ids, tokens)).hexdigest()))
            if out:
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int64()),
                                                  *map(pa.array, columns[2:])], ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", key)
