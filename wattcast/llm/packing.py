"""Packing of tokenised documents into training sequences.

Every partition packs on its own with a fixed number of open windows. A document
goes to the window it fills best; when none has room, the fullest window is
emitted, first topped up with the head of the document if its gap is worth a
cut. At the end the open windows are merged: their pieces are strung together
and cut at full length, and the rest at powers of two, which need no padding.

Memory holds the open windows and one document's ids. Edge cases: NULL and empty
texts hold only the closing id; repeated rows are packed as often as they occur;
a document longer than a sequence fills whole sequences first.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import WordCache, prepare
from wattcast.llm.token_counts import byte_characters

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
# Sequences that one partition may number.
SEQUENCE_SPAN = 1 << 36


class Packer:
    """Windows of one partition; ``done`` collects (document, start, length, crc, total, sequence, offset)."""

    def __init__(self, size: int, windows: int, least_cut: int, first: int = 0):
        self.size, self.windows, self.least_cut, self.sequence = size, windows, least_cut, first
        self.open: list[list] = []  # each [used ids, [(document, start, ids, total), ...]]
        self.done: list[tuple] = []

    def add(self, key, ids: bytes) -> None:
        """``ids``: the document's ids as little-endian unsigned 32-bit integers."""
        total, at = len(ids) // 4, 0
        while total - at >= self.size:
            self.emit([(key, at, ids[4 * at:4 * (at + self.size)], total)])
            at += self.size
        if at == total:
            return
        need = total - at
        fits = [w for w in self.open if w[0] + need <= self.size]
        if fits:
            window = max(fits, key=lambda w: w[0])
        else:
            if len(self.open) == self.windows:
                fullest = max(self.open, key=lambda w: w[0])
                self.open.remove(fullest)
                gap = self.size - fullest[0]
                if gap >= self.least_cut:
                    fullest[1].append((key, at, ids[4 * at:4 * (at + gap)], total))
                    at += gap
                self.emit(fullest[1])
            window = [0, []]
            self.open.append(window)
        window[0] += total - at
        window[1].append((key, at, ids[4 * at:], total))
        if window[0] == self.size:
            self.open.remove(window)
            self.emit(window[1])

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.done.append((key, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def finish(self) -> None:
        """Merge the open windows into full sequences and sequences of a power of two."""
        left = sum(w[0] for w in self.open)
        pieces = [p for w in sorted(self.open, key=lambda w: -w[0]) for p in w[1]]
        self.open = []
        while left:
            want = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= want
            taken = []
            while want:
                key, start, ids, total = pieces.pop(0)
                taken.append((key, start, ids[:4 * want], total))
                if len(ids) > 4 * want:
                    pieces.insert(0, (key, start + want, ids[4 * want:], total))
                want -= len(taken[-1][2]) // 4
            self.emit(taken)


@functools.lru_cache(maxsize=1)
def word_ids(definition: str) -> WordCache:
    """Ids of words parted by ASCII white space, which this tokenizer drops between words.

    Punctuation after a letter is a piece of its own, so the two are looked up apart,
    except in what may be a special token's string. A word of Latin letters is one piece
    and goes straight to the merges. The tasks of one worker process share the ids found.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    merges = tokenizer.model
    ending = re.compile(rb"([^|]*[A-Za-z])([!-&(-/:-@\[-`{-~]+)", re.DOTALL).fullmatch
    byte_names = {byte: name for name, byte in byte_characters().items()}

    def encode(word: bytes) -> bytes:
        if not word[-1:].isalpha() and (parts := ending(word)):
            return cache[parts[1]] + cache[parts[2]]
        string = word.decode("utf-8", "surrogatepass")
        if string.isalpha() and max(string) <= "\u00ff":
            piece = string.lower()
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(byte_names)
            ids = [token.id for token in merges.tokenize(piece)]
        else:
            ids = tokenizer.encode(string, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    cache = WordCache(encode, limit=600_000)
    return cache


def words_of(text: str) -> list[bytes]:
    """Words in lower case, as this tokenizer reads them; special tokens' strings keep theirs."""
    raw = text.encode("utf-8", "surrogatepass")
    return raw.split() if b"<|" in raw else raw.lower().split()


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text",
         size: int = 4096, windows: int = 64, least_cut: int = 16) -> DataFrame:
    """Pieces of every document and their places in sequences of at most ``size`` ids.

    The tokenizer must drop white space and case, so that words can be encoded one by one.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(definition.value).__getitem__
        packer = Packer(size, windows, least_cut, TaskContext.get().partitionId() * SEQUENCE_SPAN)
        schema = None

        def out() -> pa.RecordBatch:
            columns = list(zip(*packer.done, strict=True))
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                              schema=schema)

        for batch in batches:
            schema = schema or pa.schema([("key", batch.schema.field("key").type), *[
                (c.split()[0], pa.int64()) for c in PIECES.split(",")]])
            for doc, content in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                packer.add(doc, b"".join([*map(ids, words_of(content.as_py())), end]))
                if len(packer.done) >= 10_000:
                    yield out()
        packer.finish()
        if packer.done:
            yield out()

    return rows.mapInArrow(run, f"key {kind}, {PIECES}").withColumnRenamed("key", key)
