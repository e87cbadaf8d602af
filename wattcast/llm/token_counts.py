"""Token counts of texts under a byte-level BPE tokenizer.

Most pieces that the tokenizer's split pattern finds in ordinary text are one
token. Which vocabulary strings encode alone as one token is established once,
before the scan; such pieces are counted by lookup, and only the remaining
pieces go through the tokenizer's merges, each once while it stays in the cache.

Edge cases: NULL and empty texts have no tokens; a special token's string inside
a text counts as one token, as the tokenizer library does by default.
"""

from __future__ import annotations

import functools
import json
import sys
import unicodedata

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import WordCache, per_text, prepare

# How byte-level BPE parts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class UnsettledCharacter(Exception):
    """A piece holds a character that this process and the tokenizer library class differently."""


@functools.lru_cache(maxsize=1)
def recent_characters() -> str:
    """Letters and digits of later Unicode versions than this Python's, as a character class.

    The tokenizer library may not know them as letters or digits.
    """
    known = regex.compile(r"[\p{L}\p{N}]")
    found = [c for c in range(0x80, sys.maxunicode + 1)
             if unicodedata.category(chr(c)) == "Cn" and known.match(chr(c))]
    ranges: list[list[int]] = []
    for c in found:
        if ranges and c == ranges[-1][1] + 1:
            ranges[-1][1] = c
        else:
            ranges.append([c, c])
    return "[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges) + "]" if ranges else r"(?!)"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that are one piece of the split pattern and encode alone as one token."""
    from tokenizers import Tokenizer

    to_byte, split, found = byte_characters(), regex.compile(SPLIT), []
    for token in json.loads(definition)["model"]["vocab"]:
        try:
            string = bytes(to_byte[c] for c in token).decode()
        except (KeyError, UnicodeDecodeError):
            continue
        if split.fullmatch(string):
            found.append(string)
    encoded = Tokenizer.from_str(definition).encode_batch(found, add_special_tokens=False)
    return [s for s, e in zip(found, encoded, strict=True) if len(e.ids) == 1]


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` of the UTF-8 text and ``n_tokens`` without added special tokens."""
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition), recent_characters()))

    def start():
        from tokenizers import Tokenizer

        definition, single, recent = shared.value
        tokenizer, find = Tokenizer.from_str(definition), regex.compile(SPLIT).findall
        unsettled = regex.compile(recent).search
        one = dict.fromkeys(single, 1)

        def merged(piece: str) -> int:
            if piece in one:
                return 1
            if not piece.isascii() and unsettled(piece):
                raise UnsettledCharacter
            return len(tokenizer.encode(piece, add_special_tokens=False).ids)

        pieces = WordCache(merged).__getitem__

        def count(content: str) -> int:
            if not any(s in content for s in special):
                try:
                    return sum(map(pieces, find(content)))
                except UnsettledCharacter:
                    pass
            return len(tokenizer.encode(content, add_special_tokens=False).ids)

        return lambda texts: [(count(t),) for t in texts]

    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).alias(key), F.octet_length(content).cast("long").alias("n_bytes"),
                       per_text(content, "n long", start)["n"].alias("n_tokens"))
