"""Shared helpers: columns computed from texts, bounded word caches, samples."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from wattcast import session
from wattcast.models.trainer import ship_package

# Texts handed to a text function at once; batches from Spark may be larger.
SLICE = 512


def fields(ddl: str) -> StructType:
    """The struct type written as ``name type, ...``."""
    return DataType.fromDDL(ddl)


def per_text(column: Column, ddl: str, start: Callable[[], Callable[[list[str]], list[tuple]]]) -> Column:
    """A struct column of results, one per text.

    ``start`` runs once in each task and returns the function that maps a short
    list of texts (NULL read as empty) to one result tuple per text.
    """
    schema = fields(ddl)
    kind = to_arrow_type(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            # Each slice goes out at once: results can be many times as large as the texts.
            for at in range(0, len(batch), SLICE):
                rows = work([t or "" for t in batch.slice(at, SLICE).to_pylist()])
                columns = list(zip(*rows, strict=True))
                yield pa.StructArray.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, schema)(column)


class WordCache(dict):
    """Values of words, computed on first use; emptied when ``limit`` words are held."""

    def __init__(self, compute: Callable, limit: int = 400_000, keep: int = 64):
        super().__init__()
        self.compute, self.limit, self.keep = compute, limit, keep

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.keep:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def prepare(spark: SparkSession) -> None:
    """Ship the package to executors and set the shared checkpoint folder."""
    ship_package(spark)
    session.checkpoint_dir(spark)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, every query that ends gives back the disk of its shuffles, for results that are checkpointed and read again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def sample_by_id(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` keys, the same ones on every run: the lowest by hash."""
    return rows.select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
