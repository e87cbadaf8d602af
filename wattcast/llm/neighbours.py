"""Each document beside the next one, by ascending id.

Blocks of neighbouring ids are formed from a sample of ids. The first document of
a block is also sent to the block before it, so one shuffle of the texts is
enough, and no window runs over the whole table.

Edge cases: NULL texts are empty; the last document is followed by the first; a
single document is followed by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 256
MOST_BLOCKS = 200_000


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and the text of the next document; the last is followed by the first."""
    ids = docs.select("doc_id")
    first, n = ids.agg(F.min("doc_id"), F.count(F.lit(1))).first()
    if not n:
        return docs.select("doc_id", "text", F.col("text").alias("next_text"))
    blocks = max(1, min(n // BLOCK_ROWS, MOST_BLOCKS))
    sample = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n // (8 * blocks)))) == 0).toArrow()["doc_id"].to_numpy()
    bounds = np.unique(np.concatenate([[first], np.sort(sample)[8::8]])).astype(np.int64)

    def block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.to_numpy(zero_copy_only=False)
            place = np.searchsorted(bounds, values, "right") - 1
            # Odd when the document is the first of its block.
            yield pa.array(place * 2 + (bounds[place] == values), pa.int64())

    block.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    place = F.arrow_udf(block, "long")("doc_id")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    own = F.shiftright("place", 1)
    sent = F.when(F.col("place") % 2 == 1, F.array(F.struct(own.alias("block"), F.lit(0).alias("extra")), F.struct(
        F.pmod(own - 1, F.lit(len(bounds))).alias("block"), F.lit(1).alias("extra")))
    ).otherwise(F.array(F.struct(own.alias("block"), F.lit(0).alias("extra"))))
    rows = rows.select("doc_id", "text", F.explode(sent).alias("to")).select("doc_id", "text", "to.*")
    order = Window.partitionBy("block").orderBy("extra", "doc_id")
    return rows.withColumn("next_text", F.lead("text").over(order)).where("extra = 0").select("doc_id", "text", "next_text")
