"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept and the folder of tables. Rejected documents go for
good; every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast import session
from wattcast.llm import jaccard_join, packing, quality, secrets, text, toxicity
from wattcast.llm.jobs import held_out, table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or their group's thresholds."""
    return quality.keep_good(docs)


def toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    tagger = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out()))
    rows = docs.select(F.struct("*").alias("row"), toxicity.tag(F.col("text"), tagger)["score"].alias("score"))
    return rows.where("score < 0.5").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return jaccard_join.keep_one(docs)


def secret_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets inside the texts; every document stays."""
    return secrets.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return packing.pack(docs, text.tokenizer_file(None, "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near duplicates", near_duplicates),
    ("secrets", secret_strings),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages; each stage's result is written to the shared folder and read again."""
    folder = f"{session.checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
