"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns one row per document or piece.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id,
quality and toxic. Vocabulary files come from the folder ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm import (byte_bpe, domain_score, jaccard_join, licenses, packing, phrases, quality, repeats, secrets,
                          text, token_counts, toxicity)

# Every fifth document by checksum is held out from training.
FOLDS = 5
TOKEN_LIMIT = 512


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and spans of every document, learned from labelled documents that aren't held out."""
    docs = table(spark, tables_dir, "documents")
    tagger = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", toxicity.tag(F.col("text"), tagger).alias("result"))
    score = F.col("result")["score"]
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"), F.col("result")["spans"].alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents and number of similar documents, for every document."""
    return jaccard_join.join_similar(table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.scan(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.count_tokens(table(spark, tables_dir, "documents"), text.tokenizer_file(None, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.summarise(licenses.find_notices(table(spark, tables_dir, "documents")))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    path = text.tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip(byte_bpe.encode(table(spark, tables_dir, "documents"), path), path)


def domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the documents labelled as good, against all documents."""
    good = table(spark, tables_dir, "labels").where("quality = 1")
    return domain_score.score_documents(table(spark, tables_dir, "documents"), good)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of every document's tokens in training sequences of at most 4096 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), text.tokenizer_file(None, "word_bpe_49k.json"), end_id=2)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.score_documents(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier document has too."""
    rows = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together best."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
