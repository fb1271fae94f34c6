"""Prepare a corpus for training: drop toxic documents, repeated lines and near duplicates,
mix the sources to their target weights, and encode the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import byte_bpe, line_dedup, mixing, near_dedup, toxicity
from reviewlake.session import materialize


def _counted(docs: DataFrame) -> DataFrame:
    """`docs` with the length of its texts as they are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity is below the threshold, unchanged."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.score_documents(docs, labels)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    return _counted(line_dedup.drop_repeated_lines(docs).select("document.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, or parts of them, that fill the sources' target weights."""
    return _counted(mixing.mix_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, and the text that they decode to."""
    encoded = byte_bpe.encode_documents(docs, byte_bpe.read_ranks())
    return encoded.select("doc_id", "n_tokens", "ids", F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in turn; each reads what the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
