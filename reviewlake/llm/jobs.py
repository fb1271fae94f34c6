"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    byte_bpe,
    edit_fingerprints,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    sharding,
    toxicity,
    url_filter,
    vector_search,
    warc,
)
from reviewlake.session import materialize, new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, by a k-d tree over their metadata."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=40)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of every document without lines that an earlier one holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("document.text", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE ids and of their decoded bytes."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents"), byte_bpe.read_ranks())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_dedup.near_duplicate_groups(_table(spark, folder, "documents"), words=4, percent=80)


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources to their target weights takes of every document."""
    return mixing.mixed_sizes(_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address, by rule or by trees that learn from the rules."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences among the documents, as entire texts or entire lines."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, in steps of 1/256, among all others."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(whole, steps).alias("vector"))
    return vector_search.top_k_by_inner_product(vectors, F.col("vec_id") % 50 == 0)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Edit-distance fingerprints of all documents, each compared with an edited text and the next
    one, and the links between similar documents."""
    prints = materialize(edit_fingerprints.fingerprint_documents(_table(spark, folder, "documents")), "document-fingerprints")
    hexed = {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")}
    return edit_fingerprints.similar_documents(prints).withColumns(hexed)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, _table(spark, folder, "labels"))
    return scored.select("document.doc_id", toxicity.held_out("document.doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as WARC records in archives, made readable record by record and read back."""
    run = new_run_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), f"{run}/streams")
    records = warc.read_records(warc.normalise_archives(spark, f"{run}/streams", f"{run}/records"))
    return records.select(warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_of(F.col("refers_to")).alias("refers_to"))
