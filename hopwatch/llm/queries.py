"""The text operators applied to a folder of Parquet tables.

Every function takes the session and the folder and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopwatch.config import run_folder, staged, table_path
from hopwatch.llm.centroids import cluster_vectors
from hopwatch.llm.conversations import audit_conversations, conversation_digests, repair_conversations
from hopwatch.llm.decontaminate import find_leaks
from hopwatch.llm.embedding_dedup import near_vectors
from hopwatch.llm.licenses import scan_licenses
from hopwatch.llm.line_dedup import remove_shared_lines
from hopwatch.llm.minhash_dedup import near_duplicates
from hopwatch.llm.mixing import mix_sources
from hopwatch.llm.packing import pack, token_pieces
from hopwatch.llm.quality import fit_for_training, score_quality
from hopwatch.llm.secret_scan import find_secrets
from hopwatch.llm.suffix_dedup import remove_repeats
from hopwatch.llm.text import word_count
from hopwatch.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from each document."""
    docs = _table(spark, data_dir, "documents")
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and list the records read back from them."""
    path = run_folder(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path)
    return records.select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").try_cast("long").alias("refers_to"), "intact")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other values."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, with the sentences that show them."""
    return scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document, as counts, as a digest of the known forms and as a list of spans."""
    found = find_secrets(_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_shared_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether a training corpus should take it."""
    scored = score_quality(_table(spark, data_dir, "documents"), fit_for_training(_table(spark, data_dir, "labels")))
    return scored.select("doc_id", "score", "accepted")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice."""
    cut = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    sizes = F.transform("removed", lambda s: (s["end"] - s["start"]).cast("long"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_table(spark, data_dir, "documents"), tokenizer_file)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest repair and a digest of the repaired turns."""
    audits = audit_conversations(turns)
    digests = conversation_digests(repair_conversations(turns, audits))
    return (audits.join(digests, "conv_id", "left")
            .withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the distances and a digest of its centroid."""
    found, clusters = cluster_vectors(_table(spark, data_dir, "embeddings"))
    total = clusters.agg(F.sum("inertia")).first()[0]
    # As many rows as there are clusters.
    about = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
                            F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
