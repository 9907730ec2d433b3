"""Corpus jobs over the tables stored under ``root``; each returns its full result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forcelab.llm import decontaminate, page_text, pieces, quality, repeats, secrets, shards, similarity, token_files, warc
from forcelab.session import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Id that ends each document in token files.
END_ID = 2
N_SHARDS = 24
#: Capture time written to archives of pages that don't have one.
CAPTURED_AT = "2024-01-01T00:00:00Z"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokeniser file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as handle:
        return handle.read()


def texts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text again."""
    return pieces.encode_pieces(texts(spark, root), tokenizer_file(PIECE_MODEL)).select("doc_id", "n_tokens", "token_ids", "round_trip")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontaminate.mark_contaminated(texts(spark, root), items).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest_match")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    docs = texts(spark, root)
    models = secrets.CharacterModels.train(*secrets.labelled_samples(docs))
    return secrets.find_secrets(docs, models).select("doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to files of byte planes and list the documents as read back."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER).decode()
    return token_files.read_documents(token_files.write_ids(texts(spark, root), tokenizer, scratch_path(spark, "token_ids"), END_ID))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in contiguous shards of nearly equal size."""
    plan = shards.plan_shards(texts(spark, root), N_SHARDS)
    return plan.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_quality(texts(spark, root)).drop("text", "clean_text")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return similarity.group_similar(texts(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages that an earlier one holds."""
    return repeats.remove_repeats(texts(spark, root)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, read them back and list one row per capture."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    archives = warc.write_pages(pages, scratch_path(spark, "archives"), CAPTURED_AT)
    fields = F.decode(F.col("metadata")[0]["payload"], "utf-8")
    number = lambda name: F.regexp_extract(fields, rf"(?m)^{name}: (-?\d+)\r?$", 1).try_cast("bigint")
    return warc.assemble_captures(warc.read_records(archives)).select(
        number("page").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        number("refers-to-page").alias("refers_to"), F.col("response.target_uri").alias("url"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without menus, notices and other page furniture."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return page_text.extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
