"""From raw documents to token ids: clean, remove near copies, decontaminate, mask secrets, encode.

Each stage is written as Parquet before the next one reads it, so a lost
executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forcelab.llm import decontaminate, jobs, pieces, quality, secrets, similarity
from forcelab.llm.stages import stored


def apart(docs: DataFrame) -> DataFrame:
    """The texts beside all columns of the documents in one, ``own``, so that results don't replace any."""
    return docs.select(F.struct("*").alias("own"), "text")


def with_text(docs: DataFrame, judged: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` out of ``own``, with the text taken from another column and ``n_chars`` counted anew."""
    new = F.when(F.col("own.text").isNotNull(), F.col(text))
    changed = {"text": new, "n_chars": F.char_length(new)}
    return judged.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("own")[c].alias(c) for c in docs.columns))


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop failing lines, and documents that the quality rules reject."""
    return with_text(docs, quality.judge_quality(apart(docs)).filter("kept"), "clean_text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return similarity.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    models = secrets.CharacterModels.train(*secrets.labelled_samples(docs))
    return with_text(docs, secrets.find_secrets(apart(docs), models), "redacted_text")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of the remaining documents, in place of their texts."""
    return pieces.encode_pieces(docs, jobs.tokenizer_file(jobs.PIECE_MODEL)).drop("text", "n_chars", "round_trip")


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents, of which only ``doc_id`` and ``text`` are needed.

    Other columns stay as they are, whatever their names; only the last stage
    replaces ``n_tokens`` and ``token_ids``. Null and empty texts are rejected
    by the quality rules, repeated rows stay once, documents without an id are
    never dropped as near copies, and no documents give no rows.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
