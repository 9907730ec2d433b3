"""Contiguous shards of nearly equal size from global prefix sums.

Documents are dealt into ranges of ascending ids. Each range's total gives the
bytes before it; adding the sum within the range gives every document's place
in the whole corpus, which is then cut at equal distances. Only ids, sizes and
checksums are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forcelab.llm.stages import stored

#: Bytes that a document takes beside its text.
ROW_BYTES = 8


def plan_shards(docs: DataFrame, n_shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    A document belongs to the shard that holds its middle byte, so shard sizes
    differ from the target by less than the largest document. A null text has
    no bytes; documents without an id come first; repeated rows are placed one
    after the other. An empty table gives an empty plan.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + ROW_BYTES).cast("bigint").alias("size"),
                        F.crc32(body.cast("binary")).alias("text_crc32"))
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(sized.repartitionByRange(n_ranges, "doc_id").withColumn("range", F.spark_partition_id()), "shard_sizes")

    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("docs"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    bases = totals.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                          F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs_before"), F.sum("bytes").over(whole).alias("total"))
    within = Window.partitionBy("range").orderBy("doc_id", "size", "text_crc32")
    placed = ranged.withColumns({
        "bytes_within": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
        "docs_within": F.row_number().over(within) - 1,
    }).join(F.broadcast(bases), "range")  # one row for each of n_ranges ranges
    middle = 2 * (F.col("bytes_before") + F.col("bytes_within")) + F.col("size")
    cut = placed.select("doc_id", "size", "text_crc32", (F.col("docs_before") + F.col("docs_within")).alias("place"),
                        F.floor(middle / (2 * F.col("total") / n_shards)).cast("int").alias("shard"))
    cut = cut.withColumn("shard", F.least("shard", F.lit(n_shards - 1)))
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first"))  # n_shards rows
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("bigint").alias("slot"))
