"""Put documents into shards of nearly equal bytes by sampled range partitioning.

The range key is the text's hash followed by bits of the id's hash: copies of a text are
neighbours and share a shard where they fit, while a text that fills more than its range is
cut between its ids. Ranges are chosen from samples weighted by size, measured exactly, and
the few that reach over a shard's end are divided row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.splitters import range_of, sampled_splitters
from quayside.llm.staging import staged

ROW_OVERHEAD = 8
RANGES_PER_SHARD = 32
ID_BITS = 24


def assign_shards(documents: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``id_col, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none and the checksum of an empty
    one. Shards differ from their share of all bytes by one document at most (``law`` is
    ``bytes``); ``slot`` numbers the rows of a shard from 0. Rows that repeat an id, and null
    ids, are placed like any other row. ``grown_shard`` is always null: adding a shard moves
    rows between all of them. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    low = (1 << ID_BITS) - 1
    key = F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(low)))
    sized = staged(documents.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), key.alias("key")), "document-sizes")
    count, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    share = (F.col("size") / F.lit(float(total)) + F.lit(1.0 / max(count, 1))) / 2  # bounds a range's bytes and its rows
    bounds = sampled_splitters(sized, "key", share, shards * RANGES_PER_SHARD)
    ranged = sized.withColumn("range", range_of(F.col("key"), bounds))

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
                    .select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range").orderBy("key", "id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = staged(ranged.join(F.broadcast(before), "range")  # one row per range
                          .select("id", "size", "text_crc32",
                                  F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int").alias("shard"),
                                  (F.col("rows_before") + F.count("*").over(inside) - 1).alias("place")), "document-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
                  .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def write_shards(documents: DataFrame, path: str, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``documents`` under ``path`` as folders ``shard=0..``, rows in slot order within each file.

    Ids must be unique and not null. A shard's rows are spread over several writing tasks when
    there are more shuffle partitions than shards.
    """
    places = assign_shards(documents, shards, id_col, text_col).select(id_col, "shard", "slot")
    (documents.drop("shard", "slot").join(places, id_col).repartitionByRange("shard", "slot")
              .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` in 24 shards of equal bytes."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
