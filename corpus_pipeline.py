"""From raw documents to packed training sequences.

Documents of low quality go, then exact copies, then near copies (one of each group stays), then
passages that an earlier document has; what is left is packed into sequences of 2048 tokens.
Each stage takes the documents that the one before it wrote and returns documents with the same
columns and a ``row_key``; the last returns the pieces and their places. Exact and near copies
are told apart by that key, so ids may repeat or be missing there. Passages are only looked for
between documents with different ids, and a document without an id keeps all of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import exact_dedup, packing, quality, simhash, substring_dedup
from quayside.llm.staging import staged

LEAST_QUALITY = 0.7


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, which holds once the result is written."""
    return docs.withColumn("row_key", F.monotonically_increasing_id())


def without_copies(docs: DataFrame, groups: DataFrame, staying: Column) -> DataFrame:
    """``docs`` with one row of each group in ``groups(row_key, group)``: the one whose key ``staying`` picks."""
    members = staged(groups.join(docs.select("row_key", "doc_id"), "row_key"), "copies")
    stay = members.groupBy("group").agg(staying.alias("stays")).select(F.col("stays.row_key").alias("row_key"))
    return docs.join(members.join(stay, "row_key", "left_anti").select("row_key"), "row_key", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, scores 0.7 or more.

    All documents stay when no label can be learned from: none is 0 or 1, outside the held-out
    quarter and of one of the documents.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality.held_out())
    model = quality.fit_quality(docs, labels)
    if not model.any():  # nothing was learned
        return keyed(docs)
    return keyed(quality.score_quality(docs, model, score_col="_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the greatest id; one without an id only if none has any."""
    docs = docs if "row_key" in docs.columns else staged(keyed(docs), "keyed-documents")
    copies = exact_dedup.exact_groups(docs, "row_key").where("group_size > 1").select("row_key", F.col("keep_id").alias("group"))
    return without_copies(docs, copies, F.max(F.struct("doc_id", "row_key")))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id; one without an id only if none has any."""
    docs = docs if "row_key" in docs.columns else staged(keyed(docs), "keyed-documents")
    near = simhash.near_groups(docs, "row_key").select("row_key", F.col("component_id").alias("group"))
    return without_copies(docs, near, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")))


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that one with a smaller id has."""
    _, cut = substring_dedup.split_repeats(docs)
    kept = cut.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.col("kept").alias("_kept")).distinct()
    joined = docs.join(kept, (F.col("doc_id") == F.col("_id")) & (F.xxhash64(F.col("text").cast("binary")) == F.col("_key")), "left")
    text = F.coalesce("_kept", "text")
    length = F.when(F.col("_kept").isNotNull(), F.length("_kept").cast("long")).otherwise(F.col("n_chars"))
    return joined.withColumns({"text": text, "n_chars": length}).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("substring dedup", documents_without_repeats),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; each starts from the written result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
