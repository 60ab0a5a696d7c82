"""Exact deduplication of documents by an exchange of Golomb-coded fingerprints.

1. Each partition hashes its texts and sends every fingerprint range's owner a sorted,
   Golomb-coded list of the distinct fingerprints it holds.
2. Owners answer with one bit per fingerprint: held elsewhere too, or not.
3. Only the texts behind such suspects (and behind fingerprints that repeat inside one
   partition) are compared byte for byte, by grouping on the text itself.

Copies are counted before each shuffle, so a text that makes up a third of all rows is
reduced where it lies.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.staging import staged

FINGERPRINT_BITS = 48
ROWS_PER_SENDER = 65_536


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct integers as gaps: quotients by 2**k in unary, then remainders of k bits."""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    k = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    ends = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(k, dtype=np.uint64)[None, :]) & np.uint64(1)
    return (struct.pack("<IBI", len(gaps), k, len(unary)) + np.packbits(unary).tobytes()
            + np.packbits(rest.astype(np.uint8)).tobytes())


def golomb_decode(data: bytes) -> np.ndarray:
    n, k, bits = struct.unpack_from("<IBI", data)
    body = np.frombuffer(data, np.uint8, offset=struct.calcsize("<IBI"))
    split = (bits + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:split], count=bits))
    high = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    low = np.unpackbits(body[split:], count=n * k).reshape(n, k).astype(np.uint64)
    low = (low << np.arange(k, dtype=np.uint64)[None, :]).sum(axis=1, dtype=np.uint64)
    return np.cumsum((high << np.uint64(k)) + low, dtype=np.uint64)


def _lists(owners: int, schema: T.StructType):
    """Batches of (id, text bytes) to one row per sender and owner, in fingerprint order."""
    out = to_arrow_schema(schema)

    def flush(sender: int, ids: list, digests: list[bytes]) -> pa.RecordBatch:
        heads = np.frombuffer(b"".join(d[:8] for d in digests), ">u8") >> np.uint64(64 - FINGERPRINT_BITS)
        order = np.argsort(heads, kind="stable")
        heads = heads[order].astype(np.uint64)
        owner = (heads * np.uint64(owners)) >> np.uint64(FINGERPRINT_BITS)
        cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(owner)]
        rows = {name: [] for name in out.names}
        for a, b in zip(cuts, cuts[1:]):
            distinct, copies = np.unique(heads[a:b], return_counts=True)
            rows["sender"].append(sender)
            rows["owner"].append(int(owner[a]))
            rows["code"].append(golomb_encode(distinct))
            rows["copies"].append(copies.tolist())
            rows["ids"].append([ids[i] for i in order[a:b]])
            rows["digests"].append(b"".join(digests[i] for i in order[a:b]))
        return pa.RecordBatch.from_pydict(rows, schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, ids, digests = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                digests.append(hashlib.sha256((text.as_py() or b"").lower()).digest())
                if len(ids) == ROWS_PER_SENDER:
                    yield flush(sender, ids, digests)
                    sender, ids, digests = sender + 1, [], []
        if ids:
            yield flush(sender, ids, digests)

    return run


def _held_elsewhere(lists: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer: for each sender's list, a bit per fingerprint that another sender holds."""
    held = [golomb_decode(code) for code in lists["code"]]
    values, senders = np.unique(np.concatenate(held), return_counts=True)
    common = values[senders > 1]
    return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"],
                         "repeated": [np.packbits(np.isin(h, common)).tobytes() for h in held]})


def _suspects(schema: T.StructType):
    """Lists joined with their answers, back to one row per document."""
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, digests, copies, repeated in zip(*(batch.column(i) for i in range(4))):
                copies = np.asarray(copies.as_py())
                marks = np.unpackbits(np.frombuffer(repeated.as_py(), np.uint8), count=len(copies)).astype(bool)
                marks = np.repeat(marks | (copies > 1), copies)
                data = digests.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.as_py(), out.field(0).type),
                     pa.array([data[i:i + 32].hex() for i in range(0, len(data), 32)]), pa.array(marks)], schema=out)

    return run


def _fold_case(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = pa.array([(text.as_py() or b"").lower() for text in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), folded], names=["id", "folded"])


def exact_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owners: int | None = None) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Of
    equal texts the row with the greatest id is kept. Rows that repeat an id with the same text
    are all counted in ``group_size`` and share one decision; a null id loses to any other.
    An empty table gives an empty result; other columns of ``documents`` are not read.
    ``owners`` is the number of fingerprint ranges (default: the session's shuffle partitions).
    """
    spark = documents.sparkSession
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType
    listed = T.StructType([
        T.StructField("sender", T.LongType()), T.StructField("owner", T.IntegerType()),
        T.StructField("code", T.BinaryType()), T.StructField("copies", T.ArrayType(T.IntegerType())),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("digests", T.BinaryType())])
    lists = staged(texts.mapInArrow(_lists(owners, listed), listed), "fingerprint-lists")
    answers = (lists.select("sender", "owner", "code").groupBy("owner")
                    .applyInPandas(_held_elsewhere, "sender long, owner int, repeated binary"))
    marked = T.StructType([T.StructField("id", id_type), T.StructField("text_sha256", T.StringType()),
                           T.StructField("suspect", T.BooleanType())])
    rows = staged(lists.join(answers, ["sender", "owner"]).select("ids", "digests", "copies", "repeated")
                       .mapInArrow(_suspects(marked), marked), "fingerprint-marks")
    suspects = rows.where("suspect").select(F.col("id").alias("suspect_id"))
    groups = (texts.join(suspects, F.col("id").eqNullSafe(F.col("suspect_id")), "left_semi")
                   .mapInArrow(_fold_case, T.StructType([T.StructField("id", id_type),
                                                         T.StructField("folded", T.BinaryType())]))
                   .groupBy("folded").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                   .select(F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"))
    alone = rows.where("not suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                             "text_sha256")
    copied = rows.where("suspect").join(groups, "text_sha256").select("id", "keep_id", "group_size", "text_sha256")
    return alone.union(copied).select(F.col("id").alias(id_col), "keep_id", "group_size",
                                      F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in ``documents``: which row of each stays, for every document."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
