"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint of 64 bits is cut into six blocks. Two fingerprints that differ in at most
three bits agree in at least three blocks, so they meet under one of the twenty choices of
three blocks. Rows that meet are compared bit by bit; a bucket yields links to the first
member of each cluster in it, never all its pairs. Equal fingerprints are reduced to one
row first, so copies add nothing to a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.components import connected_components
from quayside.llm.groups import whole_groups
from quayside.llm.staging import staged

SEED = 42
SLICE = 65_536


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[:max(1, len(words) - shingle + 1)].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SLICE):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + SLICE], ends[at:at + SLICE])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, fingerprint)`` for every row of ``documents``."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
    schema = T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())])
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], schema=out)

    return rows.mapInArrow(run, schema)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of all choices of ``max_bits`` out of twice as many blocks (signed 64-bit)."""
    blocks = max(1, 2 * max_bits)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(single, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _masked(masks: list[int]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(masks)]))


def _clusters(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """(first member, other member) of each cluster of close fingerprints in a bucket."""
    left = np.arange(len(prints))
    while len(left) > 1:
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= max_bits
            found, left = left[near], left[~near]
            queue += found.tolist()
            yield from ((first, other) for other in found.tolist())


def _bucket_links(max_bits: int, schema: T.StructType):
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in whole_groups(batches, keys=2):
            prints, links = rows.column(2).to_numpy().view(np.uint64), []
            for i in np.flatnonzero(np.diff(cuts) > 1):
                links += [(cuts[i] + a, cuts[i] + b) for a, b in _clusters(prints[cuts[i]:cuts[i + 1]], max_bits)]
            at = np.array(links, np.int64).reshape(-1, 2)
            ids = rows.column(3).combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(at[:, 0])), ids.take(pa.array(at[:, 1]))], schema=out)

    return run


def near_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``id_col, fingerprint`` (16 hex digits), ``component_id``.

    Fingerprints link when they differ in at most ``max_bits`` bits; a component is what links
    reach, named by its smallest id. Texts without words (null, empty, white space) share
    fingerprint 0 and link like any other; texts of fewer words than ``shingle`` are one
    shingle. Rows that repeat an id each get a row. A row without an id
    belongs to the component of its fingerprint's other rows, or to none (null). An empty table gives an empty result.
    """
    prints = staged(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    linked = T.StructType([T.StructField("a", prints.schema["id"].dataType), T.StructField("b", prints.schema["id"].dataType)])
    buckets = (distinct.where("id is not null").select(_masked(_block_masks(max_bits)).alias("key"), "fingerprint", "id")
                       .select("key.mask", "key.bits", "fingerprint", "id")
                       .repartition("mask", "bits").sortWithinPartitions("mask", "bits"))
    components = connected_components(buckets.mapInArrow(_bucket_links(max_bits, linked), linked))
    named = (distinct.join(components, distinct["id"] == components["node"], "left")
                     .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, "fingerprint")
                  .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 3-word shingles, at most 3 differing bits."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"))
