"""Pack documents into training sequences by bulk-synchronous best fit.

Documents are tokenised and only those longer than a sequence are cut. Pieces and gaps are
then matched in supersteps from the longest pieces to the shortest. Pieces of one length, and
sequences with one gap, are interchangeable, so a superstep sweeps from the smallest gap that
fits upwards and matches whole runs of pieces with whole runs of sequences; the gaps are updated
before the next. The sweep therefore works on counts, of which there are no more than a sequence
has tokens. Which piece takes which place is settled by its rank among those of its length,
which Spark counts where the pieces lie.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.chunks import encoded_texts, library_encoder
from quayside.llm.staging import staged

PLACES = ["length", "first_rank", "end_rank", "first_sequence", "per_sequence", "first_offset"]


def match_gaps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, for ``counts`` of pieces by length.

    A result row says: pieces of ``length`` with ranks from ``first_rank`` up to ``end_rank`` go
    to the sequences from ``first_sequence`` on, ``per_sequence`` to each, from ``first_offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, how many)
    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for gap in [*sorted(g for g in gaps if g >= length and g < capacity), capacity]:
            each = gap // length
            if gap == capacity:
                new = -(-left // each)
                gaps[gap], sequences = [(sequences, new)] if new else [], sequences + new
            while gaps[gap] and left:
                first, run = gaps[gap].pop()
                full = min(run, left // each)
                if full:
                    places.append((length, rank, rank + full * each, first, each, capacity - gap))
                    gaps[gap - each * length].append((first, full))
                elif left < each:
                    places.append((length, rank, rank + left, first, left, capacity - gap))
                    gaps[gap - left * length].append((first, 1))
                took = full * each if full else left
                rank, left, used = rank + took, left - took, full or 1
                if run > used:
                    gaps[gap].append((first + used, run - used))
            if not gaps[gap]:
                del gaps[gap]
            if not left:
                break
    return places


def token_pieces(documents: DataFrame, capacity: int, tokenizer_file: str | None, end_id: int,
                 id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most ``capacity`` ids, each with its rank among those of its length in its partition."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, under 2 MB
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], *(T.StructField(name, kind) for name, kind in (
        ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.IntegerType()), ("ids_crc32", T.LongType()),
        ("part", T.IntegerType()), ("rank", T.LongType())))])
    out, last = to_arrow_schema(schema), struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = library_encoder(definition.value), TaskContext.get().partitionId(), defaultdict(int)
        for keys, tokens, cuts in encoded_texts(encode, batches):
            pieces = []
            for key, first, end in zip(keys.to_pylist(), cuts, cuts[1:]):
                ids = tokens[first:end].tobytes() + last
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    length = len(piece) // 4
                    pieces.append((key, at // (4 * capacity), at // 4, length, zlib.crc32(piece), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*pieces), out.types)]
                                             if pieces else [pa.array([], kind) for kind in out.types], schema=out)

    return rows.mapInArrow(run, schema)


def pack_documents(documents: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id_col, piece, start, length, ids_crc32, sequence_id, offset``.

    Every document is its ids and ``end_id``; a null text is an empty one. ``start`` counts the
    document's ids before the piece; ``offset`` is its place in the sequence, without gaps.
    Rows that repeat an id, and null ids, are packed like any other. An empty table gives an
    empty result. ``tokenizer_file`` is a tokenizer's JSON, read where the job's driver runs
    (default: word_bpe_49k.json in the folder TOKENIZER_DIR).
    """
    spark = documents.sparkSession
    pieces = staged(token_pieces(documents, capacity, tokenizer_file, end_id, id_col, text_col), "token-pieces")
    held = pieces.groupBy("part", "length").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("part", "length", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("held").alias("n")).collect()}  # at most `capacity` rows
    # Built from Arrow, the table needs no Python workers; rows given as a list would start a second set of them.
    places = spark.createDataFrame(pa.table([pa.array(column) for column in zip(*match_gaps(counts, capacity))] or [pa.array([], pa.int64())] * len(PLACES), PLACES))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    within = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    nth = F.col("rank") - F.col("first_rank")
    # The places depend on the lengths that occur, not on how many documents have them.
    placed = ranked.join(F.broadcast(places.withColumnRenamed("length", "fits")), (F.col("length") == F.col("fits")) & within)
    return placed.select(F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                         (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
