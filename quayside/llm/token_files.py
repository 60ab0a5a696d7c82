"""Token-id files: a corpus as one stream of ids, compressed by range asymmetric numeral systems.

Rows of a file are segments: consecutive documents, their lengths, and their ids as a coded
stream. A segment counts its ids once, and all its blocks share that table of frequencies.
Blocks are independent: each starts its own coder states (many interleaved, so that numpy
advances them together), and the directory of blocks says where each begins, how many ids it
holds and what their checksum is. Any segment or block can so be decoded by itself, in parallel.
Spark writes and reads the files, in any store it knows.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.chunks import encoded_texts, library_encoder
from quayside.sources.storage import run_folder

MAGIC = b"TIDS"
SCALE_BITS = 20          # frequencies of a table add up to 2**20
BLOCK_IDS = 1 << 18
LANES = 2048             # interleaved coder states of a block
SEGMENT_IDS = 1 << 20
LOWEST = np.uint64(1 << 31)
U = np.uint64


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of 2**20, none of them zero."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    shares = 1 + counts * ((1 << SCALE_BITS) - len(symbols)) // counts.sum()
    shares[counts.argmax()] += (1 << SCALE_BITS) - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def _encode_block(places: np.ndarray, shares: np.ndarray, starts: np.ndarray) -> bytes:
    states, words = np.full(LANES, LOWEST, U), []
    for at in reversed(range(0, len(places), LANES)):
        place = places[at:at + LANES]
        share, state = shares[place], states[:len(place)]
        full = state >= share << U(63 - SCALE_BITS)
        words.append((state[full] & U(0xFFFFFFFF)).astype("<u4"))
        state = np.where(full, state >> U(32), state)
        whole = state // share
        states[:len(place)] = (whole << U(SCALE_BITS)) + state - whole * share + starts[place]
    return states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def _decode_block(data: bytes, count: int, symbol_at: np.ndarray, shares: np.ndarray, starts: np.ndarray) -> np.ndarray:
    states = np.frombuffer(data, "<u8", LANES).astype(U)
    words, used = np.frombuffer(data, "<u4", offset=8 * LANES), 0
    places = np.empty(count, np.int64)
    for at in range(0, count, LANES):
        state = states[:min(LANES, count - at)]
        slot = state & U((1 << SCALE_BITS) - 1)
        place = places[at:at + LANES] = symbol_at[slot]
        state = shares[place] * (state >> U(SCALE_BITS)) + slot - starts[place]
        low = np.flatnonzero(state < LOWEST)
        state[low] = state[low] << U(32) | words[used:used + len(low)]
        used += len(low)
        states[:len(state)] = state
    return places


def encode_ids(ids: np.ndarray) -> bytes:
    """A segment's stream: header, table of frequencies, directory of blocks, blocks."""
    if not len(ids):
        return MAGIC + struct.pack("<III", 0, 0, 0)
    symbols, shares = frequency_table(ids)
    places = np.zeros(int(symbols[-1]) + 1, np.int32)
    places[symbols] = np.arange(len(symbols))
    places = places[ids]
    wide, starts = shares.astype(U), (np.cumsum(shares) - shares).astype(U)
    table = zlib.compress(np.diff(symbols, prepend=np.uint32(0)).tobytes() + shares.tobytes())
    blocks, directory = [], b""
    for at in range(0, len(ids), BLOCK_IDS):
        part = ids[at:at + BLOCK_IDS]
        blocks.append(_encode_block(places[at:at + BLOCK_IDS], wide, starts))
        directory += struct.pack("<III", len(blocks[-1]), len(part), zlib.crc32(part.astype("<u4").tobytes()))
    return MAGIC + struct.pack("<III", len(symbols), len(table), len(blocks)) + table + directory + b"".join(blocks)


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of a segment's stream; raises ValueError where a block's checksum differs."""
    if data[:4] != MAGIC:
        raise ValueError("not a token-id segment")
    kinds, size, count = struct.unpack_from("<III", data, 4)
    if not count:
        return np.empty(0, np.uint32)
    table = np.frombuffer(zlib.decompress(data[16:16 + size]), "<u4")
    symbols, shares = np.cumsum(table[:kinds], dtype=np.uint32), table[kinds:]
    wide, starts = shares.astype(U), (np.cumsum(shares) - shares).astype(U)
    symbol_at = np.repeat(np.arange(kinds, dtype=np.int32), shares)
    at, out = 16 + size + 12 * count, []
    for length, ids, checksum in struct.iter_unpack("<III", data[16 + size:at]):
        out.append(symbols[_decode_block(data[at:at + length], ids, symbol_at, wide, starts)])
        if zlib.crc32(out[-1].astype("<u4").tobytes()) != checksum:
            raise ValueError("a block of token ids is damaged")
        at += length
    return np.concatenate(out)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every text, append ``end_id``, and write the ids under ``path`` in ascending id order.

    A null text is an empty one: only ``end_id``. Documents without an id come first; rows that
    repeat an id follow each other. ``tokenizer_file`` is the JSON of a tokenizer, read where
    the job's driver runs (default: byte_bpe_50k.json in the folder TOKENIZER_DIR).
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, under 2 MB
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                     .repartitionByRange("id").sortWithinPartitions("id"))
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
                           T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
                           T.StructField("lengths", T.ArrayType(T.IntegerType())), T.StructField("data", T.BinaryType())])
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = library_encoder(definition.value), TaskContext.get().partitionId()
        before, ids, coded, size = 0, [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "before": before, "ids": ids, "lengths": list(map(len, coded)), "data": encode_ids(np.concatenate(coded))}
            return pa.RecordBatch.from_pylist([row], schema=out)

        for keys, tokens, cuts in encoded_texts(encode, batches):
            for key, first, end in zip(keys.to_pylist(), cuts, cuts[1:]):
                ids.append(key)
                coded.append(np.append(tokens[first:end], np.uint32(end_id)))
                size += len(coded[-1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    before, ids, coded, size = before + size, [], [], 0
        if ids:
            yield segment()

    rows.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, token_bytes)`` per document: ids as little-endian unsigned 32-bit integers,
    and how many ids all earlier documents have together."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    placed = (segments.join(F.broadcast(offsets), "part")  # one row per partition of the writing job
                      .select((F.col("offset") + F.col("before")).alias("start"), "ids", "lengths", "data"))
    schema = T.StructType([T.StructField(id_col, segments.schema["ids"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("token_bytes", T.BinaryType())])
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids, lengths, data in zip(*batch.columns):
                ends = np.cumsum([0, *lengths.as_py()])
                stream = memoryview(decode_ids(data.as_py()).astype("<u4").tobytes())
                tokens = pa.array([bytes(stream[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(ids.as_py(), out.field(0).type),
                                                  pa.array(start.as_py() + ends[:-1]), tokens], schema=out)

    return placed.mapInArrow(run, schema)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as token-id files and list what they hold for each document."""
    path = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("token_bytes").alias("ids_crc32"))
