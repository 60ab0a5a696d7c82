"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary.

Merges are taken from a queue of ranks: one bucket of positions per rank, and a bitmap in two
levels whose lowest set bit is the next rank. A merge changes two neighbours at most, so a
pre-token of any length takes time in proportion to its length, and many pre-tokens can share a
queue, which then hands out whole buckets.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.chunks import REMEMBERED_WORDS, ChunkEncoder, encoded_texts

#: How the vocabulary's texts are split before merging.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ROWS = 256
GROUP = 8  # bits of a rank that the lower level of the bitmap covers
BETWEEN, GONE = -1, -2  # in place of a token: the end of a pre-token, a byte that has joined the token before it


def merge(pieces: Sequence[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Token ids of each pre-token, as unsigned 32-bit integers: always the lowest rank first, the
    leftmost of equal ones. All pre-tokens share one queue; no merge crosses the byte 0xFF between
    them, which UTF-8 never has."""
    text, find = b"".join([b"\xff", *(piece + b"\xff" for piece in pieces)]), ranks.get
    after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
    single = [*(ranks[bytes([byte])] for byte in range(255)), BETWEEN]
    tokens = list(map(single.__getitem__, text))
    pair = [find(text[at:at + 2]) for at in range(len(text))]
    pair[-1] = None
    buckets: dict[int, list[int]] = {}
    groups, upper = [0] * ((max(ranks.values()) >> GROUP) + 1), 0

    def open_bucket(rank: int, places: list[int]) -> None:
        nonlocal upper
        buckets[rank] = places
        groups[rank >> GROUP] |= 1 << (rank & (1 << GROUP) - 1)
        upper |= 1 << (rank >> GROUP)

    for at, rank in enumerate(pair):
        if rank in buckets:
            buckets[rank].append(at)
        elif rank is not None:
            open_bucket(rank, [at])
    while upper:
        group = (upper & -upper).bit_length() - 1
        bits = groups[group]
        rank = group << GROUP | (bits & -bits).bit_length() - 1
        groups[group] = bits & bits - 1
        if not groups[group]:
            upper &= upper - 1
        places, lower = sorted(buckets.pop(rank)), False
        for done, at in enumerate(places, 1):
            if pair[at] != rank:  # a merge has changed this pair since
                continue
            gone = after[at]
            end = after[at] = after[gone]
            before[end] = at
            tokens[at], tokens[gone], pair[gone] = rank, GONE, None
            for left in (before[at], at):
                new = pair[left] = find(text[left:after[after[left]]]) if tokens[left] >= 0 else None
                if new in buckets:
                    buckets[new].append(left)
                elif new is not None:
                    open_bucket(new, [left])
                    lower = lower or new < rank
            if lower:  # the new pair comes before the rest of this bucket
                if done < len(places):
                    open_bucket(rank, places[done:])
                break
    left_over = np.array(tokens, np.int64)
    left_over = left_over[left_over != GONE]
    ids, cuts = left_over.astype(np.uint32).tobytes(), (4 * np.flatnonzero(left_over == BETWEEN)).tolist()
    return [ids[first + 4:end] for first, end in zip(cuts, cuts[1:])]


def read_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def rank_encoder(data: bytes) -> ChunkEncoder:
    """Encoder by the lines of a rank file."""
    ranks = read_ranks(data)
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        split = list(map(PATTERN.findall, texts))
        new = list(set(chain.from_iterable(split)).difference(known))
        coded = [piece.encode() for piece in new]
        merged = iter(merge([piece for piece in coded if piece not in ranks], ranks))
        added = {piece: ranks[code].to_bytes(4, "little") if code in ranks else next(merged) for piece, code in zip(new, coded)}
        ids = [b"".join([known.get(piece) or added[piece] for piece in pieces]) for pieces in split]
        known.update(islice(added.items(), max(REMEMBERED_WORDS - len(known), 0)))
        return ids

    return ChunkEncoder(encode)


@lru_cache(maxsize=2)
def _tokens(data: bytes) -> pa.Array:
    """The bytes of every token, at the place of its rank (null: no such token)."""
    tokens = {rank: token for token, rank in read_ranks(data).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def decoded_texts(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for (null: none); raises on an id without a token."""
    ends = np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy(), dtype=np.int64)
    found = tokens.take(lists.flatten())
    if found.null_count:
        raise ValueError("an id is null or not of this vocabulary")
    sizes = pc.binary_length(found).to_numpy()
    cuts = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))[np.concatenate(([0], ends))]
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(cuts.astype(np.int32)), found.buffers()[2]])


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS))


def _rank_file(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(documents: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, token_ids)`` for every row; a null text is encoded as an empty one, to no ids.

    Special tokens written in a text are ordinary text. ``rank_file`` lies on the machine that
    runs the job's driver and defaults to the multilingual ranks in the folder TOKENIZER_DIR.
    """
    data = documents.sparkSession.sparkContext.broadcast(_rank_file(rank_file))  # a vocabulary, under 1 MB
    rows = documents.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = T.StructType([rows.schema[0], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, cuts in encoded_texts(rank_encoder(data.value), batches):
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.view(np.int32)))
            yield from _slices([pa.RecordBatch.from_arrays([keys, lists.cast(out.field(1).type)], schema=out)])

    return rows.mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its ``token_ids`` stand for (null ids: none)."""
    data = tokens.sparkSession.sparkContext.broadcast(_rank_file(rank_file))  # a vocabulary, under 1 MB
    schema = T.StructType([*(f for f in tokens.schema if f.name != "decoded"), T.StructField("decoded", T.BinaryType())])
    out, at = to_arrow_schema(schema), tokens.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = decoded_texts(batch.column(at), _tokens(data.value))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(out) - 1], texts], schema=out)

    return tokens.drop("decoded").mapInArrow(run, schema)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    ids = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet")))
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return ids.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
