"""Align the tokens of two tokenizers over the same texts.

The byte offsets where tokens of both tokenizers end cut a text into groups. Each tokenizer's
ends are the keys of a dictionary that knows how many tokens lie before them; the keys that both
dictionaries have, sorted, slice the two lists of ids. Both tokenizers start a new token at a
single space between two characters that are not white space, so texts are aligned part by part
and a part that comes again is looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from quayside.llm.chunks import library_encode
from quayside.llm.staging import staged

ROWS = 512
REMEMBERED = 150_000  # parts of up to 64 characters that one Python worker remembers (about 70 MB)
CUT = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"

Alignment = tuple[int, int, str, bytes]  # tokens of A and of B, groups, links


def byte_level_entries(definition: str) -> dict[int, bytes]:
    """Bytes of each id of a byte-level vocabulary, whose entries write every byte as one printable character."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(others)}
    return {i: bytes(byte_of[c] for c in entry) for entry, i in json.loads(definition)["model"]["vocab"].items()
            if all(c in byte_of for c in entry)}


def piece_entries(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes of each id of a piece vocabulary."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]


def align(a: list[int], b: list[int], a_sizes: dict[int, int], b_sizes: list[int], names: list[str]) -> tuple[str, bytes]:
    """Groups written as ``a1,a2|b1;a3|b2,b3``, and the codes of the linked pairs; ``names`` has every id as text.

    The last tokens of a group end together and are a link, coded ``a * 2**32 + b``.
    """
    ends_a = dict(zip(accumulate([a_sizes[i] for i in a]), count(1)))
    ends_b = dict(zip(accumulate([b_sizes[i] for i in b]), count(1)))
    named_a, named_b = [names[i] for i in a], [names[i] for i in b]
    groups, links, at_a, at_b = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        to_a, to_b = ends_a[end], ends_b[end]
        groups.append((named_a[at_a] if to_a - at_a == 1 else ",".join(named_a[at_a:to_a])) + "|"
                      + (named_b[at_b] if to_b - at_b == 1 else ",".join(named_b[at_b:to_b])))
        links.append(a[to_a - 1] << 32 | b[to_b - 1])
        at_a, at_b = to_a, to_b
    return ";".join(groups), array("q", links).tobytes()


class Aligner:
    """Alignments of texts; None for a text that a tokenizer does not reproduce."""

    def __init__(self, definition: str, model: bytes):
        self._encode, self._model = library_encode(definition), SentencePieceProcessor(model_proto=model)
        self._a, self._b = byte_level_entries(definition), piece_entries(self._model)
        self._about = ({i: len(entry) for i, entry in self._a.items()}, list(map(len, self._b)),
                       list(map(str, range(max(*self._a, len(self._b)) + 1))))
        self._known: dict[str, Alignment | None] = {}

    def _aligned(self, parts: list[str]) -> Iterator[Alignment | None]:
        spaced = [f" {part}" for part in parts]
        for part, a, b in zip(spaced, self._encode(spaced), self._model.encode(parts, num_threads=1)):
            a = array("I", a).tolist()
            if b"".join([self._a[i] for i in a]) == part.encode() == b"".join([self._b[i] for i in b]):
                yield len(a), len(b), *align(a, b, *self._about)
            else:
                yield None

    def __call__(self, texts: list[str]) -> list[Alignment | None]:
        split = [CUT.split(text) if text else [] for text in texts]
        found = {part: self._known.get(part, 0) for parts in split for part in parts}
        new = [part for part, known in found.items() if known == 0]
        for part, alignment in zip(new, self._aligned(new)):
            found[part] = alignment
            if len(part) <= 64 and len(self._known) < REMEMBERED:
                self._known[part] = alignment
        return [self._joined([found[part] for part in parts]) for parts in split]

    @staticmethod
    def _joined(parts: list[Alignment | None]) -> Alignment | None:
        if not parts or None in parts:
            return None
        a, b, groups, links = zip(*parts)
        return sum(a), sum(b), ";".join(groups), b"".join(links)


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(documents: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``id_col, n_a, n_b, n_groups, groups, links``.

    Tokenizer A is ``byte_bpe_50k.json`` over a space and the text, B is ``piece_bpe_32k.model``, which
    puts that space itself; both lie in ``folder`` (default: TOKENIZER_DIR), read where the job's driver
    runs. Special tokens in a text are plain text. ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``;
    ``links`` has ``a * 2**32 + b`` for every pair of tokens that end together. Texts that are null or empty, or that a tokenizer does not reproduce byte by byte,
    have no tokens. Repeated rows and ids each get a row; an empty table gives an empty result.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json")) as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        vocabularies = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))  # under 3 MB
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType), *(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")),
                           T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))])
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align_texts = aligner(*vocabularies.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = [alignment or (0, 0, "", b"") for alignment in align_texts(part.column(1).to_pylist())]
                n_a, n_b, groups, links = zip(*found)
                ends = np.cumsum([0, *map(len, links)], dtype=np.int32) // 8
                codes = pa.array(np.frombuffer(b"".join(links), np.int64))
                columns = [part.column(0), *map(pa.array, (n_a, n_b, np.diff(ends), groups)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), codes)]
                yield pa.RecordBatch.from_arrays([column.cast(kind) for column, kind in zip(columns, out.types)], schema=out)

    return rows.mapInArrow(run, schema)


def link_counts(aligned: DataFrame, row: str) -> DataFrame:
    """``(row, n_links, n_best, count_sum)`` for the rows of ``aligned(row, links)`` that have links.

    A pair counts as often as it is linked in all rows. Of two tokens that end together one ends
    with the other, so the vocabularies have no more pairs than their entries have endings: under
    a million, whatever the corpus.
    """
    links = aligned.select(row, F.explode("links").alias("pair"))
    counts = staged(links.groupBy("pair").agg(F.count("*").alias("count")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    pairs = counts.join(most, second == F.col("second")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    return (links.join(F.broadcast(pairs), "pair").groupBy(row)
                 .agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each of ``documents``, and how usual its links are."""
    aligned = staged(align_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
                     .withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(""))
                     .drop("groups").withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    counts = ("n_links", "n_best", "count_sum")
    return (aligned.join(link_counts(aligned, "row"), "row", "left")
                   .select("doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(name, F.lit(0)).alias(name) for name in counts), "groups_sha256"))
