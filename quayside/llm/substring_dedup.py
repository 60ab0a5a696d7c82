"""Remove long passages that an earlier document already has.

A passage repeats where 50 words in a row also occur in a document with a smaller id. Such
passages are found by streaming a document through suffix automata of reference documents, which
give the longest match that ends at each word; every match of 50 words or more goes.

An automaton is only worth building where there is something to find, so documents are routed
to their references first. Each text names the rarest-looking ten-word sequences (those of
least hash in every 50 words). Texts that share one hash all their 50-word windows around it, and
each window points to the first document that has it. Hashes only route: what is removed
is decided by the automata on the words themselves.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.staging import staged

MIN_WORDS = 50
ANCHOR_WORDS = 10
BLOCK_WORDS = 100_000      # texts are hashed, and references made into automata, in blocks of so many words
KEPT_AUTOMATA = 8
SPANS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_BYTES = np.random.default_rng(50).integers(1, 1 << 63, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class SuffixAutomaton:
    """All word sequences of the texts added to it."""

    def __init__(self):
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]

    def add(self, words: list[bytes]) -> None:
        following, link, length, last = self._next, self._link, self._length, 0
        for word in words:
            state, at = len(following), last
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = link[at]
            if at >= 0:
                target = following[at][word]
                if length[target] > length[at] + 1:
                    copy = len(following)
                    following.append(dict(following[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    link[target] = copy
                    while at >= 0 and following[at].get(word) == target:
                        following[at][word] = copy
                        at = link[at]
                    target = copy
                link[state] = target
            last = state

    def matches(self, words: list[bytes], least: int) -> list[list[int]]:
        """Maximal spans ``[first, end)`` of ``words`` covered by matches of ``least`` words or more."""
        following, link, length, state, matched, spans = self._next, self._link, self._length, 0, 0, []
        for at, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state, matched = following[state][word], matched + 1
            if matched >= least:
                if spans and spans[-1][1] >= at + 1 - matched:
                    spans[-1][0], spans[-1][1] = min(spans[-1][0], at + 1 - matched), at + 1
                else:
                    spans.append([at + 1 - matched, at + 1])
        return spans


def merged(spans: list) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def _word_hashes(words: list[bytes], sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each of ``sizes``, a hash of every run of so many words."""
    text = np.frombuffer(b" ".join(words), np.uint8)
    if len(_powers[0]) <= len(text):
        for i, factor in enumerate((_FACTOR, _INVERSE)):
            _powers[i] = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(2 * len(text), factor))), dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * _powers[0][:len(text)], dtype=np.uint64)))
    gaps = np.flatnonzero(text == 32)
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(text)]))
    out = []
    for size in sizes:
        first = starts[:len(words) - size + 1]
        value = (sums[ends[size - 1:]] - sums[first]) * _powers[1][first]
        value = (value ^ value >> np.uint64(32)) * _FACTOR
        out.append(value ^ value >> np.uint64(29))
    return out


def _anchored(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every 50-word window's anchor and own hash."""
    anchors, windows = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for at in range(0, len(words) - MIN_WORDS + 1, BLOCK_WORDS):
        short, long = _word_hashes(words[at:at + BLOCK_WORDS + MIN_WORDS - 1], (ANCHOR_WORDS, MIN_WORDS))
        least, width = short, 1
        while 2 * width <= MIN_WORDS - ANCHOR_WORDS + 1:  # least hash of 2, 4, 8, ... neighbours
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = MIN_WORDS - ANCHOR_WORDS + 1 - width
        anchors.append(np.minimum(least[:len(long)], least[rest:rest + len(long)]))
        windows.append(long)
    return np.concatenate(anchors), np.concatenate(windows)


def _profiles(schema: T.StructType):
    """(id, text, text key) to a row per document with its anchors and what is known if nothing repeats."""
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, counts, anchors = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                counts.append(len(words))
                anchors.append(np.unique(_anchored(words)[0]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests),
                                              pa.array(anchors, out.field(3).type), batch.column(2)], schema=out)

    return run


def _windows(schema: T.StructType):
    """(id, text, shared anchors) to the distinct windows around those anchors."""
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, shared in zip(*batch.columns):
                anchors, windows = _anchored((text.as_py() or b"").split())
                found = np.unique(windows[np.isin(anchors, shared.values.to_numpy().view(np.uint64))]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(key, len(found)), pa.array(found)], schema=out)

    return run


def _matches(schema: T.StructType):
    """(reference, its text, id, text key, text) to the spans of the text that the reference has."""
    out = to_arrow_schema(schema)

    def automata(words: list[bytes]) -> Iterator[SuffixAutomaton]:
        for at in range(0, max(1, len(words) - MIN_WORDS + 1), BLOCK_WORDS):
            automaton = SuffixAutomaton()
            automaton.add(words[at:at + BLOCK_WORDS + MIN_WORDS - 1])
            yield automaton

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: OrderedDict[bytes, list[SuffixAutomaton]] = OrderedDict()  # of references that came last
        for batch in batches:
            spans = []
            for reference, text in zip(batch.column(0), batch.column(3)):
                source, words = reference.as_py() or b"", (text.as_py() or b"").split()
                if len(source) > 8 * BLOCK_WORDS:
                    shards = automata(source.split())  # one at a time
                else:
                    shards = known[source] = known.pop(source, None) or list(automata(source.split()))
                    if len(known) > KEPT_AUTOMATA:
                        known.popitem(last=False)
                found = merged([span for shard in shards for span in shard.matches(words, MIN_WORDS)])
                spans.append([{"first": first, "end": end} for first, end in found])
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(spans, out.field(2).type)], schema=out)

    return run


def _removed(schema: T.StructType):
    """Documents with their spans, last, to documents with the words that stay."""
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, found in zip(batch.column(2), batch.column(3)):
                words, left, at = (text.as_py() or b"").split(), [], 0
                for first, end in merged([(s["first"], s["end"]) for s in found.as_py()]):
                    left += words[at:first]
                    at = end
                left += words[at:]
                kept.append(b" ".join(left).decode())
                counts.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64())], schema=out)

    return run


def split_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(whole, cut)``: documents of which nothing is removed, and the others with what stays.

    ``whole`` has ``id, n_words, words_sha256`` (of the words joined by single spaces); ``cut`` has
    ``id, text_key, kept, n_words, n_removed``: ``kept`` is the words that stay, joined so, and ``text_key``
    the xxhash64 of the text's bytes. Words are runs of
    anything but ASCII white space. A null or empty text has none. Windows are judged on the
    texts as given, so a passage stays in the document with the smallest id only. Rows that
    repeat an id do not count as earlier documents of each other; rows without an id lose nothing.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    key = T.StructField("id", texts.schema["id"].dataType)
    profile = T.StructType([key, T.StructField("n_words", T.LongType()), T.StructField("words_sha256", T.StringType()),
                            T.StructField("anchors", T.ArrayType(T.LongType())), T.StructField("text_key", T.LongType())])
    profiles = staged(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(_profiles(profile), profile), "text-profiles")

    # A copy of a whole text has its first holder as reference, and nothing else to look for.
    long = profiles.where(f"n_words >= {MIN_WORDS} and id is not null")
    holders = staged(long.groupBy("words_sha256").agg(F.min("id").alias("holder"), F.max("id").alias("last"),
                                                      F.min_by("anchors", "id").alias("anchors")), "text-holders")
    copied = holders.where("holder < last").select("words_sha256", "holder")
    copies = long.join(copied, "words_sha256").where("id > holder").select("id", F.col("holder").alias("reference"))
    named = holders.select(F.col("holder").alias("id"), F.explode("anchors").alias("anchor"))
    shared = named.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
    routed = named.join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    wanted = (routed.union(copied.select("holder", F.lit(None))).union(copies.select("id", F.lit(None)))
                    .groupBy("id").agg(F.first("anchors", ignorenulls=True).alias("anchors")))
    candidates = staged(texts.join(wanted, "id").withColumn("text_key", F.xxhash64("text")), "candidate-texts")

    window = T.StructType([key, T.StructField("window", T.LongType())])
    windows = candidates.where("anchors is not null").select("id", "text", "anchors").mapInArrow(_windows(window), window)
    firsts = windows.groupBy("window").agg(F.min("id").alias("reference"), F.max("id").alias("last")).where("reference < last")
    found = windows.join(firsts.drop("last"), "window").where("id > reference").select("id", "reference").distinct()
    pairs = staged(found.union(copies).distinct(), "text-references")

    match = T.StructType([key, T.StructField("text_key", T.LongType()), T.StructField("spans", SPANS)])
    streamed = pairs.join(candidates.select("id", "text_key", "text"), "id")
    references = candidates.select(F.col("id").alias("reference"), F.col("text").alias("reference_text"))
    spans = (streamed.join(references, "reference").select("reference_text", "id", "text_key", "text")
                     .mapInArrow(_matches(match), match).where("size(spans) > 0")
                     .groupBy("id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    result = T.StructType([key, T.StructField("text_key", T.LongType()), T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    cut = staged(candidates.join(spans, ["id", "text_key"]).select("id", "text_key", "text", "spans").mapInArrow(_removed(result), result), "cut-texts")
    whole = profiles.join(cut.select("id", "text_key"), ["id", "text_key"], "left_anti").select("id", "n_words", "words_sha256")
    return whole, cut


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each of ``documents`` after removing passages of 50 words that an earlier one has."""
    whole, cut = split_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return (whole.select(F.col("id").alias("doc_id"), "n_words", F.lit(0).cast("long").alias("n_removed"),
                         F.col("words_sha256").alias("kept_sha256"))
                 .union(cut.select("id", "n_words", "n_removed", F.sha2("kept", 256))))
