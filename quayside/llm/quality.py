"""A quality classifier for documents on supervised subword embeddings.

Every word has the vector of its hashed form and of its hashed character n-grams, averaged; a
document is the average of its words, and a softmax layer scores it. A word that follows
itself adds a feature of its own. Vectors and layer are learned together by stochastic gradient
descent in numpy, from a bounded sample of labelled documents. As the layer is linear, a trained
model keeps one number per hashed feature, and scoring a document is an average of numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import eq, xor
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BUCKETS = 1 << 17
REPEATED = BUCKETS       # the feature of a word that follows itself
NGRAMS = (2, 3, 4)
DIMENSIONS = 8
MAX_TRAINING_DOCUMENTS = 4000
EPOCHS = 5
REMEMBERED = 300_000     # words whose score one Python worker remembers
LONG_WORD = 256          # bytes; longer words, such as paragraphs of a language without spaces, are hashed in slices
SLICE = 1 << 16          # n-grams of a long word that are held at a time

# The CRC of a few bytes is the exclusive or of one number for each byte at its place.
_PLACES = {n: [np.array([(crc32(bytes(i) + bytes([b]) + bytes(n - 1 - i)) ^ (crc32(bytes(n)) if i else 0)) % BUCKETS for b in range(256)])
               for i in range(n)] for n in NGRAMS}


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: the word with its ends marked, and its character n-grams."""
    marked = b"<%b>" % word
    return [crc32(marked) % BUCKETS, *(crc32(marked[i:i + n]) % BUCKETS for n in NGRAMS for i in range(len(marked) - n + 1))]


def long_word_features(word: bytes) -> tuple[int, Iterator[np.ndarray]]:
    """How many features ``word_features`` has for a long word, and the same features in slices."""
    marked = b"<%b>" % word
    text = np.frombuffer(marked, np.uint8)

    def slices() -> Iterator[np.ndarray]:
        yield np.array([crc32(marked) % BUCKETS])
        for n, places in _PLACES.items():
            for at in range(0, len(text) - n + 1, SLICE):
                end = min(at + SLICE, len(text) - n + 1)
                yield reduce(xor, (numbers[text[at + i:end + i]] for i, numbers in enumerate(places)))

    return 1 + sum(len(text) - n + 1 for n in NGRAMS), slices()


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and their weights, which add up to 1 (none without words)."""
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    features, weights, counts = [[REPEATED]], [[repeats]], Counter(words)
    if long := [word for word in counts if len(word) > LONG_WORD]:
        total = np.zeros(BUCKETS)
        for word in long:
            size, slices = long_word_features(word)
            for own in slices:
                np.add.at(total, own, counts[word] / size)
            del counts[word]
        features.append(np.flatnonzero(total))
        weights.append(total[features[-1]])
    for word, count in counts.items():
        own = word_features(word)
        features.append(own)
        weights.append([count / len(own)] * len(own))
    found, at = np.unique(np.concatenate(features), return_inverse=True)
    total = np.bincount(at, np.concatenate(weights))
    return found[total > 0].astype(np.int32), (total[total > 0] / max(1, len(words) + repeats)).astype(np.float32)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> np.ndarray:
    """Learn from ``(features, weights, label 0 or 1)``; returns a number per feature and, last, the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(samples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(samples)):
            features, weights, label = samples[i]
            rate, step = 1 - step / steps, step + 1
            hidden = weights @ vectors[features]
            scores = layer @ hidden + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            # Weights are small where a text is long; their scale is evened out, not their proportions.
            vectors[features] -= rate * np.outer(weights / np.sqrt(weights @ weights), error @ layer)
            layer -= rate * np.outer(error, hidden)
            bias -= 0.1 * rate * error
    return np.append(vectors @ (layer[1] - layer[0]), bias[1] - bias[0])


class WordScores(dict):
    """Scores of words under a model, worked out when first asked for; those of long words are not kept."""

    def __init__(self, model: np.ndarray):
        self._model = model
        self._weight = model.tolist().__getitem__  # plain numbers: a word has too few features for numpy to pay

    def __missing__(self, word: bytes) -> float:
        if len(word) > LONG_WORD:
            size, slices = long_word_features(word)
            return sum(float(self._model[own].sum(dtype=np.float64)) for own in slices) / size
        features = word_features(word)
        score = sum(map(self._weight, features)) / len(features)
        if len(self) < REMEMBERED:
            self[word] = score
        return score


def _labelled(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> list:
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("label"))
                    .orderBy(F.xxhash64(id_col), id_col).limit(MAX_TRAINING_DOCUMENTS))
    texts = documents.select(id_col, F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), id_col)
    out = pa.schema([("id", pa.int64()), ("label", pa.int32()), ("features", pa.list_(pa.int32())), ("weights", pa.list_(pa.float32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, label in zip(*batch.columns):
                features, weights = document_features(text.as_py() or b"")
                yield pa.RecordBatch.from_arrays([pa.array([crc32(str(key).encode())], pa.int64()), pa.array([label.as_py()], pa.int32()),
                                                  pa.array([features], out.field(2).type), pa.array([weights], out.field(3).type)], schema=out)

    rows = texts.mapInArrow(run, "id long, label int, features array<int>, weights array<float>").toArrow()
    samples = zip(rows["id"].to_pylist(), rows["features"], rows["weights"], rows["label"].to_pylist())
    # Row order may differ between runs; the order of training may not.
    return [(f.values.to_numpy(), w.values.to_numpy(), label)
            for _, f, w, label in sorted(samples, key=lambda s: (s[0], len(s[1]), s[3]))]


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> np.ndarray:
    """Train on the whole texts of at most 4000 labelled documents, drawn by the hash of their id.

    Labels other than 0 and 1 and rows without an id are left out; of conflicting labels the
    smaller holds. Without any labels the model scores every text 0.5.
    """
    samples = _labelled(documents, labels, id_col, text_col, label_col)
    return train(samples) if samples else np.zeros(BUCKETS + 2, np.float32)


def score_quality(documents: DataFrame, model: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with ``score_col``, the chance that the text is good; null and empty texts get the bias alone."""
    weights = documents.sparkSession.sparkContext.broadcast(model.astype(np.float32))  # one number per bucket
    rows = documents.drop(score_col)
    schema = T.StructType([*rows.schema, T.StructField(score_col, T.DoubleType())])
    out, at = to_arrow_schema(schema), rows.columns.index(rows.select(text_col).columns[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_scores, repeated, bias = WordScores(weights.value), float(weights.value[REPEATED]), float(weights.value[-1])
        for batch in batches:
            logits = []
            for text in batch.column(at).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                repeats = sum(map(eq, words, words[1:]))
                total = sum(map(word_scores.__getitem__, words)) + repeats * repeated
                logits.append(total / max(1, len(words) + repeats) + bias)
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema=out)

    return rows.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all ids, which training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels`` outside the held-out quarter."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return (score_quality(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
