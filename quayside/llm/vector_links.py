"""Near-duplicate embeddings by cross-polytope hashing.

A table of the index turns a vector by two fast pseudo-random rotations (three rounds of
random signs and a Hadamard transform each) and hashes each result to its closest axis. The vector goes
to the bucket of both axes and, as further probes, to the two buckets in which one axis is the second
closest. Equal vectors go there once, with their number. Vectors that meet are compared by their exact cosine. A pair that meets more than once
counts in the first bucket it shares, so links are counted where they are found and pairs
never leave a task. Buckets beyond a fixed size are cut into blocks, and every two blocks compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.components import connected_components
from quayside.llm.groups import whole_groups
from quayside.llm.staging import staged

TABLES = 6
BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 1 << 17


def _rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    rows, width = vectors.shape
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        vectors, half = vectors * flips, 1
        while half < width:
            pairs = vectors.reshape(rows, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
            half *= 2
    return vectors


def bucket_codes(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """``(rows, tables, 3)``: the bucket of each vector in each table and its two further probes."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    row, codes = np.arange(len(vectors)), np.empty((len(vectors), tables, 3), np.int64)
    for table in range(tables):
        axes = []
        for part in range(2):
            turned = _rotated(padded, 2 * table + part)
            size = np.abs(turned)
            first = size.argmax(axis=1)
            size[row, first] = -1
            second = size.argmax(axis=1)
            axes.append([2 * axis + (turned[row, axis] < 0) for axis in (first, second)])
        (a, a2), (b, b2) = axes
        codes[:, table] = 2 * width * np.stack([a, a2, a], axis=1) + np.stack([b, b, b2], axis=1)
    return codes


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length, without nulls, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square is too large or small
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _first_shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of pairs of rows of codes: ``(table, code)`` of the first bucket that both are in."""
    none = np.iinfo(np.int64).max
    table, code = np.full(len(left), -1), np.full(len(left), none)
    for t in range(left.shape[1]):
        open_rows = np.flatnonzero(table < 0)
        a, b = left[open_rows, t], right[open_rows, t]
        shared = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, none).min(axis=1)
        found = shared < none
        table[open_rows[found]], code[open_rows[found]] = t, shared[found]
    return np.stack([table, code], axis=1)


def _spread(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first row, other row) of each connected group of a symmetric matrix of links."""
    left = np.flatnonzero(links.any(axis=1))
    while len(left):
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = links[queue.pop(), left]
            found, left = left[near], left[~near]
            queue += found.tolist()
            yield from ((first, other) for other in found.tolist())


def _bucket_links(threshold: float, tables: int, schema: T.StructType):
    """Rows of a bucket's blocks to ``(a, b, n)``: a link (a, b), or ``n`` more links of ``a``."""
    out = to_arrow_schema(schema)

    def links(rows: pa.Table) -> pa.RecordBatch | None:
        table, code, low, high = (rows.column(i)[0].as_py() for i in (0, 1, 4, 5))
        ids, own = rows.column("id").combine_chunks(), rows.column("block").to_numpy()
        vectors, copies = _matrix(rows.column("vector")), rows.column("copies").to_numpy()
        units = _unit(vectors)
        close = units @ units.T >= threshold
        np.fill_diagonal(close, False)
        if low != high:
            close &= own[:, None] != own[None, :]
        a, b = np.nonzero(close)
        if not len(a):
            return None
        codes = bucket_codes(vectors, tables)
        counts = np.zeros(len(own), np.int64)
        for start in range(0, len(a), PAIRS_AT_ONCE):
            one, other = a[start:start + PAIRS_AT_ONCE], b[start:start + PAIRS_AT_ONCE]
            here = (_first_shared(codes[one], codes[other]) == (table, code)).all(axis=1)
            np.add.at(counts, one[here], copies[other[here]])
        counted, tree = np.flatnonzero(counts), np.array(list(_spread(close)), np.int64).reshape(-1, 2)
        first, second = np.concatenate([counted, tree[:, 0]]), np.concatenate([counted, tree[:, 1]])
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(first)), ids.take(pa.array(second)),
             pa.array(np.concatenate([counts[counted], np.zeros(len(tree), np.int64)]), pa.int64())], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in whole_groups(batches, keys=6):
            for i in np.flatnonzero(np.diff(cuts) > 1):
                if (found := links(rows.slice(cuts[i], cuts[i + 1] - cuts[i]))) is not None:
                    yield found

    return run


def _buckets(vectors: DataFrame, tables: int) -> DataFrame:
    """``vectors`` once for every bucket they are in, with ``table`` and ``code``."""
    schema = T.StructType([T.StructField("table", T.IntegerType()), T.StructField("code", T.LongType()), *vectors.schema])
    out, at = to_arrow_schema(schema), vectors.columns.index("vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(at).value_lengths().to_numpy()
            for width in np.unique(widths):
                rows = batch.take(pa.array(np.flatnonzero(widths == width)))
                codes = bucket_codes(_matrix(rows.column(at)), tables)
                for table in range(tables):
                    for probe in range(3):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(codes), table), pa.int32()), pa.array(codes[:, table, probe]), *rows.columns], schema=out)

    return vectors.mapInArrow(run, schema)


def similar_vectors(embeddings: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", tables: int = TABLES) -> DataFrame:
    """One row per vector: ``id_col, n_links, component_id, kept``.

    Vectors link when their labels are equal and not null and their cosine, in double precision,
    is at least ``threshold``; more ``tables`` find more of the links near it. Vectors that are
    null or zero, hold null or non-finite components or have different lengths link with
    nothing. ``component_id`` is the smallest id that links reach. Rows that repeat an id are
    one vector, the smallest of them. An empty table gives an empty result.
    """
    rows = (embeddings.select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).alias("v"))
                      .groupBy("id").agg(F.min("v").alias("v")).select("id", "v.*"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    rows = staged(rows.withColumn("digest", F.when(usable, F.sha2(F.col("vector").cast("string"), 256))), "vectors")
    single = staged(rows.where("digest is not null").groupBy("label", "digest")
                        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "single-vectors")
    buckets = _buckets(single.select(F.xxhash64("label").alias("group"), F.size("vector").alias("width"), "id", "copies", "vector"), tables)
    key = ["table", "code", "group", "width"]
    large = buckets.groupBy(*key).count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS)
    cut = (buckets.join(large, key, "left").withColumn("blocks", blocks)
                  .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    met = cut.select("table", "code", "group", "width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "id", "copies", "vector")
    linked = T.StructType([T.StructField("a", rows.schema["id"].dataType), T.StructField("b", rows.schema["id"].dataType),
                           T.StructField("n", T.LongType())])
    order = ["table", "code", "group", "width", "low", "high"]
    found = staged(met.repartition(*order).sortWithinPartitions(*order)
                      .mapInArrow(_bucket_links(threshold, tables, linked), linked), "vector-links")
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "counted")
    components = connected_components(found.where("a <> b").select("a", "b"))
    linked_vectors = (single.select("label", "digest", F.col("id").alias("first"), "copies")
                            .join(counts, F.col("first") == F.col("counted"), "left").join(components, F.col("first") == F.col("node"), "left")
                            .select("label", "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                                    F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "id")
    return (rows.select("id", "label", "digest").join(linked_vectors, ["label", "digest"], "left")
                .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among ``embeddings``: equal labels and a cosine of 0.93 or more."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
