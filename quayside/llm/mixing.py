"""Mix sources of documents to target weights by systematic sampling.

Every source gets a target of words. Its documents stand in a line ordered by size, each as wide
as the number of copies expected of it, and a ruler with marks one apart is laid along the
line at a random offset: a document is taken once for each mark on it. Since neighbours are of
similar size, the words taken come within about one long document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.ordering import numbered
from quayside.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
OFFSET_BITS = 20  # offsets are multiples of 2**-20, so that adding whole copies to them is exact

#: Sources in order of their names weigh 3, 1, 2, 3, 1, 2 and so on.
CYCLE = "element_at(array(3D, 1D, 2D), cast(nth % 3 as int) + 1)"


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources(source_size, weight)`` with ``target``: ``share`` of all sizes dealt out by weight.

    No target is above ``most`` times its source's size; what a full source leaves over is dealt
    to the others by weight, until none is above.
    """
    room = most * F.col("source_size")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * share
    level = 0.0  # words for each unit of weight
    while True:
        full = room <= F.lit(level) * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, room)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0.0)) / weight if weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(room, F.lit(level) * F.col("weight")).cast("double"))
        level = raised


def mix_documents(documents: DataFrame, weight: str = CYCLE, share: float = 1.5, most: float = 2.0, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``documents``: ``id_col, source, size, source_size, target, copies, taken``.

    ``size`` counts the text's words (runs of anything but ASCII white space; none in a null
    text), ``copies`` says how often the mix takes the document and ``taken`` how many words
    that makes. ``weight`` is a positive SQL expression of ``source``, ``source_size`` and ``nth``,
    the source's number from 0 in code-point order with the null source last. A document is
    taken at most ``most`` times, rounded up. The draw is a function of the rows, so reruns
    agree. Rows that repeat an id, and null ids, count like any other. Sources without words
    have a target of 0 and give nothing. An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = staged(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "document-sizes")
    by_source = F.col("source").asc_nulls_last()
    ranked = numbered(sized, [by_source, "size", F.xxhash64("id"), "id"])
    held = ranked.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    weighed = staged(numbered(held, [by_source], "nth").withColumn("weight", F.expr(weight)), "weighed-sources")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.shiftrightunsigned(F.xxhash64(F.lit("offset"), "source"), 64 - OFFSET_BITS) / F.lit(float(1 << OFFSET_BITS))
    targets = (source_targets(weighed, share, most)
               .select(F.col("source").alias("of"), "source_size", "target", "first", rate.alias("rate"), offset.alias("offset")))

    before = F.col("offset") + (F.col("place") - F.col("first")) * F.col("rate")
    crossed = F.floor(before + F.col("rate")) - F.floor(before)
    return (ranked.join(targets, F.col("source").eqNullSafe(F.col("of")))
                  .withColumn("copies", F.least(crossed, F.ceil("rate")))  # rounding may cross one more
                  .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                          (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of one and a half times the words of ``documents`` takes each of them."""
    return mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
