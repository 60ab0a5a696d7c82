"""Numbers for rows in a total order, given without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.staging import staged


def numbered(rows: DataFrame, order: list[Column | str], name: str = "place") -> DataFrame:
    """``rows`` with a long column ``name`` that counts them from 0 without gaps in the given order.

    Rows are range-partitioned and sorted where they land; what the partitions before hold is
    then added to each row's number. Rows that tie may swap places, so ``order`` should tell
    all different rows apart. The result is written once: numbers stay the same in every use.
    """
    inside = F.monotonically_increasing_id()  # partition in the upper 31 bits, row in the lower 33
    laid = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, inside), "numbered-rows")
    part, row = F.shiftright(name, 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (laid.groupBy(part.alias("_part")).agg(F.count("*").alias("_held"))
                  .select("_part", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before")))
    return (laid.join(F.broadcast(before), part == F.col("_part"))  # one row per partition
                .withColumn(name, F.col("_before") + row).drop("_part", "_before"))
