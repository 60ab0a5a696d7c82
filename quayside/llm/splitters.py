"""Range boundaries from weighted key samples, and the range a key falls in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 20


def sampled_splitters(rows: DataFrame, key: str, weight: Column, ranges: int) -> list:
    """Boundaries that cut ``rows`` into about ``ranges`` key ranges of similar weight.

    ``weight`` sums to about 1 over all rows. About ``20 * ranges`` keys are drawn, each row
    with a chance in proportion to its weight, and every twentieth is a boundary: what reaches
    the driver depends on ``ranges`` alone. The draw is a function of the row, so it repeats.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *rows.columns), 11) / F.lit(float(1 << 53))
    drawn = rows.where(draw < weight * (SAMPLES_PER_RANGE * ranges)).select(key).orderBy(key).collect()
    return sorted({r[0] for r in drawn[SAMPLES_PER_RANGE - 1::SAMPLES_PER_RANGE]})


def range_of(key: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    array = F.lit(bounds)
    steps = F.lit([1 << i for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda i, s: F.when(F.get(array, i + s - 1) <= key, i + s).otherwise(i))
