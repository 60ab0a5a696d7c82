"""Stream time: the greatest event time among the records that arrived before each record.

A stream processor drops a late record by comparing its window with the stream time it
has observed so far (per input partition, or per query). In batch this is a running
maximum over arrival order, excluding the record itself.

A plain window ``max(...) OVER (PARTITION BY partition ORDER BY offset)`` would put a whole
topic partition into one task. Instead the running maximum is computed as a two-level scan:

1. arrival order is cut into buckets (offset ranges, or arrival-time slices), and each
   bucket's maximum is aggregated - a small table, one row per bucket;
2. a running maximum over that small table gives, for each bucket, the maximum of all
   earlier buckets;
3. inside each bucket a window (bounded by the bucket size) gives the running maximum
   before each record, which is combined with the earlier-buckets maximum.

Only step 3 touches every record, and its groups never exceed one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_OFFSET_BUCKET = 1 << 20


def prior_max(df: DataFrame, value: str, order: Sequence[str], scope: Sequence[str] = (),
              bucket: Column | None = None, out: str = "stream_time") -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``scope`` that come before
    this row in ``order`` (null for the first row). ``bucket`` must be non-decreasing in
    ``order`` within a scope; it defaults to the first order column cut into ranges of
    ``DEFAULT_OFFSET_BUCKET``.
    """
    scope = list(scope)
    order = list(order)
    if bucket is None:
        bucket = F.floor(F.col(order[0]) / F.lit(DEFAULT_OFFSET_BUCKET))
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy(*scope, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*scope).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*scope, "_bucket", F.max("_bucket_max").over(earlier).alias("_before_bucket"))
    within = Window.partitionBy(*scope, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (b.withColumn("_within", F.max(value).over(within))
             .join(per_bucket, [*scope, "_bucket"], "left")
             .withColumn(out, F.greatest("_before_bucket", "_within"))
             .drop("_bucket", "_within", "_before_bucket"))


def time_bucket(ts: str, seconds: int) -> Column:
    """Arrival-time slices of ``seconds``, for ordering by a timestamp."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))
