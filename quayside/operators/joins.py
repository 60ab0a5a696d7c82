"""Joins that Spark has no single operator for: as-of (point-in-time) and interval joins.

* As-of: each record meets the version of a changelog key that was current at its time.
  The changelog is turned into validity intervals ``[valid_from, valid_to)`` (next
  version's time), and the join is an equi-join on the key with a range condition. The
  versions table is small (one row per change of a slowly changing dimension); AQE
  broadcasts it when its measured size is small and otherwise splits a heavy key's
  partition of the record side (skew join).
* Interval: records of two streams with equal keys and times within a bound. Both sides
  are cut into time slices of the bound's width and joined on (key, slice) over the
  neighbouring slices, so a key with many records is spread over many slices instead of
  meeting every record of the other side in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changelog: DataFrame, key: str, ts: str, seq: str) -> DataFrame:
    """Changelog records with ``valid_from`` = their time and ``valid_to`` = the next version's
    time (null for the current one), versions ordered by (``ts``, ``seq``). Of two versions
    at the same time the later ``seq`` wins; the earlier one gets an empty interval."""
    by_key = Window.partitionBy(key).orderBy(ts, seq)
    return (changelog.where(F.col(key).isNotNull())
                     .withColumn("valid_from", F.col(ts))
                     .withColumn("valid_to", F.lead(ts).over(by_key)))


def as_of_join(records: DataFrame, versions: DataFrame, key: str, ts: str, how: str = "left") -> DataFrame:
    """Each record with the version of its key valid at ``ts`` (versions from
    ``validity_intervals``; their columns should not clash with the records')."""
    v = versions.withColumnRenamed(key, "_v_key")
    cond = ((F.col(key) == F.col("_v_key")) & (F.col("valid_from") <= F.col(ts))
            & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to"))))
    return records.join(v, cond, how).drop("_v_key")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  bound_s: int) -> DataFrame:
    """Every pair of rows with equal non-null keys and ``|right_ts - left_ts| <= bound_s``
    (bounds included). Column names of the two sides must differ except for ``key``."""
    slice_us = bound_s * 1_000_000
    r = right.withColumn("_slice", F.floor(F.unix_micros(right_ts) / F.lit(slice_us)))
    lo = F.floor((F.unix_micros(left_ts) - F.lit(slice_us)) / F.lit(slice_us))
    hi = F.floor((F.unix_micros(left_ts) + F.lit(slice_us)) / F.lit(slice_us))
    l = left.withColumn("_slice", F.explode(F.sequence(lo, hi)))
    r = r.withColumnRenamed(key, "_r_key")
    cond = ((F.col(key) == F.col("_r_key")) & (l["_slice"] == r["_slice"])
            & (F.col(right_ts) >= F.col(left_ts) - F.expr(f"INTERVAL {int(bound_s)} SECONDS"))
            & (F.col(right_ts) <= F.col(left_ts) + F.expr(f"INTERVAL {int(bound_s)} SECONDS")))
    return l.join(r, cond).drop("_slice", "_r_key")
