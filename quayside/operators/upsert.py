"""Upserts without a table format.

``merge_listed_columns`` is a keyed MERGE: matched target rows take the listed columns
from the source and keep every other stored value, unmatched source rows are inserted,
target rows without a source row stay, nothing is deleted. Keys compare with ``=``, so a
null key never matches and is inserted. It is one full outer join, which Spark plans as a
shuffle on the key (or a broadcast of the smaller side when AQE measures it small).

``rank_upsert`` keeps, per key, the best row among the incoming batch and the stored rows
of the same keys under a total order, so a stale incoming row loses to a newer stored one
and the result does not depend on how the input was split into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_listed_columns(source: DataFrame, target: DataFrame, keys: Sequence[str],
                         update_columns: Sequence[str] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; matched rows take ``update_columns``
    (all non-key columns when None) from the source, unmatched source rows are inserted.

    Several source rows for one key would all match; deduplicate the source first.
    """
    keys = list(keys)
    columns = target.columns
    updates = set(c for c in columns if c not in keys) if update_columns is None else set(update_columns)
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_in_s"))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in columns], F.lit(True).alias("_in_t"))
    cond = None
    for k in keys:
        eq = F.col(f"s_{k}") == F.col(f"t_{k}")
        cond = eq if cond is None else cond & eq
    joined = s.join(t, cond, "full_outer")
    matched = F.col("_in_s").isNotNull() & F.col("_in_t").isNotNull()
    only_source = F.col("_in_t").isNull()
    out = []
    for c in columns:
        if c in keys:
            value = F.when(only_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        elif c in updates:
            value = F.when(matched | only_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            value = F.when(only_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def rank_upsert(batch: DataFrame, stored: DataFrame, keys: Sequence[str],
                pick: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Best row per key over ``batch`` and the stored rows of the batch's keys.

    ``pick`` reduces a frame to one row per key (a total order, see ``dedup``). Returns
    ``(winners, affected_stored)``: the new rows of every key in the batch, and the stored
    rows they replace (a semi join, so only stored rows of incoming keys are read past the
    join).
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct()
    affected = stored.join(batch_keys, keys, "left_semi")
    winners = pick(batch.unionByName(affected.select(*batch.columns)))
    return winners, affected


def union_with_priority(new: DataFrame, stored: DataFrame, column: str = "priority") -> DataFrame:
    """Bag union by name with ``priority`` 1 for new rows and 2 for stored ones, so a ranking
    can prefer the incoming row when everything else ties."""
    return (new.withColumn(column, F.lit(1))
               .unionByName(stored.select(*new.columns).withColumn(column, F.lit(2))))
