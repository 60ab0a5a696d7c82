"""Change feeds folded into current tables.

A change feed holds INSERT, UPDATE and DELETE records of a keyed table with a sequence
number per change. Folding is written as aggregations whose results can be merged again
with later changes (``max_by`` over the sequence number is associative, commutative and
idempotent), so the fold gives the same table whatever the arrival order, the batch split
or replays. The folded state keeps a deletion as a marker (the last insert-or-delete of
each key) so that a replayed older change cannot revive a deleted row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["lifecycle_seq", "lifecycle_op", "last_seq", "last_change"]


def fold_full_row_changes(changes: DataFrame, key: str, seq: str, op: str, values: Sequence[str]) -> DataFrame:
    """Per key: the last insert-or-delete (``lifecycle_seq``, ``lifecycle_op``) and the last
    change of any kind (``last_seq`` and its ``values`` in ``last_change``).

    The result is a state table: it can be unioned with new changes' state and folded
    again with ``merge_full_row_states``.
    """
    row = F.struct(*[F.col(c) for c in values])
    lifecycle = F.col(op).isin("INSERT", "DELETE")
    return changes.groupBy(key).agg(
        F.max(F.when(lifecycle, F.col(seq))).alias("lifecycle_seq"),
        F.max_by(F.when(lifecycle, F.col(op)), F.when(lifecycle, F.col(seq))).alias("lifecycle_op"),
        F.max(seq).alias("last_seq"),
        F.max_by(row, F.col(seq)).alias("last_change"),
    )


def merge_full_row_states(states: DataFrame, key: str) -> DataFrame:
    """Fold several state tables (unioned) into one."""
    return states.groupBy(key).agg(
        F.max("lifecycle_seq").alias("lifecycle_seq"),
        F.max_by("lifecycle_op", "lifecycle_seq").alias("lifecycle_op"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_change", "last_seq").alias("last_change"),
    )


def live_rows(state: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Current rows: keys whose last insert-or-delete is an insert, with the values of their
    last change (every change after that insert applies to the live row)."""
    return (state.where(F.col("lifecycle_op") == "INSERT")
                 .select(key, *[F.col(f"last_change.{c}").alias(c) for c in values],
                         F.col("last_seq")))


def relative_state(changes: DataFrame, key: str, seq: str, op: str, value: str, delta: str,
                   carry: Sequence[str], stamp: str, base_updates: str | None = None) -> DataFrame:
    """Current values when updates are relative: per key the lifetime opened by its last
    INSERT, if no DELETE follows it, with ``value`` = the insert's value plus every later
    update's ``delta`` (exact decimal sum), the number of applied updates, the insert's
    ``carry`` columns and the ``stamp`` of the lifetime's latest change.

    Two aggregations joined on the key: the lifetime bounds per key, then the updates
    inside the lifetime. Both aggregate partially before their shuffles. ``base_updates``
    names a column of INSERT rows holding updates already applied before it (a folded
    state fed back as its opening insert).
    """
    bounds = changes.groupBy(key).agg(
        F.max(F.when(F.col(op) == "INSERT", F.col(seq))).alias("_ins_seq"),
        F.max(F.when(F.col(op) == "DELETE", F.col(seq))).alias("_del_seq"),
        F.max_by(F.struct(F.col(value).alias("_v"),
                          (F.col(base_updates) if base_updates else F.lit(0)).cast("bigint").alias("_base"),
                          *[F.col(c) for c in carry]),
                 F.when(F.col(op) == "INSERT", F.col(seq))).alias("_insert"),
        F.max_by(F.col(stamp), F.col(seq)).alias("_last_stamp"),
    )
    live = bounds.where(F.col("_ins_seq").isNotNull()
                        & (F.col("_del_seq").isNull() | (F.col("_del_seq") < F.col("_ins_seq"))))
    updates = (changes.where(F.col(op) == "UPDATE").select(key, seq, delta)
                      .join(live.select(key, "_ins_seq"), key)
                      .where(F.col(seq) > F.col("_ins_seq"))
                      .groupBy(key).agg(F.sum(delta).alias("_delta_sum"), F.count(F.lit(1)).alias("_updates")))
    value_type = changes.schema[value].dataType.simpleString()
    return (live.join(updates, key, "left")
                .select(key, *[F.col(f"_insert.{c}").alias(c) for c in carry],
                        (F.col("_insert._v") + F.coalesce(F.col("_delta_sum"), F.lit(0))).try_cast(value_type).alias(value),
                        (F.coalesce(F.col("_updates"), F.lit(0)) + F.coalesce(F.col("_insert._base"), F.lit(0)))
                        .cast("bigint").alias("updates"),
                        F.col("_last_stamp").alias(stamp)))


def distinct_changes(changes: DataFrame, key: str, seq: str) -> DataFrame:
    """One row per (key, sequence number): a replayed change counts once."""
    return changes.dropDuplicates([key, seq])
