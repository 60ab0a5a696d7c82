"""Keep one row per key.

Written as an aggregation (``max_by`` over a struct of the row, ordered by a struct of the
ranking columns) instead of ``row_number`` over a window: the aggregate is computed partially
on each map task before the shuffle, so a key holding a large share of the rows is reduced
where it lies and never gathered whole into one task. Every ordering is made total by
appending the remaining columns as tie-breakers, so the winner never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def desc(c: str | Column) -> Column:
    """Rank on the greatest value first (nulls lose)."""
    return F.col(c) if isinstance(c, str) else c


def asc(c: str | Column) -> Column:
    """Rank on the smallest value first, for numeric columns (nulls lose)."""
    col = F.col(c) if isinstance(c, str) else c
    return -col


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (),
                  tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest, nulls losing.

    ``tie_break`` names the columns compared after ``order`` (default: every non-key
    column in frame order), each greatest first with nulls losing.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys] if tie_break is None else list(tie_break)
    ranking = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    ranking += [F.col(c).alias(f"_t{i}") for i, c in enumerate(rest)]
    if not ranking:
        return df.dropDuplicates(keys)
    payload = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    return (df.groupBy(*keys)
              .agg(F.max_by(payload, F.struct(*ranking)).alias(_WINNER))
              .select(*keys, f"{_WINNER}.*")
              .select(*df.columns))


def keep_least(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are smallest, nulls losing.

    Columns not named in ``order`` break remaining ties, smallest first, nulls losing.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = []
    for i, c in enumerate(list(order) + rest):
        ranking += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    payload = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    return (df.groupBy(*keys)
              .agg(F.min_by(payload, F.struct(*ranking)).alias(_WINNER))
              .select(*keys, f"{_WINNER}.*")
              .select(*df.columns))
