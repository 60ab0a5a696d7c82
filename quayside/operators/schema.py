"""Schema conformance for silver tables.

``conform_schema`` is one projection: present columns are cast to the declared type (with
``try_cast``, so a malformed value becomes null instead of failing the job), absent columns
are filled with typed nulls, extra columns are dropped and the declared order is kept.
Names match case-sensitively; nullability is not enforced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            source = df.schema[field.name].dataType
            value = F.col(field.name) if source == field.dataType else F.col(field.name).try_cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename; names absent from the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows lacking any of ``columns``."""
    return df.dropna(subset=list(columns))


def date_bounds(df: DataFrame, ts: str) -> tuple:
    """First and last calendar day of a timestamp column (one aggregate)."""
    row = df.agg(F.min(F.to_date(ts)), F.max(F.to_date(ts))).collect()[0]
    return row[0], row[1]
