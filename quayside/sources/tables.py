"""Reading source tables.

Extract files store wall-clock UTC timestamps without a zone, which Spark reads as
``TIMESTAMP_NTZ``. Event-time operators (watermarks, windows) need ``TIMESTAMP``, so every
reader here converts such columns once, at the scan, with the session time zone pinned to UTC.
The conversion is a projection and keeps filter pushdown and column pruning intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_zoned_timestamps(df: DataFrame) -> DataFrame:
    """Cast every top-level ``TIMESTAMP_NTZ`` column to ``TIMESTAMP`` (read as UTC wall clock)."""
    cols: list[Column] = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
            changed = True
        else:
            cols.append(F.col(field.name))
    return df.select(*cols) if changed else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with timestamps normalised."""
    return with_zoned_timestamps(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet folder (partition folders discovered), optionally under a declared schema.

    With a declared schema an empty or freshly created table reads as an empty typed frame
    instead of failing schema inference.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return with_zoned_timestamps(reader.parquet(path))


def string_schema(columns: list[str]) -> T.StructType:
    """An all-string schema: raw extracts are read as text so codes keep leading zeros."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv_strings(spark: SparkSession, path: str, columns: list[str], header: bool = True,
                     multiline: bool = True) -> DataFrame:
    """Read CSV extracts under a declared all-string schema.

    No inference pass: inference would turn postal prefixes such as ``01310`` into integers
    and lose their leading zeros, and it costs a full extra scan. ``multiLine`` keeps quoted
    fields with line breaks (review texts) in one record.
    """
    return (spark.read
            .schema(string_schema(columns))
            .option("header", header)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_csv_strings(df: DataFrame, path: str) -> None:
    """Write a frame as headed CSV text (quoted where needed), the form raw extracts arrive in."""
    (df.select([F.col(c).cast("string").alias(c) for c in df.columns])
       .write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, ..."`` text of simple types, built without a running
    session so that modules can declare their schemas at import."""
    fields = []
    for part in [p.strip() for p in ddl.split(",") if p.strip()]:
        name, type_name = part.split(None, 1)
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.strip().lower()], True))
    return T.StructType(fields)
