"""JSON access expressions on Spark's ``VARIANT`` type.

A payload is parsed once with ``try_parse_json`` (malformed text gives null instead of
failing the task) and read with typed paths. ``variant_get`` coerces values (the text
``"7"`` reads as 7.0), so strict readers check the JSON type of a slot with
``schema_of_variant`` first: integers report ``BIGINT`` (``DECIMAL(p,0)`` beyond 64 bits),
fractions ``DECIMAL(p,s)`` or ``DOUBLE``, JSON null ``VOID``; an absent path is SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text: Column | str) -> Column:
    """Parse JSON text into a variant; malformed text gives null."""
    return F.try_parse_json(_col(text))


def json_kind(v: Column | str, path: str = "$") -> Column:
    """JSON type of the value at ``path``: STRING, BIGINT, DOUBLE, DECIMAL(..), BOOLEAN,
    ARRAY<..>, OBJECT<..>, VOID for JSON null; SQL null when the path is absent."""
    node = _col(v) if path == "$" else F.variant_get(_col(v), path, "variant")
    return F.schema_of_variant(node)


def is_object(v: Column | str) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column | str) -> Column:
    return F.coalesce(json_kind(v).startswith("ARRAY"), F.lit(False))


def array_length(v: Column | str) -> Column:
    """Number of elements of a JSON array variant (null when not an array)."""
    return F.when(is_array(v), F.array_size(_col(v).cast("array<variant>")))


def kind_is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def kind_is_integer(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")


def field(v: Column | str, path: str, type_: str) -> Column:
    """Value at ``path`` cast to ``type_``; absent, null or uncastable gives null."""
    return F.try_variant_get(_col(v), path, type_)


def string_field(v: Column | str, path: str) -> Column:
    """String value at ``path`` only when the JSON value there is a string, else null."""
    return F.when(json_kind(v, path) == "STRING", F.variant_get(_col(v), path, "string"))


def text_field(v: Column | str, path: str) -> Column:
    """The value at ``path`` as text (numbers and booleans rendered), null when absent or JSON null."""
    return F.try_variant_get(_col(v), path, "string")


def with_parsed(df, text: str, alias: str = "_v", keep: list[str] | None = None):
    """``df`` with ``text`` parsed once into the variant column ``alias``.

    The parse sits in a one-element ``explode``: filters that test the parsed value cannot
    be pushed below a generator, so the optimizer never copies the parse into each
    condition that reads it (a plain projection would be inlined into the filter, once per
    reference).
    """
    columns = keep if keep is not None else [c for c in df.columns if c != text]
    return df.select(*columns, F.explode(F.array(parse_json(text))).alias(alias))
