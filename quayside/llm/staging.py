"""Intermediate tables of the corpus operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.sources.storage import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then start from files that every executor can read, so a lost executor
    costs no recomputation of what came before, and row numbers given before the write
    stay the same in every later use.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
