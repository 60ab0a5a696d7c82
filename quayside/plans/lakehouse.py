"""A lakehouse laid out under one root folder: catalog database, fact folders, marks.

Every silver job gets its tables and its own high-water mark from here, so
jobs never share a checkpoint (each table has one mark) and a rerun of a job finds the
state its previous run left.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quayside.sources import sinks
from quayside.sources.incremental import read_mark, write_mark
from quayside.sources.tables import read_parquet


@dataclass(frozen=True)
class Lakehouse:
    spark: SparkSession
    root: str
    database: str

    @classmethod
    def at(cls, spark: SparkSession, root: str, database: str | None = None) -> Lakehouse:
        root = root.rstrip("/")
        database = database or f"silver_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"
        sinks.ensure_database(spark, database, f"{root}/catalog")
        return cls(spark, root, database)

    # catalog tables (dimensions)
    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def versions_root(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def ensure_table(self, name: str, schema: T.StructType) -> str:
        """Create the dimension table if absent, at an initial empty version."""
        sinks.create_table_if_absent(self.spark, self.table(name), schema, f"{self.versions_root(name)}/v-initial")
        return self.table(name)

    def replace(self, name: str, df: DataFrame) -> None:
        sinks.replace_table(self.spark, self.table(name), df, self.versions_root(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    # partitioned fact folders
    def fact_path(self, name: str) -> str:
        return f"{self.root}/facts/{name}"

    def read_fact(self, name: str, schema: T.StructType) -> DataFrame:
        """The stored fact rows; a table never written yet reads as an empty typed frame."""
        try:
            return read_parquet(self.spark, self.fact_path(name), schema)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    # marks
    def mark_path(self, name: str) -> str:
        return f"{self.root}/marks/{name}"

    def mark(self, name: str) -> str:
        return read_mark(self.spark, self.mark_path(name))

    def set_mark(self, name: str, mark: str) -> None:
        write_mark(self.spark, self.mark_path(name), mark)
