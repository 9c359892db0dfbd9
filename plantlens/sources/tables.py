"""Readers for the plant tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a root
folder. Readers always apply the explicit schema from :mod:`schemas`, so
column pruning and filter pushdown reach the scan and types never drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one plant table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class PlantTables:
    """Lazy access to every plant table under one root folder.

    ``PlantTables(spark, root).measurements`` is a plain DataFrame; nothing is
    read until an action runs, and Catalyst prunes the columns each query needs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
