"""Typed reads of the exported tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema, never an inferred one."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, tables_dir: str, name: str = "status_history") -> DataFrame:
    """All rows of a stored table with their declared types, unchanged."""
    return read_table(spark, tables_dir, name)
