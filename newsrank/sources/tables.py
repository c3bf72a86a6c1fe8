"""Parquet tables: the record table ``gkg``, the delivered segment lines
``gkg_segments`` and the source catalog ``sources``.

Reads are lazy; Catalyst prunes the columns and pushes the filters of the
calling job into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank.schema import RECORD_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, tables_dir: str, name: str = "gkg") -> DataFrame:
    """The structured record table, columns in record order."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*RECORD_COLUMNS)


def read_segments(spark: SparkSession, tables_dir: str, name: str = "gkg_segments") -> DataFrame:
    """Delivered segment lines: ``segment, arrived_at, line_no, value``."""
    return spark.read.parquet(table_path(tables_dir, name)).select("segment", "arrived_at", "line_no", "value")


def read_catalog(spark: SparkSession, tables_dir: str, name: str = "sources") -> DataFrame:
    """The source catalog, one row per lower-case source host name."""
    return spark.read.parquet(table_path(tables_dir, name))
