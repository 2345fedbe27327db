"""Readers for the tables of a data folder (``<folder>/<table>.parquet``).

Tables are read with their declared schemas, so Spark does not open Parquet
footers on the driver to infer them; columns bind by name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators.cleaning import clean_rows
from cellpulse.schema import GRID_SCHEMA, LINE_SCHEMA, RECORD_COLUMNS, STORED_RECORD_SCHEMA

RECORDS = "activity_records"
LINES = "activity_lines"
GRID = "cell_grid"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored activity records, all ten columns, as delivered."""
    return read_table(spark, data_dir, RECORDS, STORED_RECORD_SCHEMA)


def record_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight record columns only, so the scan never reads file or landing columns."""
    return records(spark, data_dir).select(*RECORD_COLUMNS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the stored activity records."""
    return clean_rows(record_columns(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES, LINE_SCHEMA)


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GRID, GRID_SCHEMA)
