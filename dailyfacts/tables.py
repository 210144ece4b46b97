"""Reading the input tables of a folder of Parquet files, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailyfacts import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; known tables get their explicit schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
