"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tickweb import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Read one landed Parquet table.

    Raw tables are read with their declared schema (no inference). ``columns`` and
    ``where`` reach Parquet as the read schema and pushed filters.
    """
    reader = spark.read
    schema = schemas.RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df
