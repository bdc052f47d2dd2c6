"""Streaming sources: the broker, text lines, and landed tables replayed as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweb import schemas


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table read as a file stream (new files are picked up as they land)."""
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the path a pattern, which stands for one file as well as for a folder of part files.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_broker(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest",
                  options: dict | None = None) -> DataFrame:
    """Subscribe to broker topics; rows have the broker schema (key, value, topic, ...)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in schemas.MESSAGES.fields])


def stream_messages(spark: SparkSession, data_dir: str, tables: list[str], topics: list[str] | None = None) -> DataFrame:
    """Landed message tables replayed as one stream, optionally restricted to ``topics``."""
    frames = [stream_table(spark, data_dir, t) for t in tables]
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other)
    return df.where(F.col("topic").isin(topics)) if topics else df


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket (``value STRING``), for interactive use."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing under ``path``: ``line STRING``, one row per line."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).withColumnRenamed("value", "line")
