"""Readers for the formats the jobs land in: text lines, delimited sheets, JSON, JDBC, encoded pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path``: ``value STRING``."""
    return spark.read.text(path)


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   header: bool = False, rest: str | None = None) -> DataFrame:
    """Delimited text with a declared schema; quotes are not special (sheets hold raw text).

    With ``header`` the first line of every file is skipped. Lines that do not fit the schema are kept as far as they do, and
    stand whole in the text column ``rest``, if the schema has one.
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower()).option("quote", "")
              .option("mode", "PERMISSIVE"))
    return (reader.option("columnNameOfCorruptRecord", rest) if rest else reader).csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; the schema is inferred only when none is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A relational table; ``select``/``where`` on the result are pushed into the query."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def scan_encoded(spark: SparkSession, path: str, charset: str = "GB2312") -> DataFrame:
    """Landed response files decoded from ``charset``: ``path, text``.

    Malformed byte sequences become U+FFFD (the session must allow legacy charsets and
    replacement, as ``tickweb.session`` configures).
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", F.decode("content", charset).alias("text"))
