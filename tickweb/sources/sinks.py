"""Writers: text, JSON stores, partitioned catalog tables, message files and JDBC exports.

Every writer takes its target as an argument. Snapshots of a table that is also being read
are always written to a new path, never over the one being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """One text line per row of ``column``."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_json_store(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row (JSON lines); null members are left out."""
    df.write.mode(mode).json(path)


def read_json_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines store with a declared schema (no inference)."""
    return spark.read.schema(schema).json(path)


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def write_partitioned_json_table(df: DataFrame, path: str, partition_col: str,
                                 schema: T.StructType, name: str | None = None) -> str:
    """An external JSON table at ``path`` with one folder per ``partition_col`` value.

    Rows are first clustered by the partition column so each folder gets few files. The
    table keeps the declared column types, so a partition value such as ``000001`` reads
    back as text rather than being inferred as a number. Returns the table name.
    """
    name = name or _table_name("json_store")
    ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    (ordered.repartition(partition_col).write.format("json")
     .partitionBy(partition_col).option("path", path).saveAsTable(name))
    return name


def save_table(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None,
               fmt: str = "parquet", overwrite: bool = False) -> None:
    """Create a catalog table; a second create of the same name fails unless ``overwrite``."""
    w = df.write.format(fmt).mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def publish_messages(spark: SparkSession, messages: DataFrame, target: str, fmt: str = "kafka",
                     options: dict | None = None) -> DataFrame:
    """Publish (topic, key, value, partition) rows.

    ``fmt="kafka"`` writes to the broker (``target`` is the bootstrap server list);
    any file format writes the same columns under the path ``target`` and returns them read
    back, which is how the published messages are checked without a broker.
    """
    cols = ["topic", "key", "value", "partition"]
    if fmt == "kafka":
        w = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", target)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return messages.select(*cols)
    messages.select(*cols).write.mode("errorifexists").format(fmt).save(target)
    return spark.read.format(fmt).load(target).select(*cols)


def export_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Bulk-insert rows into a relational table, one batched connection per task."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
