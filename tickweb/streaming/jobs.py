"""The streaming jobs.

Each job is a ``run_*`` function taking a streaming DataFrame plus its output and checkpoint
locations; it returns the started query (or queries). A ``trigger`` of ``None`` processes all
available input and stops (``availableNow``), otherwise it is a processing-time interval
such as ``"10 seconds"``. Restarting a job with the same checkpoint resumes from the stored
offsets: nothing is lost and nothing is written twice.

The ``(spark, data_dir)`` functions replay the landed tables through the jobs into a fresh
folder under the shared checkpoint folder and return the final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickweb import schemas
from tickweb.plans import messages as msg
from tickweb.plans.documents import document_lines, words
from tickweb.plans.pageviews import PV_UV_REPORT_DUCKDB_SQL, validate_views
from tickweb.plans.weblogs import DAILY_IP_HITS_DUCKDB_SQL, classify_lines
from tickweb.session import scratch_path
from tickweb.streaming.sources import stream_messages, stream_table
from tickweb.streaming.stores import BucketStore, ChangeStore, VersionedStore


def with_trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def persisted(handler):
    """Wrap a foreachBatch handler so the batch is computed once for all its actions.

    A handler that runs several actions on the batch would otherwise re-run the micro-batch
    plan (including stateful operators) for each of them.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with the available-now trigger and surface their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stop(*queries: StreamingQuery) -> None:
    """Stop running queries cleanly (the current batch completes or is replayed on restart)."""
    for q in queries:
        if q.isActive:
            q.stop()


# --- live quotes --------------------------------------------------------------------------

def run_quote_stream(messages: DataFrame, output: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Parse the quote topic and append to a Parquet table.

    Redelivered messages are dropped by a keyed streaming deduplication whose state lives
    in the checkpoint; the file sink commits each batch once, so a restart neither loses
    nor repeats rows.
    """
    quotes = msg.parse_quotes(messages.dropDuplicates(msg.MESSAGE_KEY))
    writer = (quotes.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def quote_stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "quote_stream")
    messages = stream_messages(spark, data_dir, ["quote_messages"], [msg.QUOTE_TOPIC])
    finish(run_quote_stream(messages, f"{base}/quotes", f"{base}/checkpoint", trigger=None))
    return spark.read.parquet(f"{base}/quotes").select(*schemas.QUOTE_COLUMNS)


QUOTE_STORE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
QUOTE_STORE_COLUMNS = QUOTE_STORE_SCHEMA.names


def quote_store(root: str) -> BucketStore:
    return BucketStore(root, ["symbol"], ["timestamp", "partition", "offset"], QUOTE_STORE_SCHEMA)


def run_quote_store(messages: DataFrame, store_root: str, checkpoint: str,
                    trigger: str | None = "10 seconds") -> StreamingQuery:
    """Keep the latest valid quote per symbol; a micro-batch rewrites the buckets of its symbols and makes a new version."""
    quotes = msg.parse_quotes(messages).where(F.col("is_valid")).select(*QUOTE_STORE_COLUMNS)
    writer = (quotes.writeStream.foreachBatch(persisted(quote_store(store_root).write_batch))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def quote_latest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "quote_store")
    messages = stream_messages(spark, data_dir, ["quote_messages"], [msg.QUOTE_TOPIC])
    finish(run_quote_store(messages, f"{base}/store", f"{base}/checkpoint", trigger=None))
    return quote_store(f"{base}/store").read(spark).select(*QUOTE_STORE_COLUMNS)


# --- partition audit ----------------------------------------------------------------------

AUDIT_COLUMNS = ["topic", "partition", "n_received", "n_offsets", "min_offset", "max_offset"]
OFFSETS_PER_CHUNK = 1 << 16


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The fewest ranges ``lo`` to ``hi`` of whole numbers that cover the same numbers for each key."""
    before = Window.partitionBy(*keys).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("lo") > F.max("hi").over(before) + 1, F.lit(True))
    marked = ranges.select(*keys, "lo", "hi", starts.alias("starts"))
    numbered = marked.withColumn("run", F.sum(F.col("starts").cast("long")).over(upto))
    return numbered.groupBy(*keys, "run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("run")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of messages as ranges per topic and partition.

    Offsets are joined within chunks first, so that a busy partition is spread over tasks.
    """
    seen = messages.select("topic", "partition", F.col("offset").alias("lo"), F.col("offset").alias("hi"),
                           F.expr(f"offset div {OFFSETS_PER_CHUNK}").alias("chunk")).distinct()
    return merge_ranges(seen, ["topic", "partition", "chunk"]).drop("chunk")


def run_partition_audit(messages: DataFrame, root: str, checkpoint: str,
                        trigger: str | None = "10 seconds") -> StreamingQuery:
    """Running per-(topic, partition) counts and offset range, complete after every batch.

    The offsets seen are kept as ranges. Brokers number messages without gaps, so the ranges stay few however
    long the stream has run, and redelivered messages fall into a range that is there.
    """
    audit, seen = VersionedStore(f"{root}/audit"), VersionedStore(f"{root}/ranges")
    keys = ["topic", "partition"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ranges, received = offset_ranges(batch), batch.groupBy(*keys).agg(F.count("*").alias("n_received"))
        before = seen.read_version(spark, batch_id - 1)
        if before is not None:
            ranges = ranges.unionByName(before)
            received = received.unionByName(audit.read_version(spark, batch_id - 1).select(*keys, "n_received"))
        seen.write_version(merge_ranges(ranges, keys).coalesce(1), batch_id)
        offsets = seen.read_version(spark, batch_id).groupBy(*keys).agg(
            F.sum(F.col("hi") - F.col("lo") + 1).alias("n_offsets"), F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"))
        counts = received.groupBy(*keys).agg(F.sum("n_received").alias("n_received"))
        audit.write_version(counts.join(offsets, keys).select(*AUDIT_COLUMNS).coalesce(1), batch_id)

    writer = (messages.select("topic", "partition", "offset").writeStream.foreachBatch(persisted(merge))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def message_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "partition_audit")
    messages = stream_messages(spark, data_dir, ["quote_messages", "bar_messages"])
    finish(run_partition_audit(messages, f"{base}/state", f"{base}/checkpoint", trigger=None))
    return VersionedStore(f"{base}/state/audit").latest(spark).select(*AUDIT_COLUMNS)


# --- daily bars ---------------------------------------------------------------------------

def run_bar_table(messages: DataFrame, table: str, table_path: str, quarantine: str, checkpoint: str,
                  trigger: str | None = "5 minutes") -> tuple[StreamingQuery, StreamingQuery]:
    """Decode bar messages into an appended catalog table; undecodable ones to quarantine."""
    decoded = msg.decode_bar_messages(messages.dropDuplicates(msg.MESSAGE_KEY))
    good = decoded.where(F.col("is_object")).select(*msg.BAR_TABLE_COLUMNS)
    bad = decoded.where(~F.col("is_object")).select("topic", "partition", "offset", "timestamp", "key", "value")
    q1 = with_trigger(good.writeStream.format("parquet").outputMode("append")
                  .option("path", table_path).option("checkpointLocation", f"{checkpoint}/table"), trigger).toTable(table)
    q2 = with_trigger(bad.writeStream.format("parquet").outputMode("append")
                  .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine"), trigger).start()
    return q1, q2


def bar_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "bar_table")
    table = "bars_" + base.rsplit("/", 1)[-1].replace("-", "_")
    messages = stream_messages(spark, data_dir, ["bar_messages"], [msg.BAR_TOPIC])
    finish(*run_bar_table(messages, table, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint", trigger=None))
    return spark.table(table).select(*msg.BAR_TABLE_COLUMNS)


BAR_STORE_COLUMNS = ["code", "trade_date", "exchange", "open", "close", "change", "change_pct", "low", "high",
                     "volume", "amount", "turnover_pct"]
BAR_STORE_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("exchange", T.StringType())]
    + [f for f in schemas.BAR.fields if f.name not in ("code", "trade_date")]
    + [T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType()), T.StructField("trade_date", T.DateType())])


def bar_store(root: str) -> ChangeStore:
    return ChangeStore(root, ["code", "trade_date"], ["timestamp", "partition", "offset"], BAR_STORE_SCHEMA)


def run_bar_upsert(messages: DataFrame, store_root: str, checkpoint: str,
                   trigger: str | None = "5 minutes") -> StreamingQuery:
    """One current row per (code, trade_date); a later publication replaces an earlier one."""
    store = bar_store(store_root)
    decoded = (msg.decode_bar_messages(messages)
               .where(F.col("is_object") & F.col("code").isNotNull() & F.col("trade_date").isNotNull())
               .select(*[f.name for f in BAR_STORE_SCHEMA.fields]))

    writer = decoded.writeStream.foreachBatch(store.write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def bar_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "bar_upsert")
    messages = stream_messages(spark, data_dir, ["bar_messages"], [msg.BAR_TOPIC])
    finish(run_bar_upsert(messages, f"{base}/store", f"{base}/checkpoint", trigger=None))
    return bar_store(f"{base}/store").read(spark).select(*BAR_STORE_COLUMNS)


# --- access-log and tracker lines ---------------------------------------------------------

HITS_SCHEMA = T.StructType([T.StructField("ip", T.StringType()), T.StructField("hits", T.LongType()),
                            T.StructField("day", T.StringType())])


def hits_store(root: str) -> ChangeStore:
    return ChangeStore(root, ["day", "ip"], ["batch"], HITS_SCHEMA)


def run_daily_ip_hits(lines: DataFrame, store_root: str, quarantine: str, checkpoint: str,
                      trigger: str | None = "1 minute") -> tuple[StreamingQuery, StreamingQuery]:
    """Hits per (day, ip) from a line stream, each valid line_id counted once.

    Redelivered lines are dropped by keyed streaming deduplication; the aggregation runs in
    update mode and each batch's changed counts take the place of the stored ones. Invalid lines go to a quarantine table.
    """
    c = classify_lines(lines)
    valid = (c.where(F.col("reason").isNull()).select("line_id", F.substring("time_key", 1, 8).alias("day"), "ip")
             .dropDuplicates(["line_id"]))
    counts = valid.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("hits"))

    q1 = with_trigger(counts.writeStream.outputMode("update").foreachBatch(hits_store(store_root).write_batch)
                  .option("checkpointLocation", f"{checkpoint}/hits"), trigger).start()
    rejects = (c.where(F.col("reason").isNotNull()).dropDuplicates(["line_id"])
               .select("line_id", "load_day", F.col("value").alias("line"), "reason"))
    q2 = with_trigger(rejects.writeStream.format("parquet").option("path", quarantine)
                  .option("checkpointLocation", f"{checkpoint}/rejects"), trigger).start()
    return q1, q2


def stream_daily_ip_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream_hits")
    lines = stream_table(spark, data_dir, "access_lines")
    finish(*run_daily_ip_hits(lines, f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint", trigger=None))
    return hits_store(f"{base}/store").read(spark).select("day", "ip", "hits")


PV_SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("day", T.StringType())])


def daily_store(root: str) -> ChangeStore:
    return ChangeStore(root, ["day"], ["batch"], PV_SCHEMA)


def run_pv_uv(lines: DataFrame, root: str, checkpoint: str,
              trigger: str | None = "1 minute") -> tuple[StreamingQuery, StreamingQuery]:
    """Daily PV (distinct valid lines) and UV (distinct identified visitors) from a line stream.

    Two keyed deduplications feed two update-mode counts; each keeps its own store.
    """
    views = validate_views(lines).select("line_id", "day", "visitor_id")
    pv = views.dropDuplicates(["line_id"]).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    uv = (views.where(F.trim(F.col("visitor_id")) != "").dropDuplicates(["day", "visitor_id"])
          .groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    out = []
    for name, counts in (("pv", pv), ("uv", uv)):
        out.append(with_trigger(counts.writeStream.outputMode("update").foreachBatch(daily_store(f"{root}/{name}").write_batch)
                            .option("checkpointLocation", f"{checkpoint}/{name}"), trigger).start())
    return out[0], out[1]


def read_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    pv = daily_store(f"{root}/pv").read(spark)
    uv = daily_store(f"{root}/uv").read(spark)
    return (pv.select("day", F.col("n").alias("pv"))
            .join(uv.select("day", F.col("n").alias("uv")), "day", "left")
            .select("day", "pv", F.nullif(F.col("uv"), F.lit(0)).alias("uv")))


def stream_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream_pv_uv")
    lines = stream_table(spark, data_dir, "page_view_lines")
    finish(*run_pv_uv(lines, f"{base}/store", f"{base}/checkpoint", trigger=None))
    return read_pv_uv(spark, f"{base}/store")


# --- word counts per micro-batch ----------------------------------------------------------

def run_batch_word_count(lines: DataFrame, output: str, checkpoint: str,
                         trigger: str | None = "10 seconds", preview: int = 0) -> StreamingQuery:
    """Count non-empty words within each micro-batch (counts do not accumulate).

    Each batch's counts go to ``<output>/batch_id=<id>``, overwritten if the batch is
    replayed, so a batch is never counted twice.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = words(batch, keep_empty=False).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        if preview:
            counts.show(preview, truncate=False)
        counts.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = lines.select("line").writeStream.foreachBatch(persisted(per_batch)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def stream_word_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "word_batches")
    docs = stream_table(spark, data_dir, "documents").select("doc_id", "text")
    finish(run_batch_word_count(document_lines(docs), f"{base}/counts", f"{base}/checkpoint", trigger=None))
    return spark.read.parquet(f"{base}/counts").select(F.col("batch_id").cast("bigint"), "word", "n")


# --- reference SQL (DuckDB) for the final state of the replayed streams --------------------

MESSAGE_PARTITION_AUDIT_DUCKDB_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS n_received, count(DISTINCT "offset")::BIGINT AS n_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM (SELECT topic, "partition", "offset" FROM quote_messages
      UNION ALL SELECT topic, "partition", "offset" FROM bar_messages)
GROUP BY topic, "partition"
"""


STREAM_DAILY_IP_HITS_DUCKDB_SQL = f"SELECT day, ip, hits FROM ({DAILY_IP_HITS_DUCKDB_SQL})"

STREAM_PV_UV_DUCKDB_SQL = PV_UV_REPORT_DUCKDB_SQL
