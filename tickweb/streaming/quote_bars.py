"""Reports that follow the live quotes by the time each quote states.

Quotes can arrive late by any time, and each one still counts. So reports are kept as rows that can be merged: a
micro-batch writes what it adds to each key, and reading merges that with what was written before. A quote that
comes after its minute or day was written thus corrects it, and no batch reads old rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickweb import schemas
from tickweb.functions.numbers import decimal_text, whole_text
from tickweb.operators.relational import attach_scalars
from tickweb.plans import messages as msg
from tickweb.session import scratch_path
from tickweb.streaming import jobs
from tickweb.streaming.sources import stream_messages
from tickweb.streaming.stores import MergeStore, VersionedStore

PRICE, VOLUME, DATE, TIME = 3, 8, 30, 31   # fields of a quote, from 0
DATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ORDER = ["event_time", "timestamp", "topic", "partition", "offset"]


def timed_quotes(messages: DataFrame) -> DataFrame:
    """Valid quotes that state a price and a real date and time, with their price, volume and ``event_time``."""
    field = lambda i: F.get("fields", F.lit(i))
    stated = F.concat(field(DATE), F.lit(" "), field(TIME))
    quotes = msg.parse_quotes(messages).where("is_valid").select(
        *msg.MESSAGE_KEY, "timestamp", "symbol", decimal_text(field(PRICE), schemas.PRICE).alias("price"),
        whole_text(field(VOLUME)).alias("volume"), F.when(stated.rlike(DATE_TIME), stated.try_cast("timestamp_ntz")).alias("event_time"))
    return quotes.where("price IS NOT NULL AND event_time IS NOT NULL")


def last_of(*columns: str) -> Column:
    """A struct of columns that sorts by the order of quotes."""
    return F.struct(*ORDER, *columns)


# --- one-minute bars ----------------------------------------------------------------------

QUOTE = (T.StructType().add("event_time", T.TimestampNTZType()).add("timestamp", T.TimestampType()).add("topic", T.StringType())
         .add("partition", T.IntegerType()).add("offset", T.LongType()).add("price", schemas.PRICE).add("volume", T.LongType()))
MINUTE_SCHEMA = (T.StructType().add("symbol", T.StringType()).add("minute", T.TimestampNTZType()).add("first", QUOTE).add("last", QUOTE)
                 .add("high", schemas.PRICE).add("low", schemas.PRICE).add("n_quotes", T.LongType()))


def merge_minutes(parts: DataFrame) -> DataFrame:
    """One row per symbol and minute from any number of partial ones."""
    own = [F.max("batch").alias("batch")] if "batch" in parts.columns else []
    return parts.groupBy("symbol", "minute").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("n_quotes").alias("n_quotes"), *own)


def minute_parts(quotes: DataFrame) -> DataFrame:
    """The quotes of each symbol and minute as one row that can be merged with others."""
    one = last_of("price", "volume")
    # date_trunc would pass through the session's time zone.
    minute = F.col("event_time") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.second("event_time").cast("decimal(18,6)"))
    return merge_minutes(quotes.select(
        "symbol", minute.alias("minute"), one.alias("first"), one.alias("last"), F.col("price").alias("high"), F.col("price").alias("low"),
        F.lit(1).cast("long").alias("n_quotes")))


def minute_store(root: str) -> MergeStore:
    return MergeStore(f"{root}/bars", merge_minutes, MINUTE_SCHEMA)


def run_minute_bars(messages: DataFrame, root: str, checkpoint: str, delay: str = "5 minutes",
                    trigger: str | None = "10 seconds") -> StreamingQuery:
    """One-minute price bars per symbol by the time the quotes state.

    The watermark is the latest time stated so far, less ``delay``. Minutes after it stay open, in a small table that each batch
    writes anew; others are written to the store of bars. A quote for a minute written before is added there and corrects it.
    Redelivered messages are dropped by their key.
    """
    bars, still_open = minute_store(root), VersionedStore(f"{root}/open")

    def merge(batch: DataFrame, batch_id: int) -> None:
        before = still_open.read_version(batch.sparkSession, batch_id - 1)
        parts = minute_parts(batch)
        rows = (merge_minutes(parts.unionByName(before)) if before is not None else parts).persist()
        watermark = rows.agg((F.max("last.event_time") - F.expr(f"INTERVAL {delay}")).alias("watermark"))
        dated = attach_scalars(rows, watermark)
        closed = F.col("minute") + F.expr("INTERVAL 1 MINUTE") <= F.col("watermark")
        bars.write_batch(dated.where(closed), batch_id)
        still_open.write_version(dated.where(~closed).select(*MINUTE_SCHEMA.names), batch_id)
        rows.unpersist()

    quotes = timed_quotes(messages.dropDuplicates(msg.MESSAGE_KEY))
    writer = quotes.writeStream.foreachBatch(jobs.persisted(merge)).option("checkpointLocation", checkpoint)
    return jobs.with_trigger(writer, trigger).start()


def read_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every bar, those of open minutes included."""
    rows = merge_minutes(minute_store(root).read(spark).unionByName(VersionedStore(f"{root}/open").latest(spark)))
    return rows.select("symbol", "minute", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
                       F.col("last.volume").alias("volume"), "n_quotes")


def quote_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "minute_bars")
    messages = stream_messages(spark, data_dir, ["quote_messages"], [msg.QUOTE_TOPIC])
    jobs.finish(run_minute_bars(messages, f"{base}/store", f"{base}/checkpoint", trigger=None))
    return read_minute_bars(spark, f"{base}/store")


# --- last quotes against published closes -------------------------------------------------

LAST_SCHEMA = T.StructType().add("symbol", T.StringType()).add("day", T.DateType()).add("last", QUOTE)


def merge_days(parts: DataFrame) -> DataFrame:
    own = [F.max("batch").alias("batch")] if "batch" in parts.columns else []
    return parts.groupBy("symbol", "day").agg(F.max("last").alias("last"), *own)


def last_quotes(root: str) -> MergeStore:
    return MergeStore(f"{root}/quotes", merge_days, LAST_SCHEMA)


def run_close_check(quotes: DataFrame, bars: DataFrame, root: str, checkpoint: str,
                    trigger: str | None = "1 minute") -> tuple[StreamingQuery, StreamingQuery]:
    """Follow the quotes and the published bars, each into a store of its own, so neither waits for the other.

    What is kept is the last quote of a symbol and day, and the last publication of a bar. Both are maxima, which
    redelivered messages don't change.
    """
    store = last_quotes(root)
    daily = timed_quotes(quotes).select("symbol", F.to_date("event_time").alias("day"), last_of("price", "volume").alias("last"))
    writer = (daily.writeStream.foreachBatch(lambda batch, batch_id: store.write_batch(merge_days(batch), batch_id))
              .option("checkpointLocation", f"{checkpoint}/quotes"))
    return jobs.with_trigger(writer, trigger).start(), jobs.run_bar_upsert(bars, f"{root}/bars", f"{checkpoint}/bars", trigger)


def read_close_check(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol and day with a quote, a bar or both, and by how much the last price missed the close."""
    published = jobs.bar_store(f"{root}/bars").read(spark).where(F.col("exchange").isin("sh", "sz"))
    bars = published.select(F.concat("exchange", "code").alias("symbol"), F.col("trade_date").alias("day"), "close", F.lit(True).alias("is_bar"))
    quotes = last_quotes(root).read(spark).select("symbol", "day", F.col("last.price").alias("last_price"))
    both = quotes.join(bars, ["symbol", "day"], "full")
    status = F.when(F.col("is_bar").isNull(), "quote_only").when(F.col("last_price").isNull(), "bar_only").otherwise("both")
    return both.select("symbol", "day", status.alias("status"), "last_price", "close",
                       (F.col("last_price") - F.col("close")).cast(schemas.PRICE).alias("difference"))


def quote_close_check(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "close_check")
    topics = [("quote_messages", msg.QUOTE_TOPIC), ("bar_messages", msg.BAR_TOPIC)]
    jobs.finish(*run_close_check(*[stream_messages(spark, data_dir, [table], [topic]) for table, topic in topics],
                                 f"{base}/store", f"{base}/checkpoint", trigger=None))
    return read_close_check(spark, f"{base}/store")


# --- reference SQL (DuckDB) for the final state of the replayed streams --------------------

_TIMED_QUOTES_DUCKDB = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS t FROM quote_messages WHERE topic = 'stock_quotes'),
q AS (SELECT *, regexp_extract(t, '^var hq_str_([^=]+)="', 1) AS symbol,
             string_split(regexp_extract(t, '^var hq_str_[^=]+="([^"]*)";\n?$', 1), ',') AS f
      FROM m WHERE regexp_full_match(t, 'var hq_str_[^=]+="[^"]*";\n?')),
timed AS (SELECT *, CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DECIMAL(18,4)) END AS price,
                 CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS volume,
                 CASE WHEN regexp_full_match(f[31] || ' ' || f[32], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN TRY_CAST(f[31] || ' ' || f[32] AS TIMESTAMP) END AS event_time FROM q),
c AS (SELECT * FROM timed WHERE price IS NOT NULL AND event_time IS NOT NULL)
"""

QUOTE_MINUTE_BARS_DUCKDB_SQL = _TIMED_QUOTES_DUCKDB + """
SELECT symbol, date_trunc('minute', event_time) AS minute,
       arg_min(price, (event_time, "timestamp", topic, "partition", "offset")) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_time, "timestamp", topic, "partition", "offset")) AS close,
       first(volume ORDER BY event_time DESC, "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS volume,
       count(*)::BIGINT AS n_quotes
FROM c GROUP BY ALL
"""

QUOTE_CLOSE_CHECK_DUCKDB_SQL = _TIMED_QUOTES_DUCKDB + r"""
, l AS (SELECT symbol, event_time::DATE AS day, arg_max(price, (event_time, "timestamp", topic, "partition", "offset")) AS last_price
        FROM c GROUP BY ALL),
j AS (SELECT "timestamp", "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS d
      FROM bar_messages WHERE topic = 'stock_bars'),
p AS (SELECT *, json_extract_string(d, '$.stocktyp') AS exchange, json_extract_string(d, '$.stockcode') AS code,
             TRY_CAST(json_extract_string(d, '$.date') AS DATE) AS day, regexp_replace(json_extract_string(d, '$.clspoint'), '%$', '') AS x
      FROM j WHERE json_type(d) = 'OBJECT'),
b AS (SELECT exchange || code AS symbol, day,
             CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(x AS DECIMAL(18,4)) END AS close, true AS is_bar
      FROM (SELECT * FROM p WHERE code IS NOT NULL AND day IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY code, day ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
      WHERE exchange IN ('sh', 'sz'))
SELECT symbol, day, CASE WHEN is_bar IS NULL THEN 'quote_only' WHEN last_price IS NULL THEN 'bar_only' ELSE 'both' END AS status,
       last_price, close, last_price - close AS difference
FROM l FULL JOIN b USING (symbol, day)
"""
