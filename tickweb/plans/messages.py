"""Broker messages: decoding, live quote parsing and trading-session tags.

Messages carry the broker's columns (key, value, topic, partition, offset, timestamp). A
message redelivered by the broker has the same (topic, partition, offset) and is the same
row, so batch reports remove copies on that key. The operators here are plain column
expressions, so the streaming jobs reuse them unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweb.functions.text import jvm_split
from tickweb.sources.tables import read_table

MESSAGE_KEY = ["topic", "partition", "offset"]
QUOTE_TOPIC = "stock_quotes"

# A quote: var hq_str_SYMBOL="PAYLOAD"; with an optional final newline. SYMBOL is non-empty
# without '='; PAYLOAD has no double quote.
QUOTE = r'\Avar hq_str_([^=]+)="([^"]*)";\n?\z'


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    return messages.select("topic", "partition", "offset", "timestamp",
                           utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def one_per_message(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(MESSAGE_KEY)


def quote_messages(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "quote_messages", columns)


def bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_messages")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics with metadata and text key and value, one row per message."""
    both = quote_messages(spark, data_dir).unionByName(bar_messages(spark, data_dir))
    return decode_messages(one_per_message(both))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, timestamp, symbol, fields, is_valid for each message.

    Fields are the payload split on commas with trailing empty fields dropped.
    """
    text = utf8_text("value")
    valid = F.coalesce(text.rlike(QUOTE), F.lit(False))
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        F.when(valid, F.regexp_extract(text, QUOTE, 1)).alias("symbol"),
        F.when(valid, jvm_split(F.regexp_extract(text, QUOTE, 2), ",")).alias("fields"),
        valid.alias("is_valid"),
    )


def quote_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_quotes(one_per_message(quote_messages(spark, data_dir)))


# Trading sessions in exchange time (UTC+08:00), in microseconds of the day.
EXCHANGE_OFFSET_MICROS = 8 * 3600 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000


def _at(h: int, m: int) -> int:
    return (h * 3600 + m * 60) * 1_000_000


SESSION_BOUNDS = {"morning_open": _at(9, 15), "morning_close": _at(11, 30),
                  "afternoon_open": _at(13, 0), "afternoon_close": _at(20, 0)}
OPEN_WAIT_MS = 600_000


def session_tag(ts: Column, bounds: dict | None = None) -> tuple[Column, Column]:
    """(session, wait_ms) of an instant by its time of day in exchange time.

    Both ends of each open range are inclusive; waits are whole milliseconds rounded down.
    """
    b = dict(SESSION_BOUNDS, **(bounds or {}))
    t = F.pmod(F.unix_micros(ts) + F.lit(EXCHANGE_OFFSET_MICROS), F.lit(DAY_MICROS))
    is_open = (t.between(b["morning_open"], b["morning_close"])
               | t.between(b["afternoon_open"], b["afternoon_close"]))
    before = t < b["morning_open"]
    lunch = (t > b["morning_close"]) & (t < b["afternoon_open"])
    session = (F.when(is_open, F.lit("open")).when(before, F.lit("before_open"))
               .when(lunch, F.lit("lunch")).otherwise(F.lit("closed")))
    wait = (F.when(is_open, F.lit(OPEN_WAIT_MS))
            .when(before, F.floor((F.lit(b["morning_open"]) - t) / 1000))
            .when(lunch, F.floor((F.lit(b["afternoon_open"]) - t) / 1000))
            .otherwise(F.lit(-1))).cast("bigint")
    return session, wait


def quote_session_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = one_per_message(quote_messages(spark, data_dir, [*MESSAGE_KEY, "timestamp"]))
    session, wait = session_tag(F.col("timestamp"))
    return msgs.select(*MESSAGE_KEY, session.alias("session"), wait.alias("wait_ms"))


# Published daily bars: a JSON object of twelve strings.
BAR_MESSAGE_MEMBERS = [
    ("exchange", "stocktyp"), ("code", "stockcode"), ("trade_date", "date"),
    ("open", "oppoint"), ("close", "clspoint"), ("change", "cgmoney"), ("change_pct", "cgpoint"),
    ("low", "minpoint"), ("high", "maxpoint"), ("volume", "dealnum"), ("amount", "dealmoney"),
    ("turnover_pct", "cgrate"),
]
BAR_TOPIC = "stock_bars"
WHITE_SPACE = " \t\r\n\f\u000b"


def decode_bar_messages(messages: DataFrame) -> DataFrame:
    """Typed bars from bar messages, plus ``is_object`` (false: not one JSON object).

    Numbers follow the stored-bar rules: one trailing '%' dropped, non-numbers null, volume
    whole; a missing member gives null; trade_date is null unless a real yyyy-MM-dd date.
    """
    from tickweb import schemas
    from tickweb.functions.json import json_object
    from tickweb.functions.numbers import decimal_text, whole_text

    doc = json_object(utf8_text("value"))
    base = messages.select("topic", "partition", "offset", "timestamp", "key", "value", doc.alias("doc"))

    def member(name: str) -> Column:
        return F.try_variant_get("doc", f"$.{name}", "string")

    cols = {}
    for out, name in BAR_MESSAGE_MEMBERS:
        m = member(name)
        if out in ("exchange", "code"):
            cols[out] = m
        elif out == "trade_date":
            cols[out] = F.when(m.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(m, "yyyy-MM-dd"))
        elif out == "volume":
            cols[out] = whole_text(m)
        elif out == "amount":
            cols[out] = decimal_text(m, schemas.AMOUNT)
        else:
            cols[out] = decimal_text(m, schemas.PRICE)
    return base.select("topic", "partition", "offset", "timestamp", "key", "value",
                       F.col("doc").isNotNull().alias("is_object"),
                       *[c.alias(name) for name, c in cols.items()])


BAR_TABLE_COLUMNS = ["topic", "partition", "offset", "exchange", "code", "trade_date", "open", "close",
                     "change", "change_pct", "low", "high", "volume", "amount", "turnover_pct"]


def bar_messages_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the bar stream decode: one row per JSON-object message."""
    decoded = decode_bar_messages(one_per_message(bar_messages(spark, data_dir)))
    return decoded.where(F.col("is_object")).select(*BAR_TABLE_COLUMNS)


def latest_published_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar published last for each symbol and day."""
    decoded = decode_bar_messages(bar_messages(spark, data_dir)).where("is_object AND code IS NOT NULL AND trade_date IS NOT NULL")
    values = [c for c in BAR_TABLE_COLUMNS if c not in ("topic", "partition", "offset", "code", "trade_date")]
    best = decoded.groupBy("code", "trade_date").agg(
        F.max_by(F.struct(*values), F.struct("timestamp", "partition", "offset")).alias("b"))
    return best.select("code", "trade_date", "b.*")


# --- reference SQL (DuckDB) used to check the reports over the same tables ----------------

QUOTE_SESSION_TAG_DUCKDB_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM quote_messages),
t AS (SELECT *, ((epoch_us("timestamp") + 28800000000) % 86400000000 + 86400000000) % 86400000000 AS t FROM m)
SELECT topic, "partition", "offset",
       CASE WHEN t BETWEEN 33300000000 AND 41400000000 OR t BETWEEN 46800000000 AND 72000000000 THEN 'open'
            WHEN t < 33300000000 THEN 'before_open'
            WHEN t > 41400000000 AND t < 46800000000 THEN 'lunch' ELSE 'closed' END AS session,
       CASE WHEN t BETWEEN 33300000000 AND 41400000000 OR t BETWEEN 46800000000 AND 72000000000 THEN 600000
            WHEN t < 33300000000 THEN (33300000000 - t) // 1000
            WHEN t > 41400000000 AND t < 46800000000 THEN (46800000000 - t) // 1000 ELSE -1 END::BIGINT AS wait_ms
FROM t
"""


def route_partition(df: DataFrame, key: str, modulus: int, partitions: int | None = None,
                    out: str = "partition") -> DataFrame:
    """Add the broker partition for each row from its key.

    A key ``<prefix>_<n>`` or a plain integer key goes to ``n mod modulus``; with a single
    partition everything goes to 0. Keys without a number get null (the broker chooses).
    """
    number = F.regexp_extract(F.col(key).cast("string"), r"([0-9]+)\z", 1).try_cast("bigint")
    part = F.lit(0) if partitions == 1 else F.pmod(number, F.lit(modulus))
    return df.withColumn(out, part.cast("int"))
