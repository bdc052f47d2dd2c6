"""Declared schemas of the raw tables and of the curated records built from them."""

from pyspark.sql import types as T

# Raw landed tables.
ACCESS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("load_day", T.StringType()),
    T.StructField("value", T.StringType()),
])

PAGE_VIEW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.BinaryType()),
])

SYMBOL_REGISTRY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("fetched", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
])

HISTORY_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The broker's message schema (quote_messages, bar_messages, published bars).
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

SCORE_LINES = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

RAW_TABLES = {
    "access_lines": ACCESS_LINES,
    "page_view_lines": PAGE_VIEW_LINES,
    "listing_pages": LISTING_PAGES,
    "symbol_registry": SYMBOL_REGISTRY,
    "history_replies": HISTORY_REPLIES,
    "quote_messages": MESSAGES,
    "bar_messages": MESSAGES,
    "score_lines": SCORE_LINES,
    "documents": DOCUMENTS,
}

# Curated records.
PRICE = T.DecimalType(18, 4)
AMOUNT = T.DecimalType(20, 4)

ACCESS_LOG_COLUMNS = ["line_id", "load_day", "ip", "ident", "auth_user", "ts", "time_raw",
                      "time_key", "method", "page", "protocol", "status", "bytes"]

BAR_COLUMNS = ["code", "trade_date", "open", "close", "change", "change_pct", "low", "high",
               "volume", "amount", "turnover_pct"]

BAR = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", PRICE),
    T.StructField("close", PRICE),
    T.StructField("change", PRICE),
    T.StructField("change_pct", PRICE),
    T.StructField("low", PRICE),
    T.StructField("high", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("amount", AMOUNT),
    T.StructField("turnover_pct", PRICE),
])

BAR_WITH_EXCHANGE = T.StructType(BAR.fields + [T.StructField("exchange", T.StringType())])

SCORE_COLUMNS = ["sheet_id", "line_no", "class_name", "exam_no", "name", "chinese", "math",
                 "english", "total", "class_rank", "rank_change"]

QUOTE_COLUMNS = ["topic", "partition", "offset", "timestamp", "symbol", "fields", "is_valid"]
