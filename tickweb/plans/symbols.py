"""Symbol listing pages and the symbol control table.

Listing pages are fetched in GB2312. Each listed symbol is a list item linking to
``http://quotes.example.test/<two-letter exchange><code>.html`` with ``NAME(code)`` as its
text. Shanghai symbols come first; the Shenzhen block starts at code ``000001``. The control
table (registry) records which symbols still need their daily history fetched; updates are
written as new snapshots, never over the snapshot being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweb.session import apply_job_settings
from tickweb.sources.tables import read_table

PAGE_CHARSET = "GB2312"
LIST_ITEM_PREFIX = '<li><a target="_blank" href="http://quotes.example.test/'
SHENZHEN_MARKER = "000001"
REGISTRY_COLUMNS = ["code", "name", "flag", "fetched", "exchange"]


def _java_quote(text: str) -> str:
    return "\\Q" + text + "\\E"


# An item: the prefix, two non-space characters, the code up to the first '.html">', then the
# name up to the first '('.
LIST_ITEM = "(?s)" + _java_quote(LIST_ITEM_PREFIX) + r"\S{2}(.*?)\.html\">(.*?)\("


def decode_pages(pages: DataFrame, charset: str = PAGE_CHARSET) -> DataFrame:
    """page_id, fetched_at and the decoded text; malformed bytes become U+FFFD."""
    apply_job_settings(pages.sparkSession)
    return pages.select("page_id", "fetched_at", F.decode("html", charset).alias("text"))


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def symbol_listing_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_pages(listing_pages(spark, data_dir))


def extract_items(decoded: DataFrame) -> DataFrame:
    """Every list item in page order: page_id, pos (from 1), code and name as found."""
    codes = F.regexp_extract_all("text", F.lit(LIST_ITEM), 1)
    names = F.regexp_extract_all("text", F.lit(LIST_ITEM), 2)
    items = decoded.select("page_id", F.posexplode(F.arrays_zip(codes.alias("code"), names.alias("name")))
                           .alias("p0", "item"))
    return items.select("page_id", (F.col("p0") + 1).cast("int").alias("pos"),
                        F.col("item.code").alias("code"), F.col("item.name").alias("name"))


def symbol_listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_items(symbol_listing_decode(spark, data_dir))


def fill_exchange(items: DataFrame, marker: str = SHENZHEN_MARKER) -> DataFrame:
    """Exchange from page position: 'sh' before the first ``marker`` code, 'sz' from it on.

    The running flag is a window per page; a page lists at most the symbol universe, so
    each window partition is bounded.
    """
    w = Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.max((F.col("code") == marker).cast("int")).over(w)
    return items.select("page_id", "pos", "code", "name",
                        F.lit(1).alias("flag"), F.lit(0).alias("fetched"),
                        F.when(seen == 1, F.lit("sz")).otherwise(F.lit("sh")).alias("exchange"))


def symbol_exchange_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_exchange(symbol_listing_extract(spark, data_dir))


def latest_page(pages: DataFrame) -> DataFrame:
    """The page with the greatest fetched_at (ties: greater page_id), as a one-row frame."""
    top = pages.agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return pages.join(F.broadcast(top), "page_id", "left_semi")


def new_registry_rows(pages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Codes of the latest page missing from the registry, with their first item's name and exchange."""
    items = fill_exchange(extract_items(decode_pages(latest_page(pages))))
    fresh = items.join(symbols.select("code"), "code", "left_anti")
    first = fresh.groupBy("code").agg(F.min_by(F.struct("name", "exchange"), F.col("pos")).alias("f"))
    return first.select("code", F.col("f.name").alias("name"), F.lit(1).alias("flag"),
                        F.lit(0).alias("fetched"), F.col("f.exchange").alias("exchange"))


def merge_listing(pages: DataFrame, symbols: DataFrame) -> DataFrame:
    """The new control table: every registry row unchanged plus one row per new code."""
    return symbols.select(*REGISTRY_COLUMNS).unionByName(new_registry_rows(pages, symbols))


def listing_history(pages: DataFrame) -> DataFrame:
    """Under which name and exchange each code was listed, and from which page to which (null: still listed).

    Pages without items say nothing; of those fetched at the same time the one of greatest id counts. The list of
    pages is short beside the items, so it is numbered in one task.
    """
    items = fill_exchange(extract_items(decode_pages(pages)))
    listed = items.groupBy("page_id", "code").agg(F.min_by(F.struct("name", "exchange"), F.col("pos")).alias("own"))
    good = pages.join(items.select("page_id").distinct(), "page_id").groupBy("fetched_at").agg(F.max("page_id").alias("page_id"))
    in_time = Window.orderBy("fetched_at")
    numbered = good.select("page_id", "fetched_at", F.lead("fetched_at").over(in_time).alias("until"), F.row_number().over(in_time).alias("n"))
    per_code = Window.partitionBy("code").orderBy("n")
    goes_on = (F.lag("n").over(per_code) == F.col("n") - 1) & F.lag("own").over(per_code).eqNullSafe(F.col("own"))
    runs = (listed.join(numbered, "page_id").withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(per_code)))
    found = runs.groupBy("code", "own", "run").agg(F.min("fetched_at").alias("valid_from"), F.max_by("until", "n").alias("valid_to"))
    return found.select("code", "own.name", "own.exchange", "valid_from", "valid_to")


def symbol_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_history(listing_pages(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbol_registry")


def symbol_listing_to_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_listing(listing_pages(spark, data_dir), registry(spark, data_dir))


def pending_codes(symbols: DataFrame) -> DataFrame:
    """Codes with some row fetched = 0 and no row fetched = 1."""
    flags = symbols.groupBy("code").agg(
        F.max((F.col("fetched") == 1).cast("int")).alias("any_done"),
        F.max((F.col("fetched") == 0).cast("int")).alias("any_open"))
    return flags.where((F.col("any_open") == 1) & F.coalesce(F.col("any_done") == 0, F.lit(True))).select("code")


def pending_symbols(symbols: DataFrame) -> DataFrame:
    """Distinct (code, name, exchange) among the fetched = 0 rows of pending codes."""
    open_rows = symbols.where(F.col("fetched") == 0).select("code", "name", "exchange")
    return open_rows.join(pending_codes(symbols), "code", "left_semi").distinct()


def symbols_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_symbols(registry(spark, data_dir))


def fill_template(template: str, *values) -> F.Column:
    """The template with its ``%s`` slots replaced in order, without any escaping."""
    pieces = template.split("%s")
    if len(pieces) != len(values) + 1:
        raise ValueError(f"template has {len(pieces) - 1} %s slots, expected {len(values)}")
    parts = [F.lit(pieces[0])]
    for value, piece in zip(values, pieces[1:]):
        parts += [value, F.lit(piece)]
    return F.concat(*parts)


HISTORY_URL_TEMPLATE = ("http://hist.example.test/hisHq?code=cn_%s&start=%s&end=%s"
                        "&order=D&period=d&callback=historySearchHandler&rt=jsonp")
HISTORY_START = "19901009"


def request_manifest(symbols: DataFrame, template: str, start: str, end: str) -> DataFrame:
    """One request URL per distinct pending code."""
    needed = symbols.select("code", "fetched")
    codes = pending_codes(needed)
    return codes.select("code", fill_template(template, F.col("code"), F.lit(start), F.lit(end)).alias("url"))


def history_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    known = read_table(spark, data_dir, "symbol_registry", ["code", "fetched"], where="fetched IN (0, 1)")
    return request_manifest(known, HISTORY_URL_TEMPLATE, HISTORY_START, "20240402")


def mark_fetched(symbols: DataFrame, replies: DataFrame) -> DataFrame:
    """Registry rows with fetched = 1 where the code has a non-empty landed reply."""
    answered = (replies.where(F.col("body") != "").select("code").distinct()
                .withColumn("__answered", F.lit(True)))
    joined = symbols.join(answered, "code", "left")
    return joined.select("code", "name", "flag",
                         F.when(F.col("__answered"), F.lit(1)).otherwise(F.col("fetched")).cast("int").alias("fetched"),
                         "exchange")


def registry_mark_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = read_table(spark, data_dir, "history_replies", ["code", "body"])
    return mark_fetched(registry(spark, data_dir), replies)


# --- reference SQL (DuckDB) used to check the reports over the same tables ----------------

SYMBOLS_PENDING_DUCKDB_SQL = """
WITH p AS (SELECT code FROM symbol_registry GROUP BY code
           HAVING bool_or(fetched = 0) AND NOT coalesce(bool_or(fetched = 1), false))
SELECT DISTINCT code, name, exchange FROM symbol_registry WHERE fetched = 0 AND code IN (SELECT code FROM p)
"""

REGISTRY_MARK_FETCHED_DUCKDB_SQL = """
SELECT r.code, r.name, r.flag,
       CASE WHEN r.code IN (SELECT code FROM history_replies WHERE body <> '') THEN 1 ELSE r.fetched END AS fetched,
       r.exchange
FROM symbol_registry r
"""

HISTORY_REQUEST_MANIFEST_DUCKDB_SQL = """
WITH p AS (SELECT code FROM symbol_registry GROUP BY code
           HAVING bool_or(fetched = 0) AND NOT coalesce(bool_or(fetched = 1), false))
SELECT code, 'http://hist.example.test/hisHq?code=cn_' || code || '&start=19901009&end=20240402'
             || '&order=D&period=d&callback=historySearchHandler&rt=jsonp' AS url
FROM p
"""
