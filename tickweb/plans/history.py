"""Daily stock history: landed JSONP replies to typed bars, the bar store and its reports.

A reply body is ``historySearchHandler([X])`` with ``X`` one JSON object holding ``status``
(0 for success), ``code`` (``cn_`` plus the symbol), ``stat`` and ``hq``: a list of bars,
newest first, each ten strings in the order date, open, close, change, change %, low, high,
volume, amount, turnover %. Replies are parsed into a VARIANT once; broken replies and
unusable bars are classified rather than failing the load.

When several replies carry the same (code, day), the one fetched last wins (ties: greater
reply id), and within a reply the first occurrence. The choice is a ``max_by`` aggregate,
which combines map-side, so a symbol fetched far more often than others does not pile up
in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweb import schemas
from tickweb.functions.json import json_object, once
from tickweb.functions.numbers import decimal_text, whole_text
from tickweb.operators.ranking import take_ordered, with_position
from tickweb.operators.relational import cogroup
from tickweb.plans import messages
from tickweb.plans.symbols import HISTORY_URL_TEMPLATE, fill_template, listing_history
from tickweb.sources.tables import read_table

CALLBACK = "historySearchHandler"
WHITE_SPACE = " \t\r\n\f\u000b"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _unwrap(body: Column, callback: str) -> Column:
    """``[X]`` of a body that is ``callback([X])`` once surrounding white space is trimmed."""
    t = F.trim(body, F.lit(WHITE_SPACE))
    prefix, suffix = f"{callback}(", ")"
    array_text = F.substring(t, len(prefix) + 1, F.length(t) - len(prefix) - len(suffix))
    shaped = (t.startswith(prefix + "[") & t.endswith("]" + suffix)
              & (F.length(t) >= len(prefix) + len(suffix) + 2))
    return F.when(shaped, array_text)


def one_json_object(array_text: Column) -> Column:
    """The single object of a JSON array text ``[X]`` as a VARIANT, else null.

    See ``json_object``.
    """
    return json_object(F.substring(array_text, F.lit(2), F.length(array_text) - 2))


def parse_replies(replies: DataFrame, callback: str = CALLBACK) -> DataFrame:
    """Classify replies: outcome, status, reply_code, n_bars, plus the parsed ``hq`` list and the body.

    All of it comes from one value, so that a reply is parsed once however many columns are used.
    """
    def fields(doc: Column) -> Column:
        return F.struct(doc.isNull().alias("is_bad"), F.try_variant_get(doc, "$.status", "string").alias("status"),
                        F.try_variant_get(doc, "$.code", "string").alias("code"), F.try_variant_get(doc, "$.hq", "array<variant>").alias("hq"))

    doc = one_json_object(_unwrap(F.col("body"), callback))
    out = replies.select("reply_id", "code", "fetched_at", "body", once(doc, fields).alias("doc"))
    status, hq = whole_text(F.col("doc.status")).try_cast("int"), F.col("doc.hq")
    outcome = (F.when(F.col("doc.is_bad"), F.lit("bad_json"))
               .when(F.coalesce(status != 0, F.lit(True)), F.lit("error"))
               .when(hq.isNull() | (F.size(hq) == 0), F.lit("no_bars"))
               .otherwise(F.lit("ok")))
    return out.select("reply_id", "code", "fetched_at", outcome.alias("outcome"), status.alias("status"), F.col("doc.code").alias("reply_code"),
                      F.when(hq.isNotNull(), F.size(hq)).cast("int").alias("n_bars"), hq.alias("hq"), "body")


def history_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_replies")


def history_jsonp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_replies(history_replies(spark, data_dir)).drop("hq", "body")


def bar_elements(parsed: DataFrame) -> DataFrame:
    """One row per ``hq`` element of an ok reply: values as text and a quarantine reason."""
    # Spark would push a filter on the outcome below the parse and parse again for it. A list that is null instead gives
    # one row without a place, which is dropped after the explode.
    el = (parsed.select("reply_id", "code", "fetched_at", F.posexplode_outer(F.when(F.col("outcome") == "ok", F.col("hq"))).alias("bar_index", "el"))
          .where("bar_index IS NOT NULL"))
    values = F.try_variant_get("el", "$", "array<string>")
    el = el.select("reply_id", "code", "fetched_at", F.col("bar_index").cast("int").alias("bar_index"),
                   values.alias("v"), F.to_json("el").alias("content"))
    first = F.get(F.col("v"), 0)
    good_date = first.rlike(DATE_TEXT) & F.try_to_date(first, "yyyy-MM-dd").isNotNull()
    reason = (F.when(F.coalesce(F.size("v"), F.lit(0)) < 10, F.lit("short_bar"))
              .when(~F.coalesce(good_date, F.lit(False)), F.lit("bad_date")))
    return el.withColumn("reason", reason)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad replies (bar_index null) and unusable bars of ok replies, with the reason and the text kept aside."""
    bad = (parsed.where(F.col("outcome") == "bad_json")
           .select("reply_id", F.lit(None).cast("int").alias("bar_index"), F.lit("bad_json").alias("reason"),
                   F.col("body").alias("content")))
    bars = bar_elements(parsed).where(F.col("reason").isNotNull()).select("reply_id", "bar_index", "reason", "content")
    return bad.unionByName(bars)


def history_reply_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(parse_replies(history_replies(spark, data_dir))).drop("content")


def typed_bars(elements: DataFrame) -> DataFrame:
    """Usable elements as typed bars, keeping their provenance (fetched_at, reply_id, bar_index)."""
    good = elements.where(F.col("reason").isNull())
    v = F.col("v")

    def num(i: int, dtype=schemas.PRICE) -> Column:
        return decimal_text(F.get(v, i), dtype)

    return good.select(
        "code",
        F.to_date(F.get(v, 0), "yyyy-MM-dd").alias("trade_date"),
        num(1).alias("open"), num(2).alias("close"), num(3).alias("change"), num(4).alias("change_pct"),
        num(5).alias("low"), num(6).alias("high"),
        whole_text(F.get(v, 7)).alias("volume"),
        num(8, schemas.AMOUNT).alias("amount"), num(9).alias("turnover_pct"),
        "fetched_at", "reply_id", "bar_index",
    )


def latest_per_day(bars: DataFrame) -> DataFrame:
    """One bar per (code, trade_date): latest fetch, then greater reply id, then first in reply."""
    value_cols = [c for c in schemas.BAR_COLUMNS if c not in ("code", "trade_date")] + [
        "fetched_at", "reply_id", "bar_index"]
    priority = F.struct("fetched_at", "reply_id", (-F.col("bar_index")).alias("first"))
    best = (bars.groupBy("code", "trade_date")
            .agg(F.max_by(F.struct(*value_cols), priority).alias("b")))
    return best.select("code", "trade_date", *[F.col("b")[c].alias(c) for c in value_cols])


def replies_to_bars(replies: DataFrame, callback: str = CALLBACK) -> DataFrame:
    """Final bars with provenance columns."""
    return latest_per_day(typed_bars(bar_elements(parse_replies(replies, callback))))


def merge_bars(existing: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge newly landed bars into the stored ones by (code, trade_date), latest fetch winning."""
    return latest_per_day(existing.unionByName(landed))


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily bars built from the landed replies, in the bar columns."""
    return replies_to_bars(history_replies(spark, data_dir)).select(*schemas.BAR_COLUMNS)


def history_replies_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_bars(spark, data_dir)


# --- reports over the bar store -------------------------------------------------------------

def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbol_registry")


def attach_exchange(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Inner join on code: duplicate registry rows multiply bars, unregistered codes drop out."""
    return bars.join(symbols.select("code", "exchange"), "code", "inner")


def bars_with_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    out = attach_exchange(stored_bars(spark, data_dir), registry(spark, data_dir))
    return out.select(*schemas.BAR_COLUMNS, "exchange")


def attach_listing(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Every bar with the name and exchange listed on its trading day; the day of a page already belongs to it."""
    valid = listings.select(F.col("code").alias("listed"), "name", "exchange", F.to_date("valid_from").alias("a"), F.to_date("valid_to").alias("b"))
    fits = (F.col("code") == F.col("listed")) & (F.col("a") <= F.col("trade_date")) & (F.col("b").isNull() | (F.col("b") > F.col("trade_date")))
    return bars.join(valid, fits, "left").drop("listed", "a", "b")


def bars_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = listing_history(read_table(spark, data_dir, "listing_pages"))
    return attach_listing(stored_bars(spark, data_dir).select("code", "trade_date", "close"), listings)


def exchange_per_code(symbols: DataFrame) -> DataFrame:
    """The smallest non-null exchange of each registered code."""
    return symbols.groupBy("code").agg(F.min("exchange").alias("exchange"))


def bars_one_exchange(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every bar once, with its code's smallest exchange (null when unregistered)."""
    return bars.join(exchange_per_code(symbols), "code", "left").select(*schemas.BAR_COLUMNS, "exchange")


def bars_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars with exchange as a JSON table partitioned by code, then read it back."""
    from tickweb.sources.sinks import write_partitioned_json_table
    from tickweb.session import scratch_path

    bars = bars_one_exchange(stored_bars(spark, data_dir), registry(spark, data_dir))
    path = scratch_path(spark, "bars_by_code")
    table = write_partitioned_json_table(bars, path, "code", schemas.BAR_WITH_EXCHANGE)
    return spark.table(table).select(*schemas.BAR_COLUMNS, "exchange")


def bar_json(cols: list[str]) -> Column:
    """A JSON object of the named columns; null members are left out."""
    return F.to_json(F.struct(*cols))


LOOKUP_SQL = """
SELECT trade_date, close, volume, amount,
       to_json(named_struct('trade_date', trade_date, 'close', close, 'volume', volume, 'amount', amount)) AS json
FROM {view}
WHERE code = :code
"""


def lookup_bars(spark: SparkSession, bars: DataFrame, code: str, view: str | None = None) -> DataFrame:
    """One symbol's series through SQL on a named view; the code is bound, never pasted."""
    import uuid

    view = view or f"stored_bars_{uuid.uuid4().hex[:12]}"
    bars.createOrReplaceTempView(view)
    return spark.sql(LOOKUP_SQL.format(view=view), args={"code": code})


def bar_lookup_json(spark: SparkSession, data_dir: str, code: str = "000001") -> DataFrame:
    """Series of one symbol (default: the busiest one), of which only its own folder in the store is read."""
    from tickweb.sources.sinks import write_partitioned_json_table
    from tickweb.session import scratch_path

    table = write_partitioned_json_table(stored_bars(spark, data_dir), scratch_path(spark, "bars_json"), "code", schemas.BAR)
    return lookup_bars(spark, spark.table(table), code)


def bars_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = stored_bars(spark, data_dir)
    return bars.select("code", "trade_date", bar_json(schemas.BAR_COLUMNS).alias("json"))


def scale_prices(bars: DataFrame, factor: str | Decimal) -> DataFrame:
    """Prices times one shared decimal factor, rounded half up to four places."""
    f = F.lit(Decimal(str(factor))).cast("decimal(18,4)")

    def scaled(c: str) -> Column:
        return F.round(F.col(c) * f, 4).cast(schemas.PRICE).alias(c)

    return bars.select("code", "trade_date", scaled("open"), scaled("close"), scaled("low"), scaled("high"))


def bar_price_scaled(spark: SparkSession, data_dir: str, factor: str = "0.1386") -> DataFrame:
    """Prices converted at a fixed sample rate (yuan to US dollars)."""
    return scale_prices(stored_bars(spark, data_dir), factor)


def symbol_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = stored_bars(spark, data_dir)
    totals = bars.groupBy("code").agg(F.sum("volume").cast("bigint").alias("total_volume"))
    ranked = with_position(totals, [F.col("total_volume").desc_nulls_last(), F.col("code").asc()])
    return ranked.select("code", "total_volume", "position")


def latest_bars_take(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    bars = stored_bars(spark, data_dir)
    top = take_ordered(bars, [F.col("trade_date").desc(), F.col("code").asc()], n)
    return top.select("position", "code", "trade_date", "close")


def registry_bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with its code's bar count (null when it has none)."""
    counts = stored_bars(spark, data_dir).groupBy("code").agg(F.count(F.lit(1)).alias("n_bars"))
    reg = registry(spark, data_dir).select("code", "name", "fetched")
    return reg.join(counts, "code", "left").select("code", "name", "fetched", "n_bars")


def symbol_bar_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code on either side: sorted registry names and sorted bar dates."""
    reg = registry(spark, data_dir).select("code", "name")
    bars = stored_bars(spark, data_dir).select("code", "trade_date")
    return cogroup(reg, bars, "code", "name", "trade_date", "names", "dates")


def crossover_signals(bars: DataFrame) -> DataFrame:
    """Days on which a symbol's mean of 5 closes crosses its mean of 20; equal means are passed over.

    The means are compared as sums, so nothing is rounded before. A symbol's bars, one a day, are bounded.
    """
    days = Window.partitionBy("code").orderBy("trade_date")
    last = lambda n: F.sum("close").over(days.rowsBetween(1 - n, 0))
    means = bars.where("close IS NOT NULL").select("code", "trade_date", "close", last(5).alias("s5"), last(20).alias("s20"),
                                                   F.row_number().over(days).alias("n")).where("n >= 20")
    sided = means.withColumn("signal", F.when(F.col("s5") * 4 > F.col("s20"), "up").when(F.col("s5") * 4 < F.col("s20"), "down"))
    crossed = (sided.where("signal IS NOT NULL").withColumn("before", F.lag("signal").over(days)).where("signal <> before"))
    mean = lambda total, n: F.round(F.col(total) / F.lit(n).cast("decimal(2,0)"), 4).cast(schemas.PRICE)
    return crossed.select("code", "trade_date", "signal", "close", mean("s5", 5).alias("ma5"), mean("s20", 20).alias("ma20"))


def bar_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return crossover_signals(stored_bars(spark, data_dir))


def backfill_manifest(bars: DataFrame, template: str) -> DataFrame:
    """One request per run of trading days that a symbol lacks after its first bar.

    Trading days are those with any bar; they are numbered once, so a gap is a step over one in a
    symbol's numbers. The list of days is as short as the calendar.
    """
    days = bars.select("trade_date").distinct().withColumn("n", F.row_number().over(Window.orderBy("trade_date")))
    own = Window.partitionBy("code").orderBy("n")
    held = bars.select("code", "trade_date").join(days, "trade_date").crossJoin(F.broadcast(days.agg(F.max("n").alias("last"))))
    gaps = (held.withColumn("next", F.coalesce(F.lead("n").over(own), F.col("last") + 1)).where("next > n + 1")
            .select("code", (F.col("n") + 1).alias("a"), (F.col("next") - 1).alias("b")))
    found = (gaps.join(days.select(F.col("n").alias("a"), F.col("trade_date").alias("gap_start")), "a")
             .join(days.select(F.col("n").alias("b"), F.col("trade_date").alias("gap_end")), "b"))
    compact = lambda c: F.date_format(c, "yyyyMMdd")
    return found.select("code", "gap_start", "gap_end", (F.col("b") - F.col("a") + 1).cast("bigint").alias("n_days"),
                        fill_template(template, F.col("code"), compact("gap_start"), compact("gap_end")).alias("url"))


def history_backfill_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_manifest(stored_bars(spark, data_dir), HISTORY_URL_TEMPLATE)


def reconcile(fetched: DataFrame, published: DataFrame) -> DataFrame:
    """Bars found as history, as publications or both, and the columns in which they differ."""
    columns = [c for c in schemas.BAR_COLUMNS if c not in ("code", "trade_date")]
    side = lambda df, name: df.select("code", "trade_date", F.struct(*columns).alias(name))
    both = side(fetched, "h").join(side(published, "s"), ["code", "trade_date"], "full")
    unequal = F.array_compact(F.array(*[F.when(~F.col("h")[c].eqNullSafe(F.col("s")[c]), F.lit(c)) for c in columns]))
    alone = F.when(F.col("s").isNull(), "history_only").when(F.col("h").isNull(), "stream_only")
    return both.withColumn("differences", F.when(alone.isNull(), unequal)).select(
        "code", "trade_date", F.coalesce(alone, F.when(F.size("differences") > 0, "differs").otherwise("same")).alias("status"),
        "differences")


def bar_route_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(stored_bars(spark, data_dir), messages.latest_published_bars(spark, data_dir))


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars per symbol; nulls are ignored."""
    starts = F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("trade_date", g).alias("period_start")) for g in ("week", "month")])
    days = bars.select("*", F.inline(starts))
    dated = lambda c: F.when(F.col(c).isNotNull(), F.struct("trade_date", c))
    found = days.groupBy("code", "grain", "period_start").agg(
        F.min(dated("open")).alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max(dated("close")).alias("last"),
        F.sum("volume").alias("volume"), F.sum("amount").cast("decimal(30,4)").alias("amount"), F.count("*").alias("n_bars"))
    return found.select("code", "grain", "period_start", "first.open", "high", "low", "last.close", "volume", "amount", "n_bars")


def bars_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_bars(stored_bars(spark, data_dir))


BAR_TOPIC = "stock_bars"


def bars_as_messages(bars: DataFrame, topic: str = BAR_TOPIC, partitions: int = 3) -> DataFrame:
    """One keyed JSON message per bar, routed to partition (code as integer) mod ``partitions``."""
    return bars.select(
        F.lit(topic).alias("topic"),
        F.col("code").alias("key"),
        bar_json(schemas.BAR_COLUMNS).alias("value"),
        F.pmod(F.col("code").try_cast("bigint"), F.lit(partitions)).cast("int").alias("partition"),
    )


def publish_bars_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to files with the broker's schema and return the messages as written."""
    from tickweb.sources.sinks import publish_messages
    from tickweb.session import scratch_path

    messages = bars_as_messages(stored_bars(spark, data_dir))
    path = scratch_path(spark, "published_bars")
    return publish_messages(spark, messages, path, fmt="parquet")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return per symbol and trading day: close / previous close - 1.

    The previous bar is found with ``lag`` over a window per code ordered by date; one
    code's window holds its trading days only (a few hundred per year), so it stays small
    even though the bar table grows with the number of symbols. The first bar of a code,
    or a bar next to a null or zero close, has a null return.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("code").orderBy("trade_date")
    prev = F.lag("close").over(w)
    ret = F.when(prev.isNotNull() & (prev != 0), F.round(F.col("close") / prev - 1, 6))
    return bars.select("code", "trade_date", "close", prev.alias("prev_close"),
                       ret.cast("decimal(18,6)").alias("daily_return"))


def bar_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(stored_bars(spark, data_dir))


# --- reference SQL (DuckDB) used to check the reports over the same tables ----------------

_REPLIES_DUCKDB = r"""
WITH t AS (SELECT reply_id, code, fetched_at, trim(body, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS b
           FROM history_replies),
w AS (SELECT *, CASE WHEN starts_with(b, 'historySearchHandler([') AND ends_with(b, '])') AND length(b) >= 24
                     THEN substr(b, 23, length(b) - 24) END AS x FROM t),
j AS (SELECT *, CASE WHEN x IS NOT NULL AND json_valid(x) AND json_type(x::JSON) = 'OBJECT' THEN x::JSON END AS doc
      FROM w),
p AS (SELECT reply_id, code, fetched_at, doc,
             CASE WHEN regexp_full_match(json_extract_string(doc, '$.status'), '[+-]?[0-9]+')
                  THEN TRY_CAST(json_extract_string(doc, '$.status') AS INTEGER) END AS status,
             json_extract_string(doc, '$.code') AS reply_code,
             CASE WHEN json_type(doc, '$.hq') = 'ARRAY' THEN json_array_length(doc, '$.hq')::INTEGER END AS n_bars
      FROM j),
c AS (SELECT *, CASE WHEN doc IS NULL THEN 'bad_json'
                     WHEN status IS NULL OR status <> 0 THEN 'error'
                     WHEN n_bars IS NULL OR n_bars = 0 THEN 'no_bars' ELSE 'ok' END AS outcome FROM p),
e AS (SELECT c.reply_id, c.code, c.fetched_at, (i - 1)::INTEGER AS bar_index, json_extract(c.doc, '$.hq[' || (i - 1) || ']') AS el
      FROM c, range(1, c.n_bars + 1) AS r(i) WHERE c.outcome = 'ok'),
v AS (SELECT *, CASE WHEN json_type(el) = 'ARRAY' THEN json_array_length(el) ELSE 0 END AS n_values,
             json_extract_string(el, '$[0]') AS d0 FROM e),
q AS (SELECT *, CASE WHEN n_values < 10 THEN 'short_bar'
                     WHEN NOT coalesce(regexp_full_match(d0, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       AND try_strptime(d0, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END AS reason
      FROM v)
"""


def _num_duckdb(i: int, dtype: str = "DECIMAL(18,4)") -> str:
    s = f"regexp_replace(json_extract_string(el, '$[{i}]'), '%$', '')"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({s} AS {dtype}) END")


_BARS_DUCKDB = _REPLIES_DUCKDB + f"""
, typed AS (SELECT code, CAST(d0 AS DATE) AS trade_date,
        {_num_duckdb(1)} AS open, {_num_duckdb(2)} AS close, {_num_duckdb(3)} AS change,
        {_num_duckdb(4)} AS change_pct, {_num_duckdb(5)} AS low, {_num_duckdb(6)} AS high,
        CASE WHEN regexp_full_match(regexp_replace(json_extract_string(el, '$[7]'), '%$', ''), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(json_extract_string(el, '$[7]'), '%$', '') AS BIGINT) END AS volume,
        {_num_duckdb(8, "DECIMAL(20,4)")} AS amount, {_num_duckdb(9)} AS turnover_pct,
        fetched_at, reply_id, bar_index
      FROM q WHERE reason IS NULL),
bars AS (SELECT code, trade_date, open, close, change, change_pct, low, high, volume, amount, turnover_pct
         FROM typed QUALIFY row_number() OVER (PARTITION BY code, trade_date
                                               ORDER BY fetched_at DESC, reply_id DESC, bar_index) = 1)
"""

HISTORY_JSONP_PARSE_DUCKDB_SQL = _REPLIES_DUCKDB + """
SELECT reply_id, code, fetched_at, outcome, CASE WHEN doc IS NOT NULL THEN status END AS status, reply_code, n_bars
FROM c
"""

HISTORY_REPLY_QUARANTINE_DUCKDB_SQL = _REPLIES_DUCKDB + """
SELECT reply_id, NULL::INTEGER AS bar_index, 'bad_json' AS reason FROM c WHERE outcome = 'bad_json'
UNION ALL
SELECT reply_id, bar_index, reason FROM q WHERE reason IS NOT NULL
"""

HISTORY_REPLIES_TO_BARS_DUCKDB_SQL = _BARS_DUCKDB + "SELECT * FROM bars"

BARS_WITH_EXCHANGE_DUCKDB_SQL = _BARS_DUCKDB + """
SELECT b.*, r.exchange FROM bars b JOIN symbol_registry r ON b.code = r.code
"""

SYMBOL_VOLUME_RANKING_DUCKDB_SQL = _BARS_DUCKDB + """
SELECT code, total_volume, row_number() OVER (ORDER BY total_volume DESC NULLS LAST, code COLLATE "C")::BIGINT AS position
FROM (SELECT code, sum(volume)::BIGINT AS total_volume FROM bars GROUP BY code)
"""

LATEST_BARS_TAKE_DUCKDB_SQL = _BARS_DUCKDB + """
SELECT row_number() OVER (ORDER BY trade_date DESC, code COLLATE "C")::INTEGER AS position, code, trade_date, close
FROM bars ORDER BY trade_date DESC, code COLLATE "C" LIMIT 10
"""

REGISTRY_BAR_COUNTS_DUCKDB_SQL = _BARS_DUCKDB + """
SELECT r.code, r.name, r.fetched, n.n_bars
FROM symbol_registry r LEFT JOIN (SELECT code, count(*)::BIGINT AS n_bars FROM bars GROUP BY code) n ON r.code = n.code
"""

BAR_PRICE_SCALED_DUCKDB_SQL = _BARS_DUCKDB + """
SELECT code, trade_date,
       round(open * 0.1386, 4)::DECIMAL(18,4) AS open, round(close * 0.1386, 4)::DECIMAL(18,4) AS close,
       round(low * 0.1386, 4)::DECIMAL(18,4) AS low, round(high * 0.1386, 4)::DECIMAL(18,4) AS high
FROM bars
"""

SYMBOL_BAR_COGROUP_DUCKDB_SQL = _BARS_DUCKDB + """
, n AS (SELECT code, list_sort(list(name COLLATE "C") FILTER (WHERE name IS NOT NULL)) AS names
        FROM symbol_registry GROUP BY code),
d AS (SELECT code, list_sort(list(trade_date)) AS dates FROM bars GROUP BY code)
SELECT coalesce(n.code, d.code) AS code, coalesce(n.names, []) AS names, coalesce(d.dates, []) AS dates
FROM n FULL JOIN d ON n.code = d.code
"""

BARS_PARTITIONED_STORE_DUCKDB_SQL = _BARS_DUCKDB + """
SELECT b.*, e.exchange FROM bars b
LEFT JOIN (SELECT code, min(exchange) AS exchange FROM symbol_registry GROUP BY code) e ON b.code = e.code
"""

BAR_DAILY_RETURNS_DUCKDB_SQL = _BARS_DUCKDB + """
SELECT code, trade_date, close, prev_close,
       CASE WHEN prev_close IS NOT NULL AND prev_close <> 0
            THEN round(close::DOUBLE / prev_close::DOUBLE - 1, 6)::DECIMAL(18,6) END AS daily_return
FROM (SELECT code, trade_date, close, lag(close) OVER (PARTITION BY code ORDER BY trade_date) AS prev_close FROM bars)
"""

BARS_WEEKLY_MONTHLY_DUCKDB_SQL = _BARS_DUCKDB + " UNION ALL ".join(f"""
SELECT code, '{grain}' AS grain, date_trunc('{grain}', trade_date)::DATE AS period_start,
       first(open ORDER BY trade_date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) FILTER (WHERE close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume,
       sum(amount)::DECIMAL(30,4) AS amount, count(*)::BIGINT AS n_bars
FROM bars GROUP BY 1, 3""" for grain in ("week", "month"))

BAR_CROSSOVER_SIGNALS_DUCKDB_SQL = _BARS_DUCKDB + """
, m AS (SELECT code, trade_date, close, sum(close) OVER (w ROWS 4 PRECEDING) AS s5, sum(close) OVER (w ROWS 19 PRECEDING) AS s20,
               row_number() OVER w AS n FROM bars WHERE close IS NOT NULL WINDOW w AS (PARTITION BY code ORDER BY trade_date)),
d AS (SELECT *, CASE WHEN s5 * 4 > s20 THEN 'up' ELSE 'down' END AS signal FROM m WHERE n >= 20 AND s5 * 4 <> s20)
SELECT code, trade_date, signal, close, round(s5 / 5::DECIMAL(38,4), 4)::DECIMAL(18,4) AS ma5, round(s20 / 20::DECIMAL(38,4), 4)::DECIMAL(18,4) AS ma20
FROM d QUALIFY signal <> lag(signal) OVER (PARTITION BY code ORDER BY trade_date)
"""

HISTORY_BACKFILL_MANIFEST_DUCKDB_SQL = _BARS_DUCKDB + """
, days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM bars)),
missing AS (SELECT f.code, d.trade_date, d.n FROM (SELECT code, min(trade_date) AS a FROM bars GROUP BY code) f JOIN days d ON d.trade_date > f.a
            ANTI JOIN bars b ON b.code = f.code AND b.trade_date = d.trade_date),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY code ORDER BY n) AS run FROM missing)
SELECT code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::BIGINT AS n_days,
       'http://hist.example.test/hisHq?code=cn_' || code || '&start=' || strftime(min(trade_date), '%Y%m%d') || '&end='
       || strftime(max(trade_date), '%Y%m%d') || '&order=D&period=d&callback=historySearchHandler&rt=jsonp' AS url
FROM runs GROUP BY code, run
"""
