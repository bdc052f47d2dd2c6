"""Web server access logs: parsing, quarantine, the request table and traffic reports.

A landed line is a valid request when the whole of it is

    ip ident user [dd/MMM/yyyy:HH:mm:ss ZONE] "method page protocol" status bytes

optionally followed by `` "referrer" "user agent"``. The month is an English abbreviation
in any case, the date-time must exist, the zone is ignored (wall-clock time is kept) and
bytes ``-`` means unknown. Every other line is quarantined with reason ``format`` (not the
shape above) or ``time`` (the shape, but no real date-time).

A line may be delivered twice with the same ``line_id``; copies are identical rows, so each
report removes copies after projecting to the few columns it needs, which keeps the
deduplicating shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweb import schemas
from tickweb.functions.text import folder_label
from tickweb.functions.times import log_time_to_ts, time_key
from tickweb.operators.ranking import take_ordered, top_n_per_group, with_position
from tickweb.operators.relational import attach_scalars
from tickweb.sources.tables import read_table

# Whole-line shape of a request; groups: 1 ip, 2 ident, 3 user, 4 time, 5 method, 6 page,
# 7 protocol, 8 status, 9 bytes.
ACCESS_LINE = (r'\A([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^ ]+) ([^ ]+) ([^ ]+)" '
               r'([0-9]{3}) ([0-9]+|-)(?: "[^"]*" "[^"]*")?\z')

LOOPBACK_ADDRESSES = ["127.0.0.1", "localhost"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid request) and the parsed request columns.

    The whole-line regex is the validity test and runs once per line. A line of that shape
    has space-free tokens at fixed places, so the fields are cut with cheap string functions
    rather than one regex match per field. The parsed columns are computed without a
    validity guard (keeping the regex out of every column after Catalyst inlines them) and
    are meaningful only where ``reason`` is null; ``parse_requests`` keeps just those rows.
    """
    v = F.col("value")
    shaped = F.coalesce(v.rlike(ACCESS_LINE), F.lit(False))
    ts = log_time_to_ts(F.substring_index(_after_bracket(v), "]", 1))
    reason = F.when(~shaped, F.lit("format")).when(ts.isNull(), F.lit("time")).alias("reason")
    return lines.select("*", reason, *request_columns(ts))


def _after_bracket(v: Column) -> Column:
    """``time] "method page protocol" ...`` of a line."""
    return F.substring(v, F.length(F.substring_index(v, " ", 3)) + 3, F.lit(1 << 30))


def request_columns(ts: Column) -> list[Column]:
    """The request columns, cut from the line ``value`` of a valid request whose time is ``ts``."""
    v = F.col("value")
    head = F.substring_index(v, " ", 3)                     # ip ident user
    time_raw = F.substring_index(_after_bracket(v), "]", 1)
    request = F.substring(_after_bracket(v), F.length(time_raw) + 4, F.lit(1 << 30))
    parts = F.split(request, " ", 6)                        # m, p, proto", status, bytes, rest
    proto_q = F.get(parts, 2)
    bytes_txt = F.get(parts, 4)
    return [
        F.substring_index(v, " ", 1).alias("ip"),
        F.substring_index(F.substring_index(v, " ", 2), " ", -1).alias("ident"),
        F.substring_index(head, " ", -1).alias("auth_user"),
        ts.alias("ts"),
        time_raw.alias("time_raw"),
        time_key(ts, time_raw).alias("time_key"),
        F.get(parts, 0).alias("method"),
        F.get(parts, 1).alias("page"),
        F.substring(proto_q, F.lit(1), F.length(proto_q) - 1).alias("protocol"),
        F.get(parts, 3).try_cast("int").alias("status"),
        F.when(bytes_txt != "-", bytes_txt.try_cast("bigint")).alias("bytes"),
    ]


def parse_requests(lines: DataFrame) -> DataFrame:
    """Valid requests in the request-table columns, copies of a line not yet removed.

    ``load_day`` is carried through only when the input has it.
    """
    c = classify_lines(lines).where(F.col("reason").isNull())
    return c.select(*[col for col in schemas.ACCESS_LOG_COLUMNS if col in c.columns])


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid requests: line_id, load_day, the raw line and the reason."""
    c = classify_lines(lines).where(F.col("reason").isNotNull())
    return c.select("line_id", "load_day", F.col("value").alias("line"), "reason")


def one_per_line(df: DataFrame) -> DataFrame:
    """Remove redelivered copies (rows sharing ``line_id`` are identical)."""
    return df.dropDuplicates(["line_id"])


def access_lines(spark: SparkSession, data_dir: str, with_load_day: bool = True, where=None) -> DataFrame:
    """The landed lines; reports that ignore the landing day leave that column unread."""
    cols = ["line_id", "load_day", "value"] if with_load_day else ["line_id", "value"]
    return read_table(spark, data_dir, "access_lines", cols, where=where)


# --- reports over the request table -------------------------------------------------------

def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed request table: one row per valid distinct line."""
    return one_per_line(parse_requests(access_lines(spark, data_dir)))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine list: one row per distinct line that is not a valid request."""
    return one_per_line(reject_lines(access_lines(spark, data_dir)))


def drop_loopback(requests: DataFrame) -> DataFrame:
    """Requests whose address is not exactly one of the local-machine names."""
    return requests.where(~F.col("ip").isin(LOOPBACK_ADDRESSES))


def requests_without_loopback(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_loopback(request_table(spark, data_dir))


DAILY_IP_HITS_SQL = """
SELECT day, ip, count(*) AS hits
FROM (SELECT DISTINCT line_id, substring(time_key, 1, 8) AS day, ip FROM {view})
GROUP BY day, ip
"""


ROW_HITS_SQL = "SELECT substring(time_key, 1, 8) AS day, ip, count(*) AS hits FROM {view} GROUP BY ALL"


def daily_ip_hits_counts(spark: SparkSession, requests: DataFrame, view: str | None = None) -> DataFrame:
    """Requests per wall-clock day and exact address, through SQL on a named view.

    Rows that share a line id are copies of one request; in a table without such ids every row is one.
    The view gets a fresh name unless one is given, so concurrent calls do not collide.
    """
    import uuid

    view, ids = view or f"access_requests_{uuid.uuid4().hex[:12]}", [c for c in ("line_id",) if c in requests.columns]
    requests.select(*ids, "time_key", "ip").createOrReplaceTempView(view)
    return spark.sql((DAILY_IP_HITS_SQL if ids else ROW_HITS_SQL).format(view=view))


def store_hits(lines: DataFrame, path: str) -> None:
    """Hits per landing day, calendar day and address, replacing only the landing days of ``lines``.

    Copies of a line are landed on one day, so the hits of different landing days add up.
    """
    requests = parse_requests(lines).select("line_id", "load_day", "ip", F.substring("time_key", 1, 8).alias("day")).distinct()
    hits = requests.groupBy("load_day", "day", "ip").agg(F.count(F.lit(1)).alias("hits"))
    hits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_day").parquet(path)


def stored_hits(spark: SparkSession, path: str) -> DataFrame:
    """The report over all landing days stored by ``store_hits``, from their sums alone."""
    rows = spark.read.schema("day STRING, ip STRING, hits BIGINT, load_day STRING").parquet(path)
    return rows.groupBy("day", "ip").agg(F.sum("hits").alias("hits"))


def daily_ip_hits_refreshed(spark: SparkSession, data_dir: str, day: str = "20240115") -> DataFrame:
    """Store the hits of every landing day, then those of one day again as after a reload, and report."""
    from tickweb.session import scratch_path

    path = scratch_path(spark, "hits_by_load_day")
    store_hits(access_lines(spark, data_dir), path)
    store_hits(access_lines(spark, data_dir, where=F.col("load_day") == day), path)
    return stored_hits(spark, path)


def daily_ip_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per (day, ip) ordered by day then ip, with the 1-based position in that order."""
    requests = parse_requests(access_lines(spark, data_dir, with_load_day=False))
    hits = daily_ip_hits_counts(spark, requests)
    ranked = with_position(hits, ["day", "ip"])
    return ranked.select("day", "ip", "hits", "position")


def status_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per HTTP status."""
    req = parse_requests(access_lines(spark, data_dir, with_load_day=False)).select("line_id", "status").distinct()
    return req.groupBy("status").agg(F.count(F.lit(1)).alias("hits"))


def ip_bytes_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and summed bytes per address (null bytes when none is known)."""
    req = parse_requests(access_lines(spark, data_dir, with_load_day=False)).select("line_id", "ip", "bytes").distinct()
    return req.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"),
                                 F.sum("bytes").cast("bigint").alias("total_bytes"))


def access_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct lines, valid requests, rejects and bytes served."""
    c = (classify_lines(access_lines(spark, data_dir, with_load_day=False))
         .select("line_id", F.col("reason").isNull().alias("ok"), "bytes")
         .dropDuplicates(["line_id"]))
    return c.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("ok"), 1)).alias("n_parsed"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_rejected"),
        F.sum(F.when(F.col("ok"), F.col("bytes"))).cast("bigint").alias("total_bytes"),
    )


def hits_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    req = parse_requests(access_lines(spark, data_dir, with_load_day=False)).select("line_id", "ip").distinct()
    return req.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))


def top_ips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` addresses with most valid requests (hits desc, then ip)."""
    top = take_ordered(hits_per_ip(spark, data_dir), [F.col("hits").desc(), F.col("ip").asc()], n)
    return top.select("position", "ip", "hits")


def heavy_hitter_ips(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses making at least ``share`` of all valid requests, with their counts.

    Counts come from a partially aggregated ``groupBy``; the total is a one-row aggregate
    of those counts, attached by broadcast, so no address list passes through the driver.
    """
    per_ip = hits_per_ip(spark, data_dir)
    total = per_ip.agg(F.sum("hits").alias("__total"))
    return (attach_scalars(per_ip, total)
            .where(F.col("hits") >= F.col("__total") * F.lit(share))
            .select("ip", F.col("hits").cast("bigint").alias("hits_estimate")))


def ip_bytes_top_n(requests: DataFrame, n: int = 3, salts: int = 16) -> DataFrame:
    """The ``n`` largest byte counts per address, balanced across tasks for a hot address."""
    known = requests.select("line_id", "ip", "bytes").where(F.col("bytes").isNotNull()).distinct()
    top = top_n_per_group(known, ["ip"], [F.col("bytes").desc(), F.col("line_id").asc()], n,
                          salt_by=["line_id"], salts=salts)
    return top.select("ip", "rank", "bytes")


def ip_bytes_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return ip_bytes_top_n(parse_requests(access_lines(spark, data_dir, with_load_day=False)), 3)


PERIOD_GRAINS = ("day", "month", "year")


def pv_uv_by_period(requests: DataFrame, grain: str, start: str, end: str) -> DataFrame:
    """Requests (pv) and distinct addresses (uv) per calendar period within [start, end]."""
    if grain not in PERIOD_GRAINS:
        raise ValueError(f"grain must be one of {PERIOD_GRAINS}, got {grain!r}")
    d = F.to_date(F.col("ts"))
    counted = (requests.select("line_id", "ip", d.alias("d")).distinct()
               .where(F.col("d").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))))
    start_col = F.trunc(F.col("d"), grain) if grain != "day" else F.col("d")
    if grain == "day":
        end_col = F.col("period_start")
    elif grain == "month":
        end_col = F.last_day("period_start")
    else:
        end_col = F.make_date(F.year("period_start"), F.lit(12), F.lit(31))
    agg = (counted.withColumn("period_start", start_col)
           .groupBy("period_start")
           .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv")))
    return agg.select("period_start", end_col.alias("period_end"), "pv", "uv")


def pv_uv_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pv/uv over the first quarter of 2024 (a fixed reporting window)."""
    return pv_uv_by_period(parse_requests(access_lines(spark, data_dir, with_load_day=False)), "month",
                           "2024-01-01", "2024-03-31")


def pv_uv_all_periods(requests: DataFrame) -> DataFrame:
    """Requests (pv) and distinct addresses (uv) of every calendar day, month and year, in one pass over the requests."""
    days = requests.select("line_id", "ip", F.to_date("ts").alias("day")).distinct()
    periods = days.select("ip", "day", F.trunc("day", "month").alias("month"), F.trunc("day", "year").alias("year"))
    found = periods.groupingSets([["day"], ["month"], ["year"]], "day", "month", "year").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv"))
    grain = F.when(F.col("day").isNotNull(), "day").when(F.col("month").isNotNull(), "month").otherwise("year")
    return found.select(grain.alias("grain"), F.coalesce("day", "month", "year").alias("period_start"), "pv", "uv")


def pv_uv_every_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv_uv_all_periods(parse_requests(access_lines(spark, data_dir, with_load_day=False)))


# --- templates of rejected lines ----------------------------------------------------------

ANY = "<*>"


def line_templates(lines: DataFrame, common: float = 0.2) -> DataFrame:
    """Group lines by shape: ``template``, its number of lines ``n`` and one of them as ``example``.

    Digits count as 0, months as Mon, control characters as ?, and two quoted texts that end a line as varying. Lines with the same number of words are compared word by word: a word
    found at its place in at least the share ``common`` of them belongs to the template, any other stands for something
    that varies. Equal shapes are added up first, so what is compared are distinct shapes, not lines. Null counts as empty.
    """
    shape = F.regexp_replace(F.regexp_replace(F.coalesce("value", F.lit("")), r"[0-9]+", "0"), r"[\x00-\x1F\x7F\uFFFD]+", "?")
    shape = F.regexp_replace(F.regexp_replace(shape, "/[A-Za-z]{3}/0", "/Mon/0"), r'( "[^"]*"){2}\z', f" {ANY}")
    shapes = lines.groupBy(shape.alias("shape")).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("example"))
    words = shapes.select("shape", "n", F.posexplode(F.split("shape", " ")).alias("place", "word"), F.size(F.split("shape", " ")).alias("size"))
    places = words.groupBy("size", "place", "word").agg(F.sum("n").alias("n"))
    sizes = shapes.groupBy(F.size(F.split("shape", " ")).alias("size")).agg(F.sum("n").alias("all"))
    fixed = places.join(sizes, "size").where(F.col("n") >= common * F.col("all")).select("size", "place", "word", F.lit(True).alias("is_fixed"))
    marked = words.join(fixed, ["size", "place", "word"], "left").groupBy("shape").agg(
        F.sort_array(F.collect_list(F.struct("place", F.when(F.col("is_fixed"), F.col("word")).otherwise(ANY).alias("word")))).alias("words"))
    # Neighbouring words that vary are one, so that lines cut at different places meet.
    template = F.regexp_replace(F.array_join("words.word", " "), r"<\*>( <\*>)+", ANY)
    return (shapes.join(marked.select("shape", template.alias("template")), "shape")
            .groupBy("template").agg(F.sum("n").alias("n"), F.min("example").alias("example")))


def access_reject_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = one_per_line(reject_lines(access_lines(spark, data_dir)))
    return line_templates(rejects.select(F.col("line").alias("value")))


# --- wide-column cells --------------------------------------------------------------------

def wide_cells(requests: DataFrame) -> DataFrame:
    """Six cells per request in two families.

    The row key is time_key, a hyphen and the line id, so cells of different requests never
    collide. Copies of a line are removed before its cells are made.
    """
    return one_per_line(requests).select(
        F.concat_ws("-", "time_key", F.col("line_id").cast("string")).alias("row_key"),
        F.inline(F.array(*[
            F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), value.alias("value"))
            for family, qualifier, value in [
                ("client", "IpAddr", F.col("ip")),
                ("client", "Method", F.col("method")),
                ("client", "Page", F.col("page")),
                ("client", "Prot", F.col("protocol")),
                ("server", "respCode", F.col("status").cast("string")),
                ("server", "ThreadCode", F.col("bytes").cast("string")),
            ]])),
    ).where(F.col("value").isNotNull())


def access_log_wide_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_cells(parse_requests(access_lines(spark, data_dir, with_load_day=False)))


def visits(requests: DataFrame) -> DataFrame:
    """Visits per client address: a visit ends when the next request comes over 30 minutes later.

    An address is followed through its distinct seconds, which no crawler can exceed, and its
    requests are then joined to their visit by second.
    """
    slim = one_per_line(requests.select("line_id", "ip", "ts", "page"))
    in_order = Window.partitionBy("ip").orderBy("ts")
    fresh = F.coalesce(F.col("ts") - F.lag("ts").over(in_order) > F.expr("INTERVAL 30 MINUTES"), F.lit(True))
    seconds = (slim.select("ip", "ts").distinct().withColumn("start", F.when(fresh, F.col("ts")))
               .select("ip", "ts", F.last("start", ignorenulls=True).over(in_order).alias("visit_start")))
    found = slim.join(seconds, ["ip", "ts"]).groupBy("ip", "visit_start").agg(
        F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("requests"), F.count_distinct("page").alias("pages"))
    return found.select("ip", "visit_start", "visit_end", "requests", "pages",
                        F.timestamp_diff("SECOND", "visit_start", "visit_end").alias("duration_s"))


def access_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits(parse_requests(access_lines(spark, data_dir, with_load_day=False)))


def page_flow(requests: DataFrame) -> DataFrame:
    """How often each page is followed by another within a visit; ``next_page`` is null where the visit ends.

    Requests of one address and second are put in order by themselves. An address is then followed through its
    distinct seconds, by the first and last page of each, so a crawler's requests are not sorted in one task.
    """
    # Copies of a line share address and second, so one shuffle serves the copies and the order.
    slim = requests.select("line_id", "ip", "ts", "page").repartition("ip", "ts").distinct()
    within = (slim.select("page", F.lead(F.struct("page")).over(Window.partitionBy("ip", "ts").orderBy("line_id")).alias("next"))
              .where("next IS NOT NULL").select("page", "next.page"))
    seconds = slim.groupBy("ip", "ts").agg(F.min_by("page", "line_id").alias("first_page"), F.max_by("page", "line_id").alias("page"))
    in_order = Window.partitionBy("ip").orderBy("ts")
    goes_on = F.lead("ts").over(in_order) - F.col("ts") <= F.expr("INTERVAL 30 MINUTES")
    between = seconds.select("page", F.when(goes_on, F.lead("first_page").over(in_order)))
    return within.union(between).toDF("page", "next_page").groupBy("page", "next_page").agg(F.count("*").alias("n"))


def visit_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_flow(parse_requests(access_lines(spark, data_dir, with_load_day=False)))


def hourly_status_profile(requests: DataFrame) -> DataFrame:
    """Valid requests per wall-clock hour of day and status class (2xx, 3xx, 4xx, 5xx, ...).

    A traffic-shape report: when the site is busy and when errors cluster. One partially
    aggregated ``groupBy`` over the deduplicated (line, hour, class) projection.
    """
    slim = requests.select("line_id", F.hour("ts").alias("hour"),
                           F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
                           .alias("status_class")).distinct()
    return slim.groupBy("hour", "status_class").agg(F.count(F.lit(1)).alias("hits"))


def access_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_status_profile(parse_requests(access_lines(spark, data_dir, with_load_day=False)))


# --- loading the request table ------------------------------------------------------------

TABLE_COLUMNS = [c for c in schemas.ACCESS_LOG_COLUMNS if c != "load_day"] + ["load_day"]
TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  line_id BIGINT, ip STRING, ident STRING, auth_user STRING, ts TIMESTAMP_NTZ, time_raw STRING,
  time_key STRING, method STRING, page STRING, protocol STRING, status INT, bytes BIGINT,
  load_day STRING)
USING parquet PARTITIONED BY (load_day) LOCATION '{path}'
"""


def create_request_table(spark: SparkSession, name: str, path: str) -> None:
    """The request table, partitioned by the landing day, at ``path`` (created if missing)."""
    spark.sql(TABLE_DDL.format(name=name, path=path))


def write_rejects(rejects: DataFrame, quarantine_dir: str) -> None:
    """Rejected raw lines as text under a run-stamped folder."""
    from tickweb.session import run_stamp
    from tickweb.sources.sinks import write_text_lines

    write_text_lines(rejects, "line", f"{quarantine_dir.rstrip('/')}/run={run_stamp()}")


def load_access_log(spark: SparkSession, lines: DataFrame, table: str, table_path: str,
                    quarantine_dir: str, overwrite: bool = False) -> dict:
    """Load raw lines into a new request table partitioned by load_day.

    Rejected lines are written to a run-stamped quarantine folder. Creating a table that
    already exists fails unless ``overwrite``. The parsed and rejected counts are observed
    on the writes themselves, so counting costs no extra pass.
    """
    from pyspark.sql import Observation

    from tickweb.sources.sinks import save_table

    if not overwrite and spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists; pass overwrite=True to replace it")
    rej_obs, ok_obs = Observation("rejected"), Observation("parsed")
    rejects = one_per_line(reject_lines(lines)).observe(rej_obs, F.count(F.lit(1)).alias("n"))
    write_rejects(rejects, quarantine_dir)
    requests = one_per_line(parse_requests(lines)).observe(ok_obs, F.count(F.lit(1)).alias("n"))
    save_table(requests.select(*TABLE_COLUMNS), table, path=table_path, partition_by=["load_day"],
               overwrite=overwrite)
    return {"parsed": ok_obs.get["n"], "rejected": rej_obs.get["n"]}


def text_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of raw log files in one directory per day: ``load_day`` and ``value``.

    The day is the directory's name, without what stands before an equals sign (``day=20240101``).
    """
    return spark.read.text(f"{folder.rstrip('/')}/*").select(folder_label("_metadata.file_path").alias("load_day"), "value")


def load_text_logs(spark: SparkSession, folder: str, output: str, quarantine_dir: str) -> dict:
    """Load raw log files into a request table partitioned by load_day, one row per valid line.

    Text lines have no id, so equal ones are separate requests. Rejected lines are written unchanged
    to a run-stamped folder. Returns the counts of both.

    The files are read and checked once. Both writes take the checked lines from the executors' disks, where they
    stay until the load ends; a lost part is read from the files again.
    """
    from pyspark import StorageLevel
    from pyspark.sql import Observation

    rejected, parsed = Observation("rejected"), Observation("parsed")
    checked = classify_lines(text_log_lines(spark, folder)).select("load_day", "value", "reason", "ts").persist(StorageLevel.DISK_ONLY)
    try:
        bad = checked.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"))
        write_rejects(bad.observe(rejected, F.count(F.lit(1)).alias("n")), quarantine_dir)
        good = checked.where(F.col("reason").isNull()).select("load_day", *request_columns(F.col("ts")))
        good = good.select(*[c for c in TABLE_COLUMNS if c != "line_id"])
        good.observe(parsed, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").partitionBy("load_day").parquet(output)
    finally:
        checked.unpersist()
    return {"parsed": parsed.get["n"], "rejected": rejected.get["n"]}


TEXT_TABLE = """load_day STRING, ip STRING, ident STRING, auth_user STRING, ts TIMESTAMP_NTZ, time_raw STRING, time_key STRING,
  method STRING, page STRING, protocol STRING, status INT, bytes BIGINT"""


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``load_text_logs``; its load_day stays text."""
    columns = [c.split()[0] for c in TEXT_TABLE.split(",")]
    return spark.read.schema(TEXT_TABLE).parquet(path).select(*columns)


def report_text_logs(spark: SparkSession, folder: str, output: str, quarantine_dir: str) -> DataFrame:
    """Load raw log files into a request table at ``output`` and count hits per day and address in that table, by day."""
    load_text_logs(spark, folder, output, quarantine_dir)
    return daily_ip_hits_counts(spark, read_text_table(spark, output)).orderBy("day", "ip")


def reload_day(spark: SparkSession, lines: DataFrame, table: str, day: str, quarantine_dir: str) -> None:
    """Replace partition ``day`` of the request table with that day's landed lines.

    Only the lines whose load_day is ``day`` are read (the filter reaches the scan), and a
    dynamic-partition overwrite replaces that partition alone; a late line stays in the day
    it was landed. Running it twice leaves the same table.
    """
    day_lines = lines.where(F.col("load_day") == day)
    write_rejects(one_per_line(reject_lines(day_lines)), f"{quarantine_dir.rstrip('/')}/load_day={day}")
    requests = one_per_line(parse_requests(day_lines)).select(*TABLE_COLUMNS)
    # insertInto follows the session's overwrite mode, so dynamic mode is set for this
    # insert only and the caller's setting is restored afterwards.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        requests.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


RELOAD_DAY = "20240115"


def access_log_daily_reload(spark: SparkSession, data_dir: str, day: str = RELOAD_DAY) -> DataFrame:
    """Reload one landing day into a fresh request table and return that partition."""
    from tickweb.session import scratch_path

    base = scratch_path(spark, "request_table")
    name = "requests_" + base.rsplit("/", 1)[-1].replace("-", "_")
    create_request_table(spark, name, f"{base}/table")
    lines = access_lines(spark, data_dir, where=F.col("load_day") == day)
    reload_day(spark, lines, name, day, f"{base}/quarantine")
    return spark.table(name).where(F.col("load_day") == day).select(*schemas.ACCESS_LOG_COLUMNS)


# --- reference SQL (DuckDB) used to check the reports over the same tables ----------------

# Valid requests and rejects of access_lines, in DuckDB's dialect (RE2 full matches).
_ACCESS_CLASSIFIED_DUCKDB = r"""
WITH l AS (SELECT DISTINCT line_id, load_day, value FROM access_lines),
m AS (SELECT *, coalesce(regexp_full_match(value,
        '([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)( "[^"]*" "[^"]*")?'), false) AS shaped
      FROM l),
t AS (SELECT *, CASE WHEN shaped THEN regexp_extract(value, '^[^ ]+ [^ ]+ [^ ]+ \[([^\]]*)\]', 1) END AS time_raw FROM m),
p AS (SELECT *, CASE WHEN regexp_full_match(time_raw, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
        THEN try_strptime(substr(time_raw, 1, 3) || upper(substr(time_raw, 4, 1)) || lower(substr(time_raw, 5, 2))
                          || substr(time_raw, 7, 14), '%d/%b/%Y:%H:%M:%S') END AS ts FROM t),
c AS (SELECT line_id, load_day, value,
        CASE WHEN NOT shaped THEN 'format' WHEN ts IS NULL THEN 'time' END AS reason,
        split_part(value, ' ', 1) AS ip, ts,
        regexp_extract(value, '" ([0-9]{3}) ([0-9]+|-)( "[^"]*" "[^"]*")?$', 1) AS status_txt,
        regexp_extract(value, '" ([0-9]{3}) ([0-9]+|-)( "[^"]*" "[^"]*")?$', 2) AS bytes_txt
      FROM p)
"""

DAILY_IP_HITS_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT strftime(ts, '%Y%m%d') AS day, ip, count(*)::BIGINT AS hits,
       row_number() OVER (ORDER BY strftime(ts, '%Y%m%d'), ip COLLATE "C")::BIGINT AS position
FROM c WHERE reason IS NULL GROUP BY 1, 2
"""

STATUS_HITS_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT CAST(status_txt AS INTEGER) AS status, count(*)::BIGINT AS hits FROM c WHERE reason IS NULL GROUP BY 1
"""

IP_BYTES_TOTAL_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT ip, count(*)::BIGINT AS requests, sum(TRY_CAST(bytes_txt AS BIGINT))::BIGINT AS total_bytes
FROM c WHERE reason IS NULL GROUP BY ip
"""

ACCESS_TOTALS_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_parsed,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS n_rejected,
       sum(TRY_CAST(bytes_txt AS BIGINT)) FILTER (WHERE reason IS NULL)::BIGINT AS total_bytes
FROM c
"""

TOP_IPS_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT row_number() OVER (ORDER BY hits DESC, ip COLLATE "C")::INTEGER AS position, ip, hits
FROM (SELECT ip, count(*)::BIGINT AS hits FROM c WHERE reason IS NULL GROUP BY ip)
QUALIFY position <= 10
"""

ACCESS_LOG_REJECTS_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT line_id, load_day, value AS line, reason FROM c WHERE reason IS NOT NULL
"""

HEAVY_HITTER_IPS_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
, h AS (SELECT ip, count(*)::BIGINT AS hits FROM c WHERE reason IS NULL GROUP BY ip)
SELECT ip, hits AS hits_estimate FROM h WHERE hits >= 0.01 * (SELECT sum(hits) FROM h)
"""

PV_UV_BY_MONTH_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT date_trunc('month', ts)::DATE AS period_start, last_day(date_trunc('month', ts))::DATE AS period_end,
       count(*)::BIGINT AS pv, count(DISTINCT ip)::BIGINT AS uv
FROM c WHERE reason IS NULL AND ts::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY 1, 2
"""

IP_BYTES_TOP3_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT ip, rank::INTEGER AS rank, bytes
FROM (SELECT ip, TRY_CAST(bytes_txt AS BIGINT) AS bytes,
             row_number() OVER (PARTITION BY ip ORDER BY TRY_CAST(bytes_txt AS BIGINT) DESC) AS rank
      FROM c WHERE reason IS NULL AND bytes_txt <> '-')
WHERE rank <= 3
"""

ACCESS_HOURLY_PROFILE_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + """
SELECT hour(ts)::INTEGER AS hour, substr(status_txt, 1, 1) || 'xx' AS status_class, count(*)::BIGINT AS hits
FROM c WHERE reason IS NULL GROUP BY 1, 2
"""

PV_UV_EVERY_PERIOD_DUCKDB_SQL = _ACCESS_CLASSIFIED_DUCKDB + " UNION ALL ".join(f"""
SELECT '{grain}' AS grain, date_trunc('{grain}', ts)::DATE AS period_start, count(*)::BIGINT AS pv, count(DISTINCT ip)::BIGINT AS uv
FROM c WHERE reason IS NULL GROUP BY 2""" for grain in ("day", "month", "year"))

IP_HITS_DUCKDB_SQL = f"SELECT day, ip, hits FROM ({DAILY_IP_HITS_DUCKDB_SQL})"

_VISITS_DUCKDB = _ACCESS_CLASSIFIED_DUCKDB + r"""
, r AS (SELECT line_id, ip, ts, regexp_extract(value, '^[^ ]+ [^ ]+ [^ ]+ \[[^\]]*\] "[^ ]+ ([^ ]+) ', 1) AS page,
               lag(ts) OVER (PARTITION BY ip ORDER BY ts, line_id) AS before FROM c WHERE reason IS NULL),
g AS (SELECT *, sum(CASE WHEN ts - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY ip ORDER BY ts, line_id) AS visit FROM r)
"""

ACCESS_LOG_SESSIONS_DUCKDB_SQL = _VISITS_DUCKDB + """
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS requests, count(DISTINCT page)::BIGINT AS pages,
       date_diff('second', min(ts), max(ts))::BIGINT AS duration_s
FROM g GROUP BY ip, visit
"""

VISIT_PAGE_FLOW_DUCKDB_SQL = _VISITS_DUCKDB + """
SELECT page, next_page, count(*)::BIGINT AS n
FROM (SELECT page, lead(page) OVER (PARTITION BY ip, visit ORDER BY ts, line_id) AS next_page FROM g) GROUP BY ALL
"""
