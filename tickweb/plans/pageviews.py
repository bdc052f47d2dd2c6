"""Tracker page views: validation, daily page views (PV) and unique visitors (UV).

A raw line holds seven tab-separated fields: time, page URL, referrer, session id, visitor
id, client address and region. After dropping trailing empty fields a valid line has
exactly seven; the day is the time field up to its first space. A view is identified when
the visitor field is non-blank after trimming, but visitors are compared untrimmed and
case-sensitively. Copies of a line share ``line_id`` and are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweb.functions.text import jvm_split
from tickweb.session import scratch_path
from tickweb.sources.tables import read_table
from tickweb.streaming.stores import MergeStore

N_FIELDS = 7


def validate_views(lines: DataFrame) -> DataFrame:
    """Valid page views (copies not removed): line_id, view_time, day, visitor_id, fields."""
    fields = jvm_split(F.col("value"), "\t")
    parsed = lines.select("line_id", fields.alias("fields")).where(F.size("fields") == N_FIELDS)
    return parsed.select(
        "line_id",
        F.col("fields")[0].alias("view_time"),
        F.substring_index(F.col("fields")[0], " ", 1).alias("day"),
        F.col("fields")[4].alias("visitor_id"),
        "fields",
    )


def page_view_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_view_lines")


def page_view_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid distinct line."""
    return validate_views(page_view_lines(spark, data_dir)).dropDuplicates(["line_id"])


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, day, visitor_id) of valid views with copies removed on the narrow projection."""
    return validate_views(page_view_lines(spark, data_dir)).select("line_id", "day", "visitor_id").distinct()


def identified(views: DataFrame) -> DataFrame:
    return views.where(F.trim(F.col("visitor_id")) != "")


def weekly_retention(views: DataFrame) -> DataFrame:
    """Visitors of each first week (from Monday) who have a view in each later week."""
    real = F.when(F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("day", "yyyy-MM-dd"))
    weeks = identified(views).select("visitor_id", F.trunc(real, "week").alias("week")).where("week IS NOT NULL").distinct()
    first = weeks.groupBy("visitor_id").agg(F.min("week").alias("cohort_week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = weeks.join(first, "visitor_id").groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("visitors"))
    sizes = counts.where("weeks_later = 0").select("cohort_week", F.col("visitors").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "weeks_later", "visitors", "cohort_size")


def visitor_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention(validate_views(page_view_lines(spark, data_dir)))


def daily_pv_counts(views: DataFrame) -> DataFrame:
    return views.groupBy("day").agg(F.count(F.lit(1)).alias("pv"))


def daily_uv_counts(views: DataFrame) -> DataFrame:
    """Exact distinct visitors and identified views per day.

    ``count_distinct`` runs as two aggregations (per day and visitor, then per day), so no
    task holds a day's visitor set.
    """
    return identified(views).groupBy("day").agg(
        F.count_distinct("visitor_id").alias("uv"),
        F.count(F.lit(1)).alias("identified_views"))


def pv_uv(views: DataFrame) -> DataFrame:
    """PV and UV per day in one aggregation; UV is null on a day without identified views."""
    ident = F.when(F.trim(F.col("visitor_id")) != "", F.col("visitor_id"))
    return views.groupBy("day").agg(
        F.count(F.lit(1)).alias("pv"),
        F.nullif(F.count_distinct(ident), F.lit(0)).alias("uv"))


def daily_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_pv_counts(_views(spark, data_dir))


def daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_uv_counts(_views(spark, data_dir))


def pv_uv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv_uv(_views(spark, data_dir))


def daily_uv_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per day with a mergeable HLL sketch.

    Each task builds one sketch per day and the sketches are unioned, so only a few kilobytes
    per day cross the network, and redelivered lines need no deduplication (a copy adds the
    same visitor again). With ``lg_config_k=14`` the relative standard error is about 0.8%;
    below a few hundred visitors the sketch is still in its exact list mode.
    """
    views = identified(validate_views(page_view_lines(spark, data_dir)))
    return (views.groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_config_k)).alias("uv_estimate")))


# --- visitors of the last days ------------------------------------------------------------

LG_BUCKETS = 16   # standard error about 0.4%
REACH_SCHEMA = T.StructType().add("day", T.DateType()).add("visitors", T.BinaryType())


def merge_visitors(parts: DataFrame) -> DataFrame:
    own = [F.max("batch").alias("batch")] if "batch" in parts.columns else []
    return parts.groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors"), *own)


def visitor_store(root: str) -> MergeStore:
    """One sketch of visitors per day. Adding lines twice changes nothing, and late ones are merged into their day."""
    return MergeStore(root, merge_visitors, REACH_SCHEMA)


def visitors_per_day(lines: DataFrame) -> DataFrame:
    """A sketch of the identified visitors of each real date, empty if there are only others."""
    real = F.when(F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("day", "yyyy-MM-dd"))
    views = validate_views(lines).select(real.alias("day"), F.when(F.trim("visitor_id") != "", F.col("visitor_id")).alias("visitor"))
    return views.where("day IS NOT NULL").groupBy("day").agg(F.hll_sketch_agg("visitor", LG_BUCKETS).alias("visitors"))


def rolling_reach(days: DataFrame) -> DataFrame:
    """Estimated different visitors of the last 7 and 30 calendar days, for each day stored.

    There is one row per day, so the window over all of them is as short as the calendar.
    """
    def last(n: int) -> Column:
        window = Window.orderBy(F.unix_date("day")).rangeBetween(1 - n, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("visitors").over(window))

    return days.select("day", last(7).alias("uv_7d"), last(30).alias("uv_30d"))


def visitor_reach_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    store = visitor_store(scratch_path(spark, "visitors_per_day"))
    store.write_batch(visitors_per_day(page_view_lines(spark, data_dir)), 0)
    return rolling_reach(store.read(spark))


# --- reference SQL (DuckDB) used to check the reports over the same tables ----------------

_VIEWS_DUCKDB = """
WITH l AS (SELECT DISTINCT line_id, value FROM page_view_lines),
f AS (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS fields FROM l),
v AS (SELECT line_id, fields[1] AS view_time, split_part(fields[1], ' ', 1) AS day, fields[5] AS visitor_id
      FROM f WHERE len(fields) = 7)
"""

DAILY_PV_DUCKDB_SQL = _VIEWS_DUCKDB + "SELECT day, count(*)::BIGINT AS pv FROM v GROUP BY day"

DAILY_UV_DUCKDB_SQL = _VIEWS_DUCKDB + """
SELECT day, count(DISTINCT visitor_id)::BIGINT AS uv, count(*)::BIGINT AS identified_views
FROM v WHERE trim(visitor_id) <> '' GROUP BY day
"""

PV_UV_REPORT_DUCKDB_SQL = _VIEWS_DUCKDB + """
SELECT day, count(*)::BIGINT AS pv,
       nullif(count(DISTINCT CASE WHEN trim(visitor_id) <> '' THEN visitor_id END), 0)::BIGINT AS uv
FROM v GROUP BY day
"""

PAGE_VIEW_VALIDATE_DUCKDB_SQL = _VIEWS_DUCKDB + """
SELECT v.line_id, view_time, day, visitor_id, fields FROM v JOIN f USING (line_id)
"""

VISITOR_WEEKLY_RETENTION_DUCKDB_SQL = _VIEWS_DUCKDB + """
, w AS (SELECT DISTINCT visitor_id, date_trunc('week', TRY_CAST(day AS DATE))::DATE AS week FROM v
        WHERE trim(visitor_id) <> '' AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL),
o AS (SELECT *, min(week) OVER (PARTITION BY visitor_id) AS cohort_week FROM w)
SELECT cohort_week, ((week - cohort_week) / 7)::INTEGER AS weeks_later, count(*)::BIGINT AS visitors,
       max(count(*)) OVER (PARTITION BY cohort_week)::BIGINT AS cohort_size
FROM o GROUP BY cohort_week, week
"""

# Exact, where the report estimates.
VISITOR_REACH_DUCKDB_SQL = _VIEWS_DUCKDB + """
, d AS (SELECT TRY_CAST(day AS DATE) AS day, CASE WHEN trim(visitor_id) <> '' THEN visitor_id END AS visitor FROM v
        WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL),
u AS (SELECT DISTINCT day, visitor FROM d)
SELECT t.day, count(DISTINCT CASE WHEN u.day > t.day - 7 THEN u.visitor END)::BIGINT AS uv_7d, count(DISTINCT u.visitor)::BIGINT AS uv_30d
FROM (SELECT DISTINCT day FROM u) t JOIN u ON u.day > t.day - 30 AND u.day <= t.day GROUP BY t.day
"""
