"""Exam score sheets: cleaning raw tab-separated lines and the class and subject reports.

A sheet is one class's exam. Its first line is a header starting with the word 考号; rows
hold exam number, name, Chinese, maths, English, total, class rank and rank change (the
last may be missing). Rows that start with a space were indented by hand and have stray
spaces, which are all removed. Scores that are not integers (absent marks) become null,
and the written total is kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweb import schemas
from tickweb.functions.numbers import int_text
from tickweb.functions.text import folder_label, jvm_split
from tickweb.operators.ranking import smallest_n_list, top_n_per_group, with_position
from tickweb.sources.readers import scan_delimited
from tickweb.sources.tables import read_table

HEADER_WORD = "考号"
SUBJECTS = ["chinese", "math", "english"]


def _typed(rows: DataFrame) -> DataFrame:
    f = jvm_split(F.col("line"), "\t")
    split = rows.select("sheet_id", "line_no", "class_name", f.alias("f")).where(F.size("f").isin(7, 8))

    def g(i: int):
        return F.get(F.col("f"), i)

    return split.select(
        "sheet_id", "line_no", "class_name",
        int_text(g(0)).alias("exam_no"), g(1).alias("name"),
        int_text(g(2)).alias("chinese"), int_text(g(3)).alias("math"), int_text(g(4)).alias("english"),
        int_text(g(5)).alias("total"), int_text(g(6)).alias("class_rank"), g(7).alias("rank_change"),
    )


def clean_sheet_lines(lines: DataFrame) -> DataFrame:
    """Typed score rows from raw lines: headers skipped, indented rows repaired.

    Untouched and repaired rows are typed separately and unioned, mirroring how the sheets
    are fixed by hand; repeated lines are all kept.
    """
    body = lines.where(~F.col("value").startswith(HEADER_WORD))
    untouched = body.where(~F.col("value").startswith(" ")).withColumn("line", F.col("value"))
    repaired = body.where(F.col("value").startswith(" ")).withColumn("line", F.replace("value", F.lit(" "), F.lit("")))
    return _typed(untouched).unionByName(_typed(repaired)).select(*schemas.SCORE_COLUMNS)


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lines")


def score_sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sheet_lines(score_lines(spark, data_dir))


def _asc(*names: str):
    return [F.col(n).asc_nulls_last() for n in names]


def score_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows ascending by total, then maths (nulls last), numbered 1..n."""
    rows = score_sheet_clean(spark, data_dir).select("sheet_id", "line_no", "exam_no", "name", "total", "math")
    ranked = with_position(rows, _asc("total", "math", "exam_no", "sheet_id", "line_no"))
    return ranked.select("position", "sheet_id", "line_no", "exam_no", "name", "total", "math")


def score_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows numerically by maths then English (nulls last), numbered 1..n."""
    rows = score_sheet_clean(spark, data_dir).select("sheet_id", "line_no", "math", "english")
    ranked = with_position(rows, _asc("math", "english", "sheet_id", "line_no"))
    return ranked.select("position", "sheet_id", "line_no", "math", "english")


def subject_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best rows in each subject, as numbers.

    Three subjects means three huge groups, so the ranking is salted by row.
    """
    rows = score_sheet_clean(spark, data_dir)
    long = rows.select("sheet_id", "line_no", "exam_no", "name",
                       F.inline(F.array(*[F.struct(F.lit(s).alias("subject"), F.col(s).alias("score"))
                                          for s in SUBJECTS])))
    long = long.where(F.col("score").isNotNull())
    order = [F.col("score").desc()] + _asc("exam_no", "sheet_id", "line_no")
    top = top_n_per_group(long, ["subject"], order, k, salt_by=["sheet_id", "line_no"])
    return top.select("subject", "rank", "sheet_id", "line_no", "exam_no", "name", "score")


def class_top3(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three largest totals per class, salted so one merged class is ranked by many tasks."""
    rows = score_sheet_clean(spark, data_dir).where(F.col("total").isNotNull())
    top = top_n_per_group(rows, ["class_name"], [F.col("total").desc()] + _asc("sheet_id", "line_no"), n,
                          salt_by=["sheet_id", "line_no"])
    return top.select("class_name", "rank", "total")


def class_bottom3(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    rows = score_sheet_clean(spark, data_dir)
    return smallest_n_list(rows, ["class_name"], "total", n, "totals", salt_by=["sheet_id", "line_no"])


def class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-null names per class, sorted by code point (UTF-8 byte order)."""
    rows = score_sheet_clean(spark, data_dir)
    return rows.groupBy("class_name").agg(F.sort_array(F.collect_list("name")).alias("members"))


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = score_sheet_clean(spark, data_dir)
    return rows.groupBy("class_name").agg(F.count(F.lit(1)).alias("n"))


def class_total_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = score_sheet_clean(spark, data_dir)
    return rows.groupBy("class_name").agg(F.sum("total").cast("bigint").alias("total_sum"))


# --- score sheets as delimited files ------------------------------------------------------

SHEET_FIELDS = schemas.SCORE_COLUMNS[3:]


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of tab-delimited sheets in one directory each, which names the sheet (``7`` or ``sheet_id=7``)."""
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*SHEET_FIELDS, "line"]])
    sheet = folder_label("_metadata.file_path").try_cast("bigint")
    rows = (scan_delimited(spark, f"{folder.rstrip('/')}/*", text, rest="line").withColumn("sheet_id", sheet)
            .where(~F.coalesce(F.col(SHEET_FIELDS[0]).startswith(HEADER_WORD), F.lit(False))))
    indented = F.coalesce(F.col(SHEET_FIELDS[0]).startswith(" "), F.lit(False))
    repaired = lambda c: F.when(indented, F.replace(c, F.lit(" "), F.lit(""))).otherwise(F.col(c))
    fixed = rows.select("sheet_id", *[repaired(c).alias(c) for c in text.names])
    # A line with fewer or more fields than the schema comes whole too; only what stands in it after the eighth field is of interest.
    fits = (F.coalesce(F.col(SHEET_FIELDS[-2]), F.col(SHEET_FIELDS[-1]), F.lit("")) != "") & ~F.coalesce(F.col("line"), F.lit("")).rlike(r"\A([^\t]*\t){8}\t*[^\t]")
    typed = [F.col(c) if c in ("name", "rank_change") else int_text(F.col(c)).alias(c) for c in SHEET_FIELDS]
    return fixed.where(fits).select("sheet_id", *typed)


def recheck_sheets(rows: DataFrame) -> DataFrame:
    """Every different row of a sheet, with whether its written total and class rank agree with the three subject scores.

    Equal points may share a rank or split it. Rows without a sum are ranked by their written total. A sheet is ranked by
    its different points, which stay few however many rows it has.
    """
    own = rows.distinct().withColumn("total_sum", sum((F.col(s).cast("bigint") for s in SUBJECTS[1:]), F.col(SUBJECTS[0]).cast("bigint")))
    own = own.withColumn("points", F.coalesce("total_sum", F.col("total").cast("bigint")))
    as_many = F.sum("n").over(Window.partitionBy("sheet_id").orderBy(F.desc("points")))
    # Rows without points come last, so they take no place from others. Filtering them out here would make Spark read the files once more for it.
    places = (own.groupBy("sheet_id", "points").agg(F.count("*").alias("n"))
              .withColumn("as_many", as_many).withColumn("more", F.col("as_many") - F.col("n")))
    ranked = own.join(places.withColumnsRenamed({"sheet_id": "s", "points": "p"}), F.col("sheet_id").eqNullSafe(F.col("s")) & (F.col("points") == F.col("p")), "left")
    return ranked.select("sheet_id", "exam_no", "name", "total", "total_sum", (F.col("total") == F.col("total_sum")).alias("total_ok"), "class_rank",
                         ((F.col("class_rank") > F.col("more")) & (F.col("class_rank") <= F.col("as_many"))).alias("rank_ok"))


# --- reference SQL (DuckDB) used to check the reports over the same tables ----------------

CLEAN_ROWS_DUCKDB = """
WITH b AS (SELECT sheet_id, line_no, class_name,
                  CASE WHEN starts_with(value, ' ') THEN replace(value, ' ', '') ELSE value END AS line
           FROM score_lines WHERE NOT starts_with(value, '考号')),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM b),
r AS (SELECT sheet_id, line_no, class_name,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS exam_no,
             f[2] AS name,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS chinese,
             CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS math,
             CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS english,
             CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS total,
             CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS class_rank,
             CASE WHEN len(f) = 8 THEN f[8] END AS rank_change
      FROM f WHERE len(f) IN (7, 8))
"""

SCORE_SHEET_CLEAN_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + """
SELECT sheet_id, line_no, class_name, exam_no, name, chinese, math, english, total, class_rank, rank_change FROM r
"""

CLASS_SIZES_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + "SELECT class_name, count(*)::BIGINT AS n FROM r GROUP BY class_name"

CLASS_TOTAL_SUMS_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + (
    "SELECT class_name, sum(total)::BIGINT AS total_sum FROM r GROUP BY class_name")

SCORE_ORDER_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + """
SELECT row_number() OVER (ORDER BY total NULLS LAST, math NULLS LAST, exam_no NULLS LAST, sheet_id, line_no)::BIGINT
         AS position, sheet_id, line_no, exam_no, name, total, math
FROM r
"""

SCORE_SECONDARY_SORT_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + """
SELECT row_number() OVER (ORDER BY math NULLS LAST, english NULLS LAST, sheet_id, line_no)::BIGINT AS position,
       sheet_id, line_no, math, english
FROM r
"""

SUBJECT_TOP_K_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + """
, u AS (SELECT sheet_id, line_no, exam_no, name, 'chinese' AS subject, chinese AS score FROM r
        UNION ALL SELECT sheet_id, line_no, exam_no, name, 'math', math FROM r
        UNION ALL SELECT sheet_id, line_no, exam_no, name, 'english', english FROM r)
SELECT subject, rank::INTEGER AS rank, sheet_id, line_no, exam_no, name, score
FROM (SELECT *, row_number() OVER (PARTITION BY subject
                                   ORDER BY score DESC, exam_no NULLS LAST, sheet_id, line_no) AS rank
      FROM u WHERE score IS NOT NULL)
WHERE rank <= 5
"""

CLASS_TOP3_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + """
SELECT class_name, rank::INTEGER AS rank, total
FROM (SELECT class_name, total, row_number() OVER (PARTITION BY class_name ORDER BY total DESC) AS rank
      FROM r WHERE total IS NOT NULL)
WHERE rank <= 3
"""

CLASS_BOTTOM3_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + """
SELECT class_name, list_sort(list(total))[1:3] AS totals FROM r WHERE total IS NOT NULL GROUP BY class_name
"""

CLASS_MEMBERS_DUCKDB_SQL = CLEAN_ROWS_DUCKDB + """
SELECT class_name, coalesce(list_sort(list(name COLLATE "C") FILTER (WHERE name IS NOT NULL)), []) AS members
FROM r GROUP BY class_name
"""
