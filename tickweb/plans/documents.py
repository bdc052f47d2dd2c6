"""Text jobs over document lines: word counts, line frequencies, characters.

Lines are the pieces of ``documents.text`` cut at ``\\n``, ``\\r\\n`` or ``\\r`` (a final
terminator does not start another line). Words are split on the single space with the JVM
rule for empty tokens (see ``tickweb.functions.text``). Everything is exploded and counted
with partially aggregated ``groupBy``s, so no document or word list is held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweb.functions.text import code_points, jvm_split, text_lines
from tickweb.operators.ranking import with_position
from tickweb.sources.tables import read_table


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line: doc_id, line_no (from 1), line."""
    return docs.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("pos0", "line")).select(
        "doc_id", (F.col("pos0") + 1).cast("int").alias("line_no"), "line")


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per space-separated word of every line."""
    w = lines.select(F.explode(jvm_split(F.col("line"), " ")).alias("word"))
    return w if keep_empty else w.where(F.col("word") != "")


def count_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    return words(lines, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(lines_of(spark, data_dir))


def sort_word_counts(counts: DataFrame) -> DataFrame:
    """Counts by falling frequency, then word (binary order = code point order)."""
    ranked = with_position(counts, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("word", "n", "position")


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_word_counts(count_words(lines_of(spark, data_dir)))


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lines_of(spark, data_dir)
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def text_char_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of line lengths in code points (terminators excluded); 0 without lines."""
    lines = lines_of(spark, data_dir)
    return lines.agg(F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("bigint").alias("n_chars"))


def explode_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per code point of every line, with its 1-based position."""
    lines = lines_of(spark, data_dir)
    return lines.select("doc_id", "line_no", F.posexplode(code_points(F.col("line"))).alias("p0", "ch")).select(
        "doc_id", "line_no", (F.col("p0") + 1).cast("int").alias("pos"), "ch")


LENGTH_FUNCTION = "length0"


def register_length0(spark: SparkSession) -> None:
    """Register ``length0(STRING) -> INT``: code points of its argument, null for null.

    It is a SQL function, so Catalyst inlines it into whole-stage code like a built-in.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {LENGTH_FUNCTION}(s STRING) "
              "RETURNS INT RETURN char_length(s)")


def line_length_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    register_length0(spark)
    return lines_of(spark, data_dir).selectExpr("doc_id", "line_no", f"{LENGTH_FUNCTION}(line) AS n")


# --- reference SQL (DuckDB) used to check the reports over the same tables ----------------

_LINES_DUCKDB = r"""
WITH d AS (SELECT doc_id, regexp_replace(text, '(\r\n|\r|\n)$', '') AS body FROM documents
           WHERE text IS NOT NULL AND text <> ''),
l AS (SELECT doc_id, unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS line FROM d)
"""

LINE_FREQUENCY_DUCKDB_SQL = _LINES_DUCKDB + "SELECT line, count(*)::BIGINT AS n FROM l GROUP BY line"

TEXT_CHAR_TOTAL_DUCKDB_SQL = _LINES_DUCKDB + "SELECT coalesce(sum(length(line)), 0)::BIGINT AS n_chars FROM l"

WORD_COUNT_DUCKDB_SQL = _LINES_DUCKDB + """
, w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word
"""

WORD_COUNT_SORTED_DUCKDB_SQL = _LINES_DUCKDB + """
, w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word COLLATE "C")::BIGINT AS position
FROM (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word)
"""

LINE_LENGTH_DUCKDB_SQL = r"""
WITH d AS (SELECT doc_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS arr
           FROM documents WHERE text IS NOT NULL AND text <> '')
SELECT doc_id, i::INTEGER AS line_no, length(arr[i])::INTEGER AS n FROM d, range(1, len(arr) + 1) AS r(i)
"""
