"""Command-line entry points for the production jobs: ``python -m tickweb.cli <job> ...``.

Every job takes its input and output locations as arguments; nothing is hard-coded. Run
under ``spark-submit`` on a cluster (the master comes from the submit command) or locally
with ``--master local[*]``.
"""

from __future__ import annotations

import argparse
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweb import schemas
from tickweb.session import build_session, run_stamp


def _read_lines(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported input format {fmt!r}")


def _export(df: DataFrame, a, mode: str) -> None:
    """Write to the relational table named by the job's arguments, if they name one."""
    from tickweb.sources.sinks import export_jdbc

    if a.jdbc_url:
        login = {"driver": a.jdbc_driver, "user": a.jdbc_user, "password": a.jdbc_password}
        export_jdbc(df, a.jdbc_url, a.jdbc_table, mode=mode, properties={k: v for k, v in login.items() if v})


def load_access_log(spark, a) -> dict:
    from tickweb.plans import weblogs

    lines = _read_lines(spark, a.input, "parquet", schemas.ACCESS_LINES)
    return weblogs.load_access_log(spark, lines, a.table, a.table_path, a.quarantine, overwrite=a.overwrite)


def load_text_logs(spark, a) -> dict:
    """Raw log files, one directory per day."""
    from tickweb.plans import weblogs

    return weblogs.load_text_logs(spark, a.input, a.output, a.quarantine)


def report_text_logs(spark, a) -> dict:
    """Load raw log files into a request table, and export the hits per day and address of that table."""
    from tickweb.plans import weblogs

    counts = weblogs.load_text_logs(spark, a.input, a.table_path, a.quarantine)
    return counts | export_daily_ip_hits(spark, a)


def reload_access_day(spark, a) -> dict:
    from tickweb.plans import weblogs

    lines = _read_lines(spark, a.input, "parquet", schemas.ACCESS_LINES)
    weblogs.create_request_table(spark, a.table, a.table_path)
    weblogs.reload_day(spark, lines, a.table, a.day, a.quarantine)
    return {"day": a.day}


def export_daily_ip_hits(spark, a) -> dict:
    from tickweb.operators.ranking import with_position
    from tickweb.plans import weblogs

    table = spark.read.parquet(a.table_path) if a.table_path else spark.table(a.table)
    report = with_position(weblogs.daily_ip_hits_counts(spark, table), ["day", "ip"])
    _export(report, a, mode="overwrite")
    if a.output:
        report.write.mode("errorifexists").parquet(a.output)
    return {"exported": True}


def wide_cells(spark, a) -> dict:
    """Recreate the keyed cell table from the request table or raw lines."""
    from tickweb.plans import weblogs

    lines = _read_lines(spark, a.input, "parquet", schemas.ACCESS_LINES)
    weblogs.wide_cells(weblogs.parse_requests(lines)).write.mode("overwrite").parquet(a.output)
    return {"output": a.output}


def mark_fetched(spark, a) -> dict:
    """Write a new registry snapshot with answered symbols marked fetched."""
    from tickweb.plans import symbols

    if a.output.rstrip("/") == a.registry.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the registry being read")
    registry = spark.read.schema(schemas.SYMBOL_REGISTRY).parquet(a.registry)
    replies = spark.read.schema(schemas.HISTORY_REPLIES).parquet(a.replies).select("code", "body")
    symbols.mark_fetched(registry, replies).write.mode("errorifexists").parquet(a.output)
    return {"output": a.output}


def history_to_bars(spark, a) -> dict:
    from tickweb.plans import history
    from tickweb.sources.sinks import read_json_store

    replies = spark.read.schema(schemas.HISTORY_REPLIES).parquet(a.input)
    parsed = history.parse_replies(replies)
    history.quarantine(parsed).write.mode("errorifexists").json(f"{a.quarantine.rstrip('/')}/run={run_stamp()}")
    landed = history.latest_per_day(history.typed_bars(history.bar_elements(parsed)))
    store_schema = T.StructType([*schemas.BAR.fields, T.StructField("fetched_at", T.TimestampNTZType()),
                                 T.StructField("reply_id", T.LongType()), T.StructField("bar_index", T.IntegerType())])
    merged = history.merge_bars(read_json_store(spark, a.existing, store_schema), landed) if a.existing else landed
    merged.write.mode("errorifexists").json(a.output)
    return {"output": a.output}


def listing_to_registry(spark, a) -> dict:
    from tickweb.plans import symbols

    pages = spark.read.schema(schemas.LISTING_PAGES).parquet(a.pages)
    registry = spark.read.schema(schemas.SYMBOL_REGISTRY).parquet(a.registry)
    if a.output.rstrip("/") == a.registry.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the registry being read")
    inserted = symbols.new_registry_rows(pages, registry)
    registry.select(*symbols.REGISTRY_COLUMNS).unionByName(inserted).write.mode("errorifexists").parquet(a.output)
    _export(inserted, a, mode="append")
    return {"output": a.output}


def clean_scores(spark, a) -> dict:
    """Score sheets as text files: one file per class exam, read whole, the file name as class."""
    from tickweb.plans import scores

    sheets = (spark.read.text(a.input, wholetext=True).withColumn("file", F.input_file_name())
              .withColumn("sheet_id", F.xxhash64("file")).withColumn("class_name", F.regexp_extract("file", r"([^/]+?)(\.[^./]*)?$", 1)))
    lines = sheets.select("sheet_id", "class_name", F.posexplode(F.split("value", r"\r\n|\n|\r")).alias("pos", "line")).select(
        "sheet_id", "class_name", (F.col("pos") + 1).alias("line_no"), F.col("line").alias("value"))
    scores.clean_sheet_lines(lines).write.mode("errorifexists").parquet(a.output)
    return {"output": a.output}


def recheck_scores(spark, a) -> dict:
    """Totals and class ranks of score sheets, one directory per sheet, checked against the subject scores."""
    from tickweb.plans import scores

    scores.recheck_sheets(scores.read_sheets(spark, a.input)).write.mode("errorifexists").parquet(a.output)
    return {"output": a.output}


def word_count(spark, a) -> dict:
    """Sorted word counts of text files, written as ``word<TAB>n`` lines."""
    from tickweb.plans import documents

    lines = spark.read.text(a.input).withColumnRenamed("value", "line")
    ranked = documents.sort_word_counts(documents.count_words(lines))
    (ranked.orderBy("position").select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
     .write.mode("errorifexists").text(a.output))
    return {"output": a.output}


def pv_uv(spark, a) -> dict:
    """Daily PV/UV from raw tracker text files (each raw line is one view)."""
    from tickweb.plans import pageviews

    lines = spark.read.text(a.input).withColumn("line_id", F.monotonically_increasing_id())
    views = pageviews.validate_views(lines).select("line_id", "day", "visitor_id")
    pageviews.pv_uv(views).write.mode("errorifexists").parquet(a.output)
    return {"output": a.output}


def quote_stream(spark, a) -> dict:
    from tickweb.plans.messages import QUOTE_TOPIC
    from tickweb.streaming import jobs
    from tickweb.streaming.sources import stream_broker, stream_files

    if a.broker:
        messages = stream_broker(spark, a.broker, [QUOTE_TOPIC], starting="earliest")
    else:
        messages = stream_files(spark, a.input, schemas.MESSAGES).where(F.col("topic") == QUOTE_TOPIC)
    return follow(a, jobs.run_quote_stream(messages, a.output, a.checkpoint, trigger=a.trigger or None))


def follow(a, *queries) -> dict:
    """Wait for streams; without a trigger they end when the input at hand is done."""
    from tickweb.streaming import jobs

    try:
        jobs.finish(*queries)
    except KeyboardInterrupt:
        jobs.stop(*queries)
    return {"output": a.output}


def bar_stream(spark, a) -> dict:
    """One current row per symbol and day from the bar topic, or from landed message files."""
    from tickweb.plans.messages import BAR_TOPIC
    from tickweb.streaming import jobs
    from tickweb.streaming.sources import stream_broker, stream_files

    messages = (stream_broker(spark, a.broker, [BAR_TOPIC]) if a.broker
                else stream_files(spark, a.input, schemas.MESSAGES).where(F.col("topic") == BAR_TOPIC))
    return follow(a, jobs.run_bar_upsert(messages, a.output, a.checkpoint, trigger=a.trigger or None))


def word_stream(spark, a) -> dict:
    """Word counts of each micro-batch of landing text files, or of lines sent by a socket (``host:port``)."""
    from tickweb.streaming import jobs
    from tickweb.streaming.sources import stream_socket_lines, stream_text_lines

    if a.socket:
        host, port = a.socket.rsplit(":", 1)
        lines = stream_socket_lines(spark, host, int(port))
    else:
        lines = stream_text_lines(spark, a.input)
    return follow(a, jobs.run_batch_word_count(lines, a.output, a.checkpoint, trigger=a.trigger or None))


def publish_bars(spark, a) -> dict:
    """Stored bars as keyed JSON messages, to the broker or to files with its schema."""
    from tickweb.plans import history
    from tickweb.sources.sinks import read_json_store

    messages = history.bars_as_messages(read_json_store(spark, a.input, schemas.BAR))
    if a.broker:
        messages.write.format("kafka").option("kafka.bootstrap.servers", a.broker).save()
    else:
        messages.write.mode("errorifexists").parquet(a.output)
    return {"output": a.broker or a.output}


JOBS = {
    "load-access-log": load_access_log,
    "load-text-logs": load_text_logs,
    "report-text-logs": report_text_logs,
    "reload-access-day": reload_access_day,
    "export-daily-ip-hits": export_daily_ip_hits,
    "wide-cells": wide_cells,
    "mark-fetched": mark_fetched,
    "history-to-bars": history_to_bars,
    "listing-to-registry": listing_to_registry,
    "clean-scores": clean_scores,
    "recheck-scores": recheck_scores,
    "word-count": word_count,
    "pv-uv": pv_uv,
    "quote-stream": quote_stream,
    "bar-stream": bar_stream,
    "word-stream": word_stream,
    "publish-bars": publish_bars,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tickweb")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, *args):
        s = sub.add_parser(name)
        for flag, kw in args:
            s.add_argument(flag, **kw)
        return s

    req = {"required": True}
    jdbc = (("--jdbc-url", {}), ("--jdbc-table", {}), ("--jdbc-driver", {"help": "class name of the database driver"}), ("--jdbc-user", {}),
            ("--jdbc-password", {"default": os.environ.get("JDBC_PASSWORD"), "help": "default: the environment variable JDBC_PASSWORD"}))
    job("load-access-log", ("--input", req), ("--table", req), ("--table-path", req), ("--quarantine", req),
        ("--overwrite", {"action": "store_true"}))
    job("reload-access-day", ("--input", req), ("--table", req), ("--table-path", req), ("--day", req),
        ("--quarantine", req))
    job("export-daily-ip-hits", ("--table", {}), ("--table-path", {}), ("--output", {}), *jdbc)
    job("report-text-logs", ("--input", req), ("--table-path", req), ("--quarantine", req), ("--output", {}), *jdbc)
    job("wide-cells", ("--input", req), ("--output", req))
    job("mark-fetched", ("--registry", req), ("--replies", req), ("--output", req))
    job("history-to-bars", ("--input", req), ("--output", req), ("--quarantine", req), ("--existing", {}))
    job("listing-to-registry", ("--pages", req), ("--registry", req), ("--output", req), *jdbc)
    job("clean-scores", ("--input", req), ("--output", req))
    job("recheck-scores", ("--input", req), ("--output", req))
    job("word-count", ("--input", req), ("--output", req))
    job("pv-uv", ("--input", req), ("--output", req))
    job("load-text-logs", ("--input", req), ("--output", req), ("--quarantine", req))
    for name, source in (("quote-stream", "--broker"), ("bar-stream", "--broker"), ("word-stream", "--socket")):
        job(name, ("--input", {}), (source, {}), ("--output", req), ("--checkpoint", req),
            ("--trigger", {"default": "10 seconds", "help": "processing interval; empty: read what is there and stop"}))
    job("publish-bars", ("--input", req), ("--broker", {}), ("--output", {}))
    return p


def main(argv: list[str] | None = None) -> None:
    a = parser().parse_args(argv)
    spark = build_session(a.master, app=f"tickweb-{a.job}")
    print(json.dumps(JOBS[a.job](spark, a), default=str))


if __name__ == "__main__":
    main()
