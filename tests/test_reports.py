"""Reports whose rules reference SQL doesn't cover, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
from contextlib import redirect_stdout
from decimal import Decimal

from pyspark.sql import functions as F

from tickweb import cli, schemas
from tickweb.plans import history, messages, scores, symbols, weblogs
from tickweb.sources.readers import scan_jdbc
from tickweb.sources.sinks import publish_messages

DAY = dt.date(2024, 1, 2)
DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def plan_of(df) -> str:
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain("extended")
    return text.getvalue()


def bar(code, day, close, volume=1):
    return (code, day, Decimal(1), close, None, None, None, None, volume, None, None)


def test_raw_log_files_become_a_relational_report(spark, tmp_dir):
    line = '10.0.0.{} - - [0{}/Jan/2024:01:00:00 +0800] "GET / HTTP/1.1" 200 1'
    for day, lines in (("20240102", [line.format(1, 2)] * 2 + ["junk"]), ("20240103", [line.format(1, 2), line.format(2, 3)])):
        os.makedirs(f"{tmp_dir}/in/{day}")
        with open(f"{tmp_dir}/in/{day}/a.log", "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    url = "jdbc:derby:memory:hits_report;create=true"
    cli.main(["report-text-logs", "--input", f"{tmp_dir}/in", "--table-path", f"{tmp_dir}/table", "--quarantine", f"{tmp_dir}/bad",
              "--jdbc-url", url, "--jdbc-table", "hits", "--jdbc-driver", DERBY, "--jdbc-user", "report", "--jdbc-password", "made-up"])
    found = scan_jdbc(spark, url, "report.hits", {"driver": DERBY}).orderBy("position").collect()
    assert [(r.day, r.ip, r.hits) for r in found] == [("20240102", "10.0.0.1", 3), ("20240103", "10.0.0.2", 1)]
    assert [r.value for r in spark.read.text(f"{tmp_dir}/bad").collect()] == ["junk"]


def test_text_logs_are_read_once_for_table_and_rejects(spark, tmp_dir, monkeypatch):
    lines = ['::1 - - [02/JAN/2024:23:59:59 +0800] "GET /a HTTP/1.1" 404 -', '::1 - - [31/Feb/2024:00:00:00 +0800] "GET /b HTTP/1.1" 200 1',
             '::1 - bob [02/Jan/2024:00:00:00 +0800] "GET /c HTTP/1.1" 200 99 "-" "agent"', "", "junk ] line"]
    os.makedirs(f"{tmp_dir}/in/day=20240102")
    with open(f"{tmp_dir}/in/day=20240102/a.log", "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    read, text_log_lines = spark.sparkContext.accumulator(0), weblogs.text_log_lines

    def count(value):
        read.add(1)
        return value

    counted = F.udf(count, "string").asNondeterministic()
    monkeypatch.setattr(weblogs, "text_log_lines", lambda *a: text_log_lines(*a).withColumn("value", counted("value")))
    assert weblogs.load_text_logs(spark, f"{tmp_dir}/in", f"{tmp_dir}/table", f"{tmp_dir}/bad") == {"parsed": 2, "rejected": 3}
    assert read.value == len(lines)
    assert sorted(r.value for r in spark.read.text(f"{tmp_dir}/bad/*").collect()) == sorted([lines[1], *lines[3:]])
    found = {r.page: tuple(r)[:7] + tuple(r)[9:] for r in weblogs.read_text_table(spark, f"{tmp_dir}/table").collect()}
    assert found == {
        "/a": ("20240102", "::1", "-", "-", dt.datetime(2024, 1, 2, 23, 59, 59), "02/JAN/2024:23:59:59 +0800", "20240102235959", "HTTP/1.1", 404, None),
        "/c": ("20240102", "::1", "-", "bob", dt.datetime(2024, 1, 2), "02/Jan/2024:00:00:00 +0800", "20240102000000", "HTTP/1.1", 200, 99)}


def test_the_day_of_a_log_file_is_not_searched_by_pattern(spark, tmp_dir):
    for folder in ("20240102", "day=20240103", "day="):
        os.makedirs(f"{tmp_dir}/{folder}")
        with open(f"{tmp_dir}/{folder}/a.log", "w", encoding="utf-8") as f:
            f.write(folder)
    lines = weblogs.text_log_lines(spark, tmp_dir)
    assert {(r.load_day, r.value) for r in lines.collect()} == {("20240102", "20240102"), ("20240103", "day=20240103"), ("", "day=")}
    assert "regexp" not in plan_of(lines).lower()


def test_a_reply_is_parsed_once_for_its_bars(spark):
    replies = spark.createDataFrame([], schemas.HISTORY_REPLIES)
    physical = plan_of(history.replies_to_bars(replies)).split("== Physical Plan ==")[1]
    assert physical.lower().count("parse_json") + physical.count("parseJson") == 1


def test_a_lookup_reads_one_symbol_of_the_store(spark, data_root):
    plan = plan_of(history.bar_lookup_json(spark, os.path.join(data_root, "sf0.001"), "000001"))
    assert "= 000001)]" in plan.split("PartitionFilters:")[1].split("\n")[0]


def test_bars_are_published_as_json_with_their_partition(spark, tmp_dir):
    bars = spark.createDataFrame([bar("000004", DAY, Decimal("2.5")), bar("x", DAY, None)], schemas.BAR)
    sent = publish_messages(spark, history.bars_as_messages(bars), f"{tmp_dir}/m", fmt="parquet")
    rows = {r.key: r for r in sent.collect()}
    assert (rows["000004"].topic, rows["000004"].partition, rows["x"].partition) == ("stock_bars", 1, None)
    assert json.loads(rows["000004"].value) == {"code": "000004", "trade_date": "2024-01-02", "open": 1.0, "close": 2.5, "volume": 1}


def test_both_routes_of_bars_are_compared(spark):
    later = DAY + dt.timedelta(1)
    ours = spark.createDataFrame([bar("1", DAY, Decimal(1)), bar("2", DAY, Decimal(1)), bar("3", DAY, None)], schemas.BAR)
    theirs = spark.createDataFrame([bar("1", DAY, Decimal(1)), bar("2", DAY, None, 5), bar("3", later, None)], schemas.BAR)
    found = {(r.code, r.trade_date): (r.status, r.differences) for r in history.reconcile(ours, theirs).collect()}
    assert found == {("1", DAY): ("same", []), ("2", DAY): ("differs", ["close", "volume"]), ("3", DAY): ("history_only", None),
                     ("3", later): ("stream_only", None)}


def page(number, day, *items):
    shown = "".join(f'<li><a target="_blank" href="http://quotes.example.test/{e}{c}.html">{n}({c})</a></li>' for e, c, n in items)
    return (number, dt.datetime(2024, 1, day, 9), bytearray(f"<ul>{shown}</ul>".encode("gb2312")))


def test_listings_have_a_history_and_bars_take_the_name_of_their_day(spark):
    first, second = ("sh", "600001", "甲"), ("sz", "000001", "乙")
    pages = spark.createDataFrame([page(1, 1, first, second), page(2, 3, ("sh", "600001", "丙"), second), page(3, 4), page(4, 5, second),
                                   page(5, 7, first, second)], schemas.LISTING_PAGES)
    listings = symbols.listing_history(pages)
    found = {(r.name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in listings.collect()}
    assert found == {("甲", 1, 3), ("丙", 3, 5), ("甲", 7, None), ("乙", 1, None)}
    days = [dt.date(2023, 12, 31), *(dt.date(2024, 1, d) for d in (1, 2, 3, 5, 8))]
    bars = spark.createDataFrame([bar("600001", d, None) for d in days], schemas.BAR)
    names = {r.trade_date: r.name for r in history.attach_listing(bars, listings).collect()}
    assert [names[d] for d in days] == [None, "甲", "甲", "丙", None, "甲"]


def test_every_reject_belongs_to_one_template(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    templates = weblogs.access_reject_templates(spark, data_dir).collect()
    assert sum(r.n for r in templates) == weblogs.rejected_lines(spark, data_dir).count()
    lines = [f'10.0.0.{i} - - [31/Feb/2024:01:00:0{i % 10}] "GET /{"abc"[i % 3] * i} HTTP/1.1" 200 {i}' for i in range(1, 40)] + [None, ""]
    found = {r.template: r.n for r in weblogs.line_templates(spark.createDataFrame([(v,) for v in lines], "value string")).collect()}
    assert found == {'0.0.0.0 - - [0/Mon/0:0:0:0] "GET <*> HTTP/0.0" 0 0': 39, "": 2}
    assert weblogs.line_templates(spark.createDataFrame([], "value string")).count() == 0


def test_score_files_are_checked_against_their_sums(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in/7")
    rows = ["考号\t姓名", "1\ta\t50\t50\t50\t150\t1\t0", "2\tb\t50\t50\t40\t141\t3\t0", "2\tb\t50\t50\t40\t141\t3\t0", " 3\tc \t40\t50\t50\t140\t2\t",
            "4\td\tabsent\t50\t50\t100\t4", "5\te\t1\t1\t1\t3\t9\t0\tmore", "6\tf\t1\t1\t1\t3\t1\t0\t\t", "7\tshort", ""]
    with open(f"{tmp_dir}/in/7/a.txt", "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(rows))
    cli.main(["recheck-scores", "--input", f"{tmp_dir}/in", "--output", f"{tmp_dir}/out"])
    found = {r.exam_no: (r.sheet_id, r.name, r.total_sum, r.total_ok, r.rank_ok) for r in spark.read.parquet(f"{tmp_dir}/out").collect()}
    assert found == {1: (7, "a", 150, True, True), 2: (7, "b", 140, False, True), 3: (7, "c", 140, True, True), 4: (7, "d", None, None, True),
                     6: (7, "f", 3, True, False)}


def test_score_files_are_read_once_for_rows_and_places(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/7")
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")  # so that the plan shows what is reused before it runs
    try:
        physical = plan_of(scores.recheck_sheets(scores.read_sheets(spark, tmp_dir))).split("== Physical Plan ==")[1]
    finally:
        spark.conf.set(key, previous)
    assert physical.count("FileScan csv") == 1


def test_rows_without_points_or_sheet_take_no_place(spark):
    def row(sheet, exam_no, mark, total, rank):
        return (sheet, exam_no, None, mark, mark, mark, total, rank, None)

    rows = [row(1, 1, 50, 150, 1), row(1, 2, None, None, 1), row(1, 3, None, None, None), row(1, 4, 40, 120, 2), row(1, 4, 40, 120, 2),
            row(1, 5, None, 90, 3), row(None, 6, 30, None, 1), row(None, 7, 20, 60, 1), row(2, None, None, None, 1)]
    kinds = "sheet_id bigint, exam_no int, name string, chinese int, math int, english int, total int, class_rank int, rank_change string"
    found = scores.recheck_sheets(spark.createDataFrame(rows, kinds)).collect()
    assert len(found) == 8
    assert {(r.sheet_id, r.exam_no): (r.total_sum, r.total_ok, r.rank_ok) for r in found} == {
        (1, 1): (150, True, True), (1, 2): (None, None, None), (1, 3): (None, None, None), (1, 4): (120, True, True), (1, 5): (None, None, True),
        (None, 6): (90, None, True), (None, 7): (60, True, False), (2, None): (None, None, None)}


def test_message_text_is_decoded_without_trimming(spark):
    at = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(None, bytearray(b" a\xff\n"), "t", 0, 1, at)] * 2
    found = messages.one_per_message(messages.decode_messages(spark.createDataFrame(rows, schemas.MESSAGES))).collect()
    assert [(r.key, r.value) for r in found] == [(None, " a�\n")]
