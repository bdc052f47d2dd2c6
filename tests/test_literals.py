"""Small hand-written inputs for the parsing and splitting rules (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickweb.functions.text import code_points, folder_label, jvm_split, text_lines
from tickweb.plans import history, messages, pageviews, scores, symbols, weblogs


def one_col(spark, values, name="value", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


# --- splitting ---------------------------------------------------------------------------

def test_space_split_follows_jvm_rule(spark):
    df = one_col(spark, [" a  b  ", "", "  ", "a", "x\ty z"])
    got = [r[0] for r in df.select(jvm_split(F.col("value"), " ")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a"], ["x\ty", "z"]]


def test_text_lines_cut_at_each_terminator(spark):
    df = one_col(spark, ["a\nb\r\nc\rd", "a\n", "\n", "", None, "a\n\nb"])
    got = [r[0] for r in df.select(text_lines(F.col("value"))).collect()]
    assert got == [["a", "b", "c", "d"], ["a"], [""], [], [], ["a", "", "b"]]


def test_folder_label_is_cut_from_the_end_of_the_path(spark):
    paths = {"file:/in/7/a.txt": "7", "hdfs://host:1/in/by=x/sheet_id=7/a=b.txt": "7", "file:/in/a=b=c/part": "c", "file:/in/day=/part": "",
             "file:///part": "", "file:/in/x y%20z/p.gz": "x y%20z"}
    found = spark.createDataFrame([(p,) for p in paths], "path string").select("path", folder_label("path").alias("label"))
    assert {r.path: r.label for r in found.collect()} == paths
    assert "regexp" not in found._jdf.queryExecution().toString().lower()


def test_code_points_count_an_emoji_once(spark):
    df = one_col(spark, ["a😀b", "中文", ""])
    got = [r[0] for r in df.select(code_points(F.col("value"))).collect()]
    assert got == [["a", "😀", "b"], ["中", "文"], []]


# --- access log --------------------------------------------------------------------------

LOG_LINES = [
    (1, "20240102", '192.0.2.7 - - [02/Jan/2024:01:02:03 +0800] "GET /cart HTTP/1.1" 200 512'),
    (2, "20240102", '192.0.2.7 - bob [02/jan/2024:00:30:00 +0800] "POST /a?b=c HTTP/1.0" 404 - '
                    '"http://ref.example.test/" "Agent 1.0 (x; y)"'),
    (3, "20240102", '192.0.2.8 - - [31/Feb/2024:01:02:03 +0800] "GET / HTTP/1.1" 200 1'),
    (4, "20240102", '192.0.2.8 - - [02/Jan/2024:01:02:03 +0800] "-" 400 0'),
    (5, "20240102", ""),
    (6, "20240102", '192.0.2.8 - - [02/Jan/2024:01:0'),
    (6, "20240102", '192.0.2.8 - - [02/Jan/2024:01:0'),
    (7, "20240103", 'localhost - - [02/Jan/2024:23:59:59 +0000] "GET /x HTTP/1.1" 500 7'),
    (8, "20240103", '::1 - - [02/Jan/2024:23:59:59 +0800] "GET /x HTTP/1.1" 200 7'),
    (9, "20240103", '127.0.0.1 - - [02/Jan/2024:24:00:00 +0800] "GET /x HTTP/1.1" 200 7'),
]


def log_df(spark, rows=LOG_LINES):
    return spark.createDataFrame(rows, "line_id bigint, load_day string, value string")


def test_access_log_parse_and_reject(spark):
    lines = log_df(spark)
    ok = {r.line_id: r for r in weblogs.one_per_line(weblogs.parse_requests(lines)).collect()}
    rej = {r.line_id: r.reason for r in weblogs.one_per_line(weblogs.reject_lines(lines)).collect()}
    assert sorted(ok) == [1, 2, 7, 8]
    assert rej == {3: "time", 4: "format", 5: "format", 6: "format", 9: "time"}
    r1, r2 = ok[1], ok[2]
    assert (r1.ip, r1.method, r1.page, r1.protocol, r1.status, r1.bytes) == ("192.0.2.7", "GET", "/cart", "HTTP/1.1", 200, 512)
    assert r1.ts == dt.datetime(2024, 1, 2, 1, 2, 3) and r1.time_key == "20240102010203"
    assert r1.time_raw == "02/Jan/2024:01:02:03 +0800"
    # A lower-case month is valid; 00:30 at +0800 stays on its own day; '-' bytes is null.
    assert r2.auth_user == "bob" and r2.bytes is None and r2.time_key.startswith("20240102")
    assert r2.page == "/a?b=c" and r2.protocol == "HTTP/1.0"


def test_loopback_drop_is_exact_text(spark):
    reqs = weblogs.parse_requests(log_df(spark))
    kept = {r.ip for r in weblogs.drop_loopback(reqs).collect()}
    assert "localhost" not in kept and "::1" in kept


def test_wide_cells_skip_null_values(spark):
    cells = weblogs.wide_cells(weblogs.parse_requests(log_df(spark))).collect()
    keys = {(c.row_key, c.family, c.qualifier) for c in cells}
    assert ("20240102003000-2", "server", "ThreadCode") not in keys
    assert ("20240102010203-1", "server", "ThreadCode") in keys
    assert len(cells) == 4 * 6 - 1


def test_pv_uv_by_period_periods_are_whole_calendar_periods(spark):
    reqs = weblogs.parse_requests(log_df(spark))
    month = weblogs.pv_uv_by_period(reqs, "month", "2024-01-02", "2024-01-02").collect()
    assert [(r.period_start, r.period_end, r.pv, r.uv) for r in month] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31), 4, 3)]
    year = weblogs.pv_uv_by_period(reqs, "year", "2024-01-03", "2024-12-31").collect()
    assert year == []


# --- page views --------------------------------------------------------------------------

def test_page_view_validation_and_visitors(spark):
    t = "\t"
    rows = [
        (1, t.join(["2024-01-02 01:02:03", "p", "", "s", "u1", "a", "r"])),
        (2, t.join(["2024-01-02 02:00:00", "p", "", "s", " u1", "a", "r"])),
        (3, t.join(["2024-01-02 03:00:00", "p", "", "s", "  ", "a", "r"])),
        (4, t.join(["2024-01-02 04:00:00", "p", "", "s", "u2", "a"])),
        (5, t.join(["2024-01-02 05:00:00", "p", "", "s", "u2", "a", "r", "x"])),
        (6, t.join(["2024-01-02 06:00:00", "p", "", "s", "u2", "a", ""])),
        (7, ""),
        (8, t.join(["2024-01-03 06:00:00", "p", "", "s", "", "a", "r"])),
        (1, t.join(["2024-01-02 01:02:03", "p", "", "s", "u1", "a", "r"])),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, value string")
    valid = pageviews.validate_views(lines).dropDuplicates(["line_id"])
    assert sorted(r.line_id for r in valid.collect()) == [1, 2, 3, 8]
    views = valid.select("line_id", "day", "visitor_id")
    report = {r.day: (r.pv, r.uv) for r in pageviews.pv_uv(views).collect()}
    assert report == {"2024-01-02": (3, 2), "2024-01-03": (1, None)}


# --- score sheets ------------------------------------------------------------------------

def test_score_sheet_clean_repairs_and_types(spark):
    t = "\t"
    rows = [
        (1, "c1", 1, t.join(["考号", "姓名", "语文", "数学", "英语", "总分", "班级名次", "名次变化"])),
        (1, "c1", 2, t.join(["1", "Ann", "99", "131", "80", "310", "2", "-1"])),
        (1, "c1", 3, " " + t.join(["2 ", "B o", "9", "11", "x", "20", "3"])),
        (1, "c1", 4, ""),
        (1, "c1", 5, t.join(["3", "Cy", "1", "2", "3", "6", "1"]) + t + t),
    ]
    lines = spark.createDataFrame(rows, "sheet_id bigint, class_name string, line_no int, value string")
    got = {r.line_no: r for r in scores.clean_sheet_lines(lines).collect()}
    assert sorted(got) == [2, 3, 5]
    assert got[3].name == "Bo" and got[3].exam_no == 2 and got[3].english is None and got[3].rank_change is None
    assert got[2].math == 131 and got[2].rank_change == "-1"
    assert got[5].class_rank == 1 and got[5].rank_change is None


# --- stock history -----------------------------------------------------------------------

def reply(reply_id, code, fetched, body):
    return (reply_id, code, dt.datetime.fromisoformat(fetched), body)


BAR = '["2024-01-02","1.01","2.02","0.03","5.00%","0.95","2.10","1200","12600.50","0.30%"]'


def test_history_classification_and_quarantine(spark):
    rows = [
        reply(1, "000042", "2024-01-03 10:00:00",
              'historySearchHandler([{"status":0,"code":"cn_000042","hq":[' + BAR
              + ',["2024-01-03","1","2","3","4","5","6","7","8"],["2024-02-30","1","2","3","4","5","6","7","8","9"]]}])'),
        reply(2, "000043", "2024-01-03 10:00:00", 'historySearchHandler([{"status":2,"msg":"no","code":"cn_000043"}])'),
        reply(3, "000044", "2024-01-03 10:00:00", 'historySearchHandler([{"status":0,"hq":[]}])'),
        reply(4, "000045", "2024-01-03 10:00:00", 'historySearchHandler([{"status":0,"hq":[["2024-01-02","1"'),
        reply(5, "000046", "2024-01-03 10:00:00", '  historySearchHandler([{"status":0}])\n'),
    ]
    replies = spark.createDataFrame(rows, "reply_id bigint, code string, fetched_at timestamp_ntz, body string")
    parsed = {r.reply_id: r for r in history.parse_replies(replies).collect()}
    assert [parsed[i].outcome for i in range(1, 6)] == ["ok", "error", "no_bars", "bad_json", "no_bars"]
    assert parsed[1].n_bars == 3 and parsed[2].status == 2 and parsed[4].status is None
    assert parsed[5].n_bars is None and parsed[3].n_bars == 0 and parsed[1].reply_code == "cn_000042"
    q = {(r.reply_id, r.bar_index): r.reason for r in history.quarantine(history.parse_replies(replies)).collect()}
    assert q == {(4, None): "bad_json", (1, 1): "short_bar", (1, 2): "bad_date"}
    bars = history.replies_to_bars(replies).collect()
    assert len(bars) == 1
    b = bars[0]
    assert (b.trade_date, b.open, b.close, b.change, b.change_pct, b.low, b.high, b.volume, b.amount, b.turnover_pct) == (
        dt.date(2024, 1, 2), Decimal("1.0100"), Decimal("2.0200"), Decimal("0.0300"), Decimal("5.0000"),
        Decimal("0.9500"), Decimal("2.1000"), 1200, Decimal("12600.5000"), Decimal("0.3000"))


def test_latest_fetch_wins_and_dash_is_null(spark):
    older = BAR.replace('"1200"', '"1000"')
    newer = BAR.replace('"1200"', '"-"')
    rows = [
        reply(1, "000042", "2024-01-03 10:00:00", f'historySearchHandler([{{"status":0,"hq":[{older}]}}])'),
        reply(2, "000042", "2024-01-05 10:00:00", f'historySearchHandler([{{"status":0,"hq":[{newer},{older}]}}])'),
    ]
    replies = spark.createDataFrame(rows, "reply_id bigint, code string, fetched_at timestamp_ntz, body string")
    bars = history.replies_to_bars(replies).collect()
    assert len(bars) == 1 and bars[0].volume is None and bars[0].reply_id == 2 and bars[0].bar_index == 0


def test_lookup_binds_the_code(spark):
    rows = [reply(1, "000042", "2024-01-03 10:00:00", f'historySearchHandler([{{"status":0,"hq":[{BAR}]}}])')]
    replies = spark.createDataFrame(rows, "reply_id bigint, code string, fetched_at timestamp_ntz, body string")
    bars = history.replies_to_bars(replies).select(*history.schemas.BAR_COLUMNS)
    assert history.lookup_bars(spark, bars, "000042' OR '1'='1").count() == 0
    got = history.lookup_bars(spark, bars, "000042").collect()
    assert got[0].json == '{"trade_date":"2024-01-02","close":2.0200,"volume":1200,"amount":12600.5000}'


def test_price_scaling_rounds_half_up(spark):
    bars = spark.createDataFrame([("1", dt.date(2024, 1, 2), Decimal("1.0005"), None, Decimal("2.0000"), Decimal("0.0001"))],
                                 "code string, trade_date date, open decimal(18,4), close decimal(18,4), "
                                 "low decimal(18,4), high decimal(18,4)")
    r = history.scale_prices(bars, "0.5000").collect()[0]
    assert (r.open, r.close, r.low, r.high) == (Decimal("0.5003"), None, Decimal("1.0000"), Decimal("0.0001"))


# --- symbols -----------------------------------------------------------------------------

def listing_html(items):
    li = "".join(f'<li><a target="_blank" href="http://quotes.example.test/{x}{c}.html">{n}({c})</a></li>\r\n'
                 for x, c, n in items)
    return ('<html><body><ul><li><a href="http://other.example.test/x.html">skip(1)</a></li>' + li + "</ul></body></html>")


def test_listing_extract_and_exchange_fill(spark):
    html = listing_html([("sh", "600001", "甲乙"), ("sh", "600002", "丙 "), ("sz", "000001", "丁"), ("sz", "000002", "戊")])
    pages = spark.createDataFrame([(1, dt.datetime(2024, 1, 2), bytearray(html.encode("gb2312")))],
                                  "page_id bigint, fetched_at timestamp_ntz, html binary")
    items = symbols.fill_exchange(symbols.extract_items(symbols.decode_pages(pages))).orderBy("pos").collect()
    assert [(r.pos, r.code, r.name, r.exchange) for r in items] == [
        (1, "600001", "甲乙", "sh"), (2, "600002", "丙 ", "sh"), (3, "000001", "丁", "sz"), (4, "000002", "戊", "sz")]


def test_pending_and_manifest(spark):
    reg = spark.createDataFrame(
        [("1", "a", 1, 0, "sh"), ("1", "a", 1, 1, "sh"), ("2", "b", 1, 0, None), ("2", "b", 1, 0, None),
         ("3", "c", 1, None, "sz"), ("4", "d ", 1, 0, "sz")],
        "code string, name string, flag int, fetched int, exchange string")
    pend = sorted((r.code, r.name, r.exchange) for r in symbols.pending_symbols(reg).collect())
    assert pend == [("2", "b", None), ("4", "d ", "sz")]
    urls = {r.code: r.url for r in symbols.request_manifest(reg, "u?c=%s&s=%s&e=%s&p=100%", "19901009", "20240102").collect()}
    assert urls == {"2": "u?c=2&s=19901009&e=20240102&p=100%", "4": "u?c=4&s=19901009&e=20240102&p=100%"}


# --- quotes and sessions -----------------------------------------------------------------

def quote_msgs(spark, values):
    rows = [(None, bytearray(v.encode("utf-8")) if v is not None else None, "stock_quotes", 0, i,
             dt.datetime(2024, 1, 2, 1, 30, tzinfo=dt.timezone.utc)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")


def test_quote_parse_rules(spark):
    values = ['var hq_str_sz000042="Acme,10.00,10.50";\n', 'var hq_str_sz000042="Acme,1,";',
              'var hq_str_sh600001="";', 'var hq_str_sh600001=",,";', "junk", "",
              'var hq_str_="x";', 'var hq_str_sz1="a";\n\n']
    got = [(r.symbol, r.fields, r.is_valid) for r in messages.parse_quotes(quote_msgs(spark, values)).orderBy("offset").collect()]
    assert got == [("sz000042", ["Acme", "10.00", "10.50"], True), ("sz000042", ["Acme", "1"], True),
                   ("sh600001", [""], True), ("sh600001", [], True), (None, None, False), (None, None, False),
                   (None, None, False), (None, None, False)]


def test_session_bounds_are_inclusive(spark):
    def utc_of_local(h, m, s):
        return dt.datetime(2024, 1, 2, h, m, s, tzinfo=dt.timezone(dt.timedelta(hours=8)))

    times = [(9, 14, 59), (9, 15, 0), (11, 30, 0), (11, 30, 1), (13, 0, 0), (20, 0, 0), (20, 0, 1)]
    df = spark.createDataFrame([(utc_of_local(*t),) for t in times], "ts timestamp")
    session, wait = messages.session_tag(F.col("ts"))
    got = [(r.s, r.w) for r in df.select(session.alias("s"), wait.alias("w")).collect()]
    assert got == [("before_open", 1000), ("open", 600000), ("open", 600000), ("lunch", 5399000),
                   ("open", 600000), ("open", 600000), ("closed", -1)]


def test_log_time_ignores_session_time_zone(spark):
    # 02:30 on 10 March 2024 does not exist in New York; a wall-clock value must not move.
    rows = [(1, "20240310", '192.0.2.7 - - [10/Mar/2024:02:30:00 -0500] "GET / HTTP/1.1" 200 1')]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = weblogs.parse_requests(log_df(spark, rows)).collect()[0]
        assert r.time_key == "20240310023000"
        assert (r.ts.hour, r.ts.minute) == (2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_trailing_content_after_the_object_is_bad_json(spark):
    ok = '{"status":0,"hq":[' + BAR + ']}'
    rows = [reply(1, "1", "2024-01-03 10:00:00", f"historySearchHandler([{ok}}}])"),
            reply(2, "1", "2024-01-03 10:00:00", f"historySearchHandler([{ok}{ok}])"),
            reply(3, "1", "2024-01-03 10:00:00", f"historySearchHandler([{ok},{ok}])"),
            reply(4, "1", "2024-01-03 10:00:00", f" historySearchHandler([ {ok} ]) ")]
    replies = spark.createDataFrame(rows, "reply_id bigint, code string, fetched_at timestamp_ntz, body string")
    got = {r.reply_id: r.outcome for r in history.parse_replies(replies).collect()}
    assert got == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "ok"}


def test_bar_message_must_be_one_object(spark):
    values = ['{"stockcode":"1","date":"2024-01-02"}', '{"stockcode":"1"}}', '[{"stockcode":"1"}]', '{"a":1}{"b":2}', "x"]
    msgs = spark.createDataFrame([(None, bytearray(v.encode()), "stock_bars", 0, i,
                                   dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)) for i, v in enumerate(values)],
                                 "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = [r.is_object for r in messages.decode_bar_messages(msgs).orderBy("offset").collect()]
    assert got == [True, False, False, False, False]
