"""Command-line jobs run in-process on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tickweb import cli, schemas


def write_lines(spark, path):
    rows = [(1, "20240101", '10.0.0.1 - - [01/Jan/2024:01:00:00 +0800] "GET / HTTP/1.1" 200 1'),
            (1, "20240101", '10.0.0.1 - - [01/Jan/2024:01:00:00 +0800] "GET / HTTP/1.1" 200 1'),
            (2, "20240102", "junk")]
    spark.createDataFrame(rows, schemas.ACCESS_LINES).write.parquet(path)


def test_load_access_log_creates_once_and_reports_counts(spark, tmp_dir, capsys):
    src = os.path.join(tmp_dir, "lines")
    write_lines(spark, src)
    args = ["load-access-log", "--input", src, "--table", "cli_requests", "--table-path", os.path.join(tmp_dir, "t"),
            "--quarantine", os.path.join(tmp_dir, "q")]
    cli.main(args)
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"parsed": 1, "rejected": 1}
    with pytest.raises(Exception):
        cli.main(args)
    cli.main(args + ["--overwrite"])
    assert spark.table("cli_requests").count() == 1
    quarantined = spark.read.text(os.path.join(tmp_dir, "q")).collect()
    assert [r.value for r in quarantined] == ["junk", "junk"]


def test_word_count_job_writes_sorted_lines(spark, tmp_dir):
    src = os.path.join(tmp_dir, "txt")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as f:
        f.write("b a b\nc b a\n")
    out = os.path.join(tmp_dir, "wc")
    cli.main(["word-count", "--input", src, "--output", out])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["b\t3", "a\t2", "c\t1"]


def reply(reply_id, hour, *bars, tail=""):
    body = json.dumps({"status": 0, "hq": [[day, *[value] * 9] for day, value in bars]})
    return (reply_id, "000001", dt.datetime(2024, 1, 9, hour), f"historySearchHandler([{body}]{tail})")


def test_history_job_merges_later_fetches(spark, tmp_dir):
    path = lambda name: os.path.join(tmp_dir, name)
    first = [reply(1, 1, ("2024-01-02", "1"), ("bad", "1")), reply(2, 1, ("2024-01-03", "1"), tail=",[1]")]
    spark.createDataFrame(first, schemas.HISTORY_REPLIES).write.parquet(path("r1"))
    spark.createDataFrame([reply(3, 2, ("2024-01-02", "2"))], schemas.HISTORY_REPLIES).write.parquet(path("r2"))
    cli.main(["history-to-bars", "--input", path("r1"), "--output", path("b1"), "--quarantine", path("q")])
    cli.main(["history-to-bars", "--input", path("r2"), "--output", path("b2"), "--quarantine", path("q2"), "--existing", path("b1")])
    assert [(r.trade_date, float(r.close)) for r in spark.read.json(path("b2")).collect()] == [("2024-01-02", 2.0)]
    kept = {r.reason: r.content for r in spark.read.json(path("q")).collect()}
    assert kept["bad_json"] == first[1][3] and json.loads(kept["bad_date"])[0] == "bad"


def test_text_logs_load_by_day(spark, tmp_dir, capsys):
    from tickweb.plans.weblogs import read_text_table

    line = '10.0.0.1 - - [01/Jan/2024:01:00:00 +0800] "GET / HTTP/1.1" 200 1'
    for day, text in (("20240101", f"{line}\r\n{line}\njunk\n"), ("20240102", line)):
        os.makedirs(os.path.join(tmp_dir, "in", day))
        with open(os.path.join(tmp_dir, "in", day, "a.log"), "w", newline="") as f:
            f.write(text)
    cli.main(["load-text-logs", "--input", f"{tmp_dir}/in", "--output", f"{tmp_dir}/t", "--quarantine", f"{tmp_dir}/q"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"parsed": 3, "rejected": 1}
    assert sorted(r.load_day for r in read_text_table(spark, f"{tmp_dir}/t").collect()) == ["20240101", "20240101", "20240102"]


def test_word_stream_and_score_sheets_read_text(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/class1.txt", "w", encoding="utf-8") as f:
        f.write("考号\t姓名\n7\tname\t1\t2\t3\t6\t1\t0\n")
    cli.main(["word-stream", "--input", f"{tmp_dir}/in", "--output", f"{tmp_dir}/w", "--checkpoint", f"{tmp_dir}/c", "--trigger", ""])
    assert spark.read.parquet(f"{tmp_dir}/w").count() == 2
    cli.main(["clean-scores", "--input", f"{tmp_dir}/in", "--output", f"{tmp_dir}/s"])
    assert [(r.class_name, r.line_no, r.exam_no) for r in spark.read.parquet(f"{tmp_dir}/s").collect()] == [("class1", 2, 7)]
