"""Streaming jobs replayed from files, including restarts from the checkpoint (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickweb import schemas
from tickweb.streaming import jobs
from tickweb.streaming.sources import stream_files

UTC = dt.timezone.utc


def write_batch(spark, rows, path):
    spark.createDataFrame(rows, schemas.MESSAGES).write.parquet(path)


def quote(symbol, payload, offset, minute, partition=0):
    value = f'var hq_str_{symbol}="{payload}";\n'.encode("utf-8")
    return (None, bytearray(value), "stock_quotes", partition, offset, dt.datetime(2024, 1, 2, 1, minute, tzinfo=UTC))


def test_quote_stream_restart_neither_loses_nor_repeats(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    write_batch(spark, [quote("sz1", "a,1", 0, 1), quote("sz1", "a,2", 1, 2)], f"{src}/f1")
    jobs.finish(jobs.run_quote_stream(stream_files(spark, src + "/*", schemas.MESSAGES), out, ck, trigger=None))
    # A restart with no new file adds nothing.
    jobs.finish(jobs.run_quote_stream(stream_files(spark, src + "/*", schemas.MESSAGES), out, ck, trigger=None))
    assert spark.read.parquet(out).count() == 2
    # The next file repeats offset 1 (a redelivery) and adds offset 2.
    write_batch(spark, [quote("sz1", "a,2", 1, 2), quote("sh2", "b", 2, 3), quote("x", "junk\"", 3, 4)], f"{src}/f2")
    jobs.finish(jobs.run_quote_stream(stream_files(spark, src + "/*", schemas.MESSAGES), out, ck, trigger=None))
    got = sorted((r.offset, r.symbol, r.is_valid) for r in spark.read.parquet(out).collect())
    assert got == [(0, "sz1", True), (1, "sz1", True), (2, "sh2", True), (3, None, False)]


def test_quote_store_keeps_latest_by_publish_time(spark, tmp_dir):
    src, store, ck = (os.path.join(tmp_dir, d) for d in ("src", "store", "ck"))
    write_batch(spark, [quote("sz1", "new", 0, 9), quote("sz2", "x", 1, 1)], f"{src}/f1")
    jobs.finish(jobs.run_quote_store(stream_files(spark, src + "/*", schemas.MESSAGES, max_files_per_trigger=1),
                                     store, ck, trigger=None))
    write_batch(spark, [quote("sz1", "old", 2, 5), quote("sz2", "y", 3, 2)], f"{src}/f2")
    jobs.finish(jobs.run_quote_store(stream_files(spark, src + "/*", schemas.MESSAGES, max_files_per_trigger=1),
                                     store, ck, trigger=None))
    got = {r.symbol: r.fields for r in jobs.quote_store(store).read(spark).collect()}
    assert got == {"sz1": ["new"], "sz2": ["y"]}


def test_partition_audit_counts_redeliveries_once_as_offsets(spark, tmp_dir):
    src, root, ck = (os.path.join(tmp_dir, d) for d in ("src", "state", "ck"))
    write_batch(spark, [quote("a", "1", 0, 1), quote("a", "1", 1, 1), quote("a", "1", 1, 1)], f"{src}/f1")
    write_batch(spark, [quote("a", "1", 1, 1), quote("a", "1", 5, 1), quote("a", "1", 0, 1, partition=1)], f"{src}/f2")
    jobs.finish(jobs.run_partition_audit(stream_files(spark, src + "/*", schemas.MESSAGES, max_files_per_trigger=1),
                                         root, ck, trigger=None))
    got = {(r.topic, r.partition): (r.n_received, r.n_offsets, r.min_offset, r.max_offset)
           for r in jobs.VersionedStore(f"{root}/audit").latest(spark).collect()}
    assert got == {("stock_quotes", 0): (5, 3, 0, 5), ("stock_quotes", 1): (1, 1, 0, 0)}


def test_word_counts_stay_within_their_batch(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    spark.createDataFrame([("a b a",)], "line string").coalesce(1).write.parquet(f"{src}/f1")
    spark.createDataFrame([("a  c ",)], "line string").coalesce(1).write.parquet(f"{src}/f2")
    lines = stream_files(spark, src + "/*", "line string", max_files_per_trigger=1)
    jobs.finish(jobs.run_batch_word_count(lines, out, ck, trigger=None))
    got = sorted((r.batch_id, r.word, r.n) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 1), (1, "c", 1)]


def test_stream_hits_count_late_and_repeated_lines_once(spark, tmp_dir):
    src, store, q, ck = (os.path.join(tmp_dir, d) for d in ("src", "store", "q", "ck"))
    line = '10.0.0.1 - - [01/Jan/2024:01:00:00 +0800] "GET / HTTP/1.1" 200 1'
    spark.createDataFrame([(1, "20240101", line), (2, "20240101", "junk")], schemas.ACCESS_LINES).write.parquet(f"{src}/f1")
    spark.createDataFrame([(1, "20240101", line), (3, "20240103", line)], schemas.ACCESS_LINES).write.parquet(f"{src}/f2")
    lines = stream_files(spark, src + "/*", schemas.ACCESS_LINES, max_files_per_trigger=1)
    jobs.finish(*jobs.run_daily_ip_hits(lines, store, q, ck, trigger=None))
    got = [(r.day, r.ip, r.hits) for r in jobs.hits_store(store).read(spark).collect()]
    assert got == [("20240101", "10.0.0.1", 2)]
    assert [r.reason for r in spark.read.parquet(q).collect()] == ["format"]


def test_stream_pv_uv_counts_each_line_and_visitor_once_across_batches(spark, tmp_dir):
    src, root, ck = (os.path.join(tmp_dir, d) for d in ("src", "store", "ck"))
    t = "\t"

    def view(line_id, time, visitor):
        return (line_id, t.join([time, "p", "", "s", visitor, "a", "r"]))

    schema = schemas.PAGE_VIEW_LINES
    spark.createDataFrame([view(1, "2024-01-02 01:00:00", "u1"), view(2, "2024-01-02 02:00:00", "u2")],
                          schema).coalesce(1).write.parquet(f"{src}/f1")
    spark.createDataFrame([view(2, "2024-01-02 02:00:00", "u2"), view(3, "2024-01-02 03:00:00", "u1"),
                           view(4, "2024-01-01 23:00:00", ""), (5, "junk")], schema).coalesce(1).write.parquet(f"{src}/f2")
    lines = stream_files(spark, src + "/*", schema, max_files_per_trigger=1)
    jobs.finish(*jobs.run_pv_uv(lines, root, ck, trigger=None))
    got = sorted((r.day, r.pv, r.uv) for r in jobs.read_pv_uv(spark, root).collect())
    assert got == [("2024-01-01", 1, None), ("2024-01-02", 3, 2)]


def bar_msg(code, date, close, offset, minute):
    value = ('{"stocktyp":"sz","stockcode":"%s","date":"%s","oppoint":"1","clspoint":"%s","cgmoney":"0",'
             '"cgpoint":"0%%","minpoint":"1","maxpoint":"2","dealnum":"10","dealmoney":"1.5","cgrate":"1%%"}'
             % (code, date, close))
    return (bytearray(code.encode()), bytearray(value.encode()), "stock_bars", 0, offset,
            dt.datetime(2024, 1, 3, 1, minute, tzinfo=UTC))


def test_bar_upsert_keeps_latest_publication_across_batches(spark, tmp_dir):
    src, store, ck = (os.path.join(tmp_dir, d) for d in ("src", "store", "ck"))
    write_batch(spark, [bar_msg("000001", "2024-01-02", "9.00", 0, 10), bar_msg("000002", "2024-01-02", "5.00", 1, 10)],
                f"{src}/f1")
    jobs.finish(jobs.run_bar_upsert(stream_files(spark, src + "/*", schemas.MESSAGES), store, ck, trigger=None))
    # A republication published later wins; a late message published earlier does not.
    write_batch(spark, [bar_msg("000001", "2024-01-02", "9.50", 2, 20), bar_msg("000002", "2024-01-02", "4.00", 3, 5),
                        (None, bytearray(b"{broken"), "stock_bars", 0, 4, dt.datetime(2024, 1, 3, 2, 0, tzinfo=UTC))],
                f"{src}/f2")
    jobs.finish(jobs.run_bar_upsert(stream_files(spark, src + "/*", schemas.MESSAGES), store, ck, trigger=None))
    got = sorted((r.code, str(r.close)) for r in jobs.bar_store(store).read(spark).collect())
    assert got == [("000001", "9.5000"), ("000002", "5.0000")]


def test_change_store_survives_replay_and_broken_writes(spark, tmp_dir):
    store = jobs.daily_store(os.path.join(tmp_dir, "s"))
    rows = lambda *r: spark.createDataFrame(r, "n long, day string")
    assert store.read(spark).count() == 0
    store.write_batch(rows((1, "a"), (1, "b")), 0)
    for _ in range(2):
        store.write_batch(rows((5, "a")), 1)
    rows((9, "a")).withColumn("batch", F.lit(2)).write.parquet(store.folder(2, 2))
    os.remove(f"{store.folder(2, 2)}/_SUCCESS")  # as if the write had stopped half-way
    assert sorted(map(tuple, store.read(spark).collect())) == [(1, "b"), (5, "a")]
    moved = store.compact(spark, os.path.join(tmp_dir, "t"), 1)
    assert sorted(map(tuple, moved.read(spark).collect())) == [(1, "b"), (5, "a")]


def test_a_missing_snapshot_is_an_error(spark, tmp_dir):
    store = jobs.VersionedStore(os.path.join(tmp_dir, "v"))
    assert store.read_version(spark, -1) is None
    with pytest.raises(FileNotFoundError):
        store.read_version(spark, 0)
    for i in range(5):
        store.write_version(spark.range(i, i + 1), i)
    assert [r.id for r in store.latest(spark).collect()] == [4]
    assert sorted(os.listdir(store.root)) == ["version=2", "version=3", "version=4"]


def test_tables_stream_alike_as_a_file_and_as_a_folder(spark, tmp_dir):
    from tickweb.streaming.sources import stream_table

    line = '10.0.0.1 - - [01/Jan/2024:01:00:00 +0800] "GET / HTTP/1.1" 200 1'
    rows = spark.createDataFrame([(i, "20240101", line) for i in range(20)], schemas.ACCESS_LINES)
    folder, single = os.path.join(tmp_dir, "folder"), os.path.join(tmp_dir, "single")
    rows.repartition(4).write.parquet(f"{folder}/access_lines.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_dir}/one")
    os.makedirs(single)
    part = next(f for f in os.listdir(f"{tmp_dir}/one") if f.endswith(".parquet"))
    os.rename(f"{tmp_dir}/one/{part}", f"{single}/access_lines.parquet")
    for i, data_dir in enumerate((folder, single)):
        out = os.path.join(tmp_dir, f"out{i}")
        jobs.finish(*jobs.run_daily_ip_hits(stream_table(spark, data_dir, "access_lines"), f"{out}/s", f"{out}/q", f"{out}/c", trigger=None))
        assert [r.hits for r in jobs.hits_store(f"{out}/s").read(spark).collect()] == [20]
