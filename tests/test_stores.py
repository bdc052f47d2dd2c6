"""Stream stores and reports that correct what was written before. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tests.test_streams import bar_msg, write_batch
from tickweb import schemas
from tickweb.streaming import jobs, quote_bars
from tickweb.streaming.sources import stream_files
from tickweb.streaming.stores import ChangeStore

UTC = dt.timezone.utc


def test_folders_stay_few_and_keep_the_latest_rows(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr("tickweb.streaming.stores.FOLDERS_MERGED", 3)
    rng, expected = random.Random(1), {}
    schema = spark.createDataFrame([], "key int, n long").schema
    store = ChangeStore(os.path.join(tmp_dir, "s"), ["key"], ["batch"], schema)
    for batch in range(20):
        rows = {rng.randrange(6): rng.randrange(100) for _ in range(2)}
        expected |= rows
        for _ in range(1 + (batch % 9 == 8)):   # the batch that merges most folders is replayed
            store.write_batch(spark.createDataFrame(list(rows.items()), schema).coalesce(1), batch)
        assert {r.key: r.n for r in store.read(spark).collect()} == expected
    assert [f.rsplit("=")[-1] for f in store.folders(spark)] == ["0-8", "9-17", "18-18", "19-19"]
    assert len(os.listdir(store.root)) == 4


def test_offset_ranges_stay_few_and_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jobs, "OFFSETS_PER_CHUNK", 10)
    rng, seen, ranges = random.Random(2), {0: set(), 1: set()}, None
    for batch in range(6):
        offsets = [(p, o) for p in seen for o in rng.choices(range(batch * 20, batch * 20 + 40), k=60)]
        for p, o in offsets:
            seen[p].add(o)
        new = jobs.offset_ranges(spark.createDataFrame([("t", p, o) for p, o in offsets], "topic string, partition int, offset long"))
        ranges = jobs.merge_ranges(new if ranges is None else new.unionByName(ranges), ["topic", "partition"])
        rows = ranges.collect()
        ranges = spark.createDataFrame(rows, ranges.schema)
        found = {p: [o for r in sorted(rows) if r.partition == p for o in range(r.lo, r.hi + 1)] for p in seen}
        assert found == {p: sorted(s) for p, s in seen.items()}
        assert len(rows) == sum(o - 1 not in s for s in seen.values() for o in s)


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_dir):
    store = jobs.quote_store(os.path.join(tmp_dir, "q"))
    at = lambda minute: dt.datetime(2024, 1, 2, 1, minute, tzinfo=UTC)
    rows = lambda *r: spark.createDataFrame([(s, [v], at(m), 0, 0) for s, v, m in r], jobs.QUOTE_STORE_SCHEMA)
    read = lambda: {r.symbol: r.fields[0] for r in store.read(spark).collect()}
    store.write_batch(rows(*[(f"s{i}", "old", 1) for i in range(100)]), 0)
    before = {r.bucket: r.batch for r in store.lists.latest(spark).collect()}
    for _ in range(2):
        store.write_batch(rows(("s1", "new", 2), ("s2", "late", 0)), 1)
    assert read() == {f"s{i}": "old" for i in range(100)} | {"s1": "new"}
    after = {r.bucket: r.batch for r in store.lists.latest(spark).collect()}
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2
    rows(("s3", "lost", 9)).withColumn("bucket", F.lit(1)).write.partitionBy("bucket").parquet(f"{store.root}/rows/batch=2")
    assert read()["s3"] == "old"   # that batch broke off before its list
    store.write_batch(rows(), 2)
    assert len(read()) == 100


def quote(symbol, price, stated, offset, day="2024-01-02"):
    fields = ["n", "1", "1", str(price), *["0"] * 4, str(offset * 10), *["0"] * 21, day, stated, "00"]
    return (None, bytearray(f'var hq_str_{symbol}="{",".join(fields)}";'.encode()), "stock_quotes", 0, offset,
            dt.datetime(2024, 1, 2, 9, tzinfo=UTC) + dt.timedelta(seconds=offset))


def test_minute_bars_take_late_quotes_and_survive_restarts(spark, tmp_dir):
    src, root, ck = (os.path.join(tmp_dir, d) for d in ("src", "bars", "ck"))
    run = lambda: jobs.finish(quote_bars.run_minute_bars(stream_files(spark, src + "/*", schemas.MESSAGES), root, ck, trigger=None))
    bars = lambda df: {(r.symbol, r.minute.strftime("%H:%M")): r for r in df.collect()}
    written = lambda: set(bars(quote_bars.minute_store(root).read(spark)))
    write_batch(spark, [quote("sz1", 5, "10:00:10", 1), quote("sz1", 7, "10:00:50", 2), quote("sz1", 6, "10:01:00", 3), quote("sz1", "-", "10:01:30", 4),
                        quote("sz1", 6, "10:99:00", 5)], f"{src}/f1")
    run()
    assert written() == set()   # the watermark stands at 09:56
    write_batch(spark, [quote("sz1", 8, "10:06:30", 6), quote("sz1", 7, "10:00:50", 2)], f"{src}/f2")
    run()
    run()
    assert written() == {("sz1", "10:00")}
    write_batch(spark, [quote("sz1", 9, "10:00:05", 7), quote("sh2", 1, "09:00:00", 8)], f"{src}/f3")
    run()
    found = bars(quote_bars.read_minute_bars(spark, root))
    assert written() == {("sz1", "10:00"), ("sh2", "09:00")}
    assert set(found) == {("sz1", "10:00"), ("sz1", "10:01"), ("sz1", "10:06"), ("sh2", "09:00")}
    assert [str(x) for x in found["sz1", "10:00"][2:]] == ["9.0000", "9.0000", "5.0000", "7.0000", "20", "3"]


def test_close_check_meets_quotes_and_bars_in_any_order(spark, tmp_dir):
    quotes, bars, root, ck = (os.path.join(tmp_dir, d) for d in ("quotes", "bars", "store", "ck"))
    read = lambda path: stream_files(spark, path + "/*", schemas.MESSAGES)
    run = lambda: jobs.finish(*quote_bars.run_close_check(read(quotes), read(bars), root, ck, trigger=None))
    found = lambda: {(r.symbol, r.status, r.difference and float(r.difference)) for r in quote_bars.read_close_check(spark, root).collect()}
    write_batch(spark, [quote("sz000001", 5, "14:00:00", 1), quote("sz000002", 5, "14:00:00", 2)], f"{quotes}/f1")
    write_batch(spark, [bar_msg("000001", "2024-01-02", "4.50", 0, 10), bar_msg("000003", "2024-01-02", "4.50", 1, 10)], f"{bars}/f1")
    run()
    assert found() == {("sz000001", "both", 0.5), ("sz000002", "quote_only", None), ("sz000003", "bar_only", None)}
    write_batch(spark, [quote("sz000001", 6, "13:00:00", 3), quote("sz000003", 4, "13:00:00", 4)], f"{quotes}/f2")
    write_batch(spark, [bar_msg("000001", "2024-01-02", "4.00", 2, 20), bar_msg("000002", "2024-01-02", "-", 3, 20)], f"{bars}/f2")
    run()
    assert found() == {("sz000001", "both", 1.0), ("sz000002", "both", None), ("sz000003", "both", -0.5)}
