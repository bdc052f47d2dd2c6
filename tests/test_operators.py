"""Ranking, positions, joins and stores checked against brute-force answers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickweb import schemas
from tickweb.operators.ranking import smallest_n_list, take_ordered, top_n_per_group, with_position
from tickweb.operators.relational import cogroup
from tickweb.plans import history, weblogs


def test_with_position_numbers_every_row_in_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"k{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(7)
    got = with_position(df, [F.col("v").desc(), F.col("k").asc()], partitions=5).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.v, r.k) for r in sorted(got, key=lambda r: r.position)] == want
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))


def test_take_ordered_is_a_top_k(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(100)], "a int, b int")
    got = take_ordered(df, [F.col("a").desc(), F.col("b").asc()], 5).orderBy("position").collect()
    assert [(r.position, r.a, r.b) for r in got] == [(1, 12, 12), (2, 12, 25), (3, 12, 38), (4, 12, 51), (5, 12, 64)]


def brute_top(rows, n, reverse=True):
    groups = {}
    for k, v, _ in rows:
        groups.setdefault(k, []).append(v)
    return {k: sorted(vs, reverse=reverse)[:n] for k, vs in groups.items()}


def test_salted_top_n_equals_plain_top_n_and_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(-5, 5), i) for i in range(3000)] + [("a", 1, 9001), ("b", -1, 9002), ("b", -1, 9003)]
    rows += [("c", v, 9100 + v) for v in range(10)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    plain = top_n_per_group(df, ["k"], order, 3).collect()
    for salts in (1, 4, 32):
        salted = top_n_per_group(df, ["k"], order, 3, salt_by=["id"], salts=salts).collect()
        assert sorted((r.k, r.rank, r.v) for r in salted) == sorted((r.k, r.rank, r.v) for r in plain)
    got = {}
    for r in sorted(plain, key=lambda r: (r.k, r.rank)):
        got.setdefault(r.k, []).append(r.v)
    assert got == brute_top(rows, 3)


def test_smallest_list(spark):
    df = spark.createDataFrame([("a", 5, 1), ("a", 1, 2), ("a", 3, 3), ("a", 1, 4), ("b", 2, 5), ("c", None, 6)],
                               "k string, v int, id int")
    got = {r.k: r.out for r in smallest_n_list(df, ["k"], "v", 3, "out", salt_by=["id"]).collect()}
    assert got == {"a": [1, 1, 3], "b": [2]}


def test_cogroup_keeps_keys_of_either_side(spark):
    students = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id int, name string")
    scores_ = spark.createDataFrame([(1, 90), (2, 80), (2, 70), (5, 60), (3, 50)], "id int, score int")
    co = {r.id: (r.left_values, r.right_values) for r in cogroup(students, scores_, "id", "name", "score").collect()}
    assert co == {1: (["a"], [90]), 2: (["b"], [70, 80]), 3: (["c"], [50]), 4: (["d"], []), 5: ([], [60])}


def test_daily_reload_replaces_only_that_day(spark, tmp_dir):
    rows = [(1, "20240101", '10.0.0.1 - - [01/Jan/2024:01:00:00 +0800] "GET / HTTP/1.1" 200 1'),
            (2, "20240102", '10.0.0.2 - - [01/Jan/2024:23:00:00 +0800] "GET / HTTP/1.1" 200 2'),
            (3, "20240102", "junk")]
    lines = spark.createDataFrame(rows, "line_id bigint, load_day string, value string")
    name = "requests_reload_test"
    weblogs.create_request_table(spark, name, os.path.join(tmp_dir, "table"))
    for day in ("20240101", "20240102"):
        weblogs.reload_day(spark, lines, name, day, os.path.join(tmp_dir, "q"))
    changed = spark.createDataFrame([(4, "20240102", '10.0.0.4 - - [02/Jan/2024:05:00:00 +0800] "GET / HTTP/1.1" 200 4')],
                                    "line_id bigint, load_day string, value string")
    weblogs.reload_day(spark, changed, name, "20240102", os.path.join(tmp_dir, "q"))
    weblogs.reload_day(spark, changed, name, "20240102", os.path.join(tmp_dir, "q"))
    got = sorted((r.load_day, r.line_id) for r in spark.table(name).collect())
    assert got == [("20240101", 1), ("20240102", 4)]


def test_partitioned_store_keeps_codes_as_text(spark, tmp_dir):
    body = ('historySearchHandler([{"status":0,"hq":[["2024-01-02","1","2","3","4","5","6","7","8","9"]]}])')
    replies = spark.createDataFrame([(1, "000001", dt.datetime(2024, 1, 3), body)],
                                    "reply_id bigint, code string, fetched_at timestamp_ntz, body string")
    bars = history.replies_to_bars(replies).select(*schemas.BAR_COLUMNS)
    reg = spark.createDataFrame([("000001", "x", 1, 1, "sz"), ("000001", "x", 1, 0, None)],
                                "code string, name string, flag int, fetched int, exchange string")
    from tickweb.sources.sinks import write_partitioned_json_table

    table = write_partitioned_json_table(history.bars_one_exchange(bars, reg), os.path.join(tmp_dir, "bars"),
                                         "code", schemas.BAR_WITH_EXCHANGE)
    back = spark.table(table).collect()
    assert [(r.code, r.exchange) for r in back] == [("000001", "sz")]
    assert os.path.isdir(os.path.join(tmp_dir, "bars", "code=000001"))


def test_messages_are_routed_by_key(spark):
    from tickweb.plans.messages import route_partition

    keys = spark.createDataFrame([("key_17",), ("key_4",), ("7",), ("x",)], "k string")
    got = [r.partition for r in route_partition(keys, "k", 2).collect()]
    assert got == [1, 0, 1, None]
    assert {r.partition for r in route_partition(keys, "k", 2, partitions=1).collect()} == {0}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_over_many_partitions(spark, coalesce):
    """A column outside the order must neither lose rows nor repeat positions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous, n = spark.conf.get(key), 3_000_000
    spark.conf.set(key, coalesce)
    try:
        rows = spark.range(n).select(F.xxhash64("id").alias("v"), "id", F.sha1(F.col("id").cast("string")).alias("other"))
        got = with_position(rows, ["v", "id"], partitions=9)
        follows = F.lag("v").over(Window.partitionBy(F.floor(F.col("position") / 1000)).orderBy("position")) <= F.col("v")
        checked = got.withColumn("follows", F.coalesce(follows, F.lit(True)))
        assert tuple(checked.agg(F.count("other"), F.count_distinct("position"), F.min("position"), F.max("position"),
                                 F.bool_and("follows")).first()) == (n, n, 1, n, True)
    finally:
        spark.conf.set(key, previous)


def test_jdbc_round_trip_pushes_filters(spark, capsys):
    from tickweb.sources.readers import scan_jdbc
    from tickweb.sources.sinks import export_jdbc

    url = "jdbc:derby:memory:tickweb_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([("000001", "a", 1, 0, "sz"), ("600001", "b", 1, 1, "sh")],
                               "code string, name string, flag int, fetched int, exchange string")
    export_jdbc(df, url, "symbols", mode="overwrite",
                properties=dict(props, createTableColumnTypes="code VARCHAR(16), name VARCHAR(64), exchange VARCHAR(8)"))
    pending = scan_jdbc(spark, url, "symbols", props).where("fetched = 0").select("code")
    assert [r.code for r in pending.collect()] == ["000001"]
    pending.explain()
    assert "PushedFilters: [*IsNotNull(fetched), *EqualTo(fetched,0)]" in capsys.readouterr().out


def test_second_create_fails_unless_overwrite(spark, tmp_dir):
    import pytest
    from pyspark.errors import AnalysisException

    from tickweb.sources.sinks import save_table

    df = spark.createDataFrame([(1, "a")], "id int, v string")
    save_table(df, "create_once_test", path=os.path.join(tmp_dir, "t"))
    with pytest.raises(AnalysisException):
        save_table(df, "create_once_test", path=os.path.join(tmp_dir, "t"))
    save_table(df.union(df), "create_once_test", path=os.path.join(tmp_dir, "t"), overwrite=True)
    assert spark.table("create_once_test").count() == 2


def test_reload_works_and_restores_a_static_overwrite_mode(spark, tmp_dir):
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        rows = [(1, "20240101", '10.0.0.1 - - [01/Jan/2024:01:00:00 +0800] "GET / HTTP/1.1" 200 1'),
                (2, "20240102", '10.0.0.2 - - [01/Jan/2024:23:00:00 +0800] "GET / HTTP/1.1" 200 2')]
        lines = spark.createDataFrame(rows, "line_id bigint, load_day string, value string")
        weblogs.create_request_table(spark, "requests_static_test", os.path.join(tmp_dir, "t"))
        for day in ("20240101", "20240102"):
            weblogs.reload_day(spark, lines, "requests_static_test", day, os.path.join(tmp_dir, "q"))
        weblogs.reload_day(spark, lines.where("line_id = 2"), "requests_static_test", "20240102", os.path.join(tmp_dir, "q"))
        got = sorted((r.load_day, r.line_id) for r in spark.table("requests_static_test").collect())
        assert got == [("20240101", 1), ("20240102", 2)]
        assert spark.conf.get(key) == "static"
    finally:
        spark.conf.set(key, previous)
