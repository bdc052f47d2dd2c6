"""Replayed streams end in the same state as the batch form of the same job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import canon
from tickweb.plans import messages
from tickweb.streaming import jobs
from tickweb.streaming.stores import keep_latest


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quote_stream_equals_quote_parse(spark, data_dir):
    assert canon(jobs.quote_stream_parse(spark, data_dir).collect()) == canon(messages.quote_parse(spark, data_dir).collect())


def test_bar_stream_table_equals_batch_decode(spark, data_dir):
    streamed = jobs.bar_stream_to_table(spark, data_dir).collect()
    assert canon(streamed) == canon(messages.bar_messages_decoded(spark, data_dir).collect())


def test_bar_upsert_equals_latest_publication(spark, data_dir):
    decoded = messages.decode_bar_messages(messages.bar_messages(spark, data_dir))
    rows = decoded.where(F.col("is_object") & F.col("code").isNotNull() & F.col("trade_date").isNotNull())
    latest = keep_latest(rows.select(*[c for c in jobs.BAR_STORE_COLUMNS] + ["timestamp", "partition", "offset"]),
                         ["code", "trade_date"], ["timestamp", "partition", "offset"]).select(*jobs.BAR_STORE_COLUMNS)
    assert canon(jobs.bar_stream_upsert(spark, data_dir).collect()) == canon(latest.collect())


def test_quote_store_equals_latest_valid_quote(spark, data_dir):
    quotes = messages.quote_parse(spark, data_dir).where("is_valid").select(*jobs.QUOTE_STORE_COLUMNS)
    latest = keep_latest(quotes, ["symbol"], ["timestamp", "partition", "offset"]).select(*jobs.QUOTE_STORE_COLUMNS)
    assert canon(jobs.quote_latest_store(spark, data_dir).collect()) == canon(latest.collect())
