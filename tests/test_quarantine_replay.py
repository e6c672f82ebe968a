"""Quotes recovered from rejected records; the payloads are deliberately broken ones made up for the tests."""

import json
import uuid

from pyspark.sql import functions as F

from fxloom.operators.messages import corrupt_messages, recovered_quotes
from fxloom.plans import jobs
from fxloom.sources.tables import new_work_dir, read_table
from fxloom.streaming.load import RawTables, replay_quarantine

RECORD = "topic string, partition int, offset bigint, value binary"


def envelope(rates, **fields):
    return json.dumps({"source": "s", "timestamp": 7, "rates_by_base": rates} | fields)


def records(spark, payloads):
    return spark.createDataFrame([("fx_rates_live", 0, i, p.encode()) for i, p in enumerate(payloads)], RECORD)


def test_what_can_be_read_is_recovered(spark):
    found = recovered_quotes(records(spark, [
        envelope({"USD": {"EUR": "0.86", "GBP": 1, "JPY": None, "CHF": " 1", "SEK": "01", "NOK": {"a": 1}, "PLN": True, "CZK": "1e2"}}),
        f"[{envelope({'USD': {'EUR': 2.5}})}, 3, {envelope({'STATUS': {'ERROR_CODE': 429}}, timestamp='x')}] tail",
        envelope({"USD": {"EUR": 1.5}, "GBP": 4, "CAD": None}, timestamp=1.5),
        envelope({"USD": {"EUR": 1.5}}),                      # fits: nothing to recover
        envelope({"USD": {"EUR": 1.5}}, timestamp="x"),       # the load reads its quotes already
        '{"source":"s","timestamp":7,"rates_by_base":{"USD":{"EUR":"1","EUR":2}}} more',
        envelope({"USD": {"EUR": "0.86", "GBP": 1}})[:-9], "<html>", "null", '"{}"', "[1]",
    ]))
    assert sorted((r.offset, r.source, r.timestamp, r.base_currency, r.target_currency, r.rate) for r in found.na.fill({"timestamp": -1, "rate": -1.0}).collect()) == [
        (0, "s", 7, "USD", "CZK", 100.0), (0, "s", 7, "USD", "EUR", 0.86), (0, "s", 7, "USD", "GBP", 1.0), (0, "s", 7, "USD", "JPY", -1.0),
        (1, "s", -1, "STATUS", "ERROR_CODE", 429.0), (1, "s", 7, "USD", "EUR", 2.5), (2, "s", -1, "USD", "EUR", 1.5),
        (5, "s", 7, "USD", "EUR", 1.0), (5, "s", 7, "USD", "EUR", 2.0)]


def test_a_second_replay_adds_only_what_was_rejected_since(spark, sf001):
    tables = RawTables(spark, f"rate_{uuid.uuid4().hex[:10]}", root=new_work_dir(spark, "test-replay"))
    rejected = corrupt_messages(read_table(spark, sf001, "rate_messages"))
    middle = rejected.approxQuantile("offset", [0.5], 0)[0]
    total = jobs.replay_quarantine(spark, sf001).count()
    for part, known in ((F.col("offset") <= middle, None), (F.col("offset") > middle, total)):
        rejected.where(part).write.insertInto(tables.quarantine)
        replay_quarantine(tables)
        once = tables.read_raw().count()
        assert replay_quarantine(tables) is not None and tables.read_raw().count() == once
        assert known is None or once == known
    assert total
