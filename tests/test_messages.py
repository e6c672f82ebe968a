import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from fxloom.operators import messages
from fxloom.schemas import RAW_QUOTES, TOPIC_RECORD
from fxloom.sources.tables import read_table

BASE = {"source": "a", "timestamp": 1, "rates_by_base": {"USD": {"EUR": 1}}}
B = json.dumps(BASE)
# Payload variations of one envelope: (text, rows out, flagged corrupt).
CASES = [
    (B, 1, False),
    (None, 0, False),
    ("", 0, False),
    ("not json", 0, True),
    ("[" + B + "]", 0, True),
    ('{"source":"a","timestamp":1,"rates_by_base":{}}', 0, False),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":{}}}', 0, False),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":{"EUR":null}}}', 1, False),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":{"EUR":NaN}}}', 1, False),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":{"EUR":"0.9","GBP":1}}}', 0, True),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":"error text"}}', 0, True),
    ('{"source":"a","timestamp":"x","rates_by_base":{"USD":{"EUR":1}}}', 1, True),
    ('{"source":"a","timestamp":1.5,"rates_by_base":{"USD":{"EUR":1}}}', 1, True),
    ('{"timestamp":1,"extra":5,"rates_by_base":{"USD":{"EUR":1}}}', 1, False),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":{"EUR":1,"EUR":2}}}', 2, False),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":{"EUR":1}}}trailing', 1, False),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":{"EUR":1}', 0, True),
    ('{"source":"a","timestamp":1,"rates_by_base":{"USD":{"EUR":1},"GBP":null}}', 0, True),
    ("\t", 0, True), (" \r\n", 0, True), ("null", 0, True), ("5", 0, True),
    ('{"source":"a","timestamp":1704067200000,"rates_by_base":{"USD":{"EUR":1}}}', 1, False),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(None, None if t is None else t.encode(), "fx_rates_live", 0, i, None, 0)
            for i, (t, _n, _c) in enumerate(CASES)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_parse_flags(records):
    got = {r.offset: r.corrupt for r in messages.parse_envelopes(records).collect()}
    assert got == {i: c for i, (_t, _n, c) in enumerate(CASES)}


def test_flatten_counts(records):
    flat = messages.flatten_messages(records.withColumn("__o", F.col("offset")), topics=None)
    assert flat.count() == sum(n for _t, n, _c in CASES)
    rows = {(r.source, r.timestamp, r.rate) for r in flat.collect() if r.rate is None or not math.isnan(r.rate)}
    assert (None, 1, 1.0) in rows          # source missing
    assert ("a", None, 1.0) in rows        # bad timestamp keeps the quote
    assert ("a", 1, None) in rows          # null rate


def test_corrupt_messages_text(records):
    got = {r.offset: r.raw for r in messages.corrupt_messages(records, topics=None).collect()}
    assert got == {i: t for i, (t, _n, c) in enumerate(CASES) if c}


def test_flatten_matches_plain_python(spark, sf01):
    recs = read_table(spark, sf01, "rate_messages").where(F.col("topic") == "fx_rates_live")
    expected = Counter(brute.flatten([r.value for r in recs.select("value").collect()]))
    got = Counter(tuple(r) for r in messages.flatten_messages(recs).collect())
    norm = lambda c: Counter({tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in k): n
                              for k, n in c.items()})
    assert norm(got) == norm(expected)


def test_parse_matches_plain_python(spark, sf01):
    recs = read_table(spark, sf01, "rate_messages")
    expected = {}
    for r in recs.collect():
        source, ts, rates, corrupt = brute.parse_envelope(r.value)
        nb = None if rates is None else len(rates[1])
        nr = None if rates is None else sum(0 if i is None else len(i[1]) for _b, i in rates[1])
        expected[(r.topic, r.partition, r.offset)] = (source, ts, nb, nr, corrupt)
    got = {(r.topic, r.partition, r.offset): (r.source, r.timestamp, r.n_bases, r.n_rates, r.corrupt)
           for r in messages.parse_envelopes(recs).collect()}
    assert got == expected


def test_nest_serialise_flatten_roundtrip(spark):
    rows = [("cl", 10, "USD", "EUR", 0.9), ("cl", 10, "USD", "GBP", None), ("cl", 10, "EUR", "USD", float("nan")),
            ("cl", 10, "USD", "EUR", 0.9), (None, 10, "USD", "EUR", 1.5), ("cl", None, "usd ", "EUR", 2.0),
            ("fx", 11, "USD", "JPY", 1e-7), ("fx", 11, None, "JPY", 3.0), ("fx", 11, "USD", "", 7e8),
            ("fx", 1704067200000, "USD", "T", float("inf"))]
    raw = spark.createDataFrame(rows, RAW_QUOTES)
    env = messages.nest_envelopes(raw)
    assert env.count() == 5
    back = messages.flatten_messages(messages.serialise_envelopes(env), topics=None)
    key = lambda r: tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    expected = {key(r) for r in rows if r[2] is not None and r[3] is not None}
    got = [key(tuple(r)) for r in back.collect()]
    assert len(got) == len(set(got)) == len(expected)
    assert set(got) == expected
