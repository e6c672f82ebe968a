"""Outages, delays, cross rates and payments on small made-up rows."""

from datetime import date, datetime, timedelta

import pytest

from fxloom.operators import monitoring
from fxloom.schemas import TOPIC_RECORD

NOON = datetime(2024, 1, 5, 12)


def records(spark, *payloads):
    """Made-up topic records: (JSON text, broker time)."""
    return spark.createDataFrame([(None, bytearray(text.encode()), "fx_rates_live", 0, i, at, 0)
                                  for i, (text, at) in enumerate(payloads)], TOPIC_RECORD)


def test_outages_cross_hours_and_may_stay_open(spark):
    ok = [0, 5, 0, 0, 7, 0]
    rows = [("a", i, NOON + timedelta(minutes=50 * i), n) for i, n in enumerate(ok)] + [("b", 10, NOON, 3)]
    out = monitoring.provider_outages(spark.createDataFrame(rows, "source string, poll_id long, fetched_at timestamp, n_quotes long"))

    def at(i):
        return NOON + timedelta(minutes=50 * i)
    assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == [
        ("a", 0, at(0), at(1), 1), ("a", 2, at(2), at(4), 2), ("a", 5, at(5), None, 1)]


def test_delays_are_exact_ranks_and_leave_out_envelopes_from_the_future(spark):
    sent = int((NOON - datetime(1970, 1, 1)).total_seconds())
    text = '{"source":"s","timestamp":%d,"rates_by_base":{}}'
    delays = [1, 2, 3, 90000]
    rows = [(text % sent, NOON + timedelta(seconds=d, milliseconds=900)) for d in delays]
    rows += [(text % (sent + 5), NOON), (text % -1, NOON), ("not json", NOON)]
    out = monitoring.delivery_delays(records(spark, *rows)).collect()
    assert [tuple(r) for r in out] == [("s", date(2024, 1, 5), 4, 2, 90000, 90000, 1)]


def test_cross_rates_take_the_last_of_repeated_keys(spark):
    text = ('{"source":"s","timestamp":1,"rates_by_base":{"USD":{"EUR":9,"EUR":0.5,"GBP":0.4,"JPY":0},'
            '"EUR":{"GBP":5},"EUR":{"GBP":0.8,"USD":2,"JPY":null}}}')
    out = monitoring.cross_rates(records(spark, (text, NOON), ("", NOON), ("{}", NOON)))
    got = {(r.base_currency, r.via_currency, r.target_currency): (r.direct_rate, r.cross_rate, r.outlier) for r in out.collect()}
    assert got == {("USD", "EUR", "GBP"): (0.4, 0.4, False), ("EUR", "USD", "GBP"): (0.8, 0.8, False)}


@pytest.fixture(scope="module")
def dollar_quotes(spark):
    return spark.createDataFrame(
        [("currencylayer", NOON, "USD", "EUR", 0.5), ("currencylayer", NOON, "USD", "EUR", 0.8),
         ("currencylayer", NOON + timedelta(hours=5), "USD", "EUR", 0.25), ("other", NOON, "USD", "GBP", 0.1)],
        "source string, ts timestamp, base_currency string, target_currency string, rate double")
