import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from fxloom.operators import providers, universe
from fxloom.schemas import FOREX_RATES, PROVIDER_POLLS, PROVIDER_RESPONSES
from fxloom.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, 0, 0, 0, 750000, tzinfo=dt.timezone.utc)
EPOCH = 1704067200


def _flat(env):
    return [tuple(r) for r in providers.flat_envelopes(env).collect()]


@pytest.fixture(scope="module")
def polls(spark):
    return spark.createDataFrame([(1, "currencylayer", T0), (2, "currencylayer", T0), (3, "coingecko", T0),
                                  (4, "coingecko", T0), (5, "forex-python", T0), (6, "currencylayer", T0)],
                                 PROVIDER_POLLS)


def test_currencylayer_cases(spark, polls):
    responses = spark.createDataFrame([
        (1, "currencylayer", T0, "USD", '{"success":true,"quotes":{"USDEUR":0.86,"USDUSD":1}}'),
        (1, "currencylayer", T0, "EUR", '{"success":true,"quotes":{"EURUSDT":1.01,"EURGBP":0.8}}'),
        (1, "currencylayer", T0, "EUR", '{"success":true,"quotes":{"EURUSDT":1.01,"EURGBP":0.8}}'),
        (1, "currencylayer", T0, "GBP", '{"success":false,"error":{"code":101}}'),
        (2, "currencylayer", T0, "USD", "<html>504</html>"),
        (2, "currencylayer", T0, "EUR", '{"success":true,"timestamp":1}'),
        (6, "currencylayer", T0, "USD", '{"success":true,"quotes":{"USDUSD":1}}'),
    ], PROVIDER_RESPONSES)
    env = providers.currencylayer_envelopes(polls, responses)
    assert set(_flat(env)) == {
        (1, "currencylayer", EPOCH, "USD", "EUR", 0.86),
        (1, "currencylayer", EPOCH, "EUR", "USDT", 1.01),
        (1, "currencylayer", EPOCH, "EUR", "GBP", 0.8),
        (2, "currencylayer", EPOCH, None, None, None),
        (6, "currencylayer", EPOCH, "USD", None, None),
    }
    assert len(_flat(env)) == 5


def test_pair_key_removes_every_occurrence(spark):
    df = spark.createDataFrame([("USD", "USDEUR"), ("USD", "USDUSDT"), ("EUR", "EURUSDT"), ("USD", "USD")],
                               "b string, k string")
    got = [r.t for r in df.select(providers.pair_key_to_target(F.col("b"), F.col("k")).alias("t")).collect()]
    assert got == ["EUR", "T", "USDT", ""]


def test_coingecko_cases(spark, polls):
    responses = spark.createDataFrame([
        (3, "coingecko", T0, None, '{"bitcoin":{"usd":67000,"eur":61000.5},"shiba-inu":{},"BITCOIN":{"gbp":5}}'),
        (3, "coingecko", T0, None, '{"bitcoin":{"usd":67000,"eur":61000.5},"shiba-inu":{},"BITCOIN":{"gbp":5}}'),
        (4, "coingecko", T0, None, '{"status":{"error_code":429}}'),
    ], PROVIDER_RESPONSES)
    rows = _flat(providers.coingecko_envelopes(polls, responses))
    # the later BITCOIN object replaces bitcoin's whole price map, as upper-casing collides
    assert sorted(rows, key=str) == sorted([
        (3, "coingecko", EPOCH, "BITCOIN", "GBP", 5.0),
        (3, "coingecko", EPOCH, "SHIBA-INU", None, None),
    ], key=str)


def test_forex_cases(spark, polls):
    settings = spark.createDataFrame([("BASE_CURRENCY", "USD,EUR,GBP"), ("CURRENCIES", "USD,EUR,GBP,JPY"),
                                      ("CRYPTO_IDS", "bitcoin")], "setting string, value string")
    uni = universe.load_universe(settings)
    fx = spark.createDataFrame([
        (5, T0, "USD", "EUR", 0.8612345678), (5, T0, "USD", "GBP", 0.9000005), (5, T0, "USD", "USD", 1.0),
        (5, T0, "USD", "JPY", None), (5, T0, "USD", "CHF", 0.9), (5, T0, "EUR", "USD", float("nan")),
        (5, T0, "EUR", "USD", float("nan")),
    ], FOREX_RATES)
    rows = _flat(providers.forex_envelopes(polls, fx, uni))
    got = {(r[3], r[4]): r[5] for r in rows}
    assert got[("USD", "EUR")] == 0.861235 and got[("USD", "GBP")] == 0.9
    assert math.isnan(got[("EUR", "USD")])
    assert got[("GBP", None)] is None
    assert len(rows) == 4


def test_usable_classification(spark):
    responses = spark.createDataFrame([
        (1, "currencylayer", T0, "USD", None), (1, "currencylayer", T0, "USD", "<html>"),
        (1, "currencylayer", T0, "USD", '{"success": '), (1, "currencylayer", T0, "USD", "{}"),
        (1, "currencylayer", T0, "USD", '{"success":false}'), (1, "currencylayer", T0, "USD", '{"success":true}'),
        (1, "currencylayer", T0, "USD", '{"success":true,"quotes":{"USDEUR":"x"}}'),
        (1, "currencylayer", T0, "USD", '{"success":true,"quotes":{"USDEUR":1,"USDEUR":2}}'),
        (3, "coingecko", T0, None, '{"status":{"error_code":429,"error_message":"slow down"}}'),
        (3, "coingecko", T0, None, '{"status":{"error_code":429}}'),
        (3, "coingecko", T0, None, '{"bitcoin":{"usd":1}}'), (3, "coingecko", T0, None, '{"bitcoin":null}'),
    ], PROVIDER_RESPONSES)
    status = [r.status for r in providers.response_scan(responses).collect()]
    assert status == ["missing", "unparseable", "unparseable", "failed", "failed", "failed", "failed",
                      "usable", "failed", "failed", "usable", "failed"]
    n = [r.n_entries for r in providers.skip_failed_responses(responses).collect()]
    assert n == [1, 1]


def _norm(rows):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def test_currencylayer_matches_plain_python(spark, sf01):
    polls = read_table(spark, sf01, "provider_polls")
    responses = read_table(spark, sf01, "provider_responses")
    expected = brute.currencylayer_flat(polls.collect(), responses.collect())
    got = [tuple(r) for r in providers.flat_envelopes(providers.currencylayer_envelopes(polls, responses)).collect()]
    assert _norm(got) == _norm(expected)


def test_coingecko_matches_plain_python(spark, sf01):
    polls = read_table(spark, sf01, "provider_polls")
    responses = read_table(spark, sf01, "provider_responses")
    expected = brute.coingecko_flat(polls.collect(), responses.collect())
    got = [tuple(r) for r in providers.flat_envelopes(providers.coingecko_envelopes(polls, responses)).collect()]
    assert _norm(got) == _norm(expected)


def test_routing_defaults_to_fx_topic(spark):
    env = spark.createDataFrame([(1, "coingecko"), (2, "currencylayer")], "poll_id long, source string")
    assert {r.topic for r in providers.route_topics(env).collect()} == {"fx_rates_live"}
    moved = {r.source: r.topic for r in providers.route_topics(env, {"coingecko": "crypto_rates_live"}).collect()}
    assert moved == {"coingecko": "crypto_rates_live", "currencylayer": "fx_rates_live"}


def test_landed_rows_are_not_sent_through_one_place(spark, polls):
    responses = spark.createDataFrame([], PROVIDER_RESPONSES)
    forex = spark.createDataFrame([(5, T0, "USD", "EUR", 0.9)], FOREX_RATES)
    settings = universe.Universe(bases=("USD",), currencies=("USD", "EUR"), coins=())
    for envelopes in (providers.currencylayer_envelopes(polls, responses), providers.coingecko_envelopes(polls, responses),
                      providers.forex_envelopes(polls, forex, settings)):
        assert "Broadcast" not in envelopes._jdf.queryExecution().sparkPlan().toString()
