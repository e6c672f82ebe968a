"""Registered jobs on the small tables, compared with plain Python over the same rows."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from fxloom.operators import staging
from fxloom.plans import jobs
from fxloom.sources.tables import read_table


@pytest.fixture(scope="module")
def responses(spark, sf001):
    return read_table(spark, sf001, "provider_responses").collect()


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_identity_quotes_are_dropped(spark, sf001, responses):
    expected = Counter()
    for r in responses:
        for key, rate in (brute._usable_cl(r.body) or []) if r.source == "currencylayer" else []:
            if key != r.base_currency * 2:
                expected[r.poll_id, r.base_currency, key, float(rate)] += 1
    assert expected and rows(jobs.drop_identity_quotes(spark, sf001)) == expected


def test_coin_keys_are_upper_case(spark, sf001, responses):
    expected = set()
    for r in responses:
        if r.source == "coingecko" and brute._usable_cg(r.body) is not None:
            expected |= {(coin, code, coin.upper(), code.upper()) for coin, prices in json.loads(r.body).items() for code in prices}
    assert expected and rows(jobs.upper_case_coin_keys(spark, sf001)) == Counter(expected)


def test_union_keeps_every_providers_rows(spark, sf001):
    alone = [jobs.normalize_currencylayer, jobs.normalize_forex, jobs.normalize_coingecko]
    parts = [rows(job(spark, sf001)) for job in alone]
    assert all(parts) and rows(jobs.union_providers(spark, sf001)) == sum(parts, Counter())


def test_history_without_repeats_has_every_key_once(spark, sf001):
    raw = {r.hash_key for r in staging.hash_keys(read_table(spark, sf001, "raw_quotes")).select("hash_key").collect()}
    built = [r.hash_key for r in jobs.dedupe_history(spark, sf001).select("hash_key").collect()]
    assert len(built) == len(raw) and set(built) == raw


def test_backfill_takes_both_topics(spark, sf001):
    text = lambda found: Counter(map(str, found))
    payloads = [r.value for r in read_table(spark, sf001, "rate_messages").where(F.col("topic").isin(*jobs.ALL_TOPICS)).collect()]
    assert text(map(tuple, jobs.backfill_raw_from_topic(spark, sf001).collect())) == text(brute.flatten(payloads))
