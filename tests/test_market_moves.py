"""Correlations, alerts, and the comparison of the raw table with the topic."""

import os
import re

import pytest

from compare import assert_close, duck_connection
from fxloom.operators.messages import flatten_messages, select_topics
from fxloom.operators.monitoring import load_differences, rate_alerts
from fxloom.plans import jobs
from fxloom.plans.reference_sql import RATE_ALERTS_SQL, RATE_CORRELATIONS_SQL
from fxloom.schemas import RAW_QUOTES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck_connection(folder)


def test_correlations_match_reference_sql(spark, tables):
    folder, con = tables
    assert_close(jobs.rate_correlations(spark, folder), con, RATE_CORRELATIONS_SQL, 2)


def test_alerts_match_reference_sql(spark, tables):
    folder, con = tables
    found = rate_alerts(jobs.curated_rows(spark, folder))
    assert found.count()
    assert_close(found, con, RATE_ALERTS_SQL, 5)


def test_alerts_look_back_exactly_one_span(spark):
    rows = [(0, 10.0), (99, 5.0), (100, 5.0), (101, 5.0), (199, 9.0), (200, 5.0), (201, 5.0), (305, 9.0)]
    quotes = spark.createDataFrame(rows, "at long, rate double").selectExpr(
        "'s' source", "timestamp_seconds(at) ts", "'A' base_currency", "'B' target_currency", "rate")
    found = rate_alerts(quotes, span=100, limit=0.1).selectExpr("unix_seconds(ts)", "rate", "low", "high").collect()
    assert sorted(map(tuple, found)) == [(99, 5.0, 10.0, 10.0), (100, 5.0, 5.0, 10.0), (199, 9.0, 5.0, 5.0),
                                         (200, 5.0, 5.0, 9.0), (201, 5.0, 5.0, 9.0)]


def test_alerts_need_no_frame_that_is_read_anew_for_every_quote(spark, sf001):
    plan = rate_alerts(jobs.curated_rows(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", plan)) == {"unboundedpreceding$()"}


def test_missing_and_surplus_rows_are_not_set_off(spark):
    nan = float("nan")
    sent = [("a", 1, "USD", "EUR", 0.9)] * 2 + [("a", 1, "USD", "GBP", nan), (None, None, "USD", None, None), ("b", 2, "USD", "EUR", nan)]
    held = [("a", 1, "USD", "EUR", 0.9)] + [("a", 1, "USD", "GBP", nan)] * 3 + [("b", 2, "USD", "EUR", nan)]
    found = load_differences(spark.createDataFrame(sent, RAW_QUOTES), spark.createDataFrame(held, RAW_QUOTES))
    assert {tuple(r) for r in found.collect()} == {("a", 1, 1, 2), (None, None, 1, 0)}
