import datetime as dt

import pytest

from fxloom.operators import quality
from fxloom.schemas import HISTORY_COLUMNS

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RULES = [
    (1, "staged_quotes", "source", "not_null", None, None, None),
    (2, "staged_quotes", "base_currency", "accepted_values", ["USD", "EUR"], None, None),
    (3, "staged_quotes", "rate", "relationships", None, "quote_history", "rate"),
    (4, "quote_history", "hash_key", "unique", None, None, None),
    (5, "quote_history", "ts", "not_null", None, None, None),
]
RULE_SCHEMA = ("rule_id int, model string, column_name string, test string, accepted_values array<string>, "
               "to_model string, to_field string")


@pytest.fixture(scope="module")
def models(spark):
    staged = spark.createDataFrame([
        ("a", T, "USD", "EUR", 1.0), (None, T, "usd", "EUR", 2.0), ("a", T, "USD ", "EUR", float("nan")),
        ("a", None, "BITCOIN", "USD", -0.0), ("a", T, None, "USD", None), ("a", T, "BITCOIN", "USD", 9.0),
    ], "source string, ts timestamp, base_currency string, target_currency string, rate double")
    history = spark.createDataFrame([
        ("k1", "a", T, "USD", "EUR", 1.0), ("k1", "a", T, "USD", "EUR", 1.0), ("k2", "a", None, "USD", "EUR", 0.0),
        ("k3", "a", T, "USD", "EUR", float("nan")), (None, "a", T, "USD", "EUR", 3.0),
    ], "hash_key string, source string, ts timestamp, base_currency string, target_currency string, rate double")
    return {"staged_quotes": staged, "quote_history": history.select(*HISTORY_COLUMNS)}


@pytest.fixture(scope="module")
def rules_table(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA)


def test_checks(models, rules_table):
    rules = quality.load_rules(rules_table)
    nn = sorted((r.rule_id, r.source) for r in quality.not_null_failures(models, rules).collect())
    assert nn == [(1, None), (5, "a")]
    av = sorted((r.rule_id, r.value, r.n) for r in quality.accepted_values_failures(models, rules).collect())
    assert av == [(2, "BITCOIN", 2), (2, "USD ", 1), (2, "usd", 1)]
    un = [(r.rule_id, r.value, r.n) for r in quality.unique_failures(models, rules).collect()]
    assert un == [(4, "k1", 2)]
    # NaN matches NaN and -0.0 matches 0.0; only 2.0 and 9.0 are orphans
    rel = sorted(r.rate for r in quality.relationships_failures(models, rules).collect())
    assert rel == [2.0, 9.0]


def test_values_that_hold_most_rows_are_matched_apart(spark, rules_table):
    # Made-up rates: 5.0 and 6.0 hold a third of the rows each, only 6.0 is known
    rates = [5.0] * 500 + [6.0] * 500 + [float(i) for i in range(100, 600)]
    staged = spark.createDataFrame([("a", T, "USD", "EUR", r) for r in rates],
                                   "source string, ts timestamp, base_currency string, target_currency string, rate double")
    history = spark.createDataFrame([(6.0,), (101.0,), (None,)], "rate double")
    rules = [r for r in quality.load_rules(rules_table) if r.test == "relationships"]
    found = quality.relationships_failures({"staged_quotes": staged, "quote_history": history}, rules)
    assert sorted(r.rate for r in found.collect()) == sorted(r for r in rates if r not in (6.0, 101.0))


def test_one_scan_for_all_value_rules(spark, models, rules_table, tmp_path):
    models["quote_history"].write.parquet(f"{tmp_path}/history")
    stored = {**models, "quote_history": spark.read.parquet(f"{tmp_path}/history")}
    rules = [r for r in quality.load_rules(rules_table) if r.test != "relationships"]
    plan = quality.rule_failure_counts(stored, rules)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("FileScan parquet") == 1


def test_report(models, rules_table):
    got = {r.rule_id: (r.failures, r.status) for r in quality.quality_report(models, rules_table).collect()}
    assert got == {1: (1, "fail"), 2: (3, "fail"), 3: (2, "fail"), 4: (1, "fail"), 5: (1, "fail")}


def test_unknown_test_is_rejected(spark):
    bad = spark.createDataFrame([(1, "staged_quotes", "rate", "positive", None, None, None)], RULE_SCHEMA)
    with pytest.raises(ValueError):
        quality.load_rules(bad)
