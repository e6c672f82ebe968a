"""Plan checks: built-in expressions only, and filters that reach the scan."""

import hashlib
import re

from pyspark.sql import functions as F

from fxloom.operators import incremental, staging
from fxloom.plans import jobs
from fxloom.schemas import RAW_QUOTES
from fxloom.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf001):
    for name in ["hash_key", "stage_quotes", "normalize_currencylayer", "normalize_coingecko", "normalize_forex",
                 "flatten_messages", "parse_envelopes", "nest_envelopes", "quality_report"]:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text), name


def test_delta_filter_reaches_parquet(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_quotes.parquet")
    text = plan_text(incremental.delta_rows(raw, 1705276800))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp,1705276800)" in text


def test_staging_reads_only_needed_columns(spark, sf001):
    raw = read_table(spark, sf001, "raw_quotes")
    text = plan_text(staging.stage_quotes(raw).select("ts"))
    assert "ReadSchema: struct<timestamp:bigint>" in text


def test_hash_projection_is_code_generated(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_quotes.parquet")
    text = plan_text(staging.hash_keys(raw).where(F.col("hash_key").isNotNull()))
    assert "WholeStageCodegen" in text or "*(" in text


def test_nesting_shuffles_once_after_combining(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_quotes.parquet")
    from fxloom.operators import messages
    text = plan_text(messages.nest_envelopes(raw))
    # one exchange for the map-side-combined de-duplication, one for nesting
    assert text.count("Exchange hashpartitioning") == 2
    assert "HashAggregate(keys=[source" in text and "partial_max" in text


def test_collisions_are_keyed_after_repeats_are_combined(spark, tmp_path):
    rows = [("a", 1, "b", None, 1.0), ("a", 1, None, "b", 1.0), ("a", 1, None, "b", 1.0),
            ("z", 1, "b", "c", 0.0), ("z", 1, "b", "c", -0.0), ("n", 1, "b", None, -0.0), ("n", 1, None, "b", -0.0)]
    spark.createDataFrame(rows, RAW_QUOTES).write.parquet(f"{tmp_path}/raw_quotes.parquet")
    found = jobs.hash_collisions(spark, str(tmp_path))
    key = lambda text: hashlib.md5(text.encode()).hexdigest()
    assert sorted(map(tuple, found.collect())) == sorted([(key("a||1||b||1"), 3, 2), (key("n||1||b||-0"), 2, 2)])
    assert "hashpartitioning(hash_key" not in plan_text(found)  # the long text of the key is never shuffled


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    from fxloom.operators import messages
    text = plan_text(messages.flatten_messages(spark.read.parquet(f"{sf001}/rate_messages.parquet")))
    assert "EqualTo(topic,fx_rates_live)" in text
    assert "ReadSchema: struct<value:binary,topic:string>" in text
    assert "Exchange" not in text
