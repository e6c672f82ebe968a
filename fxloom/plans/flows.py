"""The model run and the model-and-test run."""

from __future__ import annotations

from typing import Tuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators import incremental, quality
from fxloom.plans.jobs import quality_models
from fxloom.sources.raw_table import define_staging_view, quotes_newer_than


def model_run(spark: SparkSession, raw_table: str, view: str, history_path: str,
              lookback_seconds: int = 0, full_refresh: bool = False) -> str:
    """Define the staging view over the raw table, then create the history by a
    full build when missing or refresh it incrementally.  Nothing already
    written is undone if a later step fails."""
    define_staging_view(spark, raw_table, view)
    spark.catalog.refreshTable(raw_table)
    if full_refresh:
        incremental.full_build(spark.table(raw_table), history_path)
        return "rebuilt"
    return incremental.refresh(spark, spark.table(raw_table), history_path, lookback_seconds,
                               newer_than=lambda epoch: quotes_newer_than(spark, raw_table, epoch))


def quality_suite(spark: SparkSession, raw_table: str, view: str, history_path: str, rules_table: DataFrame,
                  fail_on_failure: bool = True) -> Tuple[DataFrame, bool]:
    """Define the staging view, refresh the history, then evaluate every rule.

    Returns the report (one row per rule) and whether every rule passed.  With
    `fail_on_failure` a failing rule raises QualityCheckFailed once the report
    is computed; the models stay as built either way.
    """
    model_run(spark, raw_table, view, history_path)
    models = {quality.STAGED_MODEL: spark.table(view),
              quality.HISTORY_MODEL: incremental.read_history(spark, history_path)}
    report = quality.quality_report(models, rules_table)
    report = spark.createDataFrame(report.collect(), report.schema)  # one row per rule, evaluated once
    failed = report.where(F.col("status") != "pass").count()
    if failed and fail_on_failure:
        raise quality.QualityCheckFailed(f"{failed} quality rule(s) failed")
    return report, failed == 0


def end_to_end(spark: SparkSession, polls: DataFrame, responses: DataFrame, forex_rates: DataFrame,
               universe, rules_table: DataFrame, root: str, namespace: str):
    """Landed responses to messages, messages to the raw table, raw table to the
    staging view and a fully built history, then every quality rule.

    Returns (history path, report table name, raw table name).  The messages
    go to an offline topic dump under `root`; the load job drains it as a
    stream into the raw table.
    """
    from fxloom.sources.topic import topic_stream
    from fxloom.streaming.load import RawTables, load_topic_to_raw
    from fxloom.streaming.publish import publish_envelopes

    dump = f"{root}/topics"
    publish_envelopes(polls, responses, forex_rates, universe, dump_path=dump)
    tables = RawTables(spark, namespace, root=f"{root}/tables")
    q = load_topic_to_raw(topic_stream(spark, dump), tables, f"{root}/checkpoint",
                          trigger={"availableNow": True})
    q.awaitTermination()
    define_staging_view(spark, tables.raw, f"{namespace}.staged_quotes")
    raw = tables.read_raw()
    history_path = f"{root}/history"
    incremental.full_build(raw, history_path)
    report = quality.quality_report(quality_models(spark, raw, history_path), rules_table)
    report_table = f"{namespace}.quality_report"
    report.write.mode("overwrite").option("path", f"{root}/tables/quality_report").saveAsTable(report_table)
    return history_path, report_table, tables.raw
