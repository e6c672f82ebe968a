"""Watching the feeds: outages, late messages, inconsistent rates and rows that
an incremental refresh leaves out of the history."""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.operators.messages import DEFAULT_TOPICS, parsed_envelopes, select_topics
from fxloom.operators.providers import last_wins_map
from fxloom.operators.staging import hash_keys, stage_quotes
from fxloom.schemas import RAW_COLUMNS


def _last_values(m: Column) -> Column:
    """A parsed JSON map with one entry a key: the last."""
    return last_wins_map(F.transform(F.map_entries(m), lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v"))))


def provider_outages(outcomes: DataFrame) -> DataFrame:
    """Runs of polls without any quote per source, from `poll_outcomes` rows.

    Every poll gets the number of successful polls before it: counted within
    its hour, plus those of earlier hours.  Failed polls of equal number are one
    outage, which the next successful poll ends.  No task orders more than one
    hour of a source's polls.
    """
    polls = outcomes.select("source", "poll_id", "fetched_at", (F.col("n_quotes") > 0).alias("ok"),
                            F.floor(F.unix_seconds("fetched_at") / 3600).alias("hour"))
    hours = polls.groupBy("source", "hour").agg(F.count_if("ok").alias("n_ok"))
    by_hour = Window.partitionBy("source").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("source", "hour", F.coalesce(F.sum("n_ok").over(by_hour), F.lit(0)).alias("earlier"))
    in_hour = Window.partitionBy("source", "hour").orderBy("fetched_at", "poll_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = polls.withColumn("so_far", F.count_if("ok").over(in_hour)).join(hours, ["source", "hour"]) \
        .withColumn("run", F.col("earlier") + F.col("so_far") - F.col("ok").cast("bigint"))
    runs = numbered.groupBy("source", "run").agg(
        F.min(F.when(~F.col("ok"), F.struct("fetched_at", "poll_id"))).alias("first"),
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("ended_at"), F.count_if(~F.col("ok")).alias("n_polls"))
    return runs.where(F.col("n_polls") > 0).select(
        "source", F.col("first.poll_id").alias("first_poll_id"), F.col("first.fetched_at").alias("started_at"),
        "ended_at", "n_polls")


def delivery_delays(records: DataFrame, topics: Optional[Iterable[str]] = DEFAULT_TOPICS,
                    late_after: int = 86400) -> DataFrame:
    """How many seconds after their envelope's time messages reached the topic,
    per source and UTC day of that time: exact median, 99th percentile and maximum.

    Envelopes without a time, before 1970 or ahead of the broker are left out.
    Messages are counted per delay first, so the ranking sees distinct delays only.
    """
    delay = F.unix_seconds("timestamp") - F.col("env_timestamp")
    counts = parsed_envelopes(select_topics(records, topics)) \
        .where((F.col("env_timestamp") >= 0) & (F.col("env_timestamp") <= F.unix_seconds("timestamp"))) \
        .groupBy(F.col("env_source").alias("source"), F.floor(F.col("env_timestamp") / 86400).cast("int").alias("day"),
                 delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("source", "day")
    up_to = group.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("total", F.sum("n").over(group)).withColumn("covered", F.sum("n").over(up_to))

    def covering(percent):
        return F.min(F.when(F.col("covered") * 100 >= F.col("total") * percent, F.col("delay")))
    return ranked.groupBy("source", "day").agg(
        F.sum("n").alias("n_messages"), covering(50).alias("median_delay"), covering(99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
        F.sum(F.when(F.col("delay") > late_after, F.col("n")).otherwise(0)).alias("n_late")) \
        .withColumn("day", F.date_from_unix_date("day"))


def cross_rates(records: DataFrame, topics: Optional[Iterable[str]] = DEFAULT_TOPICS,
                tolerance: float = 0.0005) -> DataFrame:
    """Within each envelope, the rate a to c against a to b times b to c.

    One row per record and three different codes with all three rates finite
    and above 0.  Of a repeated key the last value counts.  No shuffle.
    """
    record = ["topic", "partition", "offset", "source", "timestamp"]
    rates = F.transform_values(_last_values(F.col("env_rates")), lambda _, targets: F.map_filter(
        _last_values(targets), lambda _, rate: (rate > 0) & (rate < float("inf"))))
    envelopes = parsed_envelopes(select_topics(records, topics)).select(
        "topic", "partition", "offset", F.col("env_source").alias("source"),
        F.col("env_timestamp").alias("timestamp"), rates.alias("rates"))
    legs = envelopes.select(*record, "rates", F.explode("rates").alias("base_currency", "direct")) \
        .select(*record, "base_currency", "direct", F.explode("rates").alias("via_currency", "onward")) \
        .withColumn("first_leg", F.try_element_at("direct", F.col("via_currency"))) \
        .where((F.col("via_currency") != F.col("base_currency")) & F.col("first_leg").isNotNull())
    triples = legs.select(*record, "base_currency", "via_currency", "onward", "first_leg",
                          F.explode("direct").alias("target_currency", "direct_rate")) \
        .withColumn("second_leg", F.try_element_at("onward", F.col("target_currency"))) \
        .where(~F.col("target_currency").isin(F.col("base_currency"), F.col("via_currency"))
               & F.col("second_leg").isNotNull())
    cross = F.col("first_leg") * F.col("second_leg")
    return triples.select(*record, "base_currency", "via_currency", "target_currency", "direct_rate",
                          cross.alias("cross_rate"), (cross / F.col("direct_rate")).alias("ratio")) \
        .withColumn("outlier", F.abs(F.col("ratio") - 1) > tolerance)


def late_rows(raw: DataFrame, mark: Optional[int]) -> DataFrame:
    """Raw rows that a refresh from the given mark (epoch seconds) skips, counted
    per source and reason: null_ts, at_mark or late."""
    epoch = F.unix_seconds("ts")
    reason = (F.when(F.col("ts").isNull(), F.lit("null_ts"))
              .when(epoch == F.lit(mark), F.lit("at_mark")).when(epoch < F.lit(mark), F.lit("late")))
    return stage_quotes(raw).select("source", reason.alias("reason")).where(F.col("reason").isNotNull()) \
        .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))


def dropped_rows(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Raw rows whose fingerprint is not in the history."""
    return hash_keys(raw).join(history.select("hash_key").distinct(), "hash_key", "left_anti")


def load_differences(sent: DataFrame, loaded: DataFrame) -> DataFrame:
    """Envelopes (source and timestamp) whose quotes the raw table lacks or holds too often.

    A quote sent n times should be there n times.  n_missing and n_surplus add up what the
    envelope's quotes lack and have too many.  Nulls equal nulls and NaN equals NaN.  Repeats are
    counted before the shuffle, so a hot pair or a replayed block costs one row."""
    counted = sent.select(*RAW_COLUMNS, F.lit(1).alias("n")).unionByName(loaded.select(*RAW_COLUMNS, F.lit(-1).alias("n")))
    lacking = counted.groupBy(*RAW_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    return lacking.groupBy("source", "timestamp").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("n_missing"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_surplus"))


def rate_alerts(quotes: DataFrame, span: int = 86400, limit: float = 0.1) -> DataFrame:
    """Quotes that lie more than `limit` above the lowest or below the highest rate of the `span` seconds before.

    `quotes` are distinct curated quotes; each is compared with earlier ones of its source and pair,
    and low and high are theirs.  A task orders two spans of one pair at a time, not its whole past.

    Time is cut into spans.  What lies before a quote in its own span is a running value forwards; what
    is left of the span before is one backwards, over copies of its quotes moved on by `span` seconds.  So
    the work grows with the quotes, however many a span holds."""
    pair = ["source", "base_currency", "target_currency"]
    at = F.unix_seconds("ts")
    own = F.floor(at / span)
    group = Window.partitionBy(*pair, "group")
    before = group.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    left_over = group.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    compared = quotes.select(*pair, "ts", "rate", own.alias("own"), at.alias("second"), F.explode(F.array(F.lit(0), F.lit(1))).alias("moved")) \
        .select(*pair, "ts", "rate", "own", (F.col("own") + F.col("moved")).alias("group"), (F.col("second") + F.col("moved") * span).alias("at"))
    now, past = (F.when(F.col("own") == F.col("group") - moved, F.col("rate")) for moved in (0, 1))
    compared = compared.withColumns({"low": F.least(F.min(now).over(before), F.min(past).over(left_over)),
                                     "high": F.greatest(F.max(now).over(before), F.max(past).over(left_over))})
    moved = (F.col("rate") > F.col("low") * (1 + limit)) | (F.col("rate") < F.col("high") * (1 - limit))
    return compared.where((F.col("own") == F.col("group")) & moved).select(*pair, "ts", "rate", "low", "high")
