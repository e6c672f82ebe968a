"""Jobs over a folder of landed tables, one per question a data team asks.

Each function takes `(spark, folder)`, reads the tables it needs, runs the
operators and returns the result DataFrame.  Jobs that keep tables (raw table,
quarantine, history, topic dumps) write them under a fresh folder of the
shared working root and return them read back.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.epoch import whole_epoch_seconds
from fxloom.functions.fingerprint import with_hash_key
from fxloom.functions.numbers import round_half_even_binary
from fxloom.operators import (analytics, curated, incremental, messages, monitoring, providers, quality, staging,
                              universe)
from fxloom.schemas import RAW_COLUMNS
from fxloom.sources import jdbc, raw_table, topic
from fxloom.sources.tables import new_work_dir, read_quotes, read_table, table_path
from fxloom.streaming.hourly import HourlyRatesSink, RateAlertsSink, read_hourly_rates, read_rate_alerts, start_updates
from fxloom.streaming.load import RawTables, load_topic_to_raw
from fxloom.streaming.load import replay_quarantine as replay_rejected
from fxloom.streaming.publish import envelope_records

ALL_TOPICS = ("fx_rates_live", "crypto_rates_live")


def _namespace() -> str:
    return f"rate_{uuid.uuid4().hex[:10]}"


def _raw(spark, folder):
    return read_quotes(spark, folder)


def configured_universe(spark: SparkSession, folder: str) -> universe.Universe:
    """The configured bases, currencies and coins of the folder's universe_settings."""
    return universe.load_universe(read_table(spark, folder, "universe_settings"))


# ---- staging and fingerprints -------------------------------------------------

def stage_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The staging view over the raw table: epoch seconds as a UTC timestamp."""
    name = f"raw_quotes_{uuid.uuid4().hex[:8]}"
    _raw(spark, folder).createOrReplaceTempView(name)
    body = staging.STAGING_VIEW_SQL.format(raw_table=f"`{name}`")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `staged_{name}` AS {body}")
    return spark.table(f"staged_{name}")


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw epoch and its timestamp (null outside the range)."""
    return staging.epoch_timestamps(_raw(spark, folder))


def hash_text(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint text of every raw quote."""
    return staging.hash_texts(_raw(spark, folder))


def hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """The MD5 hash_key of every raw quote, with the raw columns."""
    return staging.hash_keys(_raw(spark, folder))


def incremental_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Full build of the history table from all raw quotes, read back."""
    path = new_work_dir(spark, "history")
    incremental.full_build(_raw(spark, folder), path)
    return incremental.read_history(spark, path)


def dedupe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full build keeping one row per distinct hash_key."""
    path = new_work_dir(spark, "history")
    incremental.full_build(_raw(spark, folder), path, dedupe=True)
    return incremental.read_history(spark, path)


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """hash_keys shared by rows whose fields differ (not mere replays).

    Two aggregations with map-side combining: first per tuple, so replayed rows
    collapse before the shuffle, then per key.  The key follows from the tuple and is made only
    then; grouping takes -0.0 for 0.0, whose keys differ, so the sign is grouped by too.
    """
    minus_zero = (F.col("rate") == 0) & (F.col("rate").cast("string") == "-0.0")
    per_variant = _raw(spark, folder).groupBy(*RAW_COLUMNS, minus_zero.alias("minus_zero")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("rate", F.when(F.col("minus_zero"), F.lit(-0.0)).otherwise(F.col("rate")))
    per_key = with_hash_key(per_variant).groupBy(F.unhex("hash_key").alias("key")).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_variants"))
    return per_key.where(F.col("n_variants") >= 2).select(F.lower(F.hex("key")).alias("hash_key"), "n_rows", "n_variants")


# ---- universe and requests ----------------------------------------------------

def split_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured list split on commas, one code per position."""
    return universe.split_code_lists(read_table(spark, folder, "universe_settings"))


def currency_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Base and target pairs the fiat providers are asked for."""
    return universe.currency_pairs(read_table(spark, folder, "universe_settings"))


def request_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return universe.request_symbols(read_table(spark, folder, "universe_settings"))


def request_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return universe.request_parameters(read_table(spark, folder, "universe_settings"))


# ---- provider responses ---------------------------------------------------------

def response_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses with a status per body."""
    return providers.response_scan(read_table(spark, folder, "provider_responses"))


def skip_failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return providers.skip_failed_responses(read_table(spark, folder, "provider_responses"))


def drop_identity_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return providers.drop_identity_quotes(read_table(spark, folder, "provider_responses"))


def pair_key_to_target(spark: SparkSession, folder: str) -> DataFrame:
    return providers.pair_targets(read_table(spark, folder, "provider_responses"))


def upper_case_coin_keys(spark: SparkSession, folder: str) -> DataFrame:
    return providers.upper_case_coin_keys(read_table(spark, folder, "provider_responses"))


def round_forex_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Forex rates with rate6, rounded to six decimals as the producer rounds."""
    fx = read_table(spark, folder, "forex_rates").where(F.col("rate").isNotNull())
    return fx.select("poll_id", "base_currency", "target_currency", "rate",
                     round_half_even_binary(F.col("rate"), 6).alias("rate6"))


def pair_rate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-pair forex results that belong to configured pairs, unrounded."""
    fx = read_table(spark, folder, "forex_rates")
    return providers.configured_forex_rates(fx, configured_universe(spark, folder)).select(
        "poll_id", "fetched_at", "base_currency", "target_currency", "rate")


def poll_epoch_stamp(spark: SparkSession, folder: str) -> DataFrame:
    polls = read_table(spark, folder, "provider_polls")
    return polls.select("poll_id", "source", whole_epoch_seconds(F.col("fetched_at")).alias("timestamp"))


def _flat(env: DataFrame) -> DataFrame:
    return providers.flat_envelopes(env)


def normalize_currencylayer(spark: SparkSession, folder: str) -> DataFrame:
    return _flat(providers.currencylayer_envelopes(read_table(spark, folder, "provider_polls"),
                                                   read_table(spark, folder, "provider_responses")))


def normalize_forex(spark: SparkSession, folder: str) -> DataFrame:
    return _flat(providers.forex_envelopes(read_table(spark, folder, "provider_polls"),
                                           read_table(spark, folder, "forex_rates"),
                                           configured_universe(spark, folder)))


def normalize_coingecko(spark: SparkSession, folder: str) -> DataFrame:
    return _flat(providers.coingecko_envelopes(read_table(spark, folder, "provider_polls"),
                                               read_table(spark, folder, "provider_responses")))


def _envelopes(spark, folder):
    return providers.all_envelopes(read_table(spark, folder, "provider_polls"),
                                   read_table(spark, folder, "provider_responses"),
                                   read_table(spark, folder, "forex_rates"), configured_universe(spark, folder))


def union_providers(spark: SparkSession, folder: str) -> DataFrame:
    return _flat(_envelopes(spark, folder))


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    return providers.route_topics(_envelopes(spark, folder)).select("poll_id", "source", "timestamp", "topic")


def provider_poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return providers.poll_outcomes(read_table(spark, folder, "provider_polls"),
                                   read_table(spark, folder, "provider_responses"),
                                   read_table(spark, folder, "forex_rates"), _envelopes(spark, folder))


def published_rows(spark: SparkSession, dump: str) -> DataFrame:
    """Flat rows of published envelope records: topic, poll_id (from the
    header) and the parsed entries, empty envelopes and bases kept."""
    records = topic.read_published(spark, dump)
    poll_id = F.expr("cast(cast(filter(headers, h -> h.key = 'poll_id')[0].value as string) as bigint)")
    parsed = records.select("topic", poll_id.alias("poll_id"),
                            F.from_json(F.col("value").cast("string"), messages.ENVELOPE_WITH_CORRUPT).alias("e"))
    env = parsed.select("topic", "poll_id", "e.source", "e.timestamp", "e.rates_by_base")
    return messages.flatten_outer(env, keep=("topic", "poll_id", "source", "timestamp"))


def publish_poll_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise every landed poll, publish one unkeyed JSON message per
    envelope, and return the published envelopes as flat rows."""
    dump = new_work_dir(spark, "published")
    topic.write_topic_records(envelope_records(_envelopes(spark, folder)), dump)
    return published_rows(spark, dump)


# ---- messages -----------------------------------------------------------------

def _messages(spark, folder):
    return read_table(spark, folder, "rate_messages")


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_envelopes(_messages(spark, folder))


def flatten_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the FX topic's records and append them to a new raw table."""
    tables = RawTables(spark, _namespace(), root=new_work_dir(spark, "raw"))
    raw_table.append_raw(messages.flatten_messages(_messages(spark, folder)), tables.raw)
    return tables.read_raw()


def corrupt_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records the envelope parse rejects, written to the quarantine table."""
    tables = RawTables(spark, _namespace(), root=new_work_dir(spark, "raw"))
    messages.corrupt_messages(_messages(spark, folder)).write.insertInto(tables.quarantine)
    return tables.read_quarantine()


def nest_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return messages.nest_envelopes(_raw(spark, folder))


def serialise_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return messages.serialise_envelopes(messages.nest_envelopes(_raw(spark, folder)))


def message_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Nest, serialise, parse and flatten raw quotes; gives the distinct quotes back."""
    payloads = messages.serialise_envelopes(messages.nest_envelopes(_raw(spark, folder)))
    return messages.flatten_messages(payloads, topics=None)


def backfill_raw_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw table with the flattened records of both rate topics,
    quarantining corrupt records."""
    tables = RawTables(spark, _namespace(), root=new_work_dir(spark, "raw"))
    records = topic.read_topic_dump(spark, table_path(folder, "rate_messages"), ALL_TOPICS)
    raw_table.replace_raw(messages.flatten_messages(records, topics=None), tables.raw)
    messages.corrupt_messages(records, topics=None).write.insertInto(tables.quarantine, overwrite=True)
    return tables.read_raw()


def topic_write(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every non-null record once to its topic and read the sink back."""
    dump = new_work_dir(spark, "topics")
    records = _messages(spark, folder).where(F.col("value").isNotNull()).select("topic", "value")
    topic.write_topic_records(records, dump)
    return topic.read_published(spark, dump).select("topic", "value")


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the FX topic from its earliest offset to its end into a sink."""
    out = new_work_dir(spark, "read_topic")
    stream = topic.topic_stream(spark, table_path(folder, "rate_messages") + "*", starting_offsets="earliest")
    q = stream.select(*topic.RECORD_COLUMNS).writeStream.format("parquet") \
        .option("path", f"{out}/data").option("checkpointLocation", f"{out}/checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(f"{out}/data").select(*topic.RECORD_COLUMNS)


def stream_load_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The load job drained once: FX topic records to the raw table."""
    root = new_work_dir(spark, "load")
    tables = RawTables(spark, _namespace(), root=f"{root}/tables")
    stream = topic.topic_stream(spark, table_path(folder, "rate_messages") + "*")
    q = load_topic_to_raw(stream, tables, f"{root}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return tables.read_raw()


def stream_hourly_rates(spark: SparkSession, folder: str, topics=("fx_rates_live",)) -> DataFrame:
    """The hourly rates after the message topic was drained once."""
    root = new_work_dir(spark, "hourly")
    sink = HourlyRatesSink(spark, configured_universe(spark, folder), f"{root}/rates")
    stream = topic.topic_stream(spark, table_path(folder, "rate_messages") + "*", topics)
    start_updates(stream, sink, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_hourly_rates(spark, f"{root}/rates")


def stream_rate_alerts(spark: SparkSession, folder: str, topics=("fx_rates_live",), span: int = 86400, limit: float = 0.1) -> DataFrame:
    """Quotes that moved by more than `limit` within `span` seconds, after the message topic was drained once."""
    root = new_work_dir(spark, "alerts")
    sink = RateAlertsSink(spark, configured_universe(spark, folder), f"{root}/alerts", span, limit)
    stream = topic.topic_stream(spark, table_path(folder, "rate_messages") + "*", topics)
    start_updates(stream, sink, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_rate_alerts(spark, f"{root}/alerts")


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the FX topic's rejected records, then recover the quotes that they still hold."""
    tables = RawTables(spark, _namespace(), root=new_work_dir(spark, "raw"))
    messages.corrupt_messages(_messages(spark, folder)).write.insertInto(tables.quarantine)
    return replay_rejected(tables)


# ---- catalog tables -----------------------------------------------------------

def create_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create namespace and raw table, append all raw quotes, create again."""
    ns = _namespace()
    root = new_work_dir(spark, "catalog")
    name = raw_table.create_raw_table(spark, ns, location=f"{root}/exchange_rates", namespace_location=root)
    raw_table.append_raw(_raw(spark, folder), name)
    raw_table.create_raw_table(spark, ns, location=f"{root}/exchange_rates", namespace_location=root)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def raw_table_range_read(spark: SparkSession, folder: str, lower: int = 1704067200,
                         upper: int = 1706486400, n: int = 8) -> DataFrame:
    """The raw table in n ranges of its epoch column, every row exactly once."""
    return jdbc.range_partitioned(_raw(spark, folder), "timestamp", lower, upper, n)


# ---- history and quality --------------------------------------------------------

def quality_models(spark: SparkSession, raw: DataFrame, history_path: str) -> dict:
    return {quality.STAGED_MODEL: staging.stage_quotes(raw),
            quality.HISTORY_MODEL: incremental.read_history(spark, history_path)}


def _full_build_models(spark, folder):
    """The view and the rows of a full build, without writing a history."""
    raw = _raw(spark, folder)
    return {quality.STAGED_MODEL: staging.stage_quotes(raw),
            quality.HISTORY_MODEL: staging.history_rows(raw, with_day=False)}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    rules = quality.load_rules(read_table(spark, folder, "quality_rules"))
    return quality.not_null_failures(_full_build_models(spark, folder), rules)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    rules = quality.load_rules(read_table(spark, folder, "quality_rules"))
    return quality.unique_failures(_full_build_models(spark, folder), rules)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    rules = quality.load_rules(read_table(spark, folder, "quality_rules"))
    return quality.accepted_values_failures(_full_build_models(spark, folder), rules)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule against the staging view and the rows of a full build."""
    return quality.quality_report(_full_build_models(spark, folder), read_table(spark, folder, "quality_rules"))



def end_to_end_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow from landed responses; returns the built history."""
    from fxloom.plans.flows import end_to_end
    history_path, _report, _raw_table = end_to_end(
        spark, read_table(spark, folder, "provider_polls"), read_table(spark, folder, "provider_responses"),
        read_table(spark, folder, "forex_rates"), configured_universe(spark, folder),
        read_table(spark, folder, "quality_rules"), new_work_dir(spark, "flow"), _namespace())
    return incremental.read_history(spark, history_path)


def provider_rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and hour, how far apart the sources quoting it are."""
    return analytics.provider_rate_spread(_raw(spark, folder))


def latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The current rate board: the newest quote per source and pair."""
    return analytics.latest_rates(_raw(spark, folder))


# ---- curated quotes and monitoring ----------------------------------------------

def curated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return curated.curated_quotes(_raw(spark, folder), configured_universe(spark, folder))


def curate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean quote table and the quarantine of rejected raw rows; returns the clean one."""
    root = new_work_dir(spark, "curated")
    curated.write_curated(_raw(spark, folder), configured_universe(spark, folder), f"{root}/clean", f"{root}/rejected")
    return spark.read.parquet(f"{root}/clean")


def daily_rate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily opening, highest, lowest and closing rates and read them back."""
    path = new_work_dir(spark, "daily_rate_bars")
    curated.daily_bars(curated_rows(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def reference_rates(spark: SparkSession, folder: str, first: date = date(2024, 1, 1), last: date = date(2024, 1, 28)) -> DataFrame:
    """Write one agreed US-dollar value per currency or coin and day, and read the table back."""
    path = new_work_dir(spark, "reference_rates")
    bars = curated.daily_bars(curated_rows(spark, folder))
    curated.reference_rates(bars, configured_universe(spark, folder), first, last).write.parquet(path)
    return spark.read.parquet(path)


def rate_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly every two currencies or coins move together."""
    return curated.rate_correlations(reference_rates(spark, folder))


def stale_pairs(spark: SparkSession, folder: str, at: int = 1706486400, more_than: int = 1) -> DataFrame:
    """Configured pairs that their source stopped quoting, as of an epoch second."""
    return curated.stale_pairs(curated_rows(spark, folder), read_table(spark, folder, "universe_settings"),
                               read_table(spark, folder, "provider_polls"), at, more_than)


def provider_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a provider delivered no rates."""
    return monitoring.provider_outages(provider_poll_outcomes(spark, folder))


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late rate messages reach the topic, per source and day."""
    return monitoring.delivery_delays(_messages(spark, folder))


def cross_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rates within an envelope that disagree across three currencies."""
    return monitoring.cross_rates(_messages(spark, folder))
