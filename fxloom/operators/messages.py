"""Envelope messages: parse, flatten, quarantine, nest and serialise.

An envelope is `{"source": s, "timestamp": epoch_seconds, "rates_by_base":
{base: {target: rate}}}`, carried as the UTF-8 value of one topic record.  The
same functions serve batch reads of a topic dump and micro-batches of the
stream load.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.schemas import CORRUPT_COLUMN, ENVELOPE_WITH_CORRUPT

DEFAULT_TOPICS = ("fx_rates_live",)
_PARSED = "__envelope"
_LOOSE_ENVELOPE = "source string, timestamp bigint, rates_by_base map<string,string>"
_NUMBER = r"\A(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN|-?Infinity)\z"


def select_topics(records: DataFrame, topics: Optional[Iterable[str]]) -> DataFrame:
    if topics is None:
        return records
    return records.where(F.col("topic").isin(list(topics)))


def payload_text(value: Column) -> Column:
    """The record value as text; Spark strings are UTF-8."""
    return value.cast("string")


def _parse(records: DataFrame) -> DataFrame:
    text = payload_text(F.col("value"))
    parsed = F.from_json(text, ENVELOPE_WITH_CORRUPT,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    return records.withColumn(_PARSED, parsed)


def _has_null_base() -> Column:
    missing = F.exists(F.map_values(F.col(f"{_PARSED}.rates_by_base")), lambda rates: rates.isNull())
    return F.coalesce(missing, F.lit(False))


def _rates() -> Column:
    """The parsed rates; null as a whole if any base has something else than an object."""
    return F.when(~_has_null_base(), F.col(f"{_PARSED}.rates_by_base"))


def _corrupt_flag() -> Column:
    # A null or empty payload parses to nothing but is not corrupt; anything
    # else that is no object or did not fit the schema, wholly or in one field, is.
    has_payload = F.col("value").isNotNull() & (F.length(F.col("value")) > 0)
    is_object = F.btrim(payload_text(F.col("value")), F.lit(" \t\r\n")).startswith("{")
    return has_payload & (F.col(f"{_PARSED}.{CORRUPT_COLUMN}").isNotNull() | ~is_object | _has_null_base())


def _entry_count(rates: Column) -> Column:
    return F.aggregate(F.map_values(rates), F.lit(0), lambda acc, m: acc + F.size(m))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """One row per record: topic, partition, offset, source, timestamp, n_bases,
    n_rates and corrupt."""
    p = _parse(records)
    rates = _rates()
    return p.select(
        "topic", "partition", "offset",
        F.col(f"{_PARSED}.source").alias("source"),
        F.col(f"{_PARSED}.timestamp").alias("timestamp"),
        F.when(rates.isNotNull(), F.size(rates)).alias("n_bases"),
        F.when(rates.isNotNull(), _entry_count(rates)).alias("n_rates"),
        _corrupt_flag().alias("corrupt"),
    )


def parsed_envelopes(records: DataFrame) -> DataFrame:
    """Records with the parsed envelope fields and the corrupt flag."""
    p = _parse(records)
    return p.select(
        "*",
        F.col(f"{_PARSED}.source").alias("env_source"),
        F.col(f"{_PARSED}.timestamp").alias("env_timestamp"),
        _rates().alias("env_rates"),
        _corrupt_flag().alias("corrupt"),
    ).drop(_PARSED)


def flatten_messages(records: DataFrame, topics: Optional[Iterable[str]] = DEFAULT_TOPICS) -> DataFrame:
    """One quote row per target entry of each base entry of each parsed record.

    Records whose rates did not parse, or that carry no entries, give no rows;
    repeated keys give one row each; nothing is deduplicated.
    """
    p = _parse(select_topics(records, topics))
    by_base = p.select(
        F.col(f"{_PARSED}.source").alias("source"),
        F.col(f"{_PARSED}.timestamp").alias("timestamp"),
        F.explode(_rates()).alias("base_currency", "targets"))
    return by_base.select(
        "source", "timestamp", "base_currency",
        F.explode("targets").alias("target_currency", "rate"))


def corrupt_messages(records: DataFrame, topics: Optional[Iterable[str]] = DEFAULT_TOPICS) -> DataFrame:
    """Records the envelope parse rejects wholly or in part, with their raw text."""
    p = _parse(select_topics(records, topics))
    return p.where(_corrupt_flag()).select(
        "topic", "partition", "offset", payload_text(F.col("value")).alias("raw"))


def recovered_quotes(records: DataFrame) -> DataFrame:
    """The quotes inside records that gave none, read entry by entry: topic, partition, offset and the quote.

    Envelopes may be wrapped in an array.  Entries whose rate is a number, null or a text that is
    exactly a number are kept as they are; other entries, and bases that are no object, are left out one by
    one.  Source and timestamp are null where they do not fit.  Payloads that are cut off
    or not JSON give nothing, and neither do records that `flatten_messages` can read."""
    p = _parse(records)
    unread = p.where(_corrupt_flag() & (F.coalesce(_entry_count(_rates()), F.lit(0)) == 0))
    text = F.btrim(payload_text(F.col("value")), F.lit(" \t\r\n"))
    found = F.when(text.startswith("["), F.from_json(text, "array<string>")).otherwise(F.array(text))
    record = ["topic", "partition", "offset"]
    envelopes = unread.select(*record, F.explode(found).alias("text")).where(F.col("text").startswith("{")) \
        .select(*record, F.from_json("text", _LOOSE_ENVELOPE).alias("e"))
    bases = envelopes.select(*record, "e.source", "e.timestamp", F.explode("e.rates_by_base").alias("base_currency", "text"))
    entries = bases.where(F.col("text").startswith("{")).select(
        *record, "source", "timestamp", "base_currency",
        F.explode(F.from_json("text", "map<string,string>")).alias("target_currency", "text"))
    return entries.where(F.col("text").isNull() | F.col("text").rlike(_NUMBER)).select(
        *record, "source", "timestamp", "base_currency", "target_currency", F.col("text").cast("double").alias("rate"))


def nest_envelopes(quotes: DataFrame) -> DataFrame:
    """One envelope per (source, timestamp) of flat quotes.

    Null source or timestamp are group values of their own.  A (source,
    timestamp, base, target) that occurs several times appears once; of its
    differing rates the greatest is kept (null only when all are null).
    Repeats are combined before the first shuffle, so a replayed block or a
    hot key costs no more than one entry; the deduplicated entries are then
    shuffled once on (source, timestamp) and nested without further exchanges.
    """
    q = quotes.where(F.col("base_currency").isNotNull() & F.col("target_currency").isNotNull())
    entries = q.groupBy("source", "timestamp", "base_currency", "target_currency") \
        .agg(F.max("rate").alias("rate")).repartition("source", "timestamp")
    bases = entries.groupBy("source", "timestamp", "base_currency").agg(
        F.map_from_entries(F.collect_list(F.struct("target_currency", "rate"))).alias("targets"))
    return bases.groupBy("source", "timestamp").agg(
        F.map_from_entries(F.collect_list(F.struct("base_currency", "targets"))).alias("rates_by_base"))


def envelope_json(source: Column, timestamp: Column, rates_by_base: Column) -> Column:
    return F.to_json(F.struct(source.alias("source"), timestamp.alias("timestamp"),
                              rates_by_base.alias("rates_by_base")))


def serialise_envelopes(envelopes: DataFrame) -> DataFrame:
    """source, timestamp and value: the UTF-8 JSON bytes of each envelope.

    NaN and infinite rates are written as the strings "NaN"/"Infinity", which
    the envelope parse reads back as the same doubles; null rates as null.
    """
    value = envelope_json(F.col("source"), F.col("timestamp"), F.col("rates_by_base")).cast("binary")
    return envelopes.select("source", "timestamp", value.alias("value"))


def flatten_outer(envelopes: DataFrame, rates: str = "rates_by_base", keep=()) -> DataFrame:
    """Flat envelope rows that keep empty envelopes and empty bases.

    One row per entry; a base without entries gives one row with null target
    and rate, an envelope without bases one row with null base as well.
    """
    by_base = envelopes.select(*keep, F.explode_outer(F.col(rates)).alias("base_currency", "targets"))
    return by_base.select(*keep, "base_currency",
                          F.explode_outer("targets").alias("target_currency", "rate"))
