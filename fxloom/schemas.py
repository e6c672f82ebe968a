"""Schemas of the datasets the jobs read and write."""

from pyspark.sql import types as T

RATE_MAP = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))

# Column that receives the raw text of an envelope that does not fit the schema.
CORRUPT_COLUMN = "_corrupt_record"

ENVELOPE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("rates_by_base", RATE_MAP),
])

ENVELOPE_WITH_CORRUPT = T.StructType(ENVELOPE.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# One record of a message topic, as a Kafka source or a topic dump delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RAW_QUOTES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])
RAW_COLUMNS = [f.name for f in RAW_QUOTES.fields]

STAGED_COLUMNS = ["source", "ts", "base_currency", "target_currency", "rate"]
HISTORY_COLUMNS = ["hash_key"] + STAGED_COLUMNS

# Partition column of the history table: the UTC day of ts, as days since 1970-01-01.
DAY_COLUMN = "ts_day"

PROVIDER_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PROVIDER_RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("body", T.StringType()),
])

FOREX_RATES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

# Flat form of an envelope: one row per (base, target) entry, with null target
# for a base without entries and null base for an envelope without bases.
FLAT_ENVELOPE_COLUMNS = ["poll_id", "source", "timestamp", "base_currency", "target_currency", "rate"]
