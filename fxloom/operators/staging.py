"""Staging view and fingerprinted history rows of the raw quote table.

The staging view is the raw table with the epoch seconds turned into a UTC
timestamp; it filters and cleans nothing.  History rows add the hash_key,
computed from the raw epoch (not from ts), and the UTC day used to lay the
history table out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.epoch import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, epoch_day, epoch_to_ts
from fxloom.functions.fingerprint import with_hash_key, with_hash_text
from fxloom.schemas import DAY_COLUMN, HISTORY_COLUMNS, RAW_COLUMNS

# The staging view in SQL, over a raw table named by the caller.
STAGING_VIEW_SQL = f"""
SELECT source,
       CASE WHEN `timestamp` BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}
            THEN timestamp_seconds(`timestamp`) END AS ts,
       base_currency, target_currency, rate
FROM {{raw_table}}
"""


def stage_quotes(raw: DataFrame) -> DataFrame:
    """One row per raw row: source, ts, base_currency, target_currency, rate."""
    return raw.select(
        "source", epoch_to_ts(F.col("timestamp")).alias("ts"),
        "base_currency", "target_currency", "rate")


def epoch_timestamps(raw: DataFrame) -> DataFrame:
    """Each distinct raw epoch with its timestamp (null outside the range)."""
    epochs = raw.select(F.col("timestamp").alias("epoch")).distinct()
    return epochs.select("epoch", epoch_to_ts(F.col("epoch")).alias("ts"))


def hash_texts(raw: DataFrame) -> DataFrame:
    return with_hash_text(raw.select(*RAW_COLUMNS))


def hash_keys(raw: DataFrame) -> DataFrame:
    return with_hash_key(raw.select(*RAW_COLUMNS)).select("hash_key", *RAW_COLUMNS)


def history_rows(raw: DataFrame, with_day: bool = True) -> DataFrame:
    """Full-build rows of the history: hash_key, staged columns (and ts_day)."""
    keyed = with_hash_key(raw.select(*RAW_COLUMNS))
    cols = [F.col("hash_key"), F.col("source"), epoch_to_ts(F.col("timestamp")).alias("ts"),
            F.col("base_currency"), F.col("target_currency"), F.col("rate")]
    if with_day:
        cols.append(epoch_day(F.col("timestamp")).alias(DAY_COLUMN))
    return keyed.select(*cols)


def history_columns(df: DataFrame) -> DataFrame:
    return df.select(*HISTORY_COLUMNS)

