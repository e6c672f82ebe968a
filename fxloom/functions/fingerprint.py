"""Row fingerprint of a raw quote: the hash_key of the quote history.

The text joins source, the raw epoch, base, target and rate with '||', leaving
out null fields together with their separators (so it is never null), with the
numbers printed as PostgreSQL prints them.  The key is the lower-case hex MD5 of
the text's UTF-8 bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.numbers import with_float8_text

SEPARATOR = "||"
_RATE_TEXT = "__rate_text"


def with_hash_text(df: DataFrame, target: str = "hash_text") -> DataFrame:
    """Add the fingerprint text of raw-quote columns source, timestamp,
    base_currency, target_currency and rate."""
    df = with_float8_text(df, "rate", _RATE_TEXT)
    text = F.concat_ws(SEPARATOR, F.col("source"), F.col("timestamp").cast("string"),
                       F.col("base_currency"), F.col("target_currency"), F.col(_RATE_TEXT))
    return df.withColumn(target, text).drop(_RATE_TEXT)


def with_hash_key(df: DataFrame, target: str = "hash_key") -> DataFrame:
    """Add the 32-character MD5 hash_key of each raw quote."""
    df = with_float8_text(df, "rate", _RATE_TEXT)
    text = F.concat_ws(SEPARATOR, F.col("source"), F.col("timestamp").cast("string"),
                       F.col("base_currency"), F.col("target_currency"), F.col(_RATE_TEXT))
    return df.withColumn(target, F.md5(text)).drop(_RATE_TEXT)
