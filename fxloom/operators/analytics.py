"""Read-side views over the raw quotes: where providers disagree, and the
current rate board.

Only quotes with a timestamp inside the calendar window (1900..2199), a
source, a base, a target and a finite rate take part; bad epochs and error
rows would otherwise dominate both views.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.epoch import CALENDAR_END, CALENDAR_START


def usable_quotes(raw: DataFrame) -> DataFrame:
    rate, ts = F.col("rate"), F.col("timestamp")
    return raw.where(ts.between(CALENDAR_START, CALENDAR_END - 1) & F.col("source").isNotNull()
                     & F.col("base_currency").isNotNull() & F.col("target_currency").isNotNull()
                     & ~((F.col("base_currency") == "STATUS") & (F.col("target_currency") == "ERROR_CODE"))
                     & rate.isNotNull() & ~F.isnan(rate) & (F.abs(rate) != F.lit(float("inf"))))


def provider_rate_spread(raw: DataFrame) -> DataFrame:
    """Per pair and UTC hour quoted by two or more sources: each source's
    closing rate of the hour (its newest quote; the greatest rate on a tie),
    and the relative spread between the lowest and highest closing rates.

    Two aggregations, both combined map-side before their shuffles.
    """
    q = usable_quotes(raw).withColumn("hour_epoch", F.floor(F.col("timestamp") / 3600) * 3600)
    per_source = q.groupBy("base_currency", "target_currency", "hour_epoch", "source") \
        .agg(F.max(F.struct("timestamp", "rate"))["rate"].alias("close_rate"))
    spread = per_source.groupBy("base_currency", "target_currency", "hour_epoch").agg(
        F.count(F.lit(1)).alias("n_sources"), F.min("close_rate").alias("min_rate"),
        F.max("close_rate").alias("max_rate"))
    return spread.where(F.col("n_sources") >= 2).select(
        "base_currency", "target_currency", F.timestamp_seconds(F.col("hour_epoch")).alias("hour"),
        "n_sources", "min_rate", "max_rate",
        F.when(F.col("min_rate") > 0, (F.col("max_rate") - F.col("min_rate")) / F.col("min_rate"))
        .alias("rel_spread"))


def latest_rates(raw: DataFrame) -> DataFrame:
    """The newest quote of each (source, base, target): its ts and rate (the
    greatest rate when several share the newest second)."""
    newest = usable_quotes(raw).groupBy("source", "base_currency", "target_currency").agg(
        F.max(F.struct("timestamp", "rate")).alias("n"))
    return newest.select("source", "base_currency", "target_currency",
                         F.timestamp_seconds(F.col("n.timestamp")).alias("ts"), F.col("n.rate").alias("rate"))
