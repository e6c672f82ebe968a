"""Hourly rates and alerts, kept up to date while messages arrive.

The result is a table with versions that holds, period by period (an hour, or the span that alerts
look back), the distinct clean quotes and what is made from them.  A micro-batch adds its quotes to the
periods that they fall on and makes only the results anew that depend on those, however long ago they
were, so a late quote counts at its own time and a repeated one counts once.  Quotes, results and the
batch's number change in one step: a batch that breaks off or comes again makes no difference.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators.curated import HOUR, curated_quotes
from fxloom.operators.messages import flatten_messages
from fxloom.operators.monitoring import rate_alerts
from fxloom.operators.universe import Universe
from fxloom.sources.tables import hadoop_path
from fxloom.sources.versions import current_version, new_folder, put_version
from fxloom.streaming.ledger import load_identity

QUOTES = "source string, ts timestamp, base_currency string, target_currency string, rate double"
RATES = ("source string, base_currency string, target_currency string, hour_start timestamp, mean_rate double, "
         "low double, high double, n_quotes bigint")
ALERTS = "source string, base_currency string, target_currency string, ts timestamp, rate double, low double, high double"


def hourly_rates(quotes: DataFrame) -> DataFrame:
    """Mean, lowest and highest rate and number of distinct clean quotes per source, pair and UTC hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / HOUR) * HOUR)
    return quotes.groupBy("source", "base_currency", "target_currency", hour.alias("hour_start")).agg(
        F.avg("rate").alias("mean_rate"), F.min("rate").alias("low"), F.max("rate").alias("high"), F.count("*").alias("n_quotes"))


def _read(spark: SparkSession, path: str, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in folders])


def read_results(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current results of a `PeriodSink`."""
    version = current_version(spark, path)
    return _read(spark, path, [f for f, about in version.folders.items() if about["kind"] == "results"] if version else [], schema)


def read_hourly_rates(spark: SparkSession, path: str) -> DataFrame:
    return read_results(spark, path, RATES)


class PeriodSink:
    """foreachBatch sink that keeps results made from clean quotes up to date at `path`, period by period.

    `results` makes the results from quotes; each has a time in column `time`.  Those of a period may depend on
    its own quotes and, with `looks_back`, on those of the period before."""

    def __init__(self, spark: SparkSession, universe: Universe, path: str, load_name: str, period: int,
                 results: Callable[[DataFrame], DataFrame], time: str, looks_back: bool = False):
        self.spark, self.universe, self.path, self.load_name = spark, universe, path, load_name
        self.period, self.results, self.time, self.reach = period, results, time, int(looks_back)
        if current_version(spark, path) is None:
            put_version(spark, path, None, {})

    def _period(self, time: str):
        return F.floor(F.unix_seconds(time) / self.period)

    def _written(self, rows: DataFrame, time: str, load: str, kind: str) -> dict:
        """Write one folder a period; returns them with what is noted on each."""
        rows.withColumn("period", self._period(time)).hint("rebalance", "period").write.partitionBy("period") \
            .parquet(f"{self.path}/{load}/{kind}")
        fs, periods = hadoop_path(self.spark, f"{self.path}/{load}/{kind}/period=*")
        names = [found.getPath().getName() for found in fs.globStatus(periods) or []]
        return {f"{load}/{kind}/{name}": {"kind": kind, "period": int(name.partition("=")[2])} for name in names}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = load_identity(batch, self.load_name)
        before = current_version(self.spark, self.path)
        if batch_id <= before.notes.get(name, -1):
            return
        arrived = curated_quotes(flatten_messages(batch, topics=None), self.universe).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # a few periods, or all there are at first
            touched = {row[0] for row in arrived.select(self._period("ts")).distinct().collect()}
            if not touched:
                return
            quotes = {f: about["period"] for f, about in before.folders.items() if about["kind"] == "quotes"}
            load = new_folder()
            stored = _read(self.spark, self.path, [f for f, period in quotes.items() if period in touched], QUOTES)
            new = self._written(stored.unionByName(arrived).distinct(), "ts", load, "quotes")
            quotes = {f: period for f, period in quotes.items() if period not in touched} | {f: about["period"] for f, about in new.items()}
            changed = {period + step for period in touched for step in range(self.reach + 1)}
            needed = changed | {period - self.reach for period in changed}
            made = self.results(_read(self.spark, self.path, [f for f, period in quotes.items() if period in needed], QUOTES))
            if self.reach:
                made = made.where(self._period(self.time).isin(changed))
            new |= self._written(made, self.time, load, "results")
            replaced = {"quotes": touched, "results": changed}
            kept = {f: about for f, about in before.folders.items() if about["period"] not in replaced[about["kind"]]}
            put_version(self.spark, self.path, before, kept | new, before.notes | {name: int(batch_id)})
        finally:
            arrived.unpersist()


class HourlyRatesSink(PeriodSink):
    """Keeps the hourly rates at `path` up to date."""

    def __init__(self, spark: SparkSession, universe: Universe, path: str, load_name: str = "hourly"):
        super().__init__(spark, universe, path, load_name, HOUR, hourly_rates, "hour_start")


class RateAlertsSink(PeriodSink):
    """Keeps the alerts at `path` up to date: quotes that moved by more than `limit` within `span` seconds."""

    def __init__(self, spark: SparkSession, universe: Universe, path: str, span: int = 86400, limit: float = 0.1,
                 load_name: str = "alerts"):
        super().__init__(spark, universe, path, load_name, span, lambda quotes: rate_alerts(quotes, span, limit), "ts", looks_back=True)


def read_rate_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_results(spark, path, ALERTS)


def start_updates(records: DataFrame, sink: PeriodSink, checkpoint: str, trigger: Optional[dict] = None):
    """Start the query over a record stream (every 30 seconds by default)."""
    return records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"processingTime": "30 seconds"})).start()
