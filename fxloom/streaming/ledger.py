"""Batch ledger: the last micro-batch that each load has written.

Each sink keeps a small table beside its data with one row per load, in a folder
of its own that every batch replaces, so the ledger stays as small after years as
on the first day.  A load's batch ids only grow: a micro-batch delivered again, as
after a failure between the write and Spark's commit, is at or below the last
one and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.sources.raw_table import create_table_like, table_location
from fxloom.sources.tables import path_exists

LEDGER_COLUMNS = "load_name STRING, batch_id BIGINT, n_rows BIGINT, written_at TIMESTAMP"


def load_identity(batch: DataFrame, name: str) -> str:
    """The name of a load joined with the id of the streaming query that delivers
    the batch, so that two queries into one table never take each other's batches
    for their own.  Outside a stream the name alone."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{name}-{query}" if query else name


class BatchLedger:
    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.location = table_location(spark, create_table_like(spark, table, LEDGER_COLUMNS))

    def _folder(self, load_name: str) -> str:
        return f"{self.location}/load-{load_name}"

    def written(self, load_name: str, batch_id: int) -> bool:
        folder = self._folder(load_name)
        if not path_exists(self.spark, folder):
            return False
        last = self.spark.read.schema(LEDGER_COLUMNS).parquet(folder).agg(F.max("batch_id")).first()[0]
        return last is not None and int(batch_id) <= last

    def record(self, load_name: str, batch_id: int, n_rows: int) -> None:
        row = self.spark.createDataFrame([(load_name, int(batch_id), int(n_rows))],
                                         "load_name string, batch_id bigint, n_rows bigint")
        row.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(self._folder(load_name))
