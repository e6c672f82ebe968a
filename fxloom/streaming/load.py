"""The load job: topic records to the raw quote table, micro-batch by micro-batch.

Each micro-batch is parsed and flattened exactly as in batch; quotes are
appended to the raw table and records the parse rejects to a quarantine table
beside it.  Progress lives in the query's checkpoint.  The raw table notes a load's
last batch in the same step that adds its rows, so a batch delivered again (after a
failure anywhere before Spark's commit) is skipped.  Its rejects have a folder
of their own, which is then written again.  Empty micro-batches write nothing.
"""

from __future__ import annotations

from typing import Mapping, Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators.messages import corrupt_messages, flatten_messages, recovered_quotes
from fxloom.schemas import RAW_COLUMNS
from fxloom.sources.jdbc import append_jdbc
from fxloom.sources.raw_table import (append_raw, create_raw_table, create_table_like, holds_batch, last_batches,
                                      table_location)
from fxloom.streaming.ledger import load_identity

QUARANTINE_COLUMNS = "topic STRING, `partition` INT, `offset` BIGINT, raw STRING"


class RawTables:
    """The raw table with its quarantine, in one namespace."""

    def __init__(self, spark: SparkSession, namespace: str = "rate", table: str = "exchange_rates",
                 root: Optional[str] = None):
        self.spark = spark
        loc = (lambda name: f"{root}/{name}") if root else (lambda name: None)
        self.raw = create_raw_table(spark, namespace, table, location=loc(table),
                                    namespace_location=root)
        self.quarantine = create_table_like(spark, f"{namespace}.{table}_rejects", QUARANTINE_COLUMNS,
                                            loc(f"{table}_rejects"))
        self.quarantine_location = table_location(spark, self.quarantine)

    def read_raw(self) -> DataFrame:
        return self.spark.table(self.raw).select(*RAW_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.quarantine)
        return self.spark.table(self.quarantine)


class RawLoadSink:
    """foreachBatch sink of the load job (callable with batch_df, batch_id)."""

    def __init__(self, tables: RawTables, load_name: str):
        self.tables = tables
        self.load_name = load_name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        load = load_identity(batch, self.load_name)
        if holds_batch(self.tables.spark, self.tables.raw, load, batch_id):
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            corrupt_messages(batch, topics=None).write.mode("overwrite") \
                .parquet(f"{self.tables.quarantine_location}/load-{load}-{int(batch_id):012d}")
            append_raw(flatten_messages(batch, topics=None), self.tables.raw, load, batch_id)
        finally:
            batch.unpersist()


def replay_quarantine(tables: RawTables) -> DataFrame:
    """Append the quotes that can still be read from quarantined records to the raw table; returns them.

    The raw table notes, in the step that adds the quotes, up to which offset of every topic partition
    the quarantine was replayed, so another run adds only what was rejected since.  The quarantine keeps all
    its records.  Run one replay at a time."""
    spark, rejected = tables.spark, tables.read_quarantine()
    done = last_batches(spark, tables.raw)
    ends = rejected.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).collect()
    spans = [(row.topic, row.partition, done.get(f"replay-{row.topic}-{row.partition}", -1), row.offset) for row in ends]
    asked = spark.createDataFrame(spans, "topic string, partition int, after bigint, until bigint")
    records = rejected.join(asked, ["topic", "partition"]).where("offset > after AND offset <= until") \
        .select("topic", "partition", "offset", F.col("raw").cast("binary").alias("value"))
    quotes = recovered_quotes(records)
    if any(after < until for _, _, after, until in spans):
        append_raw(quotes, tables.raw, batches={f"replay-{topic}-{part}": until for topic, part, _, until in spans})
    return quotes


class JdbcLoadSink:
    """foreachBatch sink appending each non-empty batch to a relational table.

    JDBC appends are at least once: a batch retried after a failure between
    the database commit and Spark's commit is appended again.
    """

    def __init__(self, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10_000):
        self.url, self.table, self.properties, self.batch_size = url, table, dict(properties), batch_size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            append_jdbc(flatten_messages(batch, topics=None), self.url, self.table, self.properties,
                        self.batch_size)
        finally:
            batch.unpersist()


def start_load(records: DataFrame, sink, checkpoint: str, trigger: Optional[dict] = None,
               query_name: Optional[str] = None):
    """Start the load query over a record stream; returns the StreamingQuery.

    `trigger` defaults to a micro-batch every 30 seconds; pass
    {"availableNow": True} to drain what is there and stop.
    """
    writer = records.writeStream.foreachBatch(sink).outputMode("append") \
        .option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def load_topic_to_raw(records: DataFrame, tables: RawTables, checkpoint: str, load_name: str = "load",
                      trigger: Optional[dict] = None):
    return start_load(records, RawLoadSink(tables, load_name), checkpoint, trigger)

