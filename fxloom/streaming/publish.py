"""The publishing job: landed polls to one JSON message per envelope.

Pollers land their polls, the response bodies and the per-pair forex results in three
tables, file by file and in any order.  The job reads all three as streams and
holds the rows of a poll in its state until the poll is complete: every table must have
gone on by a grace period beyond the time of the poll.  Then all of its rows are normalised at
once with the batch functions, routed, serialised and written to the topic.

A table that stops growing holds the others back rather than letting its late rows
get lost.  Pollers that pause or find nothing to land say so with a heartbeat
(`land_heartbeat`), a row with a time but no poll.  A row that comes later than the grace
period after its poll is left out; the query's progress counts such rows.

Offline, every batch owns one folder of the dump (`batch=<name>-<id>`, then `topic=`),
rewritten if the batch is delivered again, and a batch ledger lets a redelivered
batch id be skipped, so no envelope is published twice, across restarts included.
"""

from __future__ import annotations

from datetime import datetime
from typing import Mapping, Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.operators.messages import envelope_json
from fxloom.operators.providers import all_envelopes, route_topics
from fxloom.operators.universe import Universe
from fxloom.schemas import FOREX_RATES, PROVIDER_POLLS, PROVIDER_RESPONSES
from fxloom.sources.tables import stream_table, table_path
from fxloom.sources.topic import poll_header, write_topic_records
from fxloom.streaming.ledger import BatchLedger, load_identity

GRACE = "10 minutes"
LANDED_TABLES = {"provider_polls": PROVIDER_POLLS, "provider_responses": PROVIDER_RESPONSES, "forex_rates": FOREX_RATES}

LANDING_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("body", T.StringType()),
])


def _landing_rows(table: DataFrame, kind: str) -> DataFrame:
    """A landed table in the common format, with its `kind`."""
    given = table.withColumn("kind", F.lit(kind))
    if kind == "forex":
        given = given.withColumn("source", F.lit("forex-python"))
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                          for f in LANDING_SCHEMA.fields])


def complete_polls(polls: DataFrame, responses: DataFrame, forex_rates: DataFrame, grace: str = GRACE) -> DataFrame:
    """The rows of three landed streams in the common format, each poll whole and in one micro-batch.

    A poll's rows share its id and `fetched_at`; rows without that time belong to no poll and are left out."""
    marked = [_landing_rows(table, kind).withWatermark("fetched_at", grace)
              for table, kind in ((polls, "poll"), (responses, "response"), (forex_rates, "forex"))]
    others = [f.name for f in LANDING_SCHEMA.fields if f.name not in ("poll_id", "fetched_at")]
    return marked[0].unionByName(marked[1]).unionByName(marked[2]).where("fetched_at is not null") \
        .groupBy("poll_id", "fetched_at").agg(F.collect_list(F.struct(*others)).alias("landed")) \
        .select("poll_id", "fetched_at", F.inline("landed")).select(*LANDING_SCHEMA.fieldNames())


def land_heartbeat(spark: SparkSession, landing: str, at: datetime) -> None:
    """Tell the publishing job that time has come to `at`: polls older than that by the grace period are complete."""
    for name, schema in LANDED_TABLES.items():
        row = [at if field.name == "fetched_at" else None for field in schema.fields]
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(table_path(landing, name))


def split_landing(rows: DataFrame):
    rows = rows.where(F.col("poll_id").isNotNull())  # no heartbeats
    polls = rows.where(F.col("kind") == "poll").select("poll_id", "source", "fetched_at")
    responses = rows.where(F.col("kind") == "response").select(
        "poll_id", "source", "fetched_at", "base_currency", "body")
    forex = rows.where(F.col("kind") == "forex").select(
        "poll_id", "fetched_at", "base_currency", "target_currency", "rate")
    return polls, responses, forex


def envelope_records(envelopes: DataFrame, topic_map: Optional[Mapping[str, str]] = None) -> DataFrame:
    """Topic records of envelopes: topic, value (UTF-8 JSON) and a poll-id header."""
    routed = route_topics(envelopes, topic_map)
    value = envelope_json(F.col("source"), F.col("timestamp"), F.col("rates_by_base")).cast("binary")
    return routed.select("topic", value.alias("value"), poll_header(F.col("poll_id")).alias("headers"))


def publish_envelopes(polls: DataFrame, responses: DataFrame, forex_rates: DataFrame, universe: Universe,
                      dump_path: Optional[str] = None, kafka_servers: Optional[str] = None,
                      topic_map: Optional[Mapping[str, str]] = None, mode: str = "append") -> None:
    envelopes = all_envelopes(polls, responses, forex_rates, universe)
    write_topic_records(envelope_records(envelopes, topic_map), dump_path, kafka_servers, mode)


class PublishSink:
    """foreachBatch sink of the publishing stream."""

    def __init__(self, spark: SparkSession, universe: Universe, ledger_table: str,
                 dump_path: Optional[str] = None, kafka_servers: Optional[str] = None,
                 topic_map: Optional[Mapping[str, str]] = None, load_name: str = "publish"):
        self.universe = universe
        self.ledger = BatchLedger(spark, ledger_table)
        self.dump_path, self.kafka_servers, self.topic_map = dump_path, kafka_servers, topic_map
        self.load_name = load_name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        load = load_identity(batch, self.load_name)
        if self.ledger.written(load, batch_id):
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            polls, responses, forex = split_landing(batch)
            # offline, each batch owns one folder of the dump and rewrites it if
            # delivered again; a Kafka producer is at least once
            target = (f"{self.dump_path}/batch={load}-{int(batch_id):012d}"
                      if self.dump_path else None)
            publish_envelopes(polls, responses, forex, self.universe, target,
                              self.kafka_servers, self.topic_map, mode="overwrite")
            self.ledger.record(load, batch_id, batch.count())
        finally:
            batch.unpersist()


def start_publish(spark: SparkSession, landing: str, sink: PublishSink, checkpoint: str,
                  trigger: Optional[dict] = None, grace: str = GRACE):
    """Start the publishing stream over the landed tables in a folder (every 30 s by default)."""
    streams = [stream_table(spark, landing, name, schema) for name, schema in LANDED_TABLES.items()]
    return complete_polls(*streams, grace=grace).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"processingTime": "30 seconds"})).start()
