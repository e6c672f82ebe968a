import uuid
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fxloom.operators import messages
from fxloom.plans import jobs
from fxloom.sources import raw_table, topic
from fxloom.sources.tables import new_work_dir, read_table, table_path
from fxloom.streaming.ledger import BatchLedger
from fxloom.streaming.load import RawLoadSink, RawTables, load_topic_to_raw
from fxloom.streaming.publish import LANDED_TABLES, PublishSink, land_heartbeat, start_publish


def _rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


def _tables(spark, root):
    return RawTables(spark, f"rate_{uuid.uuid4().hex[:8]}", root=f"{root}/tables")


def test_stream_load_equals_batch_flatten_and_survives_restart_and_retry(spark, sf001):
    records = read_table(spark, sf001, "rate_messages")
    batch = messages.flatten_messages(records)
    root = new_work_dir(spark, "test-load")
    landing = f"{root}/landing"
    first = records.where(F.col("offset") < 15)
    first.coalesce(1).write.parquet(landing)
    tables = _tables(spark, root)
    q = load_topic_to_raw(topic.topic_stream(spark, landing), tables, f"{root}/cp", trigger={"availableNow": True})
    q.awaitTermination()
    records.where(F.col("offset") >= 15).coalesce(1).write.mode("append").parquet(landing)
    q = load_topic_to_raw(topic.topic_stream(spark, landing), tables, f"{root}/cp", trigger={"availableNow": True})
    q.awaitTermination()
    # the same query delivers a batch again
    RawLoadSink(tables, f"load-{q.id}")(topic.select_topics(first, ("fx_rates_live",)), 0)
    assert _rows(tables.read_raw()) == _rows(batch)
    assert _rows(tables.read_quarantine().select("offset")) == _rows(
        messages.corrupt_messages(records).select("offset"))


def test_latest_start_skips_existing_records(spark, sf001):
    root = new_work_dir(spark, "test-latest")
    stream = topic.topic_stream(spark, table_path(sf001, "rate_messages") + "*", starting_offsets="latest")
    q = stream.writeStream.format("parquet").option("path", f"{root}/out") \
        .option("checkpointLocation", f"{root}/cp").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.schema("offset bigint").parquet(f"{root}/out").count() == 0


def _publish(spark, sf001, root, namespace):
    sink = PublishSink(spark, jobs.configured_universe(spark, sf001), f"{namespace}.batches", dump_path=f"{root}/topics")
    start_publish(spark, f"{root}/landing", sink, f"{root}/cp", trigger={"availableNow": True}).awaitTermination()


def test_polls_split_over_files_and_restarts_are_published_whole(spark, sf001):
    root = new_work_dir(spark, "test-publish")
    ns = f"rate_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {ns} LOCATION '{root}/catalog'")
    landed = {name: read_table(spark, sf001, name) for name in LANDED_TABLES}
    by_time = [r.fetched_at for r in landed["provider_polls"].select("fetched_at").distinct().orderBy("fetched_at").collect()]
    middle = by_time[len(by_time) // 2]
    seen = []
    for late in (False, True):
        for name, rows in landed.items():
            # the poll in the middle lands in two parts: some of its rows come after the restart
            part = (F.col("fetched_at") > middle) | ((F.col("fetched_at") == middle) & (F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 0))
            rows.where(part == F.lit(late)).write.mode("append").parquet(f"{root}/landing/{name}.parquet")
        _publish(spark, sf001, root, ns)
        seen.append({r.poll_id for r in jobs.published_rows(spark, f"{root}/topics").select("poll_id").distinct().collect()})
    assert seen[0] and seen[0] < seen[1]
    land_heartbeat(spark, f"{root}/landing", by_time[-1] + timedelta(minutes=11))
    _publish(spark, sf001, root, ns)
    _publish(spark, sf001, root, ns)
    streamed = jobs.published_rows(spark, f"{root}/topics")
    assert _rows(streamed) == _rows(jobs.publish_poll_cycle(spark, sf001))
    assert streamed.select("poll_id").distinct().count() == topic.read_published(spark, f"{root}/topics").count()


def test_end_to_end_raw_rows_equal_published_rows(spark, sf001):
    history = jobs.end_to_end_from_responses(spark, sf001)
    published = jobs.publish_poll_cycle(spark, sf001).where(F.col("target_currency").isNotNull())
    got = _rows(history.select("source", F.unix_seconds("ts"), "base_currency", "target_currency", "rate"))
    assert got == _rows(published.select("source", "timestamp", "base_currency", "target_currency", "rate"))
    assert history.select("hash_key").where(F.col("hash_key").isNull()).count() == 0


def test_batch_that_broke_off_is_written_once(spark, sf001, monkeypatch):
    records = read_table(spark, sf001, "rate_messages").where(F.col("topic") == "fx_rates_live")
    tables = _tables(spark, new_work_dir(spark, "test-rewrite"))
    sink = RawLoadSink(tables, "load")

    def killed(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(raw_table, "change_version", killed)     # after the data, before it counts
        with pytest.raises(KeyboardInterrupt):
            sink(records, 7)
    assert tables.read_raw().count() == 0
    sink(records, 7)
    sink(records, 7)
    assert _rows(tables.read_raw()) == _rows(messages.flatten_messages(records))
    assert tables.read_quarantine().count() == messages.corrupt_messages(records).count()


def test_ledger_keeps_one_row_per_load(spark):
    root, ns = new_work_dir(spark, "test-ledger"), f"rate_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {ns} LOCATION '{root}'")
    ledger = BatchLedger(spark, f"{ns}.batches")
    assert not ledger.written("a", 0)
    for batch_id in range(3):
        ledger.record("a", batch_id, 10)
    ledger.record("b", 0, 10)
    assert ledger.written("a", 1) and ledger.written("a", 2) and not ledger.written("a", 3) and not ledger.written("b", 1)
    rows = spark.read.option("recursiveFileLookup", "true").parquet(ledger.location).select("load_name", "batch_id").collect()
    assert sorted(map(tuple, rows)) == [("a", 2), ("b", 0)]


def _drain(spark, dump, tables, checkpoint, start="earliest"):
    stream = topic.topic_stream(spark, dump, starting_offsets=start, checkpoint=checkpoint)
    load_topic_to_raw(stream, tables, checkpoint, trigger={"availableNow": True}).awaitTermination()


def _put(spark, sf001, dump, low, high):
    """Add the first partition's records with these offsets to a topic dump."""
    records = read_table(spark, sf001, "rate_messages").where(
        (F.col("topic") == "fx_rates_live") & (F.col("partition") == 0) & F.col("offset").between(low, high))
    records.write.mode("append").parquet(dump)
    return records


def test_two_loads_with_their_own_checkpoints_fill_one_table(spark, sf001):
    root = new_work_dir(spark, "test-two-loads")
    tables = _tables(spark, root)
    first, second = _put(spark, sf001, f"{root}/one", 0, 9), _put(spark, sf001, f"{root}/two", 10, 19)
    _drain(spark, f"{root}/one", tables, f"{root}/cp1")
    _drain(spark, f"{root}/two", tables, f"{root}/cp2")
    assert _rows(tables.read_raw()) == _rows(messages.flatten_messages(first.union(second)))


def test_latest_load_finds_what_arrived_while_it_was_stopped(spark, sf001):
    root = new_work_dir(spark, "test-stopped")
    tables = _tables(spark, root)
    _put(spark, sf001, f"{root}/dump", 0, 9)
    _drain(spark, f"{root}/dump", tables, f"{root}/cp", "latest")
    assert tables.read_raw().count() == 0
    late = _put(spark, sf001, f"{root}/dump", 10, 19)
    _drain(spark, f"{root}/dump", tables, f"{root}/cp", "latest")
    assert _rows(tables.read_raw()) == _rows(messages.flatten_messages(late))
