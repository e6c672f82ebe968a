"""Command line for the scheduled jobs.

  python -m fxloom.plans.cli model-run   --raw-table rate.exchange_rates --history PATH
  python -m fxloom.plans.cli quality-suite --raw-table rate.exchange_rates --history PATH --rules PATH
  python -m fxloom.plans.cli load --topic-dump PATH --checkpoint PATH [--kafka HOST:PORT --topics fx_rates_live]
  python -m fxloom.plans.cli hourly-rates --topic-dump PATH --settings PATH --rates PATH --checkpoint PATH
  python -m fxloom.plans.cli pack --raw-table rate.exchange_rates
  python -m fxloom.plans.cli publish --landing PATH --settings PATH --checkpoint PATH --kafka HOST:PORT

`quality-suite` exits with status 1 when any rule fails; nothing it built is
rolled back.  Sessions come from spark-submit; the checkpoint folder must be
shared by the cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fxloom.operators.incremental import refresh_by_arrival
from fxloom.operators.quality import QualityCheckFailed
from fxloom.operators.universe import load_universe
from fxloom.plans.flows import model_run, quality_suite
from fxloom.sources.raw_table import pack_raw
from fxloom.sources.topic import kafka_stream, topic_stream
from fxloom.streaming.hourly import HourlyRatesSink, start_updates
from fxloom.streaming.load import RawTables, load_topic_to_raw
from fxloom.streaming.publish import GRACE, PublishSink, start_publish


def view_name(args) -> str:
    return args.view or args.raw_table.rsplit(".", 1)[0] + ".staged_quotes"


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="fxloom")
    sub = ap.add_subparsers(dest="cmd", required=True)
    mr = sub.add_parser("model-run")
    mr.add_argument("--raw-table", required=True)
    mr.add_argument("--view", default=None)
    mr.add_argument("--history", required=True)
    mr.add_argument("--lookback", type=int, default=0, help="seconds before the mark to read again")
    mr.add_argument("--by-arrival", action="store_true", help="take in what arrived since the last such run, however old")
    mr.add_argument("--full-refresh", action="store_true", help="rebuild the history from all raw rows")
    qs = sub.add_parser("quality-suite")
    qs.add_argument("--raw-table", required=True)
    qs.add_argument("--view", default=None)
    qs.add_argument("--history", required=True)
    qs.add_argument("--rules", required=True, help="Parquet table of quality rules")
    ld, hr = sub.add_parser("load"), sub.add_parser("hourly-rates")
    for reader, start in ((ld, "latest"), (hr, "earliest")):
        reader.add_argument("--topic-dump")
        reader.add_argument("--kafka")
        reader.add_argument("--topics", default="fx_rates_live")
        reader.add_argument("--starting-offsets", default=start)
        reader.add_argument("--checkpoint", required=True)
        reader.add_argument("--once", action="store_true", help="drain what is there and stop")
        reader.add_argument("--max-per-trigger", type=int, default=None,
                            help="bound each micro-batch: files of a dump, or offsets of a Kafka topic")
    hr.add_argument("--settings", required=True, help="Parquet table of the configured currencies and coins")
    hr.add_argument("--rates", required=True, help="folder of the hourly rates")
    ld.add_argument("--namespace", default="rate")
    ld.add_argument("--table", default="exchange_rates")
    pk = sub.add_parser("pack")
    pk.add_argument("--raw-table", required=True)
    pb = sub.add_parser("publish")
    pb.add_argument("--landing", required=True, help="folder with the three tables that pollers land")
    pb.add_argument("--grace", default=GRACE, help="how long after a poll its last rows may land")
    pb.add_argument("--settings", required=True, help="Parquet table of the configured currencies and coins")
    target = pb.add_mutually_exclusive_group(required=True)
    target.add_argument("--topic-dump")
    target.add_argument("--kafka")
    pb.add_argument("--namespace", default="rate", help="where the list of published batches is kept")
    pb.add_argument("--checkpoint", required=True)
    pb.add_argument("--once", action="store_true", help="publish what has landed and stop")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"fxloom-{args.cmd}").getOrCreate()
    if args.cmd == "model-run":
        print(refresh_by_arrival(spark, args.raw_table, args.history) if args.by_arrival else
              model_run(spark, args.raw_table, view_name(args), args.history, args.lookback, args.full_refresh))
        return 0
    if args.cmd == "pack":
        print(pack_raw(spark, args.raw_table))
        return 0
    if args.cmd == "quality-suite":
        report, ok = quality_suite(spark, args.raw_table, view_name(args), args.history,
                                   spark.read.parquet(args.rules), fail_on_failure=False)
        for rule in report.orderBy("rule_id").toLocalIterator():
            print(*rule, sep="\t")
        if not ok:
            print(QualityCheckFailed("at least one quality rule failed"), file=sys.stderr)
        return 0 if ok else 1
    trigger = {"availableNow": True} if args.once else None
    if args.cmd == "publish":
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {args.namespace}")
        sink = PublishSink(spark, load_universe(spark.read.parquet(args.settings)), f"{args.namespace}.published_batches",
                           dump_path=args.topic_dump, kafka_servers=args.kafka)
        start_publish(spark, args.landing, sink, args.checkpoint, trigger, args.grace).awaitTermination()
        return 0
    topics = args.topics.split(",")
    if args.kafka:
        extra = {"maxOffsetsPerTrigger": args.max_per_trigger} if args.max_per_trigger else {}
        records = kafka_stream(spark, args.kafka, topics, args.starting_offsets, **extra)
    else:
        records = topic_stream(spark, args.topic_dump, topics, args.starting_offsets,
                               max_files_per_trigger=args.max_per_trigger, checkpoint=args.checkpoint)
    if args.cmd == "hourly-rates":
        hourly = HourlyRatesSink(spark, load_universe(spark.read.parquet(args.settings)), args.rates)
        start_updates(records, hourly, args.checkpoint, trigger).awaitTermination()
        return 0
    tables = RawTables(spark, args.namespace, args.table)
    load_topic_to_raw(records, tables, args.checkpoint, trigger=trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
