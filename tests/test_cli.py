import uuid

from fxloom.plans import cli
from fxloom.schemas import RAW_QUOTES
from fxloom.sources.raw_table import append_raw, create_raw_table
from fxloom.sources.tables import new_work_dir

RULE_SCHEMA = ("rule_id int, model string, column_name string, test string, accepted_values array<string>, "
               "to_model string, to_field string")


def _setup(spark, rows, rules):
    root = new_work_dir(spark, "test-cli")
    ns = f"rate_{uuid.uuid4().hex[:8]}"
    table = create_raw_table(spark, ns, location=f"{root}/raw", namespace_location=root)
    append_raw(spark.createDataFrame(rows, RAW_QUOTES), table)
    spark.createDataFrame(rules, RULE_SCHEMA).write.parquet(f"{root}/rules")
    return table, f"{root}/history", f"{root}/rules"


def test_quality_suite_exit_status(spark):
    rows = [("cl", 1704067200, "USD", "EUR", 0.9), ("cg", 1704067201, "BITCOIN", "USD", 42000.0)]
    strict = [(1, "staged_quotes", "base_currency", "accepted_values", ["USD", "EUR", "GBP"], None, None)]
    table, history, rules = _setup(spark, rows, strict)
    assert cli.main(["model-run", "--raw-table", table, "--history", history]) == 0
    assert cli.main(["quality-suite", "--raw-table", table, "--history", history, "--rules", rules]) == 1
    lenient = [(1, "staged_quotes", "source", "not_null", None, None, None)]
    table, history, rules = _setup(spark, rows, lenient)
    assert cli.main(["quality-suite", "--raw-table", table, "--history", history, "--rules", rules]) == 0


def test_publish_sends_what_has_landed_once(spark, sf001, tmp_path):
    from datetime import datetime
    from fxloom.plans import jobs
    from fxloom.sources.tables import read_table
    from fxloom.streaming.publish import LANDED_TABLES, land_heartbeat
    for name in LANDED_TABLES:
        read_table(spark, sf001, name).write.parquet(f"{tmp_path}/landing/{name}.parquet")
    land_heartbeat(spark, f"{tmp_path}/landing", datetime(2024, 2, 1))
    spark.sql(f"CREATE NAMESPACE published_once LOCATION '{tmp_path}/catalog'")
    command = ["publish", "--landing", f"{tmp_path}/landing", "--settings", f"{sf001}/universe_settings.parquet",
               "--topic-dump", f"{tmp_path}/topics", "--namespace", "published_once", "--checkpoint", f"{tmp_path}/checkpoint",
               "--once"]
    assert cli.main(command) == 0 and cli.main(command) == 0
    sent = jobs.published_rows(spark, f"{tmp_path}/topics")
    assert sent.count() == jobs.publish_poll_cycle(spark, sf001).count()
