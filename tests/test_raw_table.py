"""Appends, packing and partial reads of the raw quote table."""

import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from fxloom.operators import incremental, staging
from fxloom.plans.flows import model_run
from fxloom.schemas import RAW_QUOTES
from fxloom.sources import raw_table, versions
from fxloom.sources.tables import PIECE_SETTING, new_work_dir, read_quotes

DAY = 86400
# Made-up quotes: nulls, NaN, an impossible epoch and a repeat among them.
QUOTES = [("s1", 100, "USD", "EUR", 1.0), ("s1", 100, "USD", "EUR", 1.0), (None, None, None, None, None), ("s1", DAY + 5, "USD", "GBP", 2.0),
          ("s2", 2 ** 62, "USD", "JPY", float("nan")), ("s2", 2 * DAY, "EUR", "USD", 3.0)]


def rows(df):
    return Counter(str(tuple(r)) for r in df.select(*RAW_QUOTES.fieldNames()).collect())


def table_with(spark, *appends):
    root = new_work_dir(spark, "test-raw")
    name = raw_table.create_raw_table(spark, f"rate_{uuid.uuid4().hex[:8]}", location=f"{root}/quotes", namespace_location=root)
    for quotes in appends:
        raw_table.append_raw(spark.createDataFrame(quotes, RAW_QUOTES), name)
    return name, root


def test_packing_keeps_all_rows_and_the_view(spark, monkeypatch):
    name, _ = table_with(spark, *([q] for q in QUOTES))
    view = raw_table.define_staging_view(spark, name, name + "_staged")
    location, before = raw_table.quotes_location(spark, name), rows(spark.table(name))
    assert before == rows(spark.createDataFrame(QUOTES, RAW_QUOTES))

    def killed(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(raw_table, "change_version", killed)       # all is written, but not switched
        with pytest.raises(KeyboardInterrupt):
            raw_table.pack_raw(spark, name)
    assert rows(spark.table(name)) == before

    assert raw_table.pack_raw(spark, name) == len(QUOTES) + 1      # with the empty folder of the new table
    assert len(versions.current_version(spark, location).folders) == 1 and rows(spark.table(name)) == before
    assert raw_table.pack_raw(spark, name) == 0
    raw_table.append_raw(spark.createDataFrame(QUOTES[:1], RAW_QUOTES), name)
    assert rows(spark.table(name)) == before + rows(spark.createDataFrame(QUOTES[:1], RAW_QUOTES))
    assert spark.table(view).count() == len(QUOTES) + 1


def test_large_files_are_left_alone(spark):
    name, _ = table_with(spark, QUOTES, QUOTES)
    location = raw_table.quotes_location(spark, name)
    folders = versions.current_version(spark, location).folders
    assert raw_table._groups(folders, 10, 1 << 30) == []
    assert all(len(group) == 1 for group in raw_table._groups(folders, 1 << 30, 1))


def test_an_append_during_packing_is_kept(spark, monkeypatch):
    name, _ = table_with(spark, QUOTES[:2], QUOTES[2:])
    write = raw_table._written

    def slowly(quotes, location):
        found = write(quotes, location)
        monkeypatch.undo()
        raw_table.append_raw(spark.createDataFrame(QUOTES[:1], RAW_QUOTES), name)
        return found
    monkeypatch.setattr(raw_table, "_written", slowly)
    raw_table.pack_raw(spark, name)
    assert rows(spark.table(name)) == rows(spark.createDataFrame(QUOTES + QUOTES[:1], RAW_QUOTES))


def test_a_refresh_opens_only_folders_with_newer_rows(spark):
    name, root = table_with(spark, QUOTES[:2], QUOTES[3:4])
    model_run(spark, name, name + "_staged", f"{root}/history")
    raw_table.append_raw(spark.createDataFrame(QUOTES[5:] + QUOTES[2:3], RAW_QUOTES), name)
    location = raw_table.quotes_location(spark, name)
    newest = list(versions.current_version(spark, location).folders)[-1]
    opened = raw_table.quotes_newer_than(spark, name, DAY + 5).inputFiles()
    assert opened and all(f"/{newest}/" in file for file in opened)
    model_run(spark, name, name + "_staged", f"{root}/history")
    assert incremental.read_history(spark, f"{root}/history").count() == 4


def test_late_rows_reach_the_history_by_arrival(spark):
    name, root = table_with(spark, QUOTES[3:])
    history = f"{root}/history"
    assert incremental.refresh_by_arrival(spark, name, history) == "created"
    raw_table.append_raw(spark.createDataFrame(QUOTES[:2], RAW_QUOTES), name)      # older than all before
    raw_table.pack_raw(spark, name)
    raw_table.append_raw(spark.createDataFrame(QUOTES[2:3], RAW_QUOTES), name)     # without an epoch
    for _ in range(2):
        incremental.refresh_by_arrival(spark, name, history)
        found = incremental.read_history(spark, history)
        expected = staging.history_rows(spark.createDataFrame(QUOTES, RAW_QUOTES), with_day=False)
        assert Counter(r.hash_key for r in found.collect()) == Counter(r.hash_key for r in expected.collect())
    assert versions.current_version(spark, history).number == 1


def test_days_are_rebuilt_from_corrected_quotes(spark):
    path = new_work_dir(spark, "test-days")
    raw = spark.createDataFrame(QUOTES, RAW_QUOTES)
    incremental.full_build(raw.withColumn("rate", F.col("rate") * 2), path)
    for _ in range(2):
        incremental.rebuild_days(spark, raw, path, date(1970, 1, 2), date(1970, 1, 2))
        rates = {r.target_currency: r.rate for r in incremental.read_history(spark, path).collect()}
        assert (rates["EUR"], rates["GBP"], rates["USD"]) == (2.0, 2.0, 6.0)
    assert incremental.read_history(spark, path).count() == len(QUOTES)


def test_packed_files_hold_a_bounded_number_of_rows(spark):
    name, _ = table_with(spark, *([q] for q in QUOTES))
    raw_table.pack_raw(spark, name, file_rows=3)
    (about,) = versions.current_version(spark, raw_table.quotes_location(spark, name)).folders.values()
    assert about["files"] > 1 and rows(spark.table(name)) == rows(spark.createDataFrame(QUOTES, RAW_QUOTES))
    assert raw_table.pack_raw(spark, name, file_rows=3) == 0


def test_quotes_are_read_in_small_pieces_unless_the_session_sets_them(spark, tmp_path):
    spark.createDataFrame(QUOTES, RAW_QUOTES).write.parquet(f"{tmp_path}/raw_quotes.parquet")
    before = spark.conf.get(PIECE_SETTING, None)
    try:
        for given, expected in ((None, "16m"), ("1m", "1m")):
            spark.conf.set(PIECE_SETTING, given) if given else spark.conf.unset(PIECE_SETTING)
            assert read_quotes(spark, str(tmp_path)).count() == len(QUOTES) and spark.conf.get(PIECE_SETTING) == expected
    finally:
        spark.conf.set(PIECE_SETTING, before) if before else spark.conf.unset(PIECE_SETTING)
