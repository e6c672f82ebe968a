import glob
import uuid

import pytest

from pyspark.sql import functions as F

from fxloom.operators import incremental, staging
from fxloom.schemas import RAW_QUOTES
from fxloom.sources import versions
from fxloom.sources.tables import work_root

# A letter is a distinct quote and the number its epoch.
Q = {"a": ("s1", 100, "USD", "EUR", 1.0), "b": ("s1", 200, "USD", "GBP", 2.0),
     "c": ("s2", 200, "USD", "JPY", 3.0), "n": ("s1", None, "USD", "CHF", 4.0)}


def raw(spark, letters):
    return spark.createDataFrame([Q[x] for x in letters], RAW_QUOTES)


def letters(spark, path):
    back = {v[3]: k for k, v in Q.items()}
    return sorted(back[r.target_currency] for r in incremental.read_history(spark, path).collect())


def fresh(spark):
    return f"{work_root(spark)}/test-history-{uuid.uuid4().hex}"


def test_first_run_and_rerun(spark):
    p = fresh(spark)
    assert incremental.refresh(spark, raw(spark, "ab"), p) == "created"
    assert letters(spark, p) == ["a", "b"]
    incremental.refresh(spark, raw(spark, "ab"), p)
    assert letters(spark, p) == ["a", "b"]


def test_new_row_tie_late_and_repeat(spark):
    p = fresh(spark)
    incremental.full_build(raw(spark, "a"), p)
    incremental.refresh(spark, raw(spark, "abb"), p)
    assert letters(spark, p) == ["a", "b", "b"]
    p = fresh(spark)
    incremental.full_build(raw(spark, "b"), p)
    incremental.refresh(spark, raw(spark, "bc"), p)     # c ties with the mark: not loaded
    assert letters(spark, p) == ["b"]
    incremental.refresh(spark, raw(spark, "ab"), p)     # a is late: not loaded
    assert letters(spark, p) == ["b"]


def test_null_epoch(spark):
    p = fresh(spark)
    incremental.refresh(spark, raw(spark, "an"), p)
    assert letters(spark, p) == ["a", "n"]
    p = fresh(spark)
    incremental.full_build(raw(spark, "a"), p)
    incremental.refresh(spark, raw(spark, "an"), p)
    assert letters(spark, p) == ["a"]


def test_empty_target_loads_everything(spark):
    p = fresh(spark)
    incremental.create_empty_history(spark, p)
    assert incremental.refresh(spark, raw(spark, "a"), p) == "loaded_empty_target"
    assert letters(spark, p) == ["a"]


def test_lookback_loads_late_rows_in_span(spark):
    p = fresh(spark)
    incremental.full_build(raw(spark, "b"), p)
    incremental.refresh(spark, raw(spark, "abc"), p, lookback_seconds=150)
    assert letters(spark, p) == ["a", "b", "c"]


def test_upsert_replaces_keys_and_keeps_repeats(spark):
    p = fresh(spark)
    incremental.full_build(raw(spark, "ab"), p)
    delta = staging.history_rows(raw(spark, "bbc"))
    incremental.upsert(spark, p, delta)
    assert letters(spark, p) == ["a", "b", "b", "c"]


def test_in_order_loads_equal_one_build(spark, sf001):
    from fxloom.sources.tables import read_table
    r = read_table(spark, sf001, "raw_quotes")
    p = fresh(spark)
    cuts = [1704153600 + i * 86400 * 7 for i in range(5)]
    incremental.full_build(r.where(F.col("timestamp") <= cuts[0]), p)
    for cut in cuts[1:]:
        incremental.refresh(spark, r.where(F.col("timestamp") <= cut), p)
    incremental.refresh(spark, r, p)
    expected = staging.history_rows(r, with_day=False).where(F.col("ts").isNotNull())
    got = incremental.read_history(spark, p).where(F.col("ts").isNotNull())
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    again = incremental.read_history(spark, p).count()
    incremental.refresh(spark, r, p)
    assert incremental.read_history(spark, p).count() == again


def test_upsert_finds_equal_keys_on_other_days(spark):
    # Made-up rows whose null fields shift the fingerprint text so that two
    # rows on different days share one hash_key.
    h = ("100000", 200000, None, "EUR", 1.0)       # day 2: text 100000||200000||EUR||1
    d = (None, 100000, "200000", "EUR", 1.0)       # day 1: the same text
    other = ("s1", 200001, "USD", "GBP", 2.0)      # another row on day 2
    for history_rows, expected in (([h, other], {("s1", "GBP"), (None, "EUR")}),
                                   ([h], {(None, "EUR")})):
        p = fresh(spark)
        incremental.full_build(spark.createDataFrame(history_rows, RAW_QUOTES), p)
        delta = staging.history_rows(spark.createDataFrame([d], RAW_QUOTES))
        incremental.upsert(spark, p, delta)
        got = {(r.source, r.target_currency) for r in incremental.read_history(spark, p).collect()}
        assert got == expected
        assert incremental.read_history(spark, p).count() == len(expected)


def test_bar_in_a_delta_text_finds_a_regular_row_of_another_day(spark):
    # Made-up rows with one fingerprint text, 1||200000||3||EUR||1, on different days.
    p = fresh(spark)
    incremental.full_build(spark.createDataFrame([("1", 200000, "3", "EUR", 1.0)], RAW_QUOTES), p)
    delta = staging.history_rows(spark.createDataFrame([("1||200000", 3, None, "EUR", 1.0)], RAW_QUOTES))
    incremental.upsert(spark, p, delta)
    assert [r.source for r in incremental.read_history(spark, p).collect()] == ["1||200000"]


def test_refresh_leaves_regular_rows_of_other_days_unread(spark):
    p = fresh(spark)
    incremental.full_build(spark.createDataFrame([Q["a"], ("s1", 200000, "USD", "GBP", 2.0)], RAW_QUOTES), p)
    old_day = f"{p.removeprefix('file:')}/load=*/ts_day=0"
    for file in glob.glob(f"{old_day}/**/*.parquet", recursive=True):
        with open(file, "wb") as broken:        # any read of it would fail
            broken.write(b"not Parquet")
    incremental.upsert(spark, p, staging.history_rows(spark.createDataFrame([("s1", 200001, "USD", "CHF", 2.0)], RAW_QUOTES)))
    history = incremental.read_history(spark, p, with_layout=True)
    assert history.where("ts_day = 2").count() == 2 and glob.glob(f"{old_day}/**/*.parquet", recursive=True)


def test_failing_delta_leaves_the_history_as_it_was(spark):
    p = fresh(spark)
    incremental.full_build(raw(spark, "ab"), p)
    broken = staging.history_rows(raw(spark, "c")).withColumn("rate", F.raise_error(F.lit("disk")).cast("double"))
    with pytest.raises(Exception, match="disk"):
        incremental.upsert(spark, p, broken)
    assert letters(spark, p) == ["a", "b"]


@pytest.mark.parametrize("step", ["_written", "put_version"])
def test_a_refresh_that_ends_early_changes_nothing(spark, monkeypatch, step):
    p = fresh(spark)
    incremental.full_build(raw(spark, "ab"), p)
    reader = incremental.read_history(spark, p)
    write = incremental._written

    def killed(*args):
        if step == "_written":
            write(*args)                        # all files are there, but nobody is told
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(incremental, step, killed)
        with pytest.raises(KeyboardInterrupt):
            incremental.upsert(spark, p, staging.history_rows(raw(spark, "bc")))
    assert letters(spark, p) == ["a", "b"]
    incremental.upsert(spark, p, staging.history_rows(raw(spark, "bc")))
    assert letters(spark, p) == ["a", "b", "c"] and reader.count() == 2     # an open reader keeps its version
    assert len(versions.unused_folders(spark, p)) == 1


def test_the_slower_of_two_writers_fails(spark):
    p = fresh(spark)
    incremental.full_build(raw(spark, "a"), p)
    seen = versions.current_version(spark, p)
    incremental.upsert(spark, p, staging.history_rows(raw(spark, "b")))
    with pytest.raises(Exception, match="exist"):
        versions.put_version(spark, p, seen, {})
    assert letters(spark, p) == ["a", "b"]


def test_rows_without_timestamp_are_not_doubled(spark):
    p = fresh(spark)
    incremental.full_build(raw(spark, "an"), p)
    incremental.upsert(spark, p, staging.history_rows(raw(spark, "nb")))
    assert letters(spark, p) == ["a", "b", "n"]


def test_mark_comes_from_the_newest_day_with_rows(spark):
    p = fresh(spark)
    incremental.full_build(raw(spark, "abn"), p)
    assert incremental.high_water_mark_seconds(spark, p) == 200


def test_a_delta_leaves_folders_without_its_keys_as_they_are(spark, monkeypatch):
    p = fresh(spark)
    incremental.full_build(raw(spark, "a"), p)
    first = set(versions.current_version(spark, p).folders)
    incremental.upsert(spark, p, staging.history_rows(raw(spark, "b")))     # the same day, but another key
    assert first < set(versions.current_version(spark, p).folders)
    monkeypatch.setattr(incremental, "MOST_FOLDERS", 2)
    incremental.upsert(spark, p, staging.history_rows(raw(spark, "c")))     # by now the day has many folders
    assert len(versions.current_version(spark, p).folders) == 2 and letters(spark, p) == ["a", "b", "c"]


def test_fingerprints_are_made_after_rows_are_dealt_out(spark):
    plan = incremental._built(raw(spark, "ab"))._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan.partition("RebalancePartitions")[0] and "md5" not in plan.partition("RebalancePartitions")[2]


def test_one_quote_per_fingerprint(spark):
    # Made-up rows: repeats, both zeros, NaN, and texts with a | or null fields that shift the fingerprint.
    rows = [("s", 1, "USD", "EUR", 0.0), ("s", 1, "USD", "EUR", 0.0), ("s", 1, "USD", "EUR", -0.0), ("s", 1, "USD", "EUR", float("nan")),
            ("1", 200000, "3", "EUR", 1.0), ("1||200000", 3, None, "EUR", 1.0), ("5", 6, None, "EUR", 1.0), (None, 5, "6", "EUR", 1.0)]
    quotes = spark.createDataFrame(rows, RAW_QUOTES)
    keys = [r.hash_key for r in staging.hash_keys(incremental.distinct_quotes(quotes)).collect()]
    assert len(keys) == len(set(keys)) == 5
    assert set(keys) == {r.hash_key for r in staging.hash_keys(quotes).collect()}


def test_a_refresh_of_one_busy_day_is_written_by_several_tasks(spark):
    p, day = fresh(spark), 86400
    quotes = spark.range(day // 10).select(F.lit("s1").alias("source"), (F.col("id") * 10 + day).alias("timestamp"), F.lit("USD").alias("base_currency"),
                                           F.lit("EUR").alias("target_currency"), F.rand(1).alias("rate"))
    small = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    incremental.refresh(spark, raw(spark, "ab"), p)
    spark.conf.set(small, "1b")
    try:
        incremental.refresh(spark, quotes, p)
    finally:
        spark.conf.unset(small)
    assert len(glob.glob(f"{p}/load=*/ts_day=1/irregular=false/*.parquet".removeprefix("file:"))) > 1
    assert incremental.read_history(spark, p).count() == 2 + day // 10
