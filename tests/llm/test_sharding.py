"""Shards hold every row once, in ranges of nearly equal size."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxloom.llm import sharding
from fxloom.sources.tables import new_work_dir

RECORDS = "id long, key long, size long, shard string, range int"


def checked(spark, rows, shards):
    records = spark.createDataFrame([(*row, "old", 0) for row in rows], RECORDS).repartition(5)
    found = sharding.into_shards(records, "key", "size", "id", shards)
    assert found.columns == ["id", "key", "size", "range", "shard", "slot"]
    found = found.collect()
    assert Counter((r.id, r.key, r.size) for r in found) == Counter(rows)
    members = defaultdict(list)
    for r in found:
        members[r.shard].append(r)
    for r in members.values():
        assert sorted(x.slot for x in r) == list(range(len(r)))
    keys = [[-2 ** 63 if x.key is None else x.key for x in members[s]] for s in sorted(members)]
    assert all(max(a) <= min(b) for a, b in zip(keys, keys[1:]))
    cut = {max(a) for a, b in zip(keys, keys[1:]) if max(a) == min(b)}  # only keys too large for one range
    assert all(sum(r[2] for r in rows if r[1] == key) > sum(r[2] for r in rows) / shards / sharding.RANGES_PER_SHARD for key in cut)
    return [sum(x.size for x in members[s]) for s in range(shards)]


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_sizes_are_nearly_equal(spark, shards):
    draw = np.random.default_rng(8)
    rows = [(i, int(draw.integers(-2 ** 62, 2 ** 62)), int(draw.pareto(2) * 50) + 1) for i in range(20_000)]
    rows += [(50_000 + i, 77, 40) for i in range(10_000)]  # one key holds a third of the rows
    rows += [(90_000 + i, None, 3) for i in range(20)] + [(90_100, 5, 1)] * 3 + [(None, 6, 9)] * 2
    sizes = checked(spark, rows, shards)
    assert max(sizes) - min(sizes) <= 0.03 * sum(sizes) / shards + max(r[2] for r in rows)


def test_few_rows_and_one_giant(spark):
    assert sum(checked(spark, [(1, 1, 10), (2, 1, 1_000_000), (3, 2, 10)], 4)) == 1_000_020
    records = spark.createDataFrame([], RECORDS)
    assert sharding.into_shards(records, "key", "size", "id").count() == 0


def test_written_shards_keep_all_texts(spark):
    texts = ["a", "a", None, "", "é" * 50, "b c"] * 40
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    path = new_work_dir(spark, "shards")
    sharding.write_shards(spark, docs, path, 3)
    found = spark.read.parquet(path)
    assert Counter((r.doc_id, r.text or "") for r in found.collect()) == Counter((i, t or "") for i, t in enumerate(texts))
    assert all(last + 1 == rows for _, last, rows in found.groupBy("shard").agg(F.max("slot"), F.count("*")).collect())
