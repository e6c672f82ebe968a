"""Remove passages that an earlier document, or an earlier place, already has.

Texts are cut where sentences end and, inside longer sentences, at places chosen
by the words around them, so the same words are cut alike wherever they stand.
From every cut, the run up to the first cut at least MIN_WORDS words later is
hashed, so a repeated passage of 50 words always holds a whole run.  Runs are
compared over the whole corpus by a join on the hash; the first place of a
repeated run (by doc_id, then position) stays, and the words under any other
place go.
Hashes and positions move between tasks, texts only to meet their own cuts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.texts import stored
from fxloom.sources.tables import read_table

MIN_WORDS = 16
# Of this many consecutive words, at least one is followed by a cut.
CUT_WINDOW = 11
# A word with the white space after it; . ! and ? end a word.
WORD = re.compile(r"(?:[^\s.!?]++[.!?]*+|[.!?]++)\s*+")
HOT_SHARE = 1_000


@lru_cache(100_000)
def word_hash(word: str) -> int:
    """Hash of a word without case and white space; the lowest bit says whether a sentence ends after it.

    Sentences end at . ! ? and at blank lines; a single line break is white space."""
    bare = word.strip()
    return xxhash.xxh64_intdigest(bare.lower()) & ~1 | (bare[-1] in ".!?" or word.count("\n") > 1)


def _over_windows(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest value of every window of CUT_WINDOW values."""
    width = 1
    while 2 * width <= CUT_WINDOW:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = CUT_WINDOW - width
    return pick(values[:len(values) - rest], values[rest:])


def cut_places(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of words before each cut, from the words' hashes and whether a sentence ends after each.

    Every window of CUT_WINDOW words is cut after the word whose hash with the
    next one is lowest; sentence ends count as lowest of all."""
    mixed = (hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -1)) * np.uint64(0xC2B2AE3D27D4EB4F) | np.uint64(1)
    mixed[ends] = 0
    chosen = ends
    if len(mixed) >= CUT_WINDOW:
        lowest = _over_windows(np.minimum, mixed)
        chosen = ends | (mixed == _over_windows(np.maximum, np.pad(lowest, CUT_WINDOW - 1)))
    return np.concatenate([[0], np.flatnonzero(chosen) + 1])


def passage_runs(text: str) -> list[tuple[int, int, int]]:
    """(start, stop, hash) of the shortest telling run from each cut of a text.

    Positions count code points.  The last run is also taken up to the end of
    the text, so a repeated ending leaves no remainder.  Case and white space
    do not matter."""
    found = WORD.findall(text)
    if len(found) < MIN_WORDS:
        return []
    hashes = np.array(list(map(word_hash, found)), dtype=np.uint64)
    ends = (hashes & np.uint64(1)).astype(bool)
    ends[-1] = True
    hashes &= ~np.uint64(1)
    sizes = np.cumsum(list(map(len, found)))
    place = [0, *(sizes + len(text) - sizes[-1]).tolist()]
    cuts = cut_places(hashes, ends)
    last = np.searchsorted(cuts, cuts + MIN_WORDS)
    runs = [(i, j) for i, j in zip(cuts.tolist(), cuts[np.minimum(last, len(cuts) - 1)].tolist()) if j - i >= MIN_WORDS]
    if runs[-1][1] < len(found):
        runs.append((runs[-1][0], len(found)))
    packed = hashes.tobytes()
    return [(place[i], place[j], xxhash.xxh64_intdigest(packed[8 * i:8 * j]) - 2 ** 63) for i, j in runs]


def _copy() -> Column:
    """Tells texts apart that come under one doc_id."""
    return F.hash("text")


def hash_runs(docs: DataFrame) -> DataFrame:
    """One row per run: doc_id, copy, start, stop, hash.  Rows without an id or a text have none."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = [(i, copy, *run) for i, copy, text in zip(part["doc_id"], part["copy"], part["text"]) for run in passage_runs(text)]
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "copy", "start", "stop", "hash"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.where("doc_id is not null and text is not null").select("doc_id", _copy().alias("copy"), "text")
            .mapInPandas(runs, f"doc_id {kind}, copy int, start int, stop int, hash long"))


def _meet(runs: DataFrame, facts: DataFrame, total: int) -> DataFrame:
    """The runs with the facts (hash, places and more) about their hash; runs without any are left out.

    A run that makes up more than one in HOT_SHARE of all rows would fill a task
    of its own in the join.  There are fewer than HOT_SHARE such runs, so they are
    broadcast and their rows stay where they are."""
    is_hot = F.col("places") * HOT_SHARE > total
    hot = F.broadcast(facts.where(is_hot))
    return runs.join(hot, "hash").unionByName(runs.join(hot, "hash", "left_anti").join(facts.where(~is_hot), "hash"))


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per text with something to remove: doc_id, copy (of the text) and cuts, its repeated runs sorted by place.

    Bare hashes are counted first, so only runs that occur twice carry their places further."""
    runs = stored(spark, hash_runs(docs), "passage-runs")
    total = runs.count()
    repeated = stored(spark, runs.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1"), "repeated-runs")
    found = stored(spark, _meet(runs, repeated, total), "repeated-places")
    place = F.struct("doc_id", "copy", "start")
    first = stored(spark, found.groupBy("hash", "places").agg(F.min(place).alias("first")), "first-places")
    return (_meet(found.drop("places"), first, total).where(place != F.col("first"))
            .groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("cuts")))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut out of the text, other columns unchanged.

    Rows with one id and different texts are documents of their own; those with the same text
    count as one.  A text made up of repeated passages only becomes empty; null texts stay null."""
    n, length = "size(cuts)", "char_length(doc.text)"
    gaps = (f"filter(transform(sequence(0, {n}), i -> struct(if(i = 0, 0, get(cuts, i - 1).stop) as start, "
            f"if(i = {n}, {length}, get(cuts, i).start) as stop)), gap -> gap.stop > gap.start)")
    left = F.expr(f"array_join(transform({gaps}, gap -> substring(doc.text, gap.start + 1, gap.stop - gap.start)), '')")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), _copy().alias("text_copy"))
    joined = whole.join(passages, (F.col("id") == passages["doc_id"]) & (F.col("text_copy") == passages["copy"]), "left")
    text = F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(left)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that occur earlier in the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return remove_passages(docs, repeated_passages(spark, docs)).select("doc_id", "text", F.char_length("text").alias("n_chars"))
