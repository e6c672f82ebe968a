"""Near-duplicate documents: MinHash candidates, exact confirmation, connected components.

1. Each text becomes its set of word shingles.  Documents with the same set are
   one class, so thousands of copies cost as much as one document from here on.
2. Every class gets the minima of many universal hash functions over its set,
   cut into bands; classes that agree on a band share a bucket.  At 80 %
   similarity a pair shares no bucket in fewer than one of ten million cases.
3. Signatures are compared inside each bucket, a pair only in the first bucket
   it shares.  What leaves is not pairs but the members that have a likely
   partner there.  Buckets of more than MEMBERS_PER_PART members are compared
   part by part, in as many tasks.
4. Those members meet again with their full shingle sets, at first each in the
   one bucket where it has most likely partners.  Each is compared until all that
   is left belongs together; only links that join two groups leave.
5. Alternating large-star and small-star steps turn the links into stars
   around the smallest id of every connected component.
6. Steps 3 to 5 run once more for likely partners that are still in different
   components, this time in every bucket they need, so that no link is missing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.hashing import in_steps, word_hashes
from fxloom.llm.texts import stored
from fxloom.sources.tables import read_table

SHINGLE_WORDS = 4
MIN_PERCENT = 80
BANDS = 32
ROWS_PER_BAND = 4
MEMBERS_PER_PART = 1_000


def shingle_sets(texts: pd.Series, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, no words give none."""
    hashes, starts = word_hashes(texts)
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(rolled)]
    for start, stop in zip(starts[:-1], starts[1:]):
        if stop - start >= size:
            yield np.unique(rolled[start:stop - size + 1])
        elif stop > start:
            short = hashlib.blake2b(hashes[start:stop].tobytes(), digest_size=8).digest()
            yield np.frombuffer(short, np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, digest of the set and its bands (both null when it is empty).

    A band is ROWS_PER_BAND minima of 16 bits each in one long."""
    source = np.random.default_rng(20_240_229)
    factors = source.integers(0, 2 ** 63, BANDS * ROWS_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = source.integers(0, 2 ** 63, BANDS * ROWS_PER_BAND, np.uint64)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_steps(batches):
            rows = []
            for doc_id, items in zip(part["doc_id"], shingle_sets(part["text"], size)):
                if not len(items):
                    rows.append((doc_id, 0, None, None))
                    continue
                minima = np.full(len(factors), np.iinfo(np.uint64).max)
                for at in range(0, len(items), 4096):  # keeps the table of hash values small
                    np.minimum(minima, (items[at:at + 4096, None] * factors + shifts).min(axis=0), out=minima)
                mixed = (minima ^ (minima >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
                rows.append((doc_id, len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(),
                             (mixed >> np.uint64(48)).astype(np.uint16).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands"])
    return docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, digest binary, bands array<long>")


def with_full_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """The full shingle set of every member (bucket, id): bucket, items, id."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_steps(batches):
            rows = [(bucket, doc_id, items.tobytes()) for doc_id, buckets, items
                    in zip(part["doc_id"], part["buckets"], shingle_sets(part["text"], size)) for bucket in buckets]
            yield pd.DataFrame(rows, columns=["bucket", "id", "items"])
    wanted = members.groupBy(F.col("id").alias("doc_id")).agg(F.collect_set("bucket").alias("buckets"))
    return (docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id"])
            .mapInPandas(sets, "bucket long, id long, items binary"))


def by_bucket(rows: DataFrame, work, schema: str) -> DataFrame:
    """Apply `work` to each bucket's rows (a DataFrame) as they stream by in order of bucket."""
    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            bucket = waiting["bucket"].to_numpy()
            edges = np.flatnonzero(np.diff(bucket)) + 1
            if len(edges):
                yield work(waiting.iloc[:edges[-1]], np.concatenate([[0], edges]))
                waiting = waiting.iloc[edges[-1]:]
        if waiting is not None and len(waiting):
            yield work(waiting, np.array([0, len(waiting)]))
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(buckets, schema)


def shared_bands(classes: DataFrame) -> DataFrame:
    """The bands (id, band, key, members) that classes (id, bands) share with others."""
    rows = classes.select("id", F.posexplode("bands").alias("band", "key"))
    sizes = rows.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    return rows.join(sizes, ["band", "key"])


def as_buckets(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Shared bands with what the classes (id, component, n_shingles, bands) hold, dealt into buckets.

    A large bucket is cut into parts; every two of its parts meet in a bucket of their own (crossing)."""
    parts = F.ceil(F.col("members") / MEMBERS_PER_PART).cast("int")
    rows = shared.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return rows.select("id", F.xxhash64("band", "key", low, high).alias("bucket"), "band", "part",
                       (low != high).alias("crossing")).join(classes, "id")


def likely_members(shared: DataFrame, min_percent: int) -> DataFrame:
    """The members of each bucket with likely partners of other components there that they meet in no earlier band.

    Returns bucket, id and partners, their number."""
    least = min_percent / 100 - 5 * np.sqrt(min_percent / 100 * (1 - min_percent / 100) / (BANDS * ROWS_PER_BAND))

    def choose(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        bands = np.stack(rows["bands"].to_numpy())
        minima = np.ascontiguousarray(bands).view(np.uint16)
        size, part = rows["n_shingles"].to_numpy(), rows["part"].to_numpy()
        band, crossing = rows["band"].to_numpy(), rows["crossing"].to_numpy()
        component, partners = rows["component"].to_numpy(), np.zeros(len(rows), np.int64)
        for start, stop in zip(edges, [*edges[1:], len(rows)]):
            for i in range(start, stop - 1):
                later = i + 1 + np.flatnonzero(component[i + 1:stop] != component[i])
                later = later[(bands[later] == bands[i]).argmax(axis=1) == band[i]]
                later = later[((part[later] != part[i]) == crossing[i])
                              & (100 * np.minimum(size[later], size[i]) >= min_percent * np.maximum(size[later], size[i]))]
                later = later[(minima[later] == minima[i]).mean(axis=1) >= least]
                partners[i] += len(later)
                partners[later] += 1
        return rows[["bucket", "id"]].assign(partners=partners)[partners > 0]
    return by_bucket(shared, choose, "bucket long, id long, partners long")


def confirmed_links(members: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) that join the members (bucket, id, items) of each bucket into its groups of near copies."""
    def link(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        ids, links = rows["id"].to_numpy(), []
        for start, stop in zip(edges, [*edges[1:], len(rows)]):
            if stop - start > 1:
                found = _links([np.frombuffer(x, np.uint64) for x in rows["items"].iloc[start:stop]], min_percent)
                links += [(ids[start + a], ids[start + b]) for a, b in found]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)
    return by_bucket(members, link, "a long, b long")


def _links(sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the sets' similarity graph.

    One set at a time is compared with all others, until the sets not yet
    compared are all in one group and nothing can be missing."""
    sizes = np.array([len(s) for s in sets])
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group, open_, links = np.arange(len(sets)), np.ones(len(sets), bool), []
    while True:
        groups, counts = np.unique(group[open_], return_counts=True)
        if len(groups) < 2:
            return links
        i = np.flatnonzero(open_ & (group == groups[counts.argmin()]))[0]
        open_[i] = False
        held = np.zeros(len(shingles), np.int64)
        held[codes[starts[i]:starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(held[codes], starts)
        for j in np.flatnonzero(100 * common >= min_percent * (sizes + sizes[i] - common)):
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Nodes of the edges (a, b) with the smallest id they can reach: id, component.

    Large-star and small-star steps alternate until the edges no longer change;
    each step's edges are written to the shared folder."""
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.union(both.select("v", "u")) if large else both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        joined = both.join(lowest, "u")
        moved = joined.where("v > u") if large else joined.where("v != m").union(lowest.select("u", "u", "m"))
        return moved.select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b").distinct()

    edges, before = edges.where("a != b").select("a", "b"), None
    while True:
        edges = stored(spark, star(star(edges, True), False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now


def _labelled(rows: DataFrame, components: DataFrame, column: str, name: str) -> DataFrame:
    """Add the component of an id column; an id without links is its own."""
    of = components.select(F.col("id").alias(column), F.col("component").alias("found"))
    return rows.join(of, column, "left").withColumn(name, F.coalesce("found", column)).drop("found")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id it is linked to, itself included) and kept.

    Texts are linked when at least `min_percent` of 100 of their shingles are
    common to both.  Null or blank texts have no shingles and stay alone.  Rows
    that repeat an id are one document; rows without an id stay alone and are kept."""
    prints = stored(spark, fingerprints(docs, shingle_words), "fingerprints")
    known = prints.where("digest is not null and doc_id is not null")
    copies = known.groupBy("digest").agg(F.min("doc_id").alias("class"), F.first("n_shingles").alias("n_shingles"),
                                         F.first("bands").alias("bands"))
    classes = copies.select(F.col("class").alias("id"), "n_shingles", "bands")
    shared = stored(spark, shared_bands(classes), "shared-bands")
    likely = likely_members(as_buckets(shared, classes.withColumn("component", F.col("id"))), min_percent)
    best = likely.groupBy("id").agg(F.max_by("bucket", F.struct("partners", "bucket")).alias("bucket"))
    links = stored(spark, confirmed_links(with_full_sets(docs, best, shingle_words), min_percent), "links")
    components = connected_components(spark, links)

    apart = as_buckets(shared, _labelled(classes, components, "id", "component"))
    late = with_full_sets(docs, likely_members(apart, min_percent), shingle_words)
    late = stored(spark, confirmed_links(late, min_percent), "late-links")
    if not late.isEmpty():
        components = connected_components(spark, links.union(late))

    grouped = _labelled(copies, components, "class", "component_id").select("digest", "component_id")
    smallest = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (prints.join(grouped, "digest", "left")
            .select("doc_id", "n_shingles", smallest.alias("component_id"),
                    F.coalesce(F.col("doc_id") == smallest, F.lit(True)).alias("kept")))


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents without those that repeat another of their group, columns unchanged."""
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(spark, read_table(spark, sf_dir, "documents"))
