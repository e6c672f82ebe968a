"""Benchmark decontamination: find benchmark passages in training documents.

The windows of every benchmark item (13 consecutive words, or the whole item
when it is shorter) form a hash set that goes to every task.  Each document is
scanned once, in place: short runs of its words at regular steps are looked up
first, then the windows around those that are found, and only the few windows
that hit leave the row, to be compared word by word with the benchmark.  Document text is never shuffled.

The set is cut into blocks of at most `windows_per_scan` windows and the
documents are scanned once per block, so what a task holds is bounded however
large the benchmark grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.texts import lower_ascii, split_on
from fxloom.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
WINDOWS_PER_SCAN = 50_000
NO_POSITIONS = "array<struct<first:int,size:int>>"


def normalised_words(text: Column) -> Column:
    """Runs of digits, letters a-z (after lower-casing A-Z) and non-ASCII characters."""
    return split_on(lower_ascii(text), SEPARATORS)


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per distinct window of an item: item_id, window (its words), size, hash, seeds.

    Items without words (or null) have no window."""
    items = (benchmark.select(F.col("item_id"), normalised_words(F.col("text")).alias("w"))
             .where(F.size("w") > 0)
             .select("item_id", "w", F.least(F.size("w"), F.lit(window_words)).alias("size")))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)
    windows = (items.select("item_id", "size", "w", F.explode(starts).alias("first"))
               .select("item_id", "size", F.slice("w", F.col("first"), F.col("size")).alias("window")))
    hashes = word_hashes(F.col("window"))
    stride = F.ceil(F.col("size") / 2).cast("int")
    seeds = F.transform(F.sequence(F.lit(1), stride), lambda i: F.xxhash64(F.slice(hashes, i, F.col("size") - stride + 1)))
    return windows.select("*", F.xxhash64(hashes).alias("hash"), seeds.alias("seeds")).distinct()


def _seed_size(size: int) -> int:
    """Words of the shorter runs that are looked up first.

    Any window of `size` words contains a whole run of this many words that
    starts at a multiple of `_stride(size)`, so only those runs need hashing."""
    return size - _stride(size) + 1


def _stride(size: int) -> int:
    return -(-size // 2)


def _matches(size: int, hashes: list[int], seeds: list[int]) -> str:
    """SQL for the positions of the row's windows of one size whose hash is in the set, with their words."""
    stride, seed = _stride(size), _seed_size(size)
    starts = f"if(size(hashes) >= {size}, sequence(1, size(hashes) - {seed - 1}, {stride}), array())"
    near = f"filter({starts}, i -> xxhash64(slice(hashes, i, {seed})) in ({_listed(seeds)}))"
    around = (f"array_distinct(flatten(transform({near}, i -> filter(sequence(i - {stride - 1}, i), "
              f"j -> j >= 1 and j <= size(hashes) - {size - 1}))))")
    hits = f"filter({around}, i -> xxhash64(slice(hashes, i, {size})) in ({_listed(hashes)}))"
    return f"transform({hits}, i -> struct(i as first, slice(w, i, {size}) as window))"


def _listed(hashes: list[int]) -> str:
    return ", ".join(f"{h}L" if h > -2**63 else "bigint('-9223372036854775808')" for h in hashes)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       least_percent: int = 5, windows_per_scan: int = WINDOWS_PER_SCAN) -> DataFrame:
    """One row per document: doc_id, n_words, hit_words, n_hit, items and contaminated.

    A word is hit when it lies inside any occurrence of a benchmark window;
    hit_words lists the 1-based positions of the hit words, items the sorted
    ids (as strings) of the items that occur.  A document is contaminated when
    some word is hit and at least `least_percent` of 100 of its words are.

    Null or empty texts have no words and are clean.  Rows are judged one by
    one, so repeated rows and repeated ids each get their own result.  An empty
    benchmark leaves every document clean.  Other columns are ignored."""
    windows = benchmark_windows(benchmark, window_words)
    blocks = max(1, -(-windows.select("size", "hash").distinct().count() // windows_per_scan))
    scanned = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                           normalised_words(F.col("text")).alias("w"))
               .select("doc_id", "row", "w", word_hashes(F.col("w")).alias("hashes")))
    hits = None
    for block in range(blocks):
        part = windows.where(F.pmod("hash", F.lit(blocks)) == block)
        sets = part.groupBy("size").agg(F.collect_set("hash"), F.array_distinct(F.flatten(F.collect_list("seeds")))).collect()
        at = F.concat(F.array().cast("array<struct<first:int,window:array<string>>>"),
                      *[F.expr(_matches(size, hashes, seeds)) for size, hashes, seeds in sorted(sets)])
        found = (scanned.select("doc_id", "row", F.size("w").alias("n_words"), F.explode_outer(at).alias("at"))
                 .select("doc_id", "row", "n_words", "at.first", "at.window"))
        hits = found if hits is None else hits.unionByName(found)
    known = windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    verified = hits.join(known, "window", "left")
    covered = F.when(F.col("ids").isNotNull(), F.sequence("first", F.col("first") + F.size("window") - 1))
    report = verified.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(covered)))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    n_hit = F.size("hit_words")
    return report.select("doc_id", "n_words", "hit_words", n_hit.alias("n_hit"), "items",
                         ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"))


def remove_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """The documents without those the report calls contaminated (by doc_id)."""
    return docs.join(report.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_hit_words(docs: DataFrame, report: DataFrame) -> DataFrame:
    """The documents with hit words cut out of their text, each with the separators after it.

    `doc_id` must identify a document; texts without hits stay as they are."""
    hits = report.where("n_hit > 0").select(F.col("doc_id").alias("id"), "hit_words")
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]".replace(r"\x60", r"\x40\x5B-\x60")
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(f"{word}+(?:(?!{word})[\\s\\S])*"), 0)
    lead = F.regexp_extract("doc.text", f"^(?:(?!{word})[\\s\\S])*", 0)
    kept = F.filter(F.transform(pieces, lambda p, i: F.struct(p.alias("piece"), (i + 1).alias("at"))),
                    lambda x: ~F.array_contains("hit_words", x["at"]))
    text = F.when(F.col("hit_words").isNull(), F.col("doc.text")).otherwise(
        F.concat(lead, F.array_join(F.transform(kept, lambda x: x["piece"]), "")))
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(hits, F.col("doc.doc_id") == F.col("id"), "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    report = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return report.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                         F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
