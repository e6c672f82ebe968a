"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of a source form one long line, cut into blocks of BLOCK_WORDS
words.  Every source is given as many output slots as its target asks for; the
slots fall onto the output shards at random, so a shard's counts per source are
a multinomial draw with exact totals.  Slot n of a source takes the block that
a keyed permutation of the source's block numbers puts in place n; every source, and every
pass over a source that is used more than once, has a key of its own.
The permutation also runs backwards, so a piece of text finds the slots that take its block by
itself: slots are never listed apart from the text, and nothing but one row per source is looked up.

Everything is derived from hashes of stable values, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom.llm.texts import let, stored, words
from fxloom.sources.tables import read_table

BLOCK_WORDS = 128
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
SHARDS = 64
DOCS_PER_GROUP = 10_000
ROUNDS = 4
LONGEST_WALK = 64


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with their size in words, and the small hashed group of their source that they belong to.

    Rows without an id are told apart by their text, as are those that repeat one."""
    groups = docs.count() // DOCS_PER_GROUP + 1
    text_hash = F.xxhash64("text")
    return docs.select("doc_id", "source", "text", F.size(words(F.col("text"))).cast("long").alias("size"), text_hash.alias("text_hash"),
                       F.pmod(F.when(F.col("doc_id").isNull(), text_hash).otherwise(F.xxhash64("doc_id")), F.lit(groups)).alias("part"))


def group_offsets(spark: SparkSession, measured: DataFrame) -> DataFrame:
    """Where each group of documents starts in its source's line of words: source, part, part_size, offset."""
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = measured.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    return stored(spark, parts.withColumn("offset", F.coalesce(F.sum("part_size").over(before), F.lit(0))), "mix-offsets")


def place_documents(measured: DataFrame, offsets: DataFrame) -> DataFrame:
    """The measured documents with `start`, their place in their source's line of words.

    The running total is taken within a group, so no task holds a whole source.
    Null texts have size 0; a null source is a source of its own."""
    within = Window.partitionBy("source", "part").orderBy("doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = measured.withColumn("upto", F.sum("size").over(within))
    offsets = offsets.select(F.col("source").alias("s"), F.col("part").alias("p"), "offset")
    return (placed.join(offsets, placed["source"].eqNullSafe(offsets["s"]) & (placed["part"] == offsets["p"]))
            .withColumn("start", F.col("offset") + F.col("upto") - F.col("size")).drop("s", "p", "offset", "upto", "part", "text_hash"))


def source_targets(offsets: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: source_size, target (words), blocks and slots.

    Sources in code-point order (null last) take the weights in turn and share
    the total size by weight.  A target stops at `passes` times the source's
    size; what is over goes to the others by weight, until none is above."""
    ranked = Window.orderBy(F.asc_nulls_last("source"))
    sizes = offsets.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    sizes = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                             (F.row_number().over(ranked) - 1) % len(weights)))
    limit = (passes * F.col("source_size")).cast("double")
    by_limit = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # What one unit of weight gets once the sources with tighter limits have taken all they can.
    unit = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
            / F.sum("weight").over(after))
    all_by_limit = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = sizes.withColumn("unit", unit)
    first_free = F.first(F.when(limit > F.col("unit") * F.col("weight"), F.col("unit")), ignorenulls=True)
    shared = shared.withColumn("unit", first_free.over(all_by_limit))
    target = F.least(limit, F.coalesce(F.col("unit") * F.col("weight"), limit))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.when(F.col("source_size") > 0, F.round(blocks * F.col("target") / F.col("source_size"))).otherwise(0)
    return (shared.select("source", "source_size", target.alias("target"))
            .select("*", blocks.cast("long").alias("blocks"), slots.cast("long").alias("slots")))


def _permuted(place: Column, blocks: Column, key: Column, back: bool = False) -> Column:
    """The block number that a keyed permutation of 0..blocks-1 puts in this place; with `back`, the place of this block.

    A Feistel network turns the column and the row of a number in a nearly square grid by
    hashes of each other in turn.  The grid has fewer than `columns` numbers too many; whoever lands
    on one goes on until it is back among the blocks."""
    columns = F.ceil(F.sqrt(blocks))
    rows = F.ceil(blocks / columns)
    turns = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))

    def moved(at: Column, by: Column, among: Column) -> Column:
        by = F.pmod(by, among)
        return F.pmod(at - by if back else at + by, among)

    def turned(x: Column, turn: Column) -> Column:
        row, column = F.floor(x / columns), x % columns
        return F.when(turn % 2 == 0, row * columns + moved(column, F.xxhash64(key, turn, row), columns)) \
            .otherwise(moved(row, F.xxhash64(key, turn, column), rows) * columns + column)

    def step(x: Column, walked: Column) -> Column:
        return F.when((walked > 1) & (x < blocks), x).otherwise(F.aggregate(turns, x, turned))
    return F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), place.cast("long"), step)


def slots_of_block(seed: int) -> Column:
    """The output slots that take a block (columns source, block, blocks and slots): at most one in each pass over the source."""
    blocks, slots = F.col("blocks"), F.col("slots")

    def slot(turn: Column) -> Column:
        place = _permuted(F.col("block"), blocks, F.xxhash64(F.lit(seed), "source", turn), back=True)
        return let(place, lambda at: F.when(at < blocks, turn * blocks + at))
    turns = F.sequence(F.lit(0).cast("long"), F.floor((slots - 1) / blocks))
    return F.filter(F.transform(turns, slot), lambda at: at < slots)


def cut_blocks(placed: DataFrame) -> DataFrame:
    """The rows of `placed` once per block they reach into: block, skip and n_words (the stretch inside it)."""
    stop = F.col("start") + F.col("size")
    numbers = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((stop - 1) / BLOCK_WORDS))
    cut = placed.select("*", F.explode(numbers).alias("block"))
    first = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    last = F.least(stop, (F.col("block") + 1) * BLOCK_WORDS)
    return cut.select("*", (first - F.col("start")).alias("skip"), (last - first).alias("n_words"))


def _mixed(measured: DataFrame, offsets: DataFrame, targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """The pieces of text in every slot, with the `start` of the document that each comes from."""
    placed = place_documents(measured.where("size > 0"), offsets).withColumn("w", words(F.col("text"))).drop("text")
    sources = targets.where("slots > 0").select(F.col("source").alias("s"), "blocks", "slots")
    used = placed.join(sources, placed["source"].eqNullSafe(sources["s"])).drop("s")
    pieces = cut_blocks(used).select("source", "start", "block", "blocks", "slots", "doc_id", (F.col("start") + F.col("skip")).alias("part"), F.array_join(
        F.slice("w", F.col("skip").cast("int") + 1, F.col("n_words").cast("int")), " ").alias("text"))
    drawn = pieces.select("source", "start", "block", "doc_id", "part", "text", F.explode(slots_of_block(seed)).alias("slot"))
    shard = F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.lit(shards))
    return drawn.select(shard.alias("shard"), "slot", "source", "block", "part", "doc_id", "text", "start")


def mixed_text(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mix itself: shard, slot, source, block, part (start of the piece in its source), doc_id and text.

    The pieces of one slot, in order of `part`, make one training block; words
    are joined by single spaces.  Rows without an id, or with a repeated one, each
    give their own text."""
    measured = _measured(docs)
    offsets = group_offsets(spark, measured)
    return _mixed(measured, offsets, source_targets(offsets), shards, seed).drop("start")


def mix_shares(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Per row of docs: doc_id, size, source_size, target (of its source) and taken, its words in the mixed text."""
    measured = _measured(docs)
    offsets = group_offsets(spark, measured)
    targets = stored(spark, source_targets(offsets), "mix-targets")
    used = _mixed(measured, offsets, targets, shards, seed).groupBy(F.col("source").alias("s"), F.col("start").alias("at")) \
        .agg(F.sum(F.size(F.split("text", " "))).alias("taken"))
    placed = place_documents(measured.drop("text"), offsets)
    found = placed.join(used, placed["source"].eqNullSafe(used["s"]) & (placed["start"] == used["at"]) & (placed["size"] > 0), "left").drop("s")
    sources = targets.withColumnRenamed("source", "s")
    return (found.join(sources, found["source"].eqNullSafe(sources["s"]))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all documents by source weight takes from each of them."""
    return mix_shares(spark, read_table(spark, sf_dir, "documents"))
