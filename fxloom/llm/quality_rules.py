"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Fixed rules drop texts that are too short or mostly repetition.  Beyond those,
the signals (symbols, capitals, repeated lines per word) get cutoffs per stratum
(language), chosen on labelled documents.  All signals are tightened together,
one cutoff at a time from the mildest to the strictest, and a step is accepted
only while an exact binomial test shows that the good documents rejected by any
signal are a smaller share than `max_false_rejections`.  The test stops at the
first failure, so a stratum needs no correction for the number of steps; the
error probability is divided over the strata (Bonferroni).  A stratum with too
few labels to prove anything keeps everything: with four strata, 2% and an
error of 5% it takes 217 good documents.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.texts import let, stored, words
from fxloom.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Cutoffs of each signal from the mildest to the strictest; a document is rejected above its cutoff.
CUTOFFS = {
    "symbols_per_word": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    "capitals_share": (0.9, 0.7, 0.5, 0.3, 0.2),
    "repeated_line_share": (0.9, 0.7, 0.5, 0.3),
}


def run_hashes(hashes: Column, doublings: int) -> Column:
    """Hashes of all runs of 2^doublings consecutive items, from hashes of the items."""
    for step in range(doublings):
        hashes = _joined(hashes, 2 ** step)
    return hashes


def _joined(hashes: Column, gap: int) -> Column:
    """Combine each hash with the one `gap` places later."""
    def body(h):
        left = F.greatest(F.size(h) - gap, F.lit(0))
        return F.zip_with(F.slice(h, 1, left), F.slice(h, gap + 1, left), lambda a, b: F.xxhash64(a, b))
    return let(hashes, body)


def repeated_words(runs: Column) -> Column:
    """Words inside runs of WINDOW_WORDS words that the text holds twice or more, first ones included."""
    def places(by_hash):
        n = F.size(by_hash)
        same = F.filter(by_hash, lambda x, i: (
            ((i > 0) & (F.get(by_hash, i - 1)["hash"] == x["hash"]))
            | ((i < n - 1) & (F.get(by_hash, i + 1)["hash"] == x["hash"]))))
        return F.array_sort(F.transform(same, lambda x: x["at"]))

    by_hash = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("total"))
    covered = F.aggregate(
        let(by_hash, places), start,
        lambda acc, at: F.struct(at.alias("last"),
                                 (acc["total"] + F.least(F.lit(WINDOW_WORDS), at - acc["last"])).alias("total")),
        lambda acc: acc["total"])
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered)


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, the counts and signals the rules use, and base_failed.

    Null texts count as empty.  Counts cover the whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        "doc_id", "lang", words(text).alias("w"), lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[A-Z]")).alias("n_capitals"))
    rows = rows.select("*", F.transform("w", lambda w: F.xxhash64(w)).alias("hashes"))
    rows = rows.select("*", run_hashes(F.col("hashes"), WINDOW_WORDS.bit_length() - 1).alias("runs"))
    rows = rows.select(
        "doc_id", "lang", F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.col("n_capitals").cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("runs")).cast("long").alias("n_repeat_words"))
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return rows.select(
        "*", share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_capitals", "word_chars").alias("capitals_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"))


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms; 1 once k reaches the mean."""
    start = F.struct((n * F.log1p(F.lit(-p))).alias("log"), F.exp(n * F.log1p(F.lit(-p))).alias("total"))

    def add(acc, i):
        log = acc["log"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
        return F.struct(log.alias("log"), (acc["total"] + F.exp(log)).alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.aggregate(steps, start, add, lambda acc: acc["total"]))


def tightening_steps(rules: dict[str, tuple]) -> list[dict[str, float]]:
    """Cutoffs by signal, each step one cutoff stricter than the last; signals take turns in the order of `rules`."""
    steps, now = [], {}
    for level in range(max(map(len, rules.values()))):
        for signal, cuts in rules.items():
            if level < len(cuts):
                now = now | {signal: cuts[level]}
                steps.append(now)
    return steps


def certified_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejections: float = 0.02,
                      error: float = 0.05, rules: dict[str, tuple] | None = None) -> DataFrame:
    """One row per stratum (lang): every signal's cutoff in the strictest step that is certified, else null.

    `labels` has doc_id and quality (1 is good); a document labelled both ways
    is left out, as are those the fixed rules drop anyway.  With probability
    1 - error, no stratum loses more than `max_false_rejections` of its good
    documents to all signals together."""
    rules = rules or CUTOFFS
    steps = tightening_steps(rules)
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    holdout = measured.where("not base_failed").join(good, "doc_id", "left_semi")
    counts = holdout.groupBy("lang").agg(F.count("*").alias("n"), F.array(*[
        F.count_if(reduce(or_, [F.col(signal) > cut for signal, cut in step.items()])) for step in steps]).alias("rejected"))
    strata = max(1, holdout.select("lang").distinct().count())
    holds = F.transform("rejected", lambda k: binomial_at_most(k, F.col("n"), max_false_rejections) <= error / strata)
    failed = F.array_position(holds, False)
    counts = counts.select("lang", F.when(failed == 0, F.lit(len(steps))).otherwise(failed - 1).cast("int").alias("accepted"))
    return counts.select("lang", *[
        F.get(F.array(*[F.lit(step.get(signal)).cast("double") for step in steps]), F.col("accepted") - 1).alias(f"max_{signal}")
        for signal in rules])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The measured rows plus `kept`: no fixed rule failed and no signal is above its stratum's cutoff."""
    limits = cutoffs.withColumnRenamed("lang", "stratum")
    over = F.lit(False)
    for column in cutoffs.columns:
        if column != "lang":
            over = over | F.coalesce(F.col(column.removeprefix("max_")) > F.col(column), F.lit(False))
    judged = measured.join(limits, measured["lang"].eqNullSafe(limits["stratum"]), "left")
    return judged.select(*measured.columns, (~F.col("base_failed") & ~over).alias("kept"))


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure all documents once, choose the cutoffs on the labelled ones, and judge every document."""
    measured = stored(spark, measure(docs), "quality-measures")
    return judge(measured, certified_cutoffs(measured, labels))


def keep_good(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents without those rejected (by doc_id), columns unchanged."""
    return docs.join(judged.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, the fixed rules' result and the final verdict of every document."""
    judged = judge_documents(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
