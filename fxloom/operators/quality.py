"""Declarative data-quality rules over the staging view and the history.

A rule names a model, a column and a test: `not_null`, `unique`,
`accepted_values` (with its list) or `relationships` (with `to_model` and
`to_field`).  Each check returns the offending rows or values; a rule passes
when there are none.  The rules table is configuration and is read to the
driver (bounded) to plan one expression per rule; the data never is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Mapping, Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.schemas import HISTORY_COLUMNS, STAGED_COLUMNS

STAGED_MODEL = "staged_quotes"
HISTORY_MODEL = "quote_history"
FREQUENT_SHARE = 0.001
TESTS = ("not_null", "unique", "accepted_values", "relationships")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model: str
    column_name: str
    test: str
    accepted_values: Optional[tuple] = None
    to_model: Optional[str] = None
    to_field: Optional[str] = None


def load_rules(rules: DataFrame) -> list:
    out = []
    for r in rules.collect():
        if r.test not in TESTS:
            raise ValueError(f"rule {r.rule_id}: unknown test {r.test!r}")
        out.append(Rule(int(r.rule_id), r.model, r.column_name, r.test,
                        tuple(r.accepted_values) if r.accepted_values is not None else None,
                        r.to_model, r.to_field))
    return sorted(out, key=lambda r: r.rule_id)


def _model(models: Mapping[str, DataFrame], name: str) -> DataFrame:
    if name not in models:
        raise ValueError(f"no model named {name!r}")
    return models[name]


def _union(frames: Sequence[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else empty


def _with_hash_key(df: DataFrame) -> DataFrame:
    return df if "hash_key" in df.columns else df.withColumn("hash_key", F.lit(None).cast("string"))


def not_null_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Each model row whose checked column is null, once per failing rule.

    One pass per model: every row gets the array of rules it fails, which is
    exploded; rows that fail nothing produce nothing.
    """
    frames = []
    for name in dict.fromkeys(r.model for r in rules if r.test == "not_null"):
        rs = [r for r in rules if r.test == "not_null" and r.model == name]
        m = _with_hash_key(_model(models, name))
        fails = F.filter(F.array(*[F.when(F.col(r.column_name).isNull(), F.lit(r.rule_id)) for r in rs]),
                         lambda x: x.isNotNull())
        frames.append(m.select(F.explode(fails).alias("rule_id"), *HISTORY_COLUMNS))
    spark = next(iter(models.values())).sparkSession
    empty = spark.createDataFrame([], "rule_id int, hash_key string, source string, ts timestamp, "
                                      "base_currency string, target_currency string, rate double")
    return _union(frames, empty).select(F.col("rule_id").cast("int"), *HISTORY_COLUMNS)


def _value_counts(m: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """How often each value that matters to a rule occurs: rule_id, value and n, in one pass over the model.

    Nulls matter to not_null, values outside the list to accepted_values, all others to unique."""
    entries = []
    for r in rules:
        c = F.col(r.column_name)
        matters = {"not_null": c.isNull(), "unique": c.isNotNull(),
                   "accepted_values": c.isNotNull() & ~c.isin(list(r.accepted_values or ()))}[r.test]
        entries.append(F.when(matters, F.struct(F.lit(r.rule_id).alias("rule_id"), c.cast("string").alias("value"))))
    found = m.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return found.groupBy("e.rule_id", "e.value").agg(F.count(F.lit(1)).alias("n"))


def _counts_by_model(models: Mapping[str, DataFrame], rules: Sequence[Rule], tests: Sequence[str]) -> DataFrame:
    wanted = [r for r in rules if r.test in tests]
    frames = [_value_counts(_model(models, name), [r for r in wanted if r.model == name])
              for name in dict.fromkeys(r.model for r in wanted)]
    spark = next(iter(models.values())).sparkSession
    return _union(frames, spark.createDataFrame([], "rule_id int, value string, n bigint"))


def unique_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Each non-null value occurring in two or more rows, with its row count."""
    return _counts_by_model(models, rules, ["unique"]).where(F.col("n") > 1)


def accepted_values_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Each distinct non-null value outside the accepted list (exact comparison)."""
    return _counts_by_model(models, rules, ["accepted_values"])


def relationships_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Child rows whose non-null value equals no non-null value of the parent field.

    Values compare as Spark join keys compare them: for doubles NaN equals NaN
    and -0.0 equals 0.0.  Only distinct values are matched with the parent's; what is
    left picks the rows.  Values that hold a thousandth of the rows or more, at most about a thousand,
    are looked up apart and never shuffled, so no task gets all rows of one.
    """
    frames = []
    for r in rules:
        if r.test != "relationships":
            continue
        child = _model(models, r.model)
        parent = _model(models, r.to_model)
        c, known = F.col(r.column_name), parent.select(F.col(r.to_field).alias("value")).where("value IS NOT NULL")
        valued = child.where(c.isNotNull())
        frequent = valued.select(c.alias("value")).freqItems(["value"], FREQUENT_SHARE).first()[0] or []
        matched = [row.value for row in known.where(F.col("value").isin(frequent)).distinct().collect()]
        rare = valued.where(~c.isin(frequent))
        missing = rare.select(c.alias("value")).distinct().join(known.distinct(), "value", "left_anti")
        orphans = valued.where(c.isin(frequent) & ~c.isin(matched)) \
            .unionByName(rare.join(missing, c == missing["value"], "left_semi"))
        frames.append(orphans.select(F.lit(r.rule_id).alias("rule_id"), *STAGED_COLUMNS))
    spark = next(iter(models.values())).sparkSession
    empty = spark.createDataFrame([], "rule_id int, source string, ts timestamp, base_currency string, "
                                      "target_currency string, rate double")
    return _union(frames, empty)


def _orphan_count(models: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """Number of rows that `relationships_failures` returns; rows are counted per
    value first, so a value met in many rows is joined once."""
    child = _model(models, rule.model).select(F.col(rule.column_name).alias("value"))
    parent = _model(models, rule.to_model).select(F.col(rule.to_field).alias("value"))
    counts = child.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(parent.distinct(), "value", "left_anti") \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))


def rule_failure_counts(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """rule_id and failures: null rows, distinct repeated values, distinct bad
    values or orphan child rows, depending on the test.  A rule without failures may be missing."""
    counts = _counts_by_model(models, rules, ["not_null", "unique", "accepted_values"])
    ids = {test: [r.rule_id for r in rules if r.test == test] for test in TESTS}
    failures = F.when(F.col("rule_id").isin(ids["not_null"]), F.sum("n")) \
        .when(F.col("rule_id").isin(ids["unique"]), F.count_if(F.col("n") > 1)).otherwise(F.count("*"))
    frames = [counts.groupBy("rule_id").agg(failures.alias("failures"))]
    for r in rules:
        if r.test == "relationships":
            frames.append(_orphan_count(models, r).select(F.lit(r.rule_id).alias("rule_id"), "failures"))
    return reduce(DataFrame.unionByName, frames)


def quality_report(models: Mapping[str, DataFrame], rules_table: DataFrame,
                   rules: Optional[Sequence[Rule]] = None) -> DataFrame:
    """One verdict row per rule: rule fields, failures and status pass/fail."""
    rules = load_rules(rules_table) if rules is None else rules
    counts = rule_failure_counts(models, rules)
    fields = rules_table.select(F.col("rule_id").cast("int").alias("rule_id"), "model", "column_name", "test")
    out = fields.join(F.broadcast(counts.withColumn("rule_id", F.col("rule_id").cast("int"))), "rule_id", "left") \
        .withColumn("failures", F.coalesce("failures", F.lit(0)))
    return out.select(
        "rule_id", "model", "column_name", "test",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


class QualityCheckFailed(RuntimeError):
    """Raised by a suite run when at least one rule fails."""
