"""From a crawl's documents to a training mix, stage by stage.

Every stage takes what the one before it kept and is written to the cluster's
shared folder, so a lost executor never sends the work back past a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm import decontamination, mixing, near_duplicates, quality_rules, substring_dedup
from fxloom.llm.texts import stored
from fxloom.sources.tables import read_table

DUPLICATE_SHINGLE_WORDS = 5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.judge_documents(spark, docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, judged)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return near_duplicates.keep_one_of_each(
        docs, near_duplicates.near_duplicate_groups(spark, docs, shingle_words=DUPLICATE_SHINGLE_WORDS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has out of the later ones."""
    cut = substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(spark, docs))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which too much is benchmark text."""
    report = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.remove_contaminated(docs, report)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mix: pieces of text by output shard and slot."""
    return mixing.mixed_text(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated_documents),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
