"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Every batch of changes is reduced to one signed row per total (documents and tokens
added minus removed) and added to the running totals, so inserts, deletes and revised
counts are the same operation.  The new totals and the batch's name become current in one
step: a batch that breaks off counts for nothing, and one that is delivered again changes nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.texts import stored
from fxloom.sources.tables import new_work_dir, read_table
from fxloom.sources.versions import current_version, new_folder, put_version

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"
# How the byte-pair vocabularies expect text to be split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def token_count(text: Column, ranks_file: str) -> Column:
    """Tokens of a text under a byte-pair vocabulary (a .tiktoken file the submitting process can read); null has 0."""
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")
    return count(text)


def counted(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the vocabulary file's name) and n_tokens of every document."""
    version = os.path.basename(ranks_file).removesuffix(".tiktoken")
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"),
                       token_count(F.col("text"), ranks_file).alias("n_tokens"))


def apply_batch(spark: SparkSession, store: str, batch_id: str, added: DataFrame | None = None,
                removed: DataFrame | None = None) -> bool:
    """Commit one batch of counted documents; returns False when the batch was committed before.

    A revised count removes the old row and adds the new one.  Repeated rows
    count as often as they occur; null keys are totals of their own; a null
    count adds no tokens."""
    before = current_version(spark, store) or put_version(spark, store, None, {}, {"batches": []})
    if batch_id in before.notes["batches"]:
        return False
    changes = token_totals(spark, store)
    for rows, sign in ((added, 1), (removed, -1)):
        if rows is not None:
            changes = changes.union(rows.select(*KEYS, F.lit(sign).alias("n_documents"), sign * F.coalesce("n_tokens", F.lit(0))))
    totals = changes.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    folder = new_folder()
    totals.where("n_documents != 0 or n_tokens != 0").write.parquet(f"{store}/{folder}")
    put_version(spark, store, before, {folder: {}}, {"batches": [*before.notes["batches"], batch_id]})
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current totals: source, lang, tokenizer, n_documents, n_tokens; totals that fell to nothing are left out."""
    version = current_version(spark, store)
    folders = [f"{store}/{folder}" for folder in version.folders] if version else []
    return spark.read.schema(TOTALS).parquet(*folders) if folders else spark.createDataFrame([], TOTALS)


def clean_token_totals(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Totals of the corpus after loading every document and then withdrawing those labelled toxic."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    store = new_work_dir(spark, "token-totals")
    counts = stored(spark, counted(read_table(spark, sf_dir, "documents"), ranks_file), "token-counts")
    toxic = read_table(spark, sf_dir, "labels").where("toxic = 1").select("doc_id").distinct()
    apply_batch(spark, store, "load", added=counts)
    apply_batch(spark, store, "withdraw-toxic", removed=counts.join(toxic, "doc_id", "left_semi"))
    return token_totals(spark, store)
