"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus.

The context of a word is the two words before it; contexts with the same last
word share a parent restaurant.  Each task turns its documents into chunks.  The
chunk's distinct words travel to the tasks that count them, and its distinct (context,
word) pairs to the tasks that seat their restaurants and answer with
probabilities.  What is frequent is one entry per chunk, however often it
occurs, and the contexts after a frequent word are dealt over several parents, each with a
task of its own.  Nothing but the corpus's size passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm import seating
from fxloom.llm.hashing import in_steps, word_hashes
from fxloom.llm.texts import stored
from fxloom.sources.tables import read_table

END = np.uint64(0)
NO_ID = -2 ** 63  # stands for a null doc_id inside chunks
CHUNK_TOKENS = 1_000_000
TOKENS_PER_TASK = 1_000_000
PARENTS = 4096  # a word with one in so many tokens has its contexts dealt over two parents
STEPS = 4096  # logarithms travel as whole numbers of 1/STEPS
CHUNKS = "chunk string, task int, words binary, counts binary, docs binary, tokens binary"
COUNTED = "chunk string, task int, codes binary, counts binary, n_words long, n_tokens long"
ASKED = "chunk string, task int, last binary, part binary, first binary, per_context binary, words binary, base binary, counts binary"


def pack(values: np.ndarray, kind: str) -> bytes:
    """Compressed numbers, all their first bytes first, then all second ones, and so on."""
    plain = np.ascontiguousarray(values, kind)
    return zstandard.compress(plain.view("u1").reshape(len(plain), -1).T.tobytes(), 3)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), "u1").reshape(size, -1).T).view(kind).ravel()


def unpack_all(column: pd.Series, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for x in column)])


def named(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def spread(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)


def _chunk(name: str, docs: list[tuple], tasks: int) -> pd.DataFrame:
    """The rows of one chunk: its words by counting task, and (task -1) its documents as word numbers."""
    lengths = np.array([len(d[1]) for d in docs])
    words, word = np.unique(np.concatenate([d[1] for d in docs]), return_inverse=True)
    learnt = np.bincount(word, np.repeat([not d[2] for d in docs], lengths), len(words))
    edges = np.searchsorted((words >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32), np.arange(tasks + 1))
    rows = [(name, k, pack(words[a:b], "u8"), pack(learnt[a:b], "u4"), None, None)
            for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    about = np.array([[d[0] for d in docs], [d[2] for d in docs], lengths], np.int64)
    rows.append((name, -1, None, None, pack(about.ravel(), "i8"), pack(word, "u4")))
    return pd.DataFrame(rows, columns=named(CHUNKS))


def encode(docs: DataFrame, tasks: int) -> DataFrame:
    """Chunks of documents (doc_id, text, held_out)."""
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size, made = [], 0, 0
        for part in in_steps(batches):
            hashes, starts = word_hashes(part["text"])
            hashes = np.maximum(hashes, END + np.uint64(1))
            for doc_id, held_out, a, b in zip(part["doc_id"], part["held_out"], starts, starts[1:]):
                waiting.append((doc_id, np.append(hashes[a:b], END), held_out))
                size += b - a + 1
            if size >= CHUNK_TOKENS:
                yield _chunk(f"{TaskContext.get().partitionId()}-{made}", waiting, tasks)
                waiting, size, made = [], 0, made + 1
        if waiting:
            yield _chunk(f"{TaskContext.get().partitionId()}-{made}", waiting, tasks)
    return docs.mapInPandas(chunks, CHUNKS)


def count_words(chunks: DataFrame, tasks: int) -> DataFrame:
    """Per chunk and counting task: how often its words were learnt in all chunks, and a code for each.

    Codes start near 1 for frequent words; words never learnt share code 0."""
    def count(group: pd.DataFrame) -> pd.DataFrame:
        known, at = np.unique(unpack_all(group["words"], "u8"), return_inverse=True)
        learnt = [unpack(x, "u4") for x in group["counts"]]
        total = np.bincount(at, np.concatenate(learnt), len(known)).astype(np.int64)
        codes = np.empty(len(known), np.int64)
        codes[np.argsort(-total, kind="stable")] = np.arange(len(known)) * tasks + group["task"].iloc[0] + 1
        codes[total == 0] = 0
        rows = [(chunk, task, pack(codes[own], "u8"), pack(total[own], "u8"), 0, 0) for chunk, task, own in
                zip(group["chunk"], group["task"], np.split(at, np.cumsum([len(x) for x in learnt])[:-1]))]
        rows[0] = (*rows[0][:4], int((total > 0).sum()), int(total.sum()))
        return pd.DataFrame(rows, columns=named(COUNTED))
    return chunks.where("task >= 0").select("chunk", "task", "words", "counts").groupBy("task").applyInPandas(count, COUNTED)


def parents_of(count: np.ndarray, n_tokens: int) -> np.ndarray:
    """Over how many parents the contexts after words are dealt that were learnt so often.

    Their share of the text decides, so the model is the same one for a small and a large corpus."""
    return count * PARENTS // max(n_tokens, 1) + 1


class Chunk:
    """A chunk's documents and the distinct (context, word) pairs in them, in the order of the tasks that seat them.

    Pairs after a word never learnt come last and belong to no task: their probability is the word's frequency."""

    def __init__(self, texts: pd.DataFrame, counted: pd.DataFrame, tasks: int, n_words: int, n_tokens: int):
        counted = counted.sort_values("task")
        codes, self.count = unpack_all(counted["codes"], "u8"), unpack_all(counted["counts"], "u8").astype(np.int64)
        self.base = np.log10((self.count + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
        self.tokens = unpack(texts["tokens"].iloc[0], "u4")
        self.ids, held_out, self.lengths = unpack(texts["docs"].iloc[0], "i8").reshape(3, -1)
        self.held_out, self.starts = held_out > 0, np.cumsum(self.lengths) - self.lengths
        self.names, example, number = np.unique(codes, return_index=True, return_inverse=True)
        n, word = len(self.names), number[self.tokens]
        last = np.append(number[0], word[:-1])
        first = np.append(number[0], last[:-1])
        first[self.starts] = number[0]
        contexts, context = np.unique(last * n + first, return_inverse=True)
        last, first = self.names[contexts // n], self.names[contexts % n]
        part = spread(first) % parents_of(self.count[example][contexts // n], n_tokens).astype(np.uint64)
        task = np.where(last > 0, spread(last + (part << np.uint64(40))) % np.uint64(tasks), tasks).astype(np.int64)
        order = np.argsort(task, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs, self.pair = np.unique(place[context] * n + word, return_inverse=True)
        self.last, self.first, self.part, self.context = last[order], first[order], part[order], pairs // n
        self.word, self.pair_base = self.names[pairs % n], self.base[example][pairs % n]
        self.context_edges = np.searchsorted(task[order], np.arange(tasks + 1))
        self.edges = np.searchsorted(self.context, self.context_edges)

    def questions(self, name: str) -> pd.DataFrame:
        learnt = np.bincount(self.pair, np.repeat(~self.held_out, self.lengths), len(self.word))
        per_context, base = np.bincount(self.context, minlength=len(self.last)), np.rint(-self.pair_base * STEPS)
        rows = [(name, k, pack(self.last[a:b], "u8"), pack(self.part[a:b], "u4"), pack(self.first[a:b], "u8"), pack(per_context[a:b], "u4"),
                 pack(self.word[c:d], "u8"), pack(base[c:d], "u2"), pack(learnt[c:d], "u4"))
                for k, (a, b, c, d) in enumerate(zip(self.context_edges, self.context_edges[1:], self.edges, self.edges[1:])) if a < b]
        return pd.DataFrame(rows, columns=named(ASKED))

    def scores(self, answers: pd.DataFrame, n_tokens: int) -> pd.DataFrame:
        chance = np.append(unpack_all(answers.sort_values("task")["scores"], "u2") / -STEPS, self.pair_base[self.edges[-1]:])
        added = lambda values: np.add.reduceat(values, self.starts)
        return pd.DataFrame({"doc_id": self.ids, "held_out": self.held_out, "n_tokens": self.lengths,
                             "n_known": added((self.count > 0)[self.tokens].astype(np.int64)), "train_tokens": n_tokens,
                             "base_score": added(self.base[self.tokens]), "score": added(chance[self.pair])})


def _number(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct pair of numbers occurs first, and the number of every pair."""
    low = np.unique(low, return_inverse=True)[1]
    return np.unique(high.astype(np.int64) * (low.max() + 1) + low, return_index=True, return_inverse=True)[1:]


def seat_and_answer(group: pd.DataFrame) -> pd.DataFrame:
    """Seat all restaurants of one task and give every chunk the probabilities of its pairs."""
    every = lambda column, kind: unpack_all(group[column], kind)
    per_context, base = every("per_context", "u4"), every("base", "u2")
    parents = _number(every("last", "u8"), every("part", "u4"))[1]
    contexts = np.repeat(_number(parents, every("first", "u8"))[1], per_context)
    parents, words = np.repeat(parents, per_context), every("words", "u8")
    example, pair = _number(contexts, words)
    shared_example, shared = _number(parents[example], words[example])
    count = np.bincount(pair, every("counts", "u4"), len(example)).astype(np.int64)
    chance = seating.probabilities(count, contexts[example], shared, parents[example][shared_example],
                                   10.0 ** (base[example][shared_example] / -STEPS), int(group["task"].iloc[0]))
    scores = np.rint(-np.log10(chance) * STEPS)[pair]
    ends = np.cumsum([len(unpack(x, "u2")) for x in group["base"]])
    return pd.DataFrame({"chunk": group["chunk"], "task": group["task"], "scores": [pack(x, "u2") for x in np.split(scores, ends[:-1])]})


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    `docs` has doc_id, text and held_out; the model learns from the others.
    Tokens are the text's words and one end; n_known counts those the model
    learnt from.  `score` is the log10 probability of the text, averaged over
    seatings; `base_score` that of smoothed word frequencies.  A null text is
    empty and has its end only.  Without any training text all words are
    unknown.  Rows are scored one by one, so repeated rows each get a score."""
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text",
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(letters / 6 / TOKENS_PER_TASK) + 1
    chunks = stored(spark, encode(rows, tasks), "text-chunks")
    counted = stored(spark, count_words(chunks, tasks), "word-counts")
    n_words, n_tokens = counted.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    texts = chunks.where("task < 0").select("chunk", "docs", "tokens").groupBy("chunk")
    counted = counted.select("chunk", "task", "codes", "counts")

    def ask(text: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        return Chunk(text, counts, tasks, n_words, n_tokens).questions(text["chunk"].iloc[0])

    def add_up(text: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        answered = found["scores"].notna()
        return Chunk(text, found[~answered], tasks, n_words, n_tokens).scores(found[answered], n_tokens)

    answers = (texts.cogroup(counted.groupBy("chunk")).applyInPandas(ask, ASKED)
               .groupBy("task").applyInPandas(seat_and_answer, "chunk string, task int, scores binary"))
    found = counted.unionByName(answers, allowMissingColumns=True)
    scores = texts.cogroup(found.groupBy("chunk")).applyInPandas(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scores.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity per token of held-out and of learnt texts, by the model and by word frequencies."""
    per_token = lambda column: F.pow(F.lit(10.0), -F.sum(column) / F.sum("n_tokens"))
    return scores.groupBy("held_out").agg(per_token("score").alias("model"), per_token("base_score").alias("frequencies"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, holding out a fifth of them by the checksum of their id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(spark, read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
