"""The language model against brute-force counts and seatings, on small made-up texts."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from fxloom.llm import language_model, seating


def prose(seed, n):
    """Made-up text of random words, some far more frequent than others."""
    draw = np.random.default_rng(seed)
    return " ".join(f"W{int(400 * draw.random() ** 3)}" for _ in range(n))


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]


def test_scores_equal_brute_force_counts(spark):
    rows = [(i, prose(i, 30 + 40 * i), i % 4 == 1) for i in range(12)]
    rows += [(20, None, False), (21, "", True), (22, " \t\x0b", None), (23, "never seen w1", True), (None, prose(3, 9), False), rows[2], rows[2],
             (24, "same " * 3000, False)]
    scores = language_model.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    counts = Counter(t for _, text, held_out in rows if not held_out for t in tokens(text))
    total, words = sum(counts.values()), len(counts)
    expected = Counter()
    for doc_id, text, held_out in rows:
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (words + 1))) for t in tokens(text))
        expected[doc_id, bool(held_out), len(tokens(text)), sum(t in counts for t in tokens(text)), total, round(base, 6)] += 1
    assert Counter((*r[:5], round(r.base_score, 6)) for r in scores) == expected
    assert all(r.score < 0 for r in scores)


def test_no_documents_give_no_scores_and_without_training_all_words_are_unknown(spark):
    schema = "doc_id long, text string, held_out boolean"
    assert language_model.score_texts(spark, spark.createDataFrame([], schema)).count() == 0
    alone = language_model.score_texts(spark, spark.createDataFrame([(1, "a b", True)], schema)).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens, alone.base_score, alone.score) == (3, 0, 0, 0, 0)


def test_texts_repeated_from_training_stand_out(spark, monkeypatch):
    """Also with many small tasks and the contexts after frequent words dealt over several parents."""
    for name, size in (("TOKENS_PER_TASK", 2000), ("PARENTS", 200), ("CHUNK_TOKENS", 3000)):
        monkeypatch.setattr(language_model, name, size)
    rows = [(i, prose(i, 200), False) for i in range(100)]
    rows += [(100 + i, prose(i if i % 2 else 900 + i, 200), True) for i in range(20)]
    scores = language_model.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    gain = {r.doc_id: (r.score - r.base_score) / r.n_tokens for r in scores if r.held_out}
    assert min(gain[i] for i in gain if i % 2) > max(gain[i] for i in gain if i % 2 == 0) + 0.5


def test_contexts_are_dealt_over_parents_alike_in_corpora_of_any_size():
    count = np.array([0, 3, 40, 700])
    dealt = [list(language_model.parents_of(count * times, 10_000 * times)) for times in (1, 50, 100_000)]
    assert dealt[0] == dealt[1] == dealt[2] == [1, 2, 17, 287]
    assert list(language_model.parents_of(np.array([0]), 0)) == [1]


def test_probabilities_of_all_words_sum_to_one_in_every_context():
    draw = np.random.default_rng(5)
    n_contexts, n_words = 12, 40
    context, word = np.divmod(np.arange(n_contexts * n_words), n_words)
    count = np.where(draw.random(len(word)) < 0.3, draw.integers(1, 500, len(word)), 0) * (context > 0)
    parent, base = np.repeat(np.arange(3), n_words), np.tile(draw.dirichlet(np.ones(n_words)), 3)
    chance = seating.probabilities(count, context, context % 3 * n_words + word, parent, base, 1)
    assert np.bincount(context, chance) == pytest.approx(np.ones(n_contexts))


def test_tables_follow_the_distribution_of_all_seatings():
    """Every way to seat five customers one after the other, weighed by hand."""
    customers, others, chance, (discount, strength) = 5, 3, 0.2, seating.CONTEXT
    weights = Counter()
    for seats in itertools.product(range(customers), repeat=customers):
        if all(s <= max(seats[:i], default=-1) + 1 for i, s in enumerate(seats)):
            sizes, weight = Counter(), 1.0
            for s in seats:
                weight *= sizes[s] - discount if sizes[s] else (strength + discount * (others + len(sizes) - (s in sizes))) * chance
                sizes[s] += 1
            weights[len(sizes)] += weight
    many = np.full(200_000, customers)
    drawn = seating.draw_tables(many, np.full(len(many), others), np.full(len(many), chance), seating.CONTEXT, np.random.default_rng(1))
    share = np.bincount(drawn, minlength=customers + 1)[1:] / len(many)
    assert share == pytest.approx([weights[t] / sum(weights.values()) for t in range(1, customers + 1)], abs=0.005)
