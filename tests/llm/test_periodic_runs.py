"""Runs of repeated words against every stretch and period tried in turn."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fxloom.llm import periodic_runs


def runs_by_trial(words, least):
    """Every maximal stretch of every period, kept under its smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4), st.integers(2, 12))
def test_runs_of_small_alphabets(texts, least):
    codes, expected = [], []
    for t, text in enumerate(texts):
        expected += [(s + len(codes), n, q) for s, n, q in runs_by_trial(text, least)]
        codes += [3 * t + w for w in text] + [-1 - t]
    found = periodic_runs.find_runs(np.array(codes, np.int64), least)
    assert list(zip(*(part.tolist() for part in found))) == expected


def test_texts_with_loops(spark):
    draw = np.random.default_rng(3)
    prose = [f"w{i}" for i in draw.integers(0, 300, 400)]
    texts = [" ".join(prose), " ".join(prose[:50] + prose[50:57] * 9 + prose[57:90]), "so " * 5000, "so " * 11, None, "", " \t\n ", "one",
             "  a b\x0bc\x0c" * 8, " ".join(prose[:100] * 3 + ["x", "y"] * 20), "so " * 5000]
    rows = [(i % 10, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int").repartition(2)
    found = {(r.doc_id, r.n_words): r for r in periodic_runs.periodic_runs(docs).collect()}
    report = {(r.doc_id, r.runs_sha256): r for r in periodic_runs.run_report(docs).collect()}
    for doc_id, text, _ in rows:
        words = [w for w in (text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = runs_by_trial(words, 12)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        row = found[doc_id, len(words)]
        assert [(r.start, r.length, r.period) for r in row.runs] == runs and row.text == " ".join(kept)
        digest = hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        line = report[doc_id, digest]
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (line.n_runs, line.start, line.length, line.period) == (len(runs), s, n, q)
        assert line.exponent_milli == (1000 * n // q if runs else None)
        assert line.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
