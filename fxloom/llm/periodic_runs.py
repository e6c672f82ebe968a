"""Runs: stretches of a text in which the same words come round again and again.

"again and again and again and" has the run of period 2 "again and".  Many texts are
searched at once, in one enhanced suffix array over their words:

1. Suffixes are sorted by doubling: the rank by 2k words follows from two ranks by
   k words, and only ties are sorted again.  Words of different texts are different, so
   nothing is found across texts.  The ranks of every step are kept: they tell in a few
   steps how far two places agree, to the right and to the left.
2. Neighbours in the suffix array and the lengths that they agree in (LCP) give the
   intervals of suffixes that start with the same `depth` words, found with no tree:
   each ends where a smaller LCP stands.
3. A square is a stretch of `depth` words met twice in a row.  In every interval all
   suffixes but those of the largest child are looked at: if the one `depth` words on, or
   back, lies in the same interval but in another child (its place is in the inverse suffix
   array), a square starts here that can't move to the right.
4. Every such square is rotated to the left as far as it goes.  Squares that
   cover the same stretch are one run; its period is the smallest of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.llm.hashing import in_steps

MIN_WORDS = 12
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffix array, its inverse, and the ranks by 1, 2, 4, ... items (equal where the items are).

    The last item must occur nowhere else, and so must the last of every text in `codes`."""
    order = np.argsort(codes, kind="stable")
    new = np.concatenate([[True], np.diff(codes[order]) != 0])
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
    levels, step = [rank.astype(np.int32)], 1
    while True:
        ends = np.concatenate([new[1:], [True]])
        tied = np.flatnonzero(~(new & ends))
        if not len(tied):
            return order, rank, levels
        places = order[tied]
        own, after = rank[places], rank[places + step]
        sorted_ = np.lexsort((after, own))
        places, own, after = places[sorted_], own[sorted_], after[sorted_]
        order[tied] = places
        new[tied] = np.concatenate([[True], (np.diff(own) != 0) | (np.diff(after) != 0)])
        rank[places] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        levels.append(rank.astype(np.int32))
        step *= 2


def agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many items agree from a and b on, or before them if `back`."""
    total = np.zeros(len(a), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        size, ranks = 1 << power, levels[power]
        x, y = (a - total - size, b - total - size) if back else (a + total, b + total)
        inside = np.minimum(x, y) >= 0
        same = inside & (ranks[np.where(inside, x, 0)] == ranks[np.where(inside, y, 0)])
        total[same] += size
    return total


def nearest_smaller(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each place in `at`, whose value is above 0, the first later one with a smaller value.  The last is negative."""
    minima, size = [values], 1
    reach = np.diff(np.flatnonzero(values <= 0), prepend=0).max()
    while size < reach:  # minima over 1, 2, 4, ... values
        longer = minima[-1].copy()
        longer[:-size] = np.minimum(longer[:-size], minima[-1][size:])
        minima.append(longer)
        size *= 2
    place = at + 1
    for power in range(len(minima) - 1, -1, -1):
        higher = minima[power][place] >= values[at]
        place = np.where(higher, place + (1 << power), place)
    return place


def branching_squares(order: np.ndarray, rank: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all squares that can't move to the right.  lcp[i] is that of order[i - 1] and order[i]."""
    cuts = np.flatnonzero(lcp > 0)
    if not len(cuts):
        return cuts, cuts
    depth = lcp[cuts]
    stop = nearest_smaller(np.append(lcp, -1), cuts)
    start = len(lcp) - nearest_smaller(np.append(lcp[::-1], -1), len(lcp) - 1 - cuts) - 1

    # the cuts of an interval stand together and split it into its children
    by_interval = np.lexsort((cuts, stop, start))
    cuts, depth, start, stop = cuts[by_interval], depth[by_interval], start[by_interval], stop[by_interval]
    first = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(stop) != 0)])
    interval = np.cumsum(first) - 1
    last = np.concatenate([first[1:], [True]])
    child_from = np.concatenate([start[first], cuts])
    child_to = np.concatenate([cuts[first], np.where(last, stop, np.append(cuts[1:], 0))])
    child_of = np.concatenate([interval[first], interval])
    size = child_to - child_from
    largest_last = np.lexsort((size, child_of))
    largest = np.append(np.diff(child_of[largest_last]) != 0, True)
    small = largest_last[~largest]

    # every suffix of every child but the largest
    repeats = size[small]
    of = np.repeat(small, repeats)
    places = child_from[of] + np.arange(len(of)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    suffix, period = order[places], depth[first][child_of[of]]
    low, high = start[first][child_of[of]], stop[first][child_of[of]]
    squares = []
    for other, begin in ((suffix + period, suffix), (suffix - period, suffix - period)):
        there = rank[np.clip(other, 0, len(rank) - 1)]
        found = (other >= 0) & (other < len(rank)) & (there >= low) & (there < high) \
            & ((there < child_from[of]) | (there >= child_to[of]))
        squares.append((begin[found], period[found]))
    return tuple(np.concatenate(part) for part in zip(*squares))


def find_runs(codes: np.ndarray, min_items: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of at least `min_items`, by start, then period.

    `codes` holds one text after the other, each closed by a code met nowhere else."""
    if not len(codes):
        return (np.zeros(0, np.int64),) * 3
    order, rank, levels = suffix_order(codes)
    lcp = np.concatenate([[0], agreement(levels, order[:-1], order[1:])])
    begin, period = branching_squares(order, rank, lcp)
    start = begin - agreement(levels, begin, begin + period, back=True)
    length = begin + 2 * period - start
    by_stretch = np.lexsort((period, length, start))
    start, length, period = start[by_stretch], length[by_stretch], period[by_stretch]
    first = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(length) != 0)])[:len(start)] & (length >= min_items)
    start, length, period = start[first], length[first], period[first]
    in_order = np.lexsort((period, start))
    return start[in_order], length[in_order], period[in_order]


def _searched(part: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """The runs of some texts and what is left when each is said once."""
    pieces = pc.ascii_split_whitespace(pa.array(part["text"].fillna(""), pa.string()))
    flat = pieces.flatten()
    found = np.asarray(pc.greater(pc.binary_length(flat), 0))
    edges = np.concatenate([[0], np.cumsum(found)])[pieces.offsets.to_numpy()]
    flat, size = flat.filter(pa.array(found)), np.diff(edges)
    text = np.repeat(np.arange(len(part)), size)
    at = np.arange(len(text)) + text  # leaves room for the code that closes a text
    codes = -1 - np.arange(len(text) + len(part))
    if len(text):
        word = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
        codes[at] = word * len(part) + text
    start, length, period = find_runs(codes, min_words)

    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1][at] == 0
    left = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)])[edges].astype(np.int32), flat.filter(pa.array(kept)))
    first_code = edges[:-1] + np.arange(len(part))
    owner = np.searchsorted(first_code, start, side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(part) + 1))
    runs = np.stack([start - first_code[owner], length, period], axis=1)
    names = ("start", "length", "period")
    return pd.DataFrame({
        "doc_id": part["doc_id"].to_numpy(), "n_words": size,
        "runs": [[dict(zip(names, run)) for run in runs[a:b].tolist()] for a, b in zip(bounds[:-1], bounds[1:])],
        "text": pc.binary_join(left, " ").to_pandas().to_numpy()})


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_words, its runs (start, length, period, in words) and the text with each said once.

    A run has at least `min_words` words and two periods, and no neighbouring word continues it.
    `text` is what stays when all words after a run's first period are dropped, joined by single
    spaces.  A null or blank text has no runs and leaves an empty text.  Every row is searched for
    itself, so repeated rows and ids give as many rows; other columns are ignored."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_steps(batches):
            yield _searched(part, min_words)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(search, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the text without them."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"),
                                                               r.period.cast("string")), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
