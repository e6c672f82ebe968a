"""Chinese-restaurant seating of a hierarchical Pitman-Yor model for whole families of restaurants.

A family is a parent restaurant and the contexts that share it.  A customer who
opens a table in a context sends a customer to the parent; a table there is a
draw from the word frequencies, which are known.  No family depends on another,
so one task can seat its families through all sweeps.
"""

from __future__ import annotations

import numpy as np

PARENT, CONTEXT = (0.8, 20.0), (0.8, 0.5)  # discount and strength of the restaurants
SWEEPS = 5
SAMPLES = 3
EXACT = 150  # customers of one dish whose tables are drawn from their exact distribution


def _seatings(discount: float) -> list[np.ndarray]:
    """Log of the weight of all ways to seat c customers at 1, 2, ... c tables, for every c up to EXACT."""
    found = [np.zeros(0), np.zeros(1)]
    for c in range(1, EXACT):
        joined = np.append(np.log(c - discount * np.arange(1, c + 1)) + found[-1], -np.inf)
        found.append(np.logaddexp(joined, np.append(-np.inf, found[-1])))
    return found


SEATINGS = {discount: _seatings(discount) for discount, _ in (PARENT, CONTEXT)}


def draw_tables(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, kind: tuple[float, float],
                draw: np.random.Generator) -> np.ndarray:
    """Tables of the customers of one dish each, given everybody else.

    `others` counts the restaurant's tables with other dishes and `chance` is
    the dish's probability in the restaurant above.  Customers beyond EXACT
    follow in groups that grow with those seated, within which the odds hardly change."""
    discount, strength = kind
    tables = np.minimum(customers, 1)
    opened = np.concatenate([[0.0], np.cumsum(np.log(strength + discount * np.arange(others.max(initial=0) + EXACT)))])
    order = np.argsort(np.minimum(customers, EXACT), kind="stable")
    edges = np.searchsorted(np.minimum(customers, EXACT)[order], np.arange(2, EXACT + 2))
    for c, a, b in zip(range(2, EXACT + 1), edges, edges[1:]):
        if a < b:
            at, t = order[a:b], np.arange(1, c + 1)
            weight = SEATINGS[discount][c] + np.log(chance[at])[:, None] * t + opened[others[at][:, None] + t] - opened[others[at]][:, None]
            upto = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[at] = 1 + (upto[:, :-1] < draw.random(b - a)[:, None] * upto[:, -1:]).sum(axis=1)
    seated, left = EXACT, np.flatnonzero(customers > EXACT)
    while len(left):
        new = (strength + discount * (others[left] + tables[left])) * chance[left]
        group = np.minimum(customers[left] - seated, seated // 8)
        tables[left] += draw.binomial(group, new / (new + seated - discount * tables[left]))
        seated += seated // 8
        left = left[customers[left] > seated]
    return tables


def _predict(customers, tables, all_customers, all_tables, above, kind):
    discount, strength = kind
    return (customers - discount * tables + (strength + discount * all_tables) * above) / (strength + all_customers)


def probabilities(count: np.ndarray, context: np.ndarray, shared: np.ndarray, parent: np.ndarray, base: np.ndarray,
                  seed: int) -> np.ndarray:
    """Probability of every (context, word) pair, averaged over the last SAMPLES of SWEEPS Gibbs sweeps.

    A pair was seen `count` times, or never, in restaurant number `context`; `shared` is
    its number among the (parent, word) pairs, which have a `parent` and the word's frequency `base`.
    Each sweep starts from the seats of the one before and reseats every pair given the others."""
    draw = np.random.default_rng(seed)
    within = lambda place, values: np.bincount(place, values).astype(np.int64)
    guests, turn = within(context, count), np.arange(len(count)) % 2
    tables = np.minimum(count, 1)
    sent = within(shared, tables)
    shared_tables, total = np.minimum(sent, 1), np.zeros(len(count))
    for sweep in range(SWEEPS):
        for now in (0, 1):
            at = np.flatnonzero((turn == now) & (count > 1))
            rest = sent[shared[at]] - tables[at]
            above = _predict(rest, np.minimum(shared_tables[shared[at]], rest), within(parent, sent)[parent[shared[at]]],
                             within(parent, shared_tables)[parent[shared[at]]], base[shared[at]], PARENT)
            tables[at] = draw_tables(count[at], within(context, tables)[context[at]] - tables[at], above, CONTEXT, draw)
            sent = within(shared, tables)
            shared_tables = np.minimum(shared_tables, sent)
        for now in (0, 1):
            at = np.flatnonzero((np.arange(len(sent)) % 2 == now) & (sent > 0))
            others = within(parent, shared_tables)[parent[at]] - shared_tables[at]
            shared_tables[at] = draw_tables(sent[at], others, base[at], PARENT, draw)
        if sweep >= SWEEPS - SAMPLES:
            above = _predict(sent, shared_tables, within(parent, sent)[parent], within(parent, shared_tables)[parent], base, PARENT)
            total += _predict(count, tables, guests[context], within(context, tables)[context], above[shared], CONTEXT)
    return total / SAMPLES
