"""Plain-Python statements of what the JSON-facing jobs return.

They read rows collected from small tables and follow the written rules
directly, one record at a time, as an independent check of the Spark plans.
"""

from __future__ import annotations

import json
import math

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _pairs(text):
    dec = json.JSONDecoder(object_pairs_hook=lambda p: ("__obj__", p))
    s = text.lstrip()
    if not s:
        return None, False
    try:
        obj, _end = dec.raw_decode(s)
    except ValueError:
        return None, True
    return obj, False


def _is_obj(v):
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "__obj__"


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_envelope(value: bytes | None):
    """(source, timestamp, rates pairs or None, corrupt) of one record value."""
    if value is None or len(value) == 0:
        return None, None, None, False
    text = bytes(value).decode("utf-8", errors="replace")
    obj, bad = _pairs(text)
    if bad or not _is_obj(obj):
        return None, None, None, True
    fields = {}
    for k, v in obj[1]:
        fields[k] = v
    corrupt = False
    source = fields.get("source")
    if source is not None and not isinstance(source, str):
        source = str(source)
    ts = fields.get("timestamp")
    if ts is not None:
        if isinstance(ts, int) and not isinstance(ts, bool) and INT64[0] <= ts <= INT64[1]:
            pass
        else:
            ts, corrupt = None, True
    rates = fields.get("rates_by_base")
    if rates is not None:
        ok = _is_obj(rates)
        if ok:
            for _b, inner in rates[1]:
                if not _is_obj(inner) or not all(v is None or _is_number(v) for _t, v in inner[1]):
                    ok = False
                    break
        if not ok:
            rates, corrupt = None, True
    return source, ts, rates, corrupt


def flatten(values):
    out = []
    for value in values:
        source, ts, rates, _c = parse_envelope(value)
        if rates is None:
            continue
        for base, inner in rates[1]:
            for target, rate in inner[1]:
                out.append((source, ts, base, target, None if rate is None else float(rate)))
    return out


def _usable_cl(body):
    if body is None:
        return None
    obj, bad = _pairs(body)
    if bad or not _is_obj(obj):
        return None
    fields = dict(obj[1])
    if fields.get("success") is not True:
        return None
    q = fields.get("quotes")
    if not _is_obj(q) or not all(_is_number(v) for _k, v in q[1]):
        return None
    return q[1]


def _usable_cg(body):
    if body is None:
        return None
    obj, bad = _pairs(body)
    if bad or not _is_obj(obj):
        return None
    if any(k == "status" for k, _v in obj[1]):
        return None
    for _k, v in obj[1]:
        if not _is_obj(v) or not all(_is_number(p) for _c, p in v[1]):
            return None
    return obj[1]


def epoch_floor(dt):
    return math.floor(dt.timestamp())


def currencylayer_flat(polls, responses):
    """Flat rows (poll_id, source, timestamp, base, target, rate)."""
    by_poll = {}
    for r in responses:
        if r.source != "currencylayer" or r.base_currency is None:
            continue
        quotes = _usable_cl(r.body)
        if quotes is None:
            continue
        b = r.base_currency
        entries = by_poll.setdefault(r.poll_id, {}).setdefault(b, {})
        for k, v in quotes:
            if k == b + b:
                continue
            entries[k.replace(b, "")] = float(v)
    out = []
    for p in polls:
        if p.source != "currencylayer":
            continue
        ts = epoch_floor(p.fetched_at)
        bases = by_poll.get(p.poll_id, {})
        if not bases:
            out.append((p.poll_id, p.source, ts, None, None, None))
        for b, entries in bases.items():
            if not entries:
                out.append((p.poll_id, p.source, ts, b, None, None))
            for t, v in entries.items():
                out.append((p.poll_id, p.source, ts, b, t, v))
    return out


def coingecko_flat(polls, responses):
    bodies = {}
    for r in responses:
        if r.source != "coingecko":
            continue
        coins = _usable_cg(r.body)
        if coins is None:
            continue
        rates = {}
        for coin, prices in coins:
            rates[coin.upper()] = {c.upper(): float(v) for c, v in prices[1]}
        bodies.setdefault(r.poll_id, {})[r.body] = rates
    out = []
    for p in polls:
        if p.source != "coingecko" or p.poll_id not in bodies:
            continue
        ts = epoch_floor(p.fetched_at)
        rates = bodies[p.poll_id][max(bodies[p.poll_id])]
        if not rates:
            out.append((p.poll_id, p.source, ts, None, None, None))
        for coin, prices in rates.items():
            if not prices:
                out.append((p.poll_id, p.source, ts, coin, None, None))
            for cur, v in prices.items():
                out.append((p.poll_id, p.source, ts, coin, cur, v))
    return out
