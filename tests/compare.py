"""Compare a Spark DataFrame with a DuckDB query as multisets of rows.

Timestamps compare as microseconds since the epoch (instants far outside
Python's datetime range occur in the data), binaries as hex, doubles exactly
with NaN equal to NaN, and nested values through their JSON text.
"""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("raw_quotes", "universe_settings", "quality_rules", "provider_polls", "provider_responses",
          "forex_rates", "rate_messages", "events")


def duck_connection(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _spark_rows(df: DataFrame):
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        elif isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()], [f.name for f in df.schema.fields]


def _duck_rows(con, sql: str):
    rel = con.sql(sql)
    parts = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            parts.append(f"epoch_us({q}) AS {q}")
        elif t == "BLOB":
            parts.append(f"hex({q}) AS {q}")
        else:
            parts.append(q)
    wrapped = con.sql(f"SELECT {', '.join(parts)} FROM ({sql})")
    return [tuple(r) for r in wrapped.fetchall()], list(rel.columns)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def compare(df: DataFrame, con, sql: str, limit_report: int = 5):
    """Return None when equal, else a short description of the difference."""
    srows, scols = _spark_rows(df)
    drows, dcols = _duck_rows(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit_report]
    only_b = list((b - a).elements())[:limit_report]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only spark: {only_a}; only sql: {only_b}")


def assert_close(df: DataFrame, con, sql: str, key: int):
    """Equal rows by their first `key` columns, which identify them; doubles may differ in the last digits."""
    import pytest
    (found, columns), (stated, names) = _spark_rows(df), _duck_rows(con, sql)
    assert columns == names and len(found) == len(stated)
    wanted = {row[:key]: row[key:] for row in stated}
    for row in found:
        assert row[key:] == pytest.approx(wanted[row[:key]], rel=1e-9, abs=1e-9, nan_ok=True), row
