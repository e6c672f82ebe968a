import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from fxloom.functions.numbers import round_half_even_binary, with_float8_text


def pg_text(x: float) -> str:
    """PostgreSQL float8 text derived from Python's shortest repr."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    if x == 0:
        return sign + "0"
    t = abs(Decimal(repr(x))).normalize().as_tuple()
    digits = "".join(map(str, t.digits))
    e = len(digits) - 1 + t.exponent
    if -4 <= e < 15:
        if e >= 0:
            body = (digits + "0" * (e + 1 - len(digits)) if len(digits) <= e + 1
                    else digits[:e + 1] + "." + digits[e + 1:])
        else:
            body = "0." + "0" * (-e - 1) + digits
    else:
        body = digits[0] + ("." + digits[1:] if len(digits) > 1 else "") + "e" + ("-" if e < 0 else "+") \
            + "%02d" % abs(e)
    return sign + body


EDGES = [0.86, 67000.0, 1.2e-5, 0.0001, 0.00099, 1e15, 1e16, 123456789012345.6, -0.0, 0.0, 1.0,
         float("nan"), float("inf"), -float("inf"), 1e23, 8.41e21, 2.82879384806159e17, 5e-324,
         9999999.0, 1e7, 0.001, 7e8, 1e-6, 429.0, -3.5, 1e100, 1.7976931348623157e308,
         2.2250738585072014e-308, 1.2345678e-7, 12345678.0]


def test_float8_text_edges(spark):
    df = spark.createDataFrame([(v,) for v in EDGES] + [(None,)], "x double")
    got = {(repr(r.x) if r.x is not None else None): r.t for r in with_float8_text(df, "x", "t").collect()}
    for v in EDGES:
        assert got[repr(v)] == pg_text(v), v
    assert got[None] is None


def test_float8_text_decimal_rates(spark):
    rng = random.Random(7)
    vals = [round(rng.uniform(0, 10 ** rng.randint(-7, 12)), rng.randint(0, 9)) for _ in range(20000)]
    vals += [-v for v in vals[:2000]]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    bad = [(r.x, r.t) for r in with_float8_text(df, "x", "t").collect() if r.t != pg_text(r.x)]
    assert bad == []


def test_float8_text_random_bits(spark):
    rng = random.Random(11)
    vals = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(20000)]
    vals += [float(rng.getrandbits(rng.randint(54, 120))) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    bad = [r.x for r in with_float8_text(df, "x", "t").collect() if r.t != pg_text(r.x)]
    assert bad == []


def test_round_half_even_binary(spark):
    rng = random.Random(3)
    vals = [0.8612345678, 0.9000005, 2.5e-7, -1e-7, 1.0000005, 123.4567895]
    vals += [rng.randint(0, 10 ** 7) / 10 ** 7 + 5e-7 for _ in range(5000)]
    vals += [rng.uniform(-1e6, 1e6) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals] + [(float("nan"),), (float("inf"),)], "x double")
    for r in df.select("x", round_half_even_binary(F.col("x"), 6).alias("r")).collect():
        if math.isnan(r.x):
            assert math.isnan(r.r)
        elif math.isinf(r.x):
            assert r.r == r.x
        else:
            assert r.r == round(r.x, 6), r.x
            assert abs(r.r - r.x) <= 5e-7 + 1e-9 * abs(r.x)
    got = dict(df.select("x", round_half_even_binary(F.col("x"), 6).alias("r")).collect()[:2])
    assert got[0.8612345678] == 0.861235
    assert got[0.9000005] == 0.9
