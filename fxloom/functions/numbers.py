"""Number formatting and rounding that must agree with other systems.

`float8_text` prints a double the way PostgreSQL prints float8 values: the
shortest digits that read back to the same double, in plain notation when the
decimal exponent is between -4 and 14, otherwise as mantissa, 'e', sign and at
least two exponent digits; 'NaN', 'Infinity' and '-Infinity' for the special
values.  `round_half_even_binary` rounds by the exact binary value of a double,
as Python's round() does.  Both are built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's repr of a non-negative finite double is digits '.' digits, then
# optionally 'E' and a signed exponent ("0.86", "67000.0", "1.2E-5").
_SMALLEST_NORMAL = 2.2250738585072014e-308


def _strip_zeros(digits: Column) -> Column:
    return F.rtrim(F.ltrim(digits, F.lit("0")), F.lit("0"))


def _reads_back(digits: Column, exp10: Column, magnitude: Column) -> Column:
    """True when 0.<digits> x 10^(exp10 + 1) parses to exactly `magnitude`."""
    text = F.concat(F.lit("0."), digits, F.lit("E"), (exp10 + 1).cast("string"))
    return text.cast("double") == magnitude


_TWO_53 = float(2 ** 53)
_EXACT_LIMIT = 1e38


def _exact_integer_stages(c):
    """Shortest digits of large doubles from their exact integer value.

    A double of magnitude 2^53 or more is an integer; below 1e38 its exact
    decimal value fits decimal(38,0) as mantissa x 2^k.  The shortest of its
    correctly rounded (half-even) prefixes that reads back to the double gives
    the digits, independent of how the JVM prints doubles.  Other magnitudes
    keep the digits found above.
    """
    m = c("m")
    big = m.isNotNull() & (m >= F.lit(_TWO_53)) & (m < F.lit(_EXACT_LIMIT))
    e2 = F.floor(F.log2(m)).cast("int")
    e2 = (F.when(m >= F.pow(F.lit(2.0), e2 + 1), e2 + 1)
          .when(m < F.pow(F.lit(2.0), e2), e2 - 1).otherwise(e2))
    stages = [
        {"big": F.coalesce(big, F.lit(False))},
        {"k": F.when(c("big"), e2 - 52)},
        {"xs": F.when(c("big"), (
            (m / F.pow(F.lit(2.0), c("k"))).cast("bigint").cast("decimal(38,0)")
            * F.aggregate(F.sequence(F.lit(1), c("k")), F.lit(1).cast("decimal(38,0)"),
                          lambda acc, _x: (acc * F.lit(2)).cast("decimal(38,0)"))
        ).cast("decimal(38,0)").cast("string"))},
    ]
    # Round the exact digits half-even at each length n as text and keep the
    # shortest that reads back; the candidates are only built for big values.
    rounded = ("CASE WHEN substr(__f8_xs, n + 1, 1) > '5' OR (substr(__f8_xs, n + 1, 1) = '5' AND "
               "(TRIM(LEADING '0' FROM substr(__f8_xs, n + 2)) <> '' OR "
               "cast(substr(__f8_xs, n, 1) AS INT) % 2 = 1)) "
               "THEN cast(cast(substr(__f8_xs, 1, n) AS DECIMAL(38,0)) + 1 AS STRING) "
               "ELSE substr(__f8_xs, 1, n) END || repeat('0', length(__f8_xs) - n)")
    shortest = F.expr(f"element_at(filter(transform(sequence(1, 17), n -> {rounded}), "
                      f"t -> cast(t AS DOUBLE) = __f8_m), 1)")
    stages.append({"pk": F.when(c("big"), shortest)})
    stages.append({"bd": F.when(c("pk").isNotNull(), _strip_zeros(c("pk"))).otherwise(c("jd")),
                   "bx": F.when(c("pk").isNotNull(), F.length(c("pk")) - 1).otherwise(c("jx"))})
    return stages


def with_float8_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add column `target` holding `source` printed as PostgreSQL prints float8.

    The work is staged over a few projections so that each intermediate value
    is computed once (Spark keeps projections apart when merging them would
    repeat costly expressions).  Java's Double.toString gives the digits; it is
    shortest for almost every double, but some Java releases print superfluous
    digits for a few values near the ends of the range, so long results are
    checked once: if dropping the last digit (rounded down or up) still reads
    back to the same double, the shorter form is used (the nearer one when both
    candidates are equally short).
    """
    p = "__f8_"
    c = lambda name: F.col(p + name)
    x = F.col(source)
    stages = [
        {"m": F.abs(x)},
        {"s": F.when(~F.isnan(c("m")) & (c("m") != F.lit(float("inf"))), c("m").cast("string"))},
        {"mant": F.substring_index(c("s"), "E", 1),
         "ex": F.when(c("s").contains("E"), F.substring_index(c("s"), "E", -1)).otherwise(F.lit(""))},
        {"ip": F.substring_index(c("mant"), ".", 1),
         "fp": F.substring_index(c("mant"), ".", -1)},
        {"raw": F.concat(c("ip"), c("fp")),
         "e0": F.when(c("ex") == "", F.lit(0)).otherwise(c("ex").cast("int"))},
        {"d": _strip_zeros(c("raw")),
         "lead": F.length(c("raw")) - F.length(F.ltrim(c("raw"), F.lit("0")))},
        {"n": F.length(c("d")),
         "x10": F.length(c("ip")) + c("e0") - F.lit(1) - c("lead")},
        {"tr": F.substring(c("d"), F.lit(1), c("n") - 1),
         "sus": (c("n") >= 16) | ((c("m") < F.lit(_SMALLEST_NORMAL)) & (c("n") >= 2))},
        {"bu": F.when(c("sus"), (c("tr").cast("decimal(38,0)") + F.lit(1)).cast("string"))},
        {"dd": _strip_zeros(c("tr")),
         "ud": _strip_zeros(c("bu")),
         "ux": F.when(F.length(c("bu")) > F.length(c("tr")), c("x10") + 1).otherwise(c("x10"))},
        {"dok": c("sus") & (c("dd") != "") & _reads_back(c("dd"), c("x10"), c("m")),
         "uok": c("sus") & _reads_back(c("ud"), c("ux"), c("m")),
         "pu": F.substring(c("d"), c("n"), F.lit(1)) >= F.lit("5")},
        {"useup": c("uok") & (~c("dok") | (F.length(c("ud")) < F.length(c("dd")))
                              | ((F.length(c("ud")) == F.length(c("dd"))) & c("pu")))},
        {"jd": F.when(c("useup"), c("ud")).when(c("dok"), c("dd")).otherwise(c("d")),
         "jx": F.when(c("useup"), c("ux")).otherwise(c("x10"))},
    ]
    stages += _exact_integer_stages(c)
    stages.append({"bn": F.length(c("bd"))})
    for stage in stages:
        df = df.select("*", *[v.alias(p + k) for k, v in stage.items()])
    digits, exp10, n = c("bd"), c("bx"), c("bn")
    plain_int = F.when(
        n <= exp10 + 1, F.concat(digits, F.repeat(F.lit("0"), exp10 + 1 - n))
    ).otherwise(F.concat(
        F.substring(digits, F.lit(1), exp10 + 1), F.lit("."),
        F.substring(digits, exp10 + 2, n - exp10 - 1)))
    plain_frac = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp10 - 1), digits)
    mantissa = F.when(n > 1, F.concat(
        F.substring(digits, F.lit(1), F.lit(1)), F.lit("."), F.substring(digits, F.lit(2), n - 1)
    )).otherwise(digits)
    exp_digits = F.abs(exp10).cast("string")
    scientific = F.concat(
        mantissa, F.lit("e"),
        F.when(exp10 < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.length(exp_digits) < 2, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits))
    layout = (
        F.when(digits == "", F.lit("0"))
        .when((exp10 >= 0) & (exp10 < 15), plain_int)
        .when((exp10 >= -4) & (exp10 < 0), plain_frac)
        .otherwise(scientific))
    negative = x.cast("string").startswith("-")
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), layout)))
    temp = [p + k for stage in stages for k in stage]
    return df.withColumn(target, text).drop(*temp)


def round_half_even_binary(x: Column, decimals: int = 6) -> Column:
    """Round to `decimals` places by the exact binary value of the double.

    Java's DecimalFormat (behind `format_number` with a pattern) decides ties
    on the exact binary value and rounds exact halves to even, which is what
    Python's round() does; decimal HALF_UP rounding of the shortest repr would
    round 0.9000005 (stored just below the half) up.  NaN and infinities are
    returned unchanged.
    """
    pattern = "0." + "#" * decimals if decimals > 0 else "0"
    special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(special, x).otherwise(
        F.call_function("format_number", x, F.lit(pattern)).cast("double"))
