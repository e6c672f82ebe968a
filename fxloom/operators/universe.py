"""The configured universe: bases, target currencies and coin ids.

`universe_settings` holds three comma-separated lists (BASE_CURRENCY,
CURRENCIES, CRYPTO_IDS).  Pieces are taken exactly as written: no trimming, no
case change, empty pieces kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASES = "BASE_CURRENCY"
CURRENCIES = "CURRENCIES"
COINS = "CRYPTO_IDS"


def _split(value: Column) -> Column:
    # split on a literal comma, keeping trailing empty pieces
    return F.split(value, ",", -1)


def split_code_lists(settings: DataFrame) -> DataFrame:
    """One row per piece of each setting's list: setting, pos (0-based), code."""
    return settings.select("setting", F.posexplode(_split(F.col("value"))).alias("pos", "code"))


def _lists(settings: DataFrame) -> DataFrame:
    """One row with the three lists as arrays (settings hold one row each)."""
    def pick(name):
        return F.first(F.when(F.col("setting") == name, F.col("value")), ignorenulls=True)
    row = settings.agg(pick(BASES).alias("b"), pick(CURRENCIES).alias("c"), pick(COINS).alias("k"))
    return row.select(
        F.coalesce(_split(F.col("b")), F.array().cast("array<string>")).alias("bases"),
        F.coalesce(_split(F.col("c")), F.array().cast("array<string>")).alias("currencies"),
        F.coalesce(_split(F.col("k")), F.array().cast("array<string>")).alias("coins"))


def currency_pairs(settings: DataFrame) -> DataFrame:
    """Every (base, target) the fiat providers are asked for, base != target.

    A code repeated in a list gives its pair once, with its first target position.
    """
    lists = _lists(settings)
    per_base = lists.select(F.explode(F.array_distinct("bases")).alias("base_currency"), "currencies")
    pairs = per_base.select("base_currency", F.posexplode("currencies").alias("target_pos", "target_currency"))
    return pairs.where(F.col("base_currency") != F.col("target_currency")) \
        .groupBy("base_currency", "target_currency").agg(F.min("target_pos").cast("int").alias("target_pos"))


def request_symbols(settings: DataFrame) -> DataFrame:
    """Symbol lists per request: per fiat base the other currencies in order;
    for coingecko all coin ids and all currencies lower-cased."""
    lists = _lists(settings)
    fiat = lists.select(F.explode(F.array_distinct("bases")).alias("base_currency"), "currencies").select(
        F.lit("currencylayer").alias("source"), "base_currency",
        F.array_join(F.filter("currencies", lambda t: t != F.col("base_currency")), ",").alias("symbols"),
        F.lit(None).cast("string").alias("vs_currencies"))
    coins = lists.select(
        F.lit("coingecko").alias("source"), F.lit(None).cast("string").alias("base_currency"),
        F.array_join("coins", ",").alias("symbols"),
        F.array_join(F.transform("currencies", F.lower), ",").alias("vs_currencies"))
    return fiat.unionByName(coins)


def request_parameters(settings: DataFrame) -> DataFrame:
    """Query parameters of each provider request; the access key is added by the
    HTTP client from its own secret store and never appears here."""
    s = request_symbols(settings)
    params = F.when(
        F.col("source") == "currencylayer",
        F.concat(F.lit("currencies="), F.col("symbols"), F.lit("&source="), F.col("base_currency"),
                 F.lit("&format=1")),
    ).otherwise(F.concat(F.lit("ids="), F.col("symbols"), F.lit("&vs_currencies="), F.col("vs_currencies")))
    return s.select("source", "base_currency", params.alias("params"))


@dataclass(frozen=True)
class Universe:
    bases: tuple
    currencies: tuple
    coins: tuple

    @property
    def distinct_bases(self) -> list:
        return list(dict.fromkeys(self.bases))

    @property
    def distinct_currencies(self) -> list:
        return list(dict.fromkeys(self.currencies))


def load_universe(settings: DataFrame) -> Universe:
    """Read the three configured lists to the driver."""
    row = _lists(settings).first()
    return Universe(tuple(row.bases), tuple(row.currencies), tuple(row.coins))
