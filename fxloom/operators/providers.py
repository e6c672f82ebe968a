"""Provider responses to envelopes: currencylayer, forex-python and coingecko.

Landed responses are classified, the usable ones are normalised into one
envelope per poll (`poll_id, source, timestamp, rates_by_base`), and envelopes
are flattened for inspection.  The envelope timestamp is the poll's fetch time
in whole epoch seconds; times inside provider bodies play no part.

Failure handling follows the producer: a fiat provider always sends an
envelope (a failed base is absent, or maps to `{}` for forex-python), while a
coingecko poll without a usable body sends nothing.
"""

from __future__ import annotations

from typing import Mapping, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.functions.epoch import whole_epoch_seconds
from fxloom.functions.numbers import round_half_even_binary
from fxloom.operators.messages import flatten_outer
from fxloom.operators.universe import Universe
from fxloom.schemas import RATE_MAP

CURRENCYLAYER = "currencylayer"
FOREX = "forex-python"
COINGECKO = "coingecko"
FX_TOPIC = "fx_rates_live"

_CL_BODY = "success boolean, quotes map<string,double>, _corrupt_record string"
_CG_BODY = RATE_MAP


def _empty_rates() -> Column:
    return F.create_map().cast(RATE_MAP)


def _empty_targets() -> Column:
    return F.create_map().cast("map<string,double>")


ENVELOPE_KEYS = ("poll_id", "source", "timestamp")


def _is_object(body: Column) -> Column:
    # json_object_keys is null unless the text is one complete JSON object
    return F.json_object_keys(body).isNotNull()


def _all_numbers(m: Column) -> Column:
    return F.forall(F.map_values(m), lambda v: v.isNotNull())


def _cl_parsed(body: Column) -> Column:
    return F.from_json(body, _CL_BODY, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def currencylayer_usable(body: Column) -> Column:
    """A JSON object with success true and quotes an object of numbers."""
    p = _cl_parsed(body)
    return (_is_object(body) & F.coalesce(p["success"], F.lit(False))
            & p["quotes"].isNotNull() & _all_numbers(p["quotes"]))


def coingecko_rates(body: Column) -> Column:
    return F.from_json(body, _CG_BODY)


def coingecko_usable(body: Column) -> Column:
    """A JSON object without a top-level 'status' key whose every value is an
    object of numbers."""
    m = coingecko_rates(body)
    return (_is_object(body) & ~F.array_contains(F.json_object_keys(body), "status") & m.isNotNull()
            & F.forall(F.map_values(m), lambda v: v.isNotNull() & _all_numbers(v)))


def usable(source: Column, body: Column) -> Column:
    return (F.when(source == CURRENCYLAYER, currencylayer_usable(body))
            .when(source == COINGECKO, coingecko_usable(body))
            .otherwise(F.lit(False)))


def response_scan(responses: DataFrame) -> DataFrame:
    """Each landed response with a status: missing, unparseable, usable or failed."""
    body = F.col("body")
    status = (F.when(body.isNull(), "missing")
              .when(~_is_object(body), "unparseable")
              .when(F.coalesce(usable(F.col("source"), body), F.lit(False)), "usable")
              .otherwise("failed"))
    return responses.select("poll_id", "source", "fetched_at", "base_currency", "body", status.alias("status"))


def skip_failed_responses(responses: DataFrame) -> DataFrame:
    """Usable responses only, with the number of distinct entries they carry."""
    src, body = F.col("source"), F.col("body")
    ok = responses.where(F.coalesce(usable(src, body), F.lit(False)))
    cl_entries = F.size(F.array_distinct(F.map_keys(_cl_parsed(body)["quotes"])))
    cg_pairs = F.flatten(F.transform(
        F.map_entries(coingecko_rates(body)),
        lambda e: F.transform(F.map_keys(e["value"]), lambda k: F.struct(e["key"].alias("c"), k.alias("t")))))
    cg_entries = F.size(F.array_distinct(cg_pairs))
    n = F.when(src == CURRENCYLAYER, cl_entries).otherwise(cg_entries)
    return ok.select("poll_id", "source", "fetched_at", "base_currency", n.cast("int").alias("n_entries"))


def _usable_currencylayer(responses: DataFrame, with_base: bool = True) -> DataFrame:
    cl = responses.where(F.col("source") == CURRENCYLAYER)
    if with_base:
        # an envelope is keyed by base, so a response landed without one is skipped
        cl = cl.where(F.col("base_currency").isNotNull())
    return cl.where(F.coalesce(currencylayer_usable(F.col("body")), F.lit(False)))


def drop_identity_quotes(responses: DataFrame) -> DataFrame:
    """Quote entries of usable currencylayer responses without the key base+base
    (a response landed without a base has no identity key to drop)."""
    ok = _usable_currencylayer(responses, with_base=False)
    entries = ok.select("poll_id", "base_currency",
                        F.explode(_cl_parsed(F.col("body"))["quotes"]).alias("quote_key", "rate"))
    b = F.col("base_currency")
    return entries.where(F.coalesce(F.col("quote_key") != F.concat(b, b), F.lit(True)))


def pair_key_to_target(base: Column, quote_key: Column) -> Column:
    """The target currency: the pair key with every occurrence of the base
    removed (unchanged when there is no base)."""
    return F.coalesce(F.replace(quote_key, base, F.lit("")), quote_key)


def pair_targets(responses: DataFrame) -> DataFrame:
    pairs = drop_identity_quotes(responses).select("base_currency", "quote_key").distinct()
    return pairs.withColumn("target_currency", pair_key_to_target(F.col("base_currency"), F.col("quote_key")))


def last_wins(entries: Column) -> Column:
    """Keep, for each key `k` of an array of (k, v) structs, its last element."""
    return F.filter(entries, lambda x, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
        lambda y: y["k"] == x["k"]))


def last_wins_map(entries: Column) -> Column:
    """Map of (k, v) entries where a later entry wins over an earlier equal key.

    Repeated keys are rare, so the entries are checked first and only arrays
    that repeat a key take the quadratic path.
    """
    keys = F.transform(entries, lambda x: x["k"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), F.map_from_entries(entries)) \
        .otherwise(F.map_from_entries(last_wins(entries)))


def _polls(polls: DataFrame, source: str) -> DataFrame:
    return polls.where(F.col("source") == source).select(
        "poll_id", "source", whole_epoch_seconds(F.col("fetched_at")).alias("timestamp"))


def _with_landed(polls: DataFrame, landed: DataFrame, how: str) -> DataFrame:
    """Polls with what landed for them.

    Bodies and rates are far larger than the files that they were read from let Spark expect, so it is told
    to sort both sides; else it may send all of them through the driver to every executor."""
    return polls.join(landed.hint("merge"), "poll_id", how)


def currencylayer_envelopes(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """One envelope per currencylayer poll, even when every base failed.

    Per usable base b: the key b+b is dropped, every other key loses each
    occurrence of b (USDUSDT gives T), and a later key wins over an earlier one
    that maps to the same target.  Repeated responses of a poll and base merge.
    """
    ok = _usable_currencylayer(responses).dropDuplicates(["poll_id", "base_currency", "body"])
    b = F.col("base_currency")
    entries = F.transform(
        F.filter(F.map_entries(_cl_parsed(F.col("body"))["quotes"]), lambda e: e["key"] != F.concat(b, b)),
        lambda e: F.struct(F.replace(e["key"], b, F.lit("")).alias("k"), e["value"].alias("v")))
    per_poll = ok.select("poll_id", F.struct(b.alias("base"), entries.alias("entries")).alias("r")) \
        .groupBy("poll_id").agg(F.collect_list("r").alias("rs"))
    rs = F.col("rs")
    bases = F.array_distinct(F.transform(rs, lambda r: r["base"]))
    rates = F.map_from_arrays(bases, F.transform(bases, lambda base: last_wins_map(
        F.flatten(F.transform(F.filter(rs, lambda r: r["base"] == base), lambda r: r["entries"])))))
    env = _with_landed(_polls(polls, CURRENCYLAYER), per_poll, "left")
    return env.select(*ENVELOPE_KEYS, F.coalesce(rates, _empty_rates()).alias("rates_by_base"))


def configured_forex_rates(forex_rates: DataFrame, universe: Universe) -> DataFrame:
    """Per-pair results for configured pairs with a rate, unrounded, repeats kept."""
    return forex_rates.where(
        F.col("rate").isNotNull()
        & F.col("base_currency").isin(universe.distinct_bases)
        & F.col("target_currency").isin(universe.distinct_currencies)
        & (F.col("base_currency") != F.col("target_currency")))


def forex_envelopes(polls: DataFrame, forex_rates: DataFrame, universe: Universe) -> DataFrame:
    """One envelope per forex poll with every configured base; rates rounded to
    six decimals by their exact binary value; a failed pair is missing."""
    bases = universe.distinct_bases
    if not bases:
        raise ValueError("no base currencies configured")
    # repeats are combined map-side first; a poll then holds at most one
    # entry per configured pair, which bounds what is collected per poll
    rates = configured_forex_rates(forex_rates, universe)
    pairs = rates.groupBy("poll_id", "base_currency", "target_currency").agg(F.max("rate").alias("rate"))
    per_poll = pairs.select(
        "poll_id", F.struct(F.col("base_currency").alias("b"), F.col("target_currency").alias("t"),
                            round_half_even_binary(F.col("rate"), 6).alias("v")).alias("e")) \
        .groupBy("poll_id").agg(F.collect_list("e").alias("es"))
    base_array = F.array(*[F.lit(x) for x in bases])
    es = F.col("es")
    rates_by_base = F.map_from_arrays(base_array, F.transform(base_array, lambda base: F.coalesce(
        F.map_from_entries(F.transform(F.filter(es, lambda e: e["b"] == base),
                                       lambda e: F.struct(e["t"], e["v"]))),
        _empty_targets())))
    env = _with_landed(_polls(polls, FOREX), per_poll, "left")
    return env.select(*ENVELOPE_KEYS, rates_by_base.alias("rates_by_base"))


def _upper_keys(m: Column) -> Column:
    return F.transform(F.map_entries(m), lambda e: F.struct(F.upper(e["key"]).alias("k"), e["value"].alias("v")))


def upper_coin_rates(m: Column) -> Column:
    """Upper-case coin and currency keys; on collisions the later key wins
    (a later coin replaces an earlier one's whole price object)."""
    coins = last_wins_map(_upper_keys(m))
    return F.transform_values(coins, lambda _k, prices: last_wins_map(_upper_keys(prices)))


def _usable_coingecko(responses: DataFrame) -> DataFrame:
    cg = responses.where(F.col("source") == COINGECKO)
    return cg.where(F.coalesce(coingecko_usable(F.col("body")), F.lit(False)))


def upper_case_coin_keys(responses: DataFrame) -> DataFrame:
    ok = _usable_coingecko(responses)
    coins = ok.select(F.explode(coingecko_rates(F.col("body"))).alias("coin_id", "prices"))
    keys = coins.select("coin_id", F.explode(F.map_keys("prices")).alias("currency")).distinct()
    return keys.select("coin_id", "currency", F.upper("coin_id").alias("base_currency"),
                       F.upper("currency").alias("target_currency"))


def coingecko_envelopes(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """One envelope per coingecko poll with a usable body; none otherwise."""
    # identical repeats count once; should a poll hold different usable bodies,
    # the greatest body text is taken, so the choice is deterministic
    chosen = _usable_coingecko(responses).groupBy("poll_id").agg(F.max("body").alias("body"))
    env = _with_landed(_polls(polls, COINGECKO), chosen, "inner")
    return env.select(*ENVELOPE_KEYS, upper_coin_rates(coingecko_rates(F.col("body"))).alias("rates_by_base"))


def flat_envelopes(envelopes: DataFrame) -> DataFrame:
    """poll_id, source, timestamp, base_currency, target_currency, rate."""
    return flatten_outer(envelopes, keep=ENVELOPE_KEYS)


def union_envelopes(*envelopes: DataFrame) -> DataFrame:
    out = envelopes[0]
    for e in envelopes[1:]:
        out = out.unionByName(e)
    return out


def all_envelopes(polls: DataFrame, responses: DataFrame, forex_rates: DataFrame,
                  universe: Universe) -> DataFrame:
    return union_envelopes(currencylayer_envelopes(polls, responses),
                           forex_envelopes(polls, forex_rates, universe),
                           coingecko_envelopes(polls, responses))


def topic_for(source: Column, topic_map: Optional[Mapping[str, str]] = None,
              default: str = FX_TOPIC) -> Column:
    """The topic of an envelope: the map's topic for its source, else the FX topic.

    With no map every envelope, coingecko included, goes to the FX topic."""
    out = None
    for src, topic in (topic_map or {}).items():
        out = (F.when(source == src, F.lit(topic)) if out is None
               else out.when(source == src, F.lit(topic)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def route_topics(envelopes: DataFrame, topic_map: Optional[Mapping[str, str]] = None) -> DataFrame:
    return envelopes.withColumn("topic", topic_for(F.col("source"), topic_map))


def poll_outcomes(polls: DataFrame, responses: DataFrame, forex_rates: DataFrame,
                  envelopes: DataFrame) -> DataFrame:
    """Per poll: rows landed, bases with entries, entries sent, and whether an
    envelope was sent."""
    bodies = responses.groupBy("poll_id").agg(F.count(F.lit(1)).alias("n_bodies"))
    pairs = forex_rates.groupBy("poll_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    rates = F.col("rates_by_base")
    sizes = F.transform(F.map_values(rates), lambda m: F.size(m))
    summary = envelopes.select(
        "poll_id",
        F.size(F.filter(sizes, lambda n: n > 0)).alias("n_usable_bases"),
        F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, n: acc + n).alias("n_quotes"),
        F.lit(True).alias("sent"))
    out = polls.join(bodies, "poll_id", "left").join(pairs, "poll_id", "left") \
        .withColumn("n_landed", F.when(F.col("source") == FOREX, F.col("n_pairs")).otherwise(F.col("n_bodies"))) \
        .join(summary, "poll_id", "left")
    return out.select(
        "poll_id", "source", "fetched_at",
        F.coalesce("n_landed", F.lit(0)).cast("bigint").alias("n_landed"),
        F.coalesce("n_usable_bases", F.lit(0)).cast("int").alias("n_usable_bases"),
        F.coalesce("n_quotes", F.lit(0)).cast("bigint").alias("n_quotes"),
        F.coalesce("sent", F.lit(False)).alias("sent"))
