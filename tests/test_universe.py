from fxloom.operators import universe


def settings(spark, bases, currencies, coins="bitcoin,shiba-inu"):
    return spark.createDataFrame([("BASE_CURRENCY", bases), ("CURRENCIES", currencies), ("CRYPTO_IDS", coins)],
                                 "setting string, value string")


def test_split_keeps_empty_and_untrimmed(spark):
    s = settings(spark, "USD,,EUR,", " GBP,USD")
    rows = sorted((r.setting, r.pos, r.code) for r in universe.split_code_lists(s).collect())
    assert ("BASE_CURRENCY", 1, "") in rows and ("BASE_CURRENCY", 3, "") in rows
    assert ("CURRENCIES", 0, " GBP") in rows
    assert len([r for r in rows if r[0] == "BASE_CURRENCY"]) == 4


def test_pairs_exclude_identity_and_keep_first_position(spark):
    s = settings(spark, "USD,EUR", "USD,EUR,JPY,EUR,usd")
    got = sorted((r.base_currency, r.target_currency, r.target_pos) for r in universe.currency_pairs(s).collect())
    assert got == [("EUR", "JPY", 2), ("EUR", "USD", 0), ("EUR", "usd", 4),
                   ("USD", "EUR", 1), ("USD", "JPY", 2), ("USD", "usd", 4)]


def test_request_parameters(spark):
    s = settings(spark, "USD,EUR", "USD,EUR,JPY")
    got = {(r.source, r.base_currency): r.params for r in universe.request_parameters(s).collect()}
    assert got[("currencylayer", "USD")] == "currencies=EUR,JPY&source=USD&format=1"
    assert got[("currencylayer", "EUR")] == "currencies=USD,JPY&source=EUR&format=1"
    assert got[("coingecko", None)] == "ids=bitcoin,shiba-inu&vs_currencies=usd,eur,jpy"
    assert not any("key" in p for p in got.values())
