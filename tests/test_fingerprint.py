from fxloom.operators.staging import hash_keys, hash_texts
from fxloom.schemas import RAW_QUOTES

# Fingerprint texts and their MD5 digests; the last row has a null rate.
VECTORS = [
    (("currencylayer", 1704067200, "USD", "EUR", 0.86),
     "currencylayer||1704067200||USD||EUR||0.86", "c355a4c8195c2699bf73fe1877734396"),
    (("coingecko", 1704067200, "BITCOIN", "USD", 67000.0),
     "coingecko||1704067200||BITCOIN||USD||67000", "226c0bb324b0ced10228ed87bb85748a"),
    (("forex-python", 1704067200, "EUR", "GBP", 1.2e-05),
     "forex-python||1704067200||EUR||GBP||1.2e-05", "9cf71a769fffa63f075def728c3c0fc9"),
    (("currencylayer", 1704067200, "USD", "GBP", None),
     "currencylayer||1704067200||USD||GBP", "9d806587a45c484a44f7bb0a72467390"),
]


def test_hash_vectors(spark):
    raw = spark.createDataFrame([v[0] for v in VECTORS], RAW_QUOTES)
    texts = {r.hash_text for r in hash_texts(raw).collect()}
    keys = {r.hash_key for r in hash_keys(raw).collect()}
    assert texts == {v[1] for v in VECTORS}
    assert keys == {v[2] for v in VECTORS}


def test_nulls_skip_fields_and_collide(spark):
    raw = spark.createDataFrame([(None, None, None, None, None), ("a", None, "b", None, 1.0),
                                 ("a", None, None, "b", 1.0)], RAW_QUOTES)
    rows = hash_texts(raw).collect()
    assert sorted(r.hash_text for r in rows) == ["", "a||b||1", "a||b||1"]
    keys = [r.hash_key for r in hash_keys(raw).collect()]
    assert all(k is not None and len(k) == 32 for k in keys)
