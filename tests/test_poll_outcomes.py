from datetime import datetime

from fxloom.operators.providers import poll_outcomes

AT = datetime(2024, 1, 1)


def test_landed_rows_count_by_poll_whatever_source_they_name(spark):
    polls = spark.createDataFrame([(1, "coingecko", AT), (2, "forex-python", AT), (3, "currencylayer", AT)],
                                  "poll_id long, source string, fetched_at timestamp")
    responses = spark.createDataFrame([(1, "coingecko"), (1, "other"), (2, "coingecko")], "poll_id long, source string")
    forex = spark.createDataFrame([(2,), (2,), (1,)], "poll_id long")
    envelopes = spark.createDataFrame([(1, {"BITCOIN": {"USD": 1.0}, "PEPE": {}})],
                                      "poll_id long, rates_by_base map<string, map<string, double>>")
    found = poll_outcomes(polls, responses, forex, envelopes).collect()
    assert {r.poll_id: (r.n_landed, r.n_usable_bases, r.n_quotes, r.sent) for r in found} == {
        1: (2, 1, 1, True), 2: (2, 0, 0, False), 3: (0, 0, 0, False)}
