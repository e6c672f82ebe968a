"""Properties over generated quotes: flatten undoes nest, and a second
refresh changes nothing."""

import math
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxloom.operators import incremental, messages
from fxloom.schemas import RAW_QUOTES
from fxloom.sources.tables import work_root

codes = st.sampled_from(["USD", "EUR", "usd", "GBP ", "", "BITCOIN", "T"])
rates = st.one_of(st.none(), st.just(float("nan")), st.floats(allow_nan=False, allow_infinity=True, width=64))
epochs = st.one_of(st.none(), st.integers(min_value=-10 ** 13, max_value=10 ** 16))
rows = st.lists(st.tuples(st.sampled_from(["currencylayer", "coingecko", None]), epochs,
                          st.one_of(st.none(), codes), st.one_of(st.none(), codes), rates),
                min_size=0, max_size=25)


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_flatten_undoes_nest(spark, quote_rows):
    raw = spark.createDataFrame(quote_rows, RAW_QUOTES)
    back = messages.flatten_messages(messages.serialise_envelopes(messages.nest_envelopes(raw)), topics=None)
    got = [_key(r)[:4] for r in back.collect()]
    expected = {_key(r)[:4] for r in quote_rows if r[2] is not None and r[3] is not None}
    assert len(got) == len(set(got)) and set(got) == expected


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_second_refresh_changes_nothing(spark, quote_rows):
    raw = spark.createDataFrame(quote_rows, RAW_QUOTES)
    path = f"{work_root(spark)}/prop-history-{uuid.uuid4().hex}"
    def rows():
        # instants beyond year 9999 cannot become Python datetimes; compare microseconds
        h = incremental.read_history(spark, path)
        h = h.withColumn("ts", F.unix_micros("ts"))
        return sorted(map(_key, h.collect()), key=repr)
    incremental.refresh(spark, raw, path)
    first = rows()
    incremental.refresh(spark, raw, path)
    again = rows()
    assert first == again and len(first) == len(quote_rows)
