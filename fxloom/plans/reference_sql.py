"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over the input tables, registered as views under
their own names (raw_quotes, universe_settings, forex_rates, provider_polls,
quality_rules).  The tests run them and compare with the Spark jobs.  The
fingerprint text is rebuilt from DuckDB's own shortest double repr, an
implementation independent of the Spark one.
"""

_SEP = "'||'"
_REPR = r"^([0-9]+)(?:\.([0-9]+))?(?:e([-+][0-9]+))?$"
_MIN_EPOCH, _MAX_EPOCH = -9223372036854, 9223372036854

# Staged ts of an epoch column: null outside the 64-bit microsecond range.
_TS = (f'CASE WHEN "timestamp" BETWEEN {_MIN_EPOCH} AND {_MAX_EPOCH} '
       f'THEN to_timestamp("timestamp") END')

# CTEs `keyed` (raw columns + hash_text + hash_key) and `staged` (history
# columns + raw epoch) over raw_quotes.
KEYED_CTES = f"""
f8_a AS (SELECT *, CAST(abs(rate) AS VARCHAR) AS f8_s FROM raw_quotes),
f8_b AS (SELECT *, regexp_extract(f8_s, '{_REPR}', 1) AS f8_ip,
                   regexp_extract(f8_s, '{_REPR}', 2) AS f8_fp,
                   regexp_extract(f8_s, '{_REPR}', 3) AS f8_ex FROM f8_a),
f8_c AS (SELECT *, f8_ip || f8_fp AS f8_raw,
                   CASE WHEN f8_ex = '' THEN 0 ELSE CAST(f8_ex AS INTEGER) END AS f8_e0 FROM f8_b),
f8_d AS (SELECT *, rtrim(ltrim(f8_raw, '0'), '0') AS f8_d,
                   length(f8_ip) + f8_e0 - 1 - (length(f8_raw) - length(ltrim(f8_raw, '0'))) AS f8_x
         FROM f8_c),
f8_e AS (SELECT *, CASE
    WHEN rate IS NULL THEN NULL
    WHEN isnan(rate) THEN 'NaN'
    WHEN rate = 'inf'::DOUBLE THEN 'Infinity'
    WHEN rate = '-inf'::DOUBLE THEN '-Infinity'
    ELSE (CASE WHEN CAST(rate AS VARCHAR) LIKE '-%' THEN '-' ELSE '' END) || CASE
      WHEN f8_d = '' THEN '0'
      WHEN f8_x >= 0 AND f8_x < 15 THEN CASE
          WHEN length(f8_d) <= f8_x + 1 THEN f8_d || repeat('0', greatest(f8_x + 1 - length(f8_d), 0))
          ELSE substr(f8_d, 1, f8_x + 1) || '.' || substr(f8_d, f8_x + 2) END
      WHEN f8_x >= -4 AND f8_x < 0 THEN '0.' || repeat('0', greatest(-f8_x - 1, 0)) || f8_d
      ELSE substr(f8_d, 1, 1) || CASE WHEN length(f8_d) > 1 THEN '.' || substr(f8_d, 2) ELSE '' END
           || 'e' || CASE WHEN f8_x < 0 THEN '-' ELSE '+' END
           || CASE WHEN abs(f8_x) < 10 THEN '0' ELSE '' END || CAST(abs(f8_x) AS VARCHAR)
    END END AS f8_text FROM f8_d),
keyed AS (SELECT source, "timestamp", base_currency, target_currency, rate,
                 concat_ws({_SEP}, source, CAST("timestamp" AS VARCHAR), base_currency, target_currency, f8_text)
                   AS hash_text FROM f8_e),
staged AS (SELECT md5(hash_text) AS hash_key, source, {_TS} AS ts, base_currency, target_currency, rate,
                  "timestamp" FROM keyed)
"""

STAGE_QUOTES_SQL = f"""
SELECT source, {_TS} AS ts, base_currency, target_currency, rate FROM raw_quotes
"""

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT "timestamp" AS epoch, {_TS} AS ts FROM (SELECT DISTINCT "timestamp" FROM raw_quotes)
"""

HASH_TEXT_SQL = f"""
WITH {KEYED_CTES}
SELECT source, "timestamp", base_currency, target_currency, rate, hash_text FROM keyed
"""

HASH_KEY_SQL = f"""
WITH {KEYED_CTES}
SELECT md5(hash_text) AS hash_key, source, "timestamp", base_currency, target_currency, rate FROM keyed
"""

FULL_BUILD_SQL = f"""
WITH {KEYED_CTES}
SELECT hash_key, source, ts, base_currency, target_currency, rate FROM staged
"""

HASH_COLLISIONS_SQL = f"""
WITH {KEYED_CTES},
variants AS (SELECT hash_key, source, "timestamp", base_currency, target_currency, rate, count(*) AS n
             FROM staged GROUP BY ALL)
SELECT hash_key, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM variants GROUP BY hash_key HAVING count(*) >= 2
"""

SPLIT_CODE_LISTS_SQL = """
SELECT setting, CAST(pos - 1 AS INTEGER) AS pos, code
FROM (SELECT setting, unnest(string_split(value, ',')) AS code,
             generate_subscripts(string_split(value, ','), 1) AS pos FROM universe_settings)
"""

CURRENCY_PAIRS_SQL = """
WITH codes AS (
  SELECT setting, unnest(string_split(value, ',')) AS code,
         generate_subscripts(string_split(value, ','), 1) - 1 AS pos FROM universe_settings),
bases AS (SELECT DISTINCT code AS base_currency FROM codes WHERE setting = 'BASE_CURRENCY'),
targets AS (SELECT code AS target_currency, min(pos) AS target_pos FROM codes
            WHERE setting = 'CURRENCIES' GROUP BY code)
SELECT base_currency, target_currency, CAST(target_pos AS INTEGER) AS target_pos
FROM bases JOIN targets ON base_currency <> target_currency
"""

ROUND_FOREX_RATES_SQL = """
SELECT poll_id, base_currency, target_currency, rate,
       CASE WHEN isnan(rate) OR isinf(rate) THEN rate ELSE CAST(printf('%.6f', rate) AS DOUBLE) END AS rate6
FROM forex_rates WHERE rate IS NOT NULL
"""

POLL_EPOCH_STAMP_SQL = """
SELECT poll_id, source, CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS "timestamp" FROM provider_polls
"""

PAIR_RATE_LOOKUP_SQL = CURRENCY_PAIRS_SQL.replace(
    "SELECT base_currency, target_currency, CAST(target_pos AS INTEGER) AS target_pos\n"
    "FROM bases JOIN targets ON base_currency <> target_currency",
    "SELECT f.poll_id, f.fetched_at, f.base_currency, f.target_currency, f.rate\n"
    "FROM forex_rates f JOIN bases b ON f.base_currency = b.base_currency\n"
    "JOIN targets t ON f.target_currency = t.target_currency\n"
    "WHERE f.base_currency <> f.target_currency AND f.rate IS NOT NULL")

NORMALIZE_FOREX_SQL = """
WITH codes AS (
  SELECT setting, unnest(string_split(value, ',')) AS code FROM universe_settings),
bases AS (SELECT DISTINCT code AS base_currency FROM codes WHERE setting = 'BASE_CURRENCY'),
targets AS (SELECT DISTINCT code AS target_currency FROM codes WHERE setting = 'CURRENCIES'),
polls AS (SELECT poll_id, source, CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS "timestamp"
          FROM provider_polls WHERE source = 'forex-python'),
pairs AS (
  SELECT f.poll_id, f.base_currency, f.target_currency, max(f.rate) AS rate
  FROM forex_rates f JOIN bases b USING (base_currency) JOIN targets t USING (target_currency)
  WHERE f.rate IS NOT NULL AND f.base_currency <> f.target_currency
  GROUP BY ALL),
grid AS (SELECT p.poll_id, p.source, p."timestamp", b.base_currency FROM polls p, bases b)
SELECT g.poll_id, g.source, g."timestamp", g.base_currency, q.target_currency,
       CASE WHEN isnan(q.rate) OR isinf(q.rate) THEN q.rate ELSE CAST(printf('%.6f', q.rate) AS DOUBLE) END AS rate
FROM grid g LEFT JOIN pairs q ON g.poll_id = q.poll_id AND g.base_currency = q.base_currency
"""

MESSAGE_ROUNDTRIP_SQL = """
SELECT source, "timestamp", base_currency, target_currency, max(rate) AS rate
FROM raw_quotes WHERE base_currency IS NOT NULL AND target_currency IS NOT NULL
GROUP BY ALL
"""

# Quality rules over a staged model and a history model given as CTEs.
_CELLS = """
staged_model AS (SELECT NULL::VARCHAR AS hash_key, source, ts, base_currency, target_currency, rate FROM staged),
history_model AS ({history}),
models AS (
  SELECT 'staged_quotes' AS model, * FROM staged_model
  UNION ALL SELECT 'quote_history' AS model, * FROM history_model),
cells AS (
  SELECT * FROM (
    SELECT model,
           unnest(['hash_key', 'source', 'ts', 'base_currency', 'target_currency', 'rate']) AS column_name,
           unnest([hash_key, source, CAST(ts AS VARCHAR), base_currency, target_currency,
                   CAST(rate AS VARCHAR)]) AS v
    FROM models)
  WHERE NOT (model = 'staged_quotes' AND column_name = 'hash_key'))
"""

_REPORT = """
counted AS (
  SELECT r.rule_id, CASE r.test
    WHEN 'not_null' THEN (SELECT count(*) FROM cells c WHERE c.model = r.model
                          AND c.column_name = r.column_name AND c.v IS NULL)
    WHEN 'unique' THEN (SELECT count(*) FROM (SELECT c.v FROM cells c WHERE c.model = r.model
                          AND c.column_name = r.column_name AND c.v IS NOT NULL GROUP BY c.v HAVING count(*) > 1))
    WHEN 'accepted_values' THEN (SELECT count(DISTINCT c.v) FROM cells c WHERE c.model = r.model
                          AND c.column_name = r.column_name AND c.v IS NOT NULL
                          AND NOT list_contains(r.accepted_values, c.v))
    WHEN 'relationships' THEN (SELECT count(*) FROM models ch WHERE ch.model = r.model AND ch.rate IS NOT NULL
                          AND NOT EXISTS (SELECT 1 FROM models pa WHERE pa.model = r.to_model
                                          AND pa.rate IS NOT NULL AND pa.rate = ch.rate))
    END AS failures
  FROM quality_rules r)
SELECT r.rule_id, r.model, r.column_name, r.test, CAST(c.failures AS BIGINT) AS failures,
       CASE WHEN c.failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM quality_rules r JOIN counted c USING (rule_id)
"""

_FULL_HISTORY = "SELECT hash_key, source, ts, base_currency, target_currency, rate FROM staged"

QUALITY_REPORT_SQL = f"WITH {KEYED_CTES}, {_CELLS.format(history=_FULL_HISTORY)}, {_REPORT}"

CHECK_NOT_NULL_SQL = f"""
WITH {KEYED_CTES},
models AS (
  SELECT 'staged_quotes' AS model, NULL::VARCHAR AS hash_key, source, ts, base_currency, target_currency, rate
  FROM staged
  UNION ALL SELECT 'quote_history', hash_key, source, ts, base_currency, target_currency, rate FROM staged)
SELECT r.rule_id, m.hash_key, m.source, m.ts, m.base_currency, m.target_currency, m.rate
FROM quality_rules r JOIN models m ON m.model = r.model
WHERE r.test = 'not_null' AND CASE r.column_name
  WHEN 'hash_key' THEN m.hash_key IS NULL WHEN 'source' THEN m.source IS NULL WHEN 'ts' THEN m.ts IS NULL
  WHEN 'base_currency' THEN m.base_currency IS NULL WHEN 'target_currency' THEN m.target_currency IS NULL
  WHEN 'rate' THEN m.rate IS NULL END
"""

CHECK_UNIQUE_SQL = f"""
WITH {KEYED_CTES}, {_CELLS.format(history=_FULL_HISTORY)}
SELECT r.rule_id, c.v AS value, count(*) AS n
FROM quality_rules r JOIN cells c ON c.model = r.model AND c.column_name = r.column_name
WHERE r.test = 'unique' AND c.v IS NOT NULL
GROUP BY r.rule_id, c.v HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {KEYED_CTES}, {_CELLS.format(history=_FULL_HISTORY)}
SELECT r.rule_id, c.v AS value, count(*) AS n
FROM quality_rules r JOIN cells c ON c.model = r.model AND c.column_name = r.column_name
WHERE r.test = 'accepted_values' AND c.v IS NOT NULL AND NOT list_contains(r.accepted_values, c.v)
GROUP BY r.rule_id, c.v
"""

_USABLE_QUOTES = """
SELECT * FROM raw_quotes
WHERE "timestamp" BETWEEN -2208988800 AND 7258118399 AND source IS NOT NULL AND base_currency IS NOT NULL
  AND target_currency IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) AND NOT isinf(rate)
  AND NOT (base_currency = 'STATUS' AND target_currency = 'ERROR_CODE')
"""

PROVIDER_RATE_SPREAD_SQL = f"""
WITH q AS ({_USABLE_QUOTES}),
h AS (SELECT *, floor("timestamp" / 3600) * 3600 AS hour_epoch FROM q),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY base_currency, target_currency, hour_epoch, source) AS m FROM h),
per_source AS (SELECT base_currency, target_currency, hour_epoch, source,
                      max(rate) FILTER (WHERE "timestamp" = m) AS close_rate FROM w GROUP BY ALL),
spread AS (SELECT base_currency, target_currency, hour_epoch, count(*) AS n_sources,
                  min(close_rate) AS min_rate, max(close_rate) AS max_rate FROM per_source GROUP BY ALL)
SELECT base_currency, target_currency, to_timestamp(hour_epoch) AS hour, n_sources, min_rate, max_rate,
       CASE WHEN min_rate > 0 THEN (max_rate - min_rate) / min_rate END AS rel_spread
FROM spread WHERE n_sources >= 2
"""

LATEST_RATES_SQL = f"""
WITH q AS ({_USABLE_QUOTES})
SELECT source, base_currency, target_currency, to_timestamp(max("timestamp")) AS ts,
       max(rate) FILTER (WHERE "timestamp" = m) AS rate
FROM (SELECT *, max("timestamp") OVER (PARTITION BY source, base_currency, target_currency) AS m FROM q)
GROUP BY source, base_currency, target_currency
"""

READ_TOPIC_SQL = """
SELECT topic, "partition", "offset", "timestamp", value FROM rate_messages WHERE topic = 'fx_rates_live'
"""

TOPIC_WRITE_SQL = """
SELECT topic, value FROM rate_messages WHERE value IS NOT NULL
"""

_LISTS = """
lists AS (SELECT
    string_split(max(value) FILTER (WHERE setting = 'BASE_CURRENCY'), ',') AS bases,
    string_split(max(value) FILTER (WHERE setting = 'CURRENCIES'), ',') AS currencies,
    string_split(max(value) FILTER (WHERE setting = 'CRYPTO_IDS'), ',') AS coins
  FROM universe_settings),
fiat AS (SELECT DISTINCT unnest(bases) AS base_currency FROM lists)
"""

REQUEST_SYMBOLS_SQL = f"""
WITH {_LISTS}
SELECT 'currencylayer' AS source, f.base_currency,
       array_to_string(list_filter(l.currencies, lambda t: t <> f.base_currency), ',') AS symbols,
       NULL::VARCHAR AS vs_currencies
FROM fiat f, lists l
UNION ALL
SELECT 'coingecko', NULL, array_to_string(coins, ','),
       array_to_string(list_transform(currencies, lambda t: lower(t)), ',') FROM lists
"""

REQUEST_PARAMETERS_SQL = f"""
WITH {_LISTS}
SELECT 'currencylayer' AS source, f.base_currency,
       'currencies=' || array_to_string(list_filter(l.currencies, lambda t: t <> f.base_currency), ',')
         || '&source=' || f.base_currency || '&format=1' AS params
FROM fiat f, lists l
UNION ALL
SELECT 'coingecko', NULL, 'ids=' || array_to_string(coins, ',') || '&vs_currencies='
       || array_to_string(list_transform(currencies, lambda t: lower(t)), ',') FROM lists
"""

CURATED_CTES = """
codes AS (SELECT setting, unnest(string_split(value, ',')) AS code FROM universe_settings),
mended AS (
  SELECT source, rate, base_currency,
         CASE WHEN "timestamp" >= 100000000000 AND "timestamp" < 100000000000000 THEN "timestamp" // 1000
              WHEN "timestamp" >= 100000000000000 AND "timestamp" < 100000000000000000 THEN "timestamp" // 1000000
              ELSE "timestamp" END AS epoch,
         CASE WHEN base_currency = 'USD' AND target_currency = 'T' THEN 'USDT' ELSE target_currency END AS target_currency
  FROM raw_quotes),
curated AS (
  SELECT DISTINCT source, to_timestamp(epoch) AS ts, base_currency, target_currency, rate FROM mended
  WHERE source IS NOT NULL AND epoch BETWEEN 0 AND 99999999999 AND isfinite(rate) AND rate > 0
    AND base_currency IN (SELECT code FROM codes WHERE setting = 'BASE_CURRENCY'
                          UNION ALL SELECT upper(code) FROM codes WHERE setting = 'CRYPTO_IDS')
    AND target_currency IN (SELECT code FROM codes WHERE setting = 'CURRENCIES')
    AND base_currency <> target_currency)
"""

CURATE_QUOTES_SQL = f"WITH {CURATED_CTES} SELECT * FROM curated"

DAILY_RATE_BARS_SQL = f"""
WITH {CURATED_CTES},
days AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM curated),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, base_currency, target_currency, day ORDER BY ts, rate DESC) AS up,
                  row_number() OVER (PARTITION BY source, base_currency, target_currency, day ORDER BY ts DESC, rate DESC) AS down
           FROM days),
bars AS (SELECT source, base_currency, target_currency, day, max(rate) FILTER (up = 1) AS open, max(rate) AS high,
                min(rate) AS low, max(rate) FILTER (down = 1) AS close, count(*) AS n_quotes
         FROM ranked GROUP BY ALL)
SELECT *, lag(close) OVER (PARTITION BY source, base_currency, target_currency ORDER BY day) AS previous_close FROM bars
"""

STALE_PAIRS_SQL = f"""
WITH {CURATED_CTES},
fiat AS (SELECT b.code AS base_currency, t.code AS target_currency FROM codes b JOIN codes t ON b.code <> t.code
         WHERE b.setting = 'BASE_CURRENCY' AND t.setting = 'CURRENCIES'),
expected AS (
  SELECT 'currencylayer' AS source, * FROM fiat UNION SELECT 'forex-python', * FROM fiat
  UNION SELECT 'coingecko', upper(c.code), t.code FROM codes c, codes t WHERE c.setting = 'CRYPTO_IDS' AND t.setting = 'CURRENCIES'),
newest AS (SELECT source, base_currency, target_currency, max(ts) AS last_ts FROM curated
           WHERE epoch(ts) <= 1706486400 GROUP BY ALL),
counted AS (
  SELECT e.*, n.last_ts, (SELECT count(*) FROM provider_polls p WHERE p.source = e.source
      AND floor(epoch(p.fetched_at)) <= 1706486400
      AND (n.last_ts IS NULL OR floor(epoch(p.fetched_at)) > epoch(n.last_ts))) AS missed_polls
  FROM expected e LEFT JOIN newest n USING (source, base_currency, target_currency))
SELECT * FROM counted WHERE missed_polls > 1
"""

REFERENCE_RATES_SQL = f"""
WITH daily_bars AS ({DAILY_RATE_BARS_SQL}),
codes AS (SELECT DISTINCT CASE WHEN setting = 'CRYPTO_IDS' THEN upper(code) ELSE code END AS code
          FROM (SELECT setting, unnest(string_split(value, ',')) AS code FROM universe_settings)),
dollar AS (SELECT base_currency AS code, day, close AS value FROM daily_bars WHERE target_currency = 'USD'
           UNION ALL SELECT target_currency, day, 1 / close FROM daily_bars WHERE base_currency = 'USD'),
medians AS (SELECT code, day, median(value) AS value, count(*) AS n FROM dollar GROUP BY ALL),
asked AS (SELECT code, CAST(d AS DATE) AS day FROM codes, range(DATE '2024-01-01', DATE '2024-01-29', INTERVAL 1 DAY) t(d)
          WHERE code <> 'USD')
SELECT a.code, a.day, m.value AS usd_value, coalesce(own.n, 0) AS n_values, m.day AS rate_day
FROM asked a LEFT JOIN medians own ON own.code = a.code AND own.day = a.day
LEFT JOIN medians m ON m.code = a.code
  AND m.day = (SELECT max(day) FROM medians x WHERE x.code = a.code AND x.day <= a.day)
"""

# The next two give doubles that depend on the order of summing or of reading: compare them with a tolerance.
RATE_CORRELATIONS_SQL = f"""
WITH reference AS ({REFERENCE_RATES_SQL}),
steps AS (
  SELECT a.code AS code_a, b.code AS code_b, a.usd_value AS a, b.usd_value AS b,
         ln(a.usd_value / lag(a.usd_value) OVER w) AS move_a, ln(b.usd_value / lag(b.usd_value) OVER w) AS move_b
  FROM reference a JOIN reference b ON a.day = b.day AND a.code < b.code
  WHERE a.n_values > 0 AND b.n_values > 0 WINDOW w AS (PARTITION BY a.code, b.code ORDER BY a.day)),
found AS (
  SELECT code_a, code_b, count(move_a) AS n, CASE WHEN count(move_a) > 1 AND min(a) < max(a) AND min(b) < max(b)
         THEN corr(move_a, move_b) END AS correlation
  FROM steps GROUP BY ALL)
SELECT a.code AS code_a, b.code AS code_b, coalesce(n, 0) AS n_returns, correlation
FROM (SELECT DISTINCT code FROM reference) a JOIN (SELECT DISTINCT code FROM reference) b ON a.code < b.code
LEFT JOIN found f ON f.code_a = a.code AND f.code_b = b.code
"""

RATE_ALERTS_SQL = f"""
WITH {CURATED_CTES},
compared AS (SELECT *, min(rate) OVER w AS low, max(rate) OVER w AS high FROM curated
             WINDOW w AS (PARTITION BY source, base_currency, target_currency ORDER BY epoch(ts)
                          RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING))
SELECT source, base_currency, target_currency, ts, rate, low, high FROM compared
WHERE rate > low * 1.1 OR rate < high * 0.9
"""

SQL_BY_QUERY = {
    "reference_rates": REFERENCE_RATES_SQL,
    "curate_quotes": CURATE_QUOTES_SQL,
    "daily_rate_bars": DAILY_RATE_BARS_SQL,
    "stale_pairs": STALE_PAIRS_SQL,
    "read_topic": READ_TOPIC_SQL,
    "topic_write": TOPIC_WRITE_SQL,
    "request_symbols": REQUEST_SYMBOLS_SQL,
    "request_parameters": REQUEST_PARAMETERS_SQL,
    "provider_rate_spread": PROVIDER_RATE_SPREAD_SQL,
    "latest_rates": LATEST_RATES_SQL,
    "stage_quotes": STAGE_QUOTES_SQL,
    "epoch_to_timestamp": EPOCH_TO_TIMESTAMP_SQL,
    "hash_text": HASH_TEXT_SQL,
    "hash_key": HASH_KEY_SQL,
    "incremental_full_build": FULL_BUILD_SQL,
    "hash_collisions": HASH_COLLISIONS_SQL,
    "split_code_lists": SPLIT_CODE_LISTS_SQL,
    "currency_pairs": CURRENCY_PAIRS_SQL,
    "round_forex_rates": ROUND_FOREX_RATES_SQL,
    "poll_epoch_stamp": POLL_EPOCH_STAMP_SQL,
    "pair_rate_lookup": PAIR_RATE_LOOKUP_SQL,
    "normalize_forex": NORMALIZE_FOREX_SQL,
    "message_roundtrip": MESSAGE_ROUNDTRIP_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "create_raw_table": "SELECT * FROM raw_quotes",
    "raw_table_range_read": "SELECT * FROM raw_quotes",
}
