"""Reference SQL (DuckDB dialect) for the quote-feed jobs, over tables registered under their names.

The clean observation of ``(symbol, obs_ts)`` is restated with ``row_number``
over ``received_at DESC, quote_id DESC``, independently of the ``max_by``
aggregate the Spark jobs use.
"""

TEXT = r"replace(regexp_replace(price_text, '^\s+|\s+$', '', 'g'), ',', '')"
NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

VALID = f"""
typed AS (
    SELECT *, {TEXT} AS t FROM quotes
),
valid AS (
    SELECT quote_id, symbol, obs_ts, received_at, source, TRY_CAST(t AS DOUBLE) AS price
    FROM typed
    WHERE regexp_full_match(t, {NUMBER}) AND TRY_CAST(t AS DOUBLE) > 0
)"""

CLEAN = VALID + """,
clean AS (
    SELECT symbol, obs_ts, price, quote_id, received_at, source FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, obs_ts ORDER BY received_at DESC, quote_id DESC) AS rn
        FROM valid)
    WHERE rn = 1
)"""

BARS = CLEAN + """,
bars AS (
    SELECT symbol, CAST(date_trunc('month', obs_ts) AS DATE) AS period, arg_max(price, obs_ts) AS price,
           max(obs_ts) AS last_obs_ts, count(*) AS n_obs
    FROM clean GROUP BY 1, 2
)"""

RETS = BARS + """,
rets AS (
    SELECT symbol, period, price, price / prev - 1 AS ret
    FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY period) AS prev FROM bars)
    WHERE prev IS NOT NULL
)"""

POSITIONS = RETS + """,
lags AS (
    SELECT *, lag(ret, 1) OVER w AS r1, lag(ret, 13) OVER w AS r13
    FROM rets WINDOW w AS (PARTITION BY symbol ORDER BY period)
),
sig AS (
    SELECT *, CASE WHEN r13 <> 0 THEN r1 / r13 - 1
                   WHEN r13 = 0 AND r1 > 0 THEN 'inf'::DOUBLE
                   WHEN r13 = 0 AND r1 < 0 THEN '-inf'::DOUBLE END AS signal
    FROM lags
),
pos AS (
    SELECT symbol, period, ret, signal, CASE WHEN signal > 0 THEN 1.0 ELSE 0.0 END AS weight,
           CASE WHEN signal > 0 THEN ret ELSE 0.0 END AS strategy_ret
    FROM sig
)"""

QUOTE_INGEST = "WITH " + CLEAN + "\nSELECT * FROM clean"

QUOTE_QUARANTINE = f"""
WITH typed AS (SELECT *, {TEXT} AS t FROM quotes)
SELECT DISTINCT quote_id, symbol, obs_ts, price_text, received_at, source,
       CASE WHEN price_text IS NULL OR t IN ('', '.', 'NA') THEN 'missing'
            WHEN NOT regexp_full_match(t, {NUMBER}) THEN 'not_numeric'
            ELSE 'not_positive' END AS reason
FROM typed
WHERE price_text IS NULL OR t IN ('', '.', 'NA') OR NOT regexp_full_match(t, {NUMBER}) OR TRY_CAST(t AS DOUBLE) <= 0
"""

MONTH_END_BARS = "WITH " + BARS + "\nSELECT symbol, period, price, last_obs_ts, n_obs FROM bars"

QUOTE_MONTHLY_RETURNS = "WITH " + RETS + "\nSELECT symbol, period, price, ret FROM rets"

RETURN_RATIO_POSITIONS = "WITH " + POSITIONS + "\nSELECT * FROM pos"

QUOTE_DAILY_CLOSES = "WITH " + CLEAN + """
SELECT symbol, CAST(obs_ts AS DATE) AS day, arg_max(price, obs_ts) AS close, count(*) AS n_obs
FROM clean GROUP BY 1, 2
"""

HOT_INDEX_MONTH_END = "WITH " + CLEAN + """,
m AS (
    SELECT CAST(date_trunc('month', obs_ts) AS DATE) AS period, arg_max(price, obs_ts) AS close,
           max(price) AS high, min(price) AS low, count(*) AS n_obs
    FROM clean WHERE symbol = '^QVX' GROUP BY 1
)
SELECT period, close, high, low, n_obs, close / lag(close) OVER (ORDER BY period) - 1 AS ret FROM m
"""

QUOTE_CORRECTIONS_REPORT = "WITH " + VALID + """,
versions AS (SELECT DISTINCT * FROM valid),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol, obs_ts ORDER BY received_at ASC, quote_id DESC) AS first_rn,
        row_number() OVER (PARTITION BY symbol, obs_ts ORDER BY received_at DESC, quote_id DESC) AS last_rn,
        count(*) OVER (PARTITION BY symbol, obs_ts) AS n_versions
    FROM versions
)
SELECT symbol, obs_ts, any_value(n_versions) AS n_versions,
       max(CASE WHEN first_rn = 1 THEN price END) AS first_price,
       max(CASE WHEN last_rn = 1 THEN price END) AS final_price,
       max(CASE WHEN last_rn = 1 THEN price END) / max(CASE WHEN first_rn = 1 THEN price END) - 1 AS change
FROM ranked WHERE n_versions >= 2 GROUP BY 1, 2
"""

QUOTE_LATENESS_PROFILE = """
WITH q AS (SELECT DISTINCT quote_id, symbol, obs_ts, received_at FROM quotes)
SELECT symbol, CAST(date_trunc('month', obs_ts) AS DATE) AS period, count(*) AS n_rows,
       count_if(received_at >= date_trunc('month', obs_ts) + INTERVAL 1 MONTH) AS n_after_month,
       CAST(max(floor(date_diff('microsecond', obs_ts, received_at) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM q GROUP BY 1, 2
"""

QUOTE_SOURCE_QUALITY = f"""
WITH q AS (SELECT DISTINCT * FROM quotes),
typed AS (SELECT *, {TEXT} AS t FROM q),
flag AS (
    SELECT *, regexp_full_match(coalesce(t, ''), {NUMBER}) AND TRY_CAST(t AS DOUBLE) > 0 AS ok FROM typed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, obs_ts ORDER BY received_at DESC, quote_id DESC) AS rn
    FROM flag WHERE ok
),
sup AS (SELECT source, CAST(year(obs_ts) AS INTEGER) AS year, count_if(rn > 1) AS n_superseded FROM ranked GROUP BY 1, 2)
SELECT f.source, f.year, f.n_rows, f.n_invalid, f.n_invalid / f.n_rows AS invalid_share,
       coalesce(s.n_superseded, 0) AS n_superseded
FROM (SELECT source, CAST(year(obs_ts) AS INTEGER) AS year, count(*) AS n_rows, count_if(NOT ok) AS n_invalid
      FROM flag GROUP BY 1, 2) f
LEFT JOIN sup s ON f.source = s.source AND f.year = s.year
"""

CUM = "(PARTITION BY symbol ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

QUOTE_STRATEGY_COMPARISON = "WITH " + POSITIONS + f""",
kept AS (
    SELECT symbol, period, ret AS ret_bh, strategy_ret AS ret_mom
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY period) AS rn FROM pos) WHERE rn > 13
),
eq AS (SELECT *, product(1 + ret_bh) OVER {CUM} AS equity_bh, product(1 + ret_mom) OVER {CUM} AS equity_mom FROM kept)
SELECT symbol, period, ret_bh, ret_mom, equity_bh, equity_mom,
       equity_bh / max(equity_bh) OVER {CUM} - 1 AS dd_bh, equity_mom / max(equity_mom) OVER {CUM} - 1 AS dd_mom
FROM eq
"""

REFERENCE_SQL = {
    "quote_ingest": QUOTE_INGEST,
    "quote_quarantine": QUOTE_QUARANTINE,
    "month_end_bars": MONTH_END_BARS,
    "quote_monthly_returns": QUOTE_MONTHLY_RETURNS,
    "return_ratio_positions": RETURN_RATIO_POSITIONS,
    "quote_daily_closes": QUOTE_DAILY_CLOSES,
    "hot_index_month_end": HOT_INDEX_MONTH_END,
    "quote_corrections_report": QUOTE_CORRECTIONS_REPORT,
    "quote_lateness_profile": QUOTE_LATENESS_PROFILE,
    "quote_source_quality": QUOTE_SOURCE_QUALITY,
    "quote_strategy_comparison": QUOTE_STRATEGY_COMPARISON,
}
