"""Reference SQL (DuckDB dialect) for the period-price jobs, over tables registered under their names.

Each statement restates what its job returns in plain SQL, independently of
the Spark plan, so the two can be compared row by row.  Division that could
meet a zero denominator is spelled out with the signed-infinity rule.
"""

BARS = """
bars AS (
    SELECT series_code, CAST(try_strptime(period_label, '%Y-%m') AS DATE) AS period, max(price) AS price
    FROM monthly_prices
    WHERE price IS NOT NULL AND NOT isnan(price)
      AND regexp_full_match(period_label, '[0-9]{4}-[0-9]{2}')
      AND try_strptime(period_label, '%Y-%m') IS NOT NULL
    GROUP BY 1, 2
)"""

RETS = BARS + """,
rets AS (
    SELECT series_code, period, price, price / prev - 1 AS ret
    FROM (SELECT *, lag(price) OVER (PARTITION BY series_code ORDER BY period) AS prev FROM bars)
    WHERE prev IS NOT NULL
)"""

POSITIONS = RETS + """,
sig AS (
    SELECT *, lag(price, 1) OVER w / lag(price, 13) OVER w - 1 AS signal
    FROM rets WINDOW w AS (PARTITION BY series_code ORDER BY period)
),
pos AS (
    SELECT *, CASE WHEN signal > 0 THEN 1.0 ELSE 0.0 END AS weight,
           CASE WHEN signal > 0 THEN ret ELSE 0.0 END AS strategy_ret
    FROM sig
)"""


def sharpe(r: str) -> str:
    num = f"(avg({r}) * 12 - 0.0347)"
    vol = f"(stddev_samp({r}) * sqrt(12))"
    return (
        f"CASE WHEN {vol} > 0 THEN {num} / {vol} "
        f"WHEN {vol} = 0 AND {num} > 0 THEN 'inf'::DOUBLE "
        f"WHEN {vol} = 0 AND {num} < 0 THEN '-inf'::DOUBLE END"
    )


MONTHLY_RETURNS = "WITH " + RETS + "\nSELECT series_code, period, price, ret FROM rets"

PERIOD_PRICE_INGEST = "WITH " + BARS + "\nSELECT series_code, period, price FROM bars"

ANNUAL_PRICE_INGEST = """
SELECT series_code, CAST(year(period) AS INTEGER) AS year, period, price FROM (
    SELECT series_code, CAST(try_strptime(period_label, '%Y-%m') AS DATE) AS period, max(price) AS price
    FROM annual_prices
    WHERE price IS NOT NULL AND regexp_full_match(period_label, '[0-9]{4}-[0-9]{2}')
      AND try_strptime(period_label, '%Y-%m') IS NOT NULL
    GROUP BY 1, 2)
"""

ANNUAL_YOY_RETURNS = """
SELECT series_code, year, price / prev - 1 AS ret FROM (
    SELECT *, lag(price) OVER (PARTITION BY series_code ORDER BY year) AS prev FROM (""" + ANNUAL_PRICE_INGEST + """))
WHERE prev IS NOT NULL
"""

BUY_AND_HOLD_REPORT = "WITH " + RETS + f"""
SELECT series_code, CAST(year(period) AS INTEGER) AS year, count(ret) AS n_months,
       product(1 + ret) - 1 AS annual_return, stddev_samp(ret) * sqrt(12) AS volatility,
       {sharpe('ret')} AS sharpe
FROM rets GROUP BY 1, 2
"""

ANNUAL_COMPOUND_RETURN = "WITH " + RETS + """
SELECT series_code, CAST(year(period) AS INTEGER) AS year, product(1 + ret) - 1 AS annual_return
FROM rets GROUP BY 1, 2
"""

ANNUAL_VOLATILITY = "WITH " + RETS + """
SELECT series_code, CAST(year(period) AS INTEGER) AS year, count(ret) AS n_months,
       stddev_samp(ret) * sqrt(12) AS volatility
FROM rets GROUP BY 1, 2
"""

ANNUAL_SHARPE = "WITH " + RETS + f"""
SELECT series_code, CAST(year(period) AS INTEGER) AS year, {sharpe('ret')} AS sharpe
FROM rets GROUP BY 1, 2
"""

PRICE_MOMENTUM_POSITIONS = "WITH " + POSITIONS + """
SELECT series_code, period, price, ret, signal, weight, strategy_ret FROM pos
"""

MOMENTUM_REPORT = "WITH " + POSITIONS + f"""
SELECT series_code, CAST(year(period) AS INTEGER) AS year, count(strategy_ret) AS n_months,
       count_if(weight = 1) AS invested_months,
       product(1 + strategy_ret) - 1 AS annual_return, stddev_samp(strategy_ret) * sqrt(12) AS volatility,
       {sharpe('strategy_ret')} AS sharpe
FROM pos GROUP BY 1, 2
"""

CUM = "(PARTITION BY series_code ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def curve(source: str, r: str) -> str:
    return f"""
    SELECT series_code, period, equity, peak, (equity - peak) / peak AS drawdown FROM (
        SELECT *, max(equity) OVER {CUM} AS peak FROM (
            SELECT series_code, period, product(1 + {r}) OVER {CUM} AS equity FROM {source}))"""


EQUITY_DRAWDOWN_CURVE = "WITH " + RETS + curve("rets", "ret")

MOMENTUM_DRAWDOWN_CURVE = "WITH " + POSITIONS + curve("pos", "strategy_ret")

MAX_DRAWDOWN = "WITH " + POSITIONS + f""",
curves AS (
    SELECT 'buy_and_hold' AS strategy, * FROM ({curve('pos', 'ret')})
    UNION ALL
    SELECT 'momentum' AS strategy, * FROM ({curve('pos', 'strategy_ret')})
),
worst AS (SELECT series_code, strategy, min(drawdown) AS max_drawdown FROM curves GROUP BY 1, 2)
SELECT w.series_code, w.strategy, w.max_drawdown, min(c.period) AS trough_period
FROM worst w JOIN curves c
  ON c.series_code = w.series_code AND c.strategy = w.strategy AND c.drawdown = w.max_drawdown
GROUP BY 1, 2, 3
"""

COMPARISON = POSITIONS + f""",
kept AS (
    SELECT series_code, period, ret AS ret_bh, strategy_ret AS ret_mom
    FROM (SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY period) AS rn FROM pos)
    WHERE rn > 13
),
eq AS (
    SELECT *, product(1 + ret_bh) OVER {CUM} AS equity_bh, product(1 + ret_mom) OVER {CUM} AS equity_mom FROM kept
),
comp AS (
    SELECT series_code, period, ret_bh, ret_mom, equity_bh, equity_mom,
           equity_bh / max(equity_bh) OVER {CUM} - 1 AS dd_bh,
           equity_mom / max(equity_mom) OVER {CUM} - 1 AS dd_mom
    FROM eq
)"""

STRATEGY_COMPARISON = "WITH " + COMPARISON + "\nSELECT * FROM comp"

STUDY_LONG_EQUITY = "WITH " + COMPARISON + """
SELECT series_code, period, 'buy_and_hold' AS strategy, equity_bh AS value FROM comp
UNION ALL
SELECT series_code, period, 'momentum' AS strategy, equity_mom AS value FROM comp
"""

POSITION_TURNOVER = "WITH " + POSITIONS + """,
ch AS (SELECT *, lag(weight) OVER (PARTITION BY series_code ORDER BY period) AS prev FROM pos)
SELECT series_code, CAST(year(period) AS INTEGER) AS year, count(*) AS n_months,
       count_if(weight = 1) AS invested_months,
       count_if(weight = 1 AND prev = 0) AS entries, count_if(weight = 0 AND prev = 1) AS exits
FROM ch GROUP BY 1, 2
"""

BAR_GAP_REPORT = "WITH " + BARS + """
SELECT series_code, CAST(prev + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(date_diff('month', prev, period) - 1 AS INTEGER) AS gap_months
FROM (SELECT *, lag(period) OVER (PARTITION BY series_code ORDER BY period) AS prev FROM bars)
WHERE prev IS NOT NULL AND date_diff('month', prev, period) > 1
"""

ANNUAL_MONTHLY_RECONCILIATION = "WITH " + BARS + """,
dec AS (SELECT series_code, CAST(year(period) AS INTEGER) AS year, price AS monthly_price FROM bars WHERE month(period) = 12),
ann AS (SELECT series_code, year, price AS annual_price FROM (""" + ANNUAL_PRICE_INGEST + """))
SELECT a.series_code, a.year, a.annual_price, d.monthly_price, a.annual_price - d.monthly_price AS diff,
       CASE WHEN d.monthly_price IS NULL THEN 'missing_monthly' ELSE 'revised' END AS status
FROM ann a LEFT JOIN dec d ON a.series_code = d.series_code AND a.year = d.year
WHERE d.monthly_price IS NULL
   OR abs(a.annual_price - d.monthly_price) > 1e-9 * greatest(abs(a.annual_price), abs(d.monthly_price))
"""

YEARLY_LEADERS = "WITH " + RETS + """,
yr AS (
    SELECT series_code, CAST(year(period) AS INTEGER) AS year, count(*) AS n, product(1 + ret) - 1 AS annual_return
    FROM rets GROUP BY 1, 2
)
SELECT year, CAST(rk AS INTEGER) AS rank, series_code, annual_return FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY annual_return DESC, series_code) AS rk
    FROM yr WHERE n = 12)
WHERE rk <= 5
"""

DRAWDOWN_EPISODES = "WITH " + RETS + f""",
c AS ({curve('rets', 'ret')}),
lab AS (
    SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY period) AS rn,
           lead(period) OVER (PARTITION BY series_code ORDER BY period) AS nxt,
           sum(CASE WHEN drawdown < 0 THEN 0 ELSE 1 END) OVER {CUM} AS run
    FROM c
),
ep AS (SELECT * FROM lab WHERE drawdown < 0),
agg AS (SELECT series_code, run, min(period) AS start_period, min(rn) AS start_rn, min(drawdown) AS depth,
               max(period) AS last_period FROM ep GROUP BY 1, 2),
tr AS (SELECT a.series_code, a.run, min(e.period) AS trough_period, min(e.rn) AS trough_rn
       FROM agg a JOIN ep e ON a.series_code = e.series_code AND a.run = e.run AND e.drawdown = a.depth GROUP BY 1, 2)
SELECT a.series_code, a.start_period, t.trough_period, l.nxt AS end_period, a.depth,
       CAST(t.trough_rn - a.start_rn + 1 AS INTEGER) AS months
FROM agg a JOIN tr t ON a.series_code = t.series_code AND a.run = t.run
JOIN lab l ON l.series_code = a.series_code AND l.period = a.last_period
"""

TRAILING = "(PARTITION BY series_code ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"

ROLLING_VOLATILITY = "WITH " + RETS + f"""
SELECT series_code, period,
       CASE WHEN count(ret) OVER {TRAILING} = 12 THEN product(1 + ret) OVER {TRAILING} - 1 END AS rolling_return,
       CASE WHEN count(ret) OVER {TRAILING} = 12 THEN stddev_samp(ret) OVER {TRAILING} * sqrt(12) END AS rolling_volatility
FROM rets
"""

ROLLING_SHARPE = "WITH " + RETS + f"""
, tr AS (
    SELECT series_code, period, count(ret) OVER {TRAILING} AS n,
           avg(ret) OVER {TRAILING} * 12 - 0.0347 AS excess,
           stddev_samp(ret) OVER {TRAILING} * sqrt(12) AS vol
    FROM rets
)
SELECT series_code, period,
       CASE WHEN n = 12 THEN
           CASE WHEN vol > 0 THEN excess / vol
                WHEN vol = 0 AND excess > 0 THEN 'inf'::DOUBLE
                WHEN vol = 0 AND excess < 0 THEN '-inf'::DOUBLE END
       END AS rolling_sharpe
FROM tr
"""

REFERENCE_SQL = {
    "rolling_volatility": ROLLING_VOLATILITY,
    "rolling_sharpe": ROLLING_SHARPE,
    "monthly_returns": MONTHLY_RETURNS,
    "period_price_ingest": PERIOD_PRICE_INGEST,
    "annual_price_ingest": ANNUAL_PRICE_INGEST,
    "annual_yoy_returns": ANNUAL_YOY_RETURNS,
    "buy_and_hold_report": BUY_AND_HOLD_REPORT,
    "annual_compound_return": ANNUAL_COMPOUND_RETURN,
    "annual_volatility": ANNUAL_VOLATILITY,
    "annual_sharpe": ANNUAL_SHARPE,
    "price_momentum_positions": PRICE_MOMENTUM_POSITIONS,
    "momentum_report": MOMENTUM_REPORT,
    "equity_drawdown_curve": EQUITY_DRAWDOWN_CURVE,
    "momentum_drawdown_curve": MOMENTUM_DRAWDOWN_CURVE,
    "max_drawdown": MAX_DRAWDOWN,
    "strategy_comparison": STRATEGY_COMPARISON,
    "study_long_equity": STUDY_LONG_EQUITY,
    "position_turnover": POSITION_TURNOVER,
    "bar_gap_report": BAR_GAP_REPORT,
    "annual_monthly_reconciliation": ANNUAL_MONTHLY_RECONCILIATION,
    "yearly_leaders": YEARLY_LEADERS,
    "drawdown_episodes": DRAWDOWN_EPISODES,
}
