"""Reference SQL (DuckDB dialect) for the panel jobs, over tables registered under their names."""

USABLE = """
usable AS (
    SELECT panel_code, period_end AS period, member, CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret
    FROM member_returns
)"""

INDEX = USABLE + """,
idx AS (SELECT panel_code, period, avg(ret) AS ret, count(ret) AS n_members FROM usable GROUP BY 1, 2)"""

POSITIONS = INDEX + """,
lags AS (
    SELECT *, lag(ret, 1) OVER w AS r1, lag(ret, 13) OVER w AS r13
    FROM idx WINDOW w AS (PARTITION BY panel_code ORDER BY period)
),
sig AS (
    SELECT *, CASE WHEN r13 <> 0 THEN r1 / r13 - 1
                   WHEN r13 = 0 AND r1 > 0 THEN 'inf'::DOUBLE
                   WHEN r13 = 0 AND r1 < 0 THEN '-inf'::DOUBLE END AS signal
    FROM lags
),
pos AS (
    SELECT panel_code, period, ret, signal, CASE WHEN signal > 0 THEN 1.0 ELSE 0.0 END AS weight,
           CASE WHEN ret IS NULL THEN NULL WHEN signal > 0 THEN ret ELSE 0.0 END AS strategy_ret
    FROM sig
)"""

SECTOR = """
CASE lower(regexp_replace(sector, '^\\s+|\\s+$', '', 'g'))
    WHEN 'information technology' THEN 'Information Technology'
    WHEN 'health care' THEN 'Health Care'
    WHEN 'financials' THEN 'Financials'
    WHEN 'consumer discretionary' THEN 'Consumer Discretionary'
    WHEN 'communication services' THEN 'Communication Services'
    WHEN 'industrials' THEN 'Industrials'
    WHEN 'consumer staples' THEN 'Consumer Staples'
    WHEN 'energy' THEN 'Energy'
    WHEN 'utilities' THEN 'Utilities'
    WHEN 'real estate' THEN 'Real Estate'
    WHEN 'materials' THEN 'Materials'
END"""

CUM = "(PARTITION BY panel_code ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
MEMBER_CUM = "(PARTITION BY panel_code, member ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

EQUAL_WEIGHT_INDEX = "WITH " + INDEX + "\nSELECT * FROM idx"

PANEL_RETURNS_INGEST = "WITH " + USABLE + "\nSELECT * FROM usable"

#: Every month of a panel with every member of it.
PANEL_CELLS = "WITH " + USABLE + """
SELECT panel_code, period, member, ret
FROM (SELECT DISTINCT panel_code, period FROM usable)
JOIN (SELECT DISTINCT panel_code, member FROM usable) USING (panel_code)
LEFT JOIN usable USING (panel_code, period, member)"""

PANEL_MOMENTUM_POSITIONS = "WITH " + POSITIONS + "\nSELECT * FROM pos"

INDEX_EQUITY_CURVE = "WITH " + INDEX + f""",
eq AS (
    SELECT panel_code, period,
           CASE WHEN count_if(ret IS NULL) OVER {CUM} = 0 THEN product(1 + ret) OVER {CUM} END AS equity
    FROM idx
),
pk AS (SELECT *, CASE WHEN equity IS NOT NULL THEN max(equity) OVER {CUM} END AS peak FROM eq)
SELECT panel_code, period, equity, peak, (equity - peak) / peak AS drawdown FROM pk
"""

PANEL_COMPARISON = "WITH " + POSITIONS + f""",
kept AS (
    SELECT panel_code, period, ret AS ret_bh, strategy_ret AS ret_mom
    FROM (SELECT *, row_number() OVER (PARTITION BY panel_code ORDER BY period) AS rn FROM pos) WHERE rn > 13
),
eq AS (
    SELECT *,
        CASE WHEN count_if(ret_bh IS NULL) OVER {CUM} = 0 THEN product(1 + ret_bh) OVER {CUM} END AS equity_bh,
        CASE WHEN count_if(ret_mom IS NULL) OVER {CUM} = 0 THEN product(1 + ret_mom) OVER {CUM} END AS equity_mom
    FROM kept
)
SELECT panel_code, period, ret_bh, ret_mom, equity_bh, equity_mom,
       equity_bh / max(equity_bh) OVER {CUM} - 1 AS dd_bh, equity_mom / max(equity_mom) OVER {CUM} - 1 AS dd_mom
FROM eq
"""

PANEL_TRAILING = "(PARTITION BY panel_code ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"

PANEL_ROLLING_VOLATILITY = "WITH " + INDEX + f"""
SELECT panel_code, period,
       CASE WHEN count(ret) OVER {PANEL_TRAILING} = 12 THEN product(1 + ret) OVER {PANEL_TRAILING} - 1 END
           AS rolling_return,
       CASE WHEN count(ret) OVER {PANEL_TRAILING} = 12 THEN stddev_samp(ret) OVER {PANEL_TRAILING} * sqrt(12) END
           AS rolling_volatility
FROM idx
"""

PANEL_COVERAGE = """
SELECT panel_code, period_end AS period, count(*) AS n_rows,
       count_if(coalesce(NOT isnan(ret), false)) AS n_valid, count_if(ret IS NULL) AS n_null,
       count_if(coalesce(isnan(ret), false)) AS n_nan, count_if(coalesce(ret = -1.0, false)) AS n_total_loss,
       count_if(coalesce(NOT isnan(ret), false)) = 0 AS empty
FROM member_returns GROUP BY 1, 2
"""

RETURN_DISPERSION = "WITH " + USABLE + """
SELECT panel_code, period, count(ret) AS n_members, avg(ret) AS mean_ret, stddev_samp(ret) AS dispersion,
       min(ret) AS min_ret, max(ret) AS max_ret
FROM usable GROUP BY 1, 2
"""

MEMBER_CONTRIBUTION = "WITH " + USABLE + """
SELECT panel_code, period, member, ret, ret / count(*) OVER (PARTITION BY panel_code, period) AS contribution
FROM usable WHERE ret IS NOT NULL
"""

CONSTITUENTS_INGEST = f"""
SELECT listing_id, panel_code, ordinal, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name, ticker,
       {SECTOR} AS sector
FROM constituents
"""

CONSTITUENT_SECTOR_COUNTS = f"""
SELECT panel_code, {SECTOR} AS sector, count(DISTINCT listing_id) AS n_listed FROM constituents GROUP BY 1, 2
"""

SECTOR_EQUAL_WEIGHT_INDEX = "WITH " + USABLE + f""",
listing AS (SELECT panel_code, ticker, {SECTOR} AS sector FROM constituents)
SELECT u.panel_code, l.sector, u.period, avg(u.ret) AS ret, count(u.ret) AS n_members
FROM usable u JOIN listing l ON u.panel_code = l.panel_code AND u.member = l.ticker
GROUP BY 1, 2, 3
"""

MEMBER_MAX_DRAWDOWN = "WITH " + USABLE + f""",
s AS (SELECT * FROM usable WHERE ret IS NOT NULL),
eq AS (SELECT *, product(1 + ret) OVER {MEMBER_CUM} AS equity FROM s),
pk AS (SELECT *, max(equity) OVER {MEMBER_CUM} AS peak FROM eq)
SELECT panel_code, member, count(*) AS n_months,
       min(CASE WHEN peak <> 0 THEN (equity - peak) / peak END) AS max_drawdown
FROM pk GROUP BY 1, 2
"""

CONSTITUENT_RECONCILIATION = "WITH " + USABLE + """,
ok AS (SELECT * FROM usable WHERE ret IS NOT NULL),
latest AS (SELECT panel_code, max(period) AS latest FROM usable GROUP BY 1),
listed AS (SELECT DISTINCT panel_code, ticker FROM constituents),
last_ok AS (SELECT panel_code, member, max(period) AS last_period FROM ok GROUP BY 1, 2)
SELECT l.panel_code, l.ticker, 'listed_no_returns' AS status, CAST(NULL AS DATE) AS last_period
FROM listed l LEFT JOIN last_ok o ON l.panel_code = o.panel_code AND l.ticker = o.member
WHERE o.member IS NULL
UNION ALL
SELECT o.panel_code, o.member AS ticker, 'returns_not_listed' AS status, o.last_period
FROM last_ok o JOIN latest t ON o.panel_code = t.panel_code AND o.last_period = t.latest
LEFT JOIN listed l ON l.panel_code = o.panel_code AND l.ticker = o.member
WHERE l.ticker IS NULL
"""

SURVIVORSHIP_BIAS_REPORT = "WITH " + USABLE + """,
listed AS (SELECT DISTINCT panel_code, ticker AS member, TRUE AS now FROM constituents),
marked AS (
    SELECT panel_code, period, year(period) AS year, member, ret, CASE WHEN now THEN ret END AS listed_ret
    FROM usable LEFT JOIN listed USING (panel_code, member)
),
monthly AS (SELECT panel_code, year, period, avg(ret) AS a, avg(listed_ret) AS l FROM marked GROUP BY 1, 2, 3),
yearly AS (
    SELECT panel_code, year, CASE WHEN count(a) = count(*) THEN product(1 + a) - 1 END AS return_all,
           CASE WHEN count(l) = count(*) THEN product(1 + l) - 1 END AS return_listed
    FROM monthly GROUP BY 1, 2
),
members AS (
    SELECT panel_code, year, count(DISTINCT CASE WHEN ret IS NOT NULL THEN member END) AS n_all,
           count(DISTINCT CASE WHEN listed_ret IS NOT NULL THEN member END) AS n_listed
    FROM marked GROUP BY 1, 2
)
SELECT panel_code, year, n_all, n_listed, return_all, return_listed, return_listed - return_all AS bias
FROM yearly JOIN members USING (panel_code, year)
"""

WINNER_LOSER_RETURNS = "WITH " + INDEX + """,
months AS (SELECT *, row_number() OVER (PARTITION BY panel_code ORDER BY period) AS i FROM idx),
r AS (SELECT u.panel_code, member, i, u.ret FROM usable u JOIN months m USING (panel_code, period) WHERE u.ret IS NOT NULL),
s AS (
    SELECT panel_code, member, i + 1 AS i, product(1 + ret) OVER w - 1 AS score, count(*) OVER w AS n
    FROM r WINDOW w AS (PARTITION BY panel_code, member ORDER BY i RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY panel_code, i ORDER BY score DESC, member) AS place,
           count(*) OVER (PARTITION BY panel_code, i) AS ranked
    FROM s WHERE n = 12
),
g AS (
    SELECT panel_code, i, count(*) AS n_ranked, avg(ret) FILTER (place <= ceil(ranked / 10)) AS w,
           avg(ret) FILTER (place > ranked - ceil(ranked / 10)) AS l
    FROM k LEFT JOIN r USING (panel_code, member, i) GROUP BY 1, 2
)
SELECT panel_code, period, coalesce(n_ranked, 0) AS n_ranked, CASE WHEN n_ranked >= 2 THEN w END AS winner_ret,
       CASE WHEN n_ranked >= 2 THEN l END AS loser_ret, CASE WHEN n_ranked >= 2 THEN w - l END AS spread, ret AS index_ret
FROM months LEFT JOIN g USING (panel_code, i)
"""

REFERENCE_SQL = {
    "survivorship_bias_report": SURVIVORSHIP_BIAS_REPORT,
    "winner_loser_study": WINNER_LOSER_RETURNS,
    "panel_returns_ingest": PANEL_RETURNS_INGEST,
    "equal_weight_index": EQUAL_WEIGHT_INDEX,
    "panel_momentum_positions": PANEL_MOMENTUM_POSITIONS,
    "index_equity_curve": INDEX_EQUITY_CURVE,
    "panel_rolling_volatility": PANEL_ROLLING_VOLATILITY,
    "panel_comparison": PANEL_COMPARISON,
    "panel_coverage": PANEL_COVERAGE,
    "return_dispersion": RETURN_DISPERSION,
    "member_contribution": MEMBER_CONTRIBUTION,
    "constituents_ingest": CONSTITUENTS_INGEST,
    "constituent_sector_counts": CONSTITUENT_SECTOR_COUNTS,
    "sector_equal_weight_index": SECTOR_EQUAL_WEIGHT_INDEX,
    "member_max_drawdown": MEMBER_MAX_DRAWDOWN,
    "constituent_reconciliation": CONSTITUENT_RECONCILIATION,
    "panel_wide_export": PANEL_CELLS,
}
