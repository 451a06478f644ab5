"""Reference SQL (DuckDB dialect) for the valuation stages, with the default range.

It states each rule literally, with correlated lookups instead of the fills
the Spark plan uses, so that comparing the two checks the plan.  Views are
the six input tables under their own names.
"""

from ledgerlens.operators.ledger import ACTIVE_ASSETS_SQL, CLEAN_LEDGER_SQL
from ledgerlens.operators.market import LATEST_BARS_SQL, trading_calendar_sql


def valuation_ctes(start: str = "2025-01-01", end: str = "2026-07-01", universe: str = "active",
                   early_close: str = "zero") -> str:
    having = "HAVING sum(CAST(quantity AS DECIMAL(28,8))) > 0" if universe == "active" else ""
    earlier = f"""(SELECT arg_max(b.close, b.date) FROM bars b WHERE b.ticker = ptick.t AND b.date < DATE '{start}'
                           AND b.close IS NOT NULL)""" if early_close == "carry" else "NULL"
    return f"""
WITH ledger AS ({CLEAN_LEDGER_SQL}),
nets AS (SELECT owner_id, asset_id FROM ledger GROUP BY owner_id, asset_id {having}),
pairs AS (SELECT n.owner_id, n.asset_id, i.name, i.yahoo_ticker, i.yahoo_fx_ticker
          FROM nets n JOIN asset_ids i ON i.asset_id = n.asset_id
          WHERE i.yahoo_ticker IS NOT NULL AND i.yahoo_ticker <> ''),
bars AS ({LATEST_BARS_SQL}),
fx AS (SELECT fx_ticker, date, any_value(CASE WHEN isnan(rate) THEN NULL ELSE rate END) AS rate
       FROM fx_rates GROUP BY fx_ticker, date),
cal AS (SELECT DISTINCT date FROM fx_rates
        WHERE fx_ticker = 'EURUSD=X' AND date >= DATE '{start}' AND date < DATE '{end}'),
tick AS (SELECT DISTINCT yahoo_ticker AS t FROM pairs),
cov AS (SELECT t, count(b.date) AS bars, count(b.date) FILTER (WHERE b.close IS NULL) AS nulls
        FROM tick LEFT JOIN bars b ON b.ticker = t AND b.date >= DATE '{start}' AND b.date < DATE '{end}'
        GROUP BY t),
miss AS (SELECT t, bars, nulls, (bars = 0 OR nulls / bars > 0.8) AS missing FROM cov),
priced AS (SELECT p.* FROM pairs p JOIN miss ON miss.t = p.yahoo_ticker
           WHERE NOT missing AND p.yahoo_fx_ticker IS NOT NULL),
ptick AS (SELECT DISTINCT yahoo_ticker AS t FROM priced),
calbars AS (SELECT b.ticker, b.date, b.close FROM bars b JOIN cal c ON c.date = b.date
            WHERE b.close IS NOT NULL),
calp AS (SELECT ptick.t AS yahoo_ticker, c.date,
                coalesce((SELECT arg_max(cb.close, cb.date) FROM calbars cb
                          WHERE cb.ticker = ptick.t AND cb.date <= c.date), {earlier}, 0) AS close
         FROM ptick, cal c),
series AS (SELECT DISTINCT yahoo_ticker, yahoo_fx_ticker FROM priced),
eur AS (SELECT s.yahoo_ticker, s.yahoo_fx_ticker, cp.date, cp.close AS price_eur
        FROM series s JOIN calp cp ON cp.yahoo_ticker = s.yahoo_ticker WHERE s.yahoo_fx_ticker = 'EUREUR=X'
        UNION ALL
        SELECT s.yahoo_ticker, s.yahoo_fx_ticker, cp.date, coalesce(cp.close / nullif(fx.rate, 0), 0)
        FROM series s JOIN calp cp ON cp.yahoo_ticker = s.yahoo_ticker
        JOIN fx ON fx.fx_ticker = s.yahoo_fx_ticker AND fx.date = cp.date
        WHERE s.yahoo_fx_ticker <> 'EUREUR=X'),
od AS (SELECT DISTINCT p.owner_id, e.date FROM priced p
       JOIN eur e ON e.yahoo_ticker = p.yahoo_ticker AND e.yahoo_fx_ticker = p.yahoo_fx_ticker
       UNION
       SELECT o.owner_id, c.date FROM (SELECT DISTINCT owner_id FROM pairs
                                      WHERE owner_id NOT IN (SELECT owner_id FROM priced)) o, cal c),
prow AS (SELECT l.* FROM ledger l JOIN pairs p ON p.owner_id = l.owner_id AND p.asset_id = l.asset_id),
run AS (SELECT owner_id, asset_id, date, txn_seq, price_eur,
               sum(CAST(quantity AS DECIMAL(28,8))) OVER (PARTITION BY owner_id, asset_id ORDER BY date, txn_seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
        FROM prow),
daypos AS (SELECT owner_id, asset_id, date, max(running) AS pos_max, arg_max(running, txn_seq) AS pos_last,
                  arg_min_null(price_eur, txn_seq) AS first_price
           FROM run GROUP BY owner_id, asset_id, date),
otd AS (SELECT DISTINCT owner_id, date FROM prow),
anchors AS (SELECT otd.* FROM otd JOIN od ON od.owner_id = otd.owner_id AND od.date = otd.date),
grid AS (SELECT od.owner_id, od.date, p.asset_id, p.name, p.yahoo_ticker, p.yahoo_fx_ticker,
                (p.owner_id, p.asset_id) IN (SELECT (owner_id, asset_id) FROM priced) AS is_priced
         FROM od JOIN pairs p ON p.owner_id = od.owner_id),
ga AS (SELECT g.*, (SELECT max(a.date) FROM anchors a WHERE a.owner_id = g.owner_id AND a.date <= g.date) AS adate
       FROM grid g),
held AS (SELECT ga.*,
                (SELECT arg_max(dp.pos_max, dp.date) FROM daypos dp
                 WHERE dp.owner_id = ga.owner_id AND dp.asset_id = ga.asset_id AND dp.date <= ga.adate) AS q_max,
                (SELECT arg_max(dp.pos_last, dp.date) FROM daypos dp
                 WHERE dp.owner_id = ga.owner_id AND dp.asset_id = ga.asset_id AND dp.date <= ga.adate) AS q_last,
                (SELECT arg_max(dp.first_price, dp.date) FROM daypos dp
                 WHERE dp.owner_id = ga.owner_id AND dp.asset_id = ga.asset_id AND dp.date <= ga.adate
                   AND dp.first_price IS NOT NULL) AS fb
         FROM ga),
priced_held AS (SELECT h.*, round(coalesce(CAST(h.q_max AS DOUBLE), 0) * 100, 0) / 100 AS quantity,
                       CASE WHEN h.is_priced THEN coalesce(e.price_eur, 0) ELSE h.fb END AS price_eur
                FROM held h LEFT JOIN eur e ON e.yahoo_ticker = h.yahoo_ticker
                     AND e.yahoo_fx_ticker = h.yahoo_fx_ticker AND e.date = h.date),
rep AS (SELECT owner_id, date, asset_id, name, quantity, price_eur,
               round(price_eur * quantity * 100, 0) / 100 AS value,
               round(coalesce(sum(CAST(price_eur * quantity AS DECIMAL(30,10))) OVER (PARTITION BY owner_id, date), 0)
                     * 100, 0) / 100 AS total
        FROM priced_held)
"""


PORTFOLIO_REPORT_FINAL = """
SELECT owner_id, date, asset_id, name, quantity, price_eur, value, CAST(total AS DOUBLE) AS total,
       CASE WHEN value IS NULL OR total = 0 THEN NULL
            ELSE round(value / CAST(total AS DOUBLE) * 100 * 100, 0) / 100 END AS proportion
FROM rep
"""

PORTFOLIO_REPORT_SQL = valuation_ctes() + PORTFOLIO_REPORT_FINAL
PORTFOLIO_REPORT_EVER_HELD_SQL = valuation_ctes(universe="ever_held") + PORTFOLIO_REPORT_FINAL
DAILY_HOLDINGS_SQL = valuation_ctes() + "SELECT owner_id, date, asset_id, quantity FROM priced_held"
DAILY_HOLDINGS_LAST_SQL = valuation_ctes() + """
SELECT owner_id, date, asset_id, round(coalesce(CAST(q_last AS DOUBLE), 0) * 100, 0) / 100 AS quantity FROM held
"""
FALLBACK_PRICES_SQL = valuation_ctes() + """
SELECT owner_id, date, asset_id, fb AS price_eur FROM held WHERE NOT is_priced
"""
PRICE_MATRIX_SQL = valuation_ctes() + """
SELECT owner_id, date, asset_id, yahoo_ticker, price_eur FROM priced_held WHERE is_priced
"""
OWNER_CALENDAR_SQL = valuation_ctes() + "SELECT owner_id, date FROM od"
EUR_PRICES_SQL = valuation_ctes() + "SELECT yahoo_ticker, yahoo_fx_ticker, date, price_eur FROM eur"
CALENDAR_PRICES_SQL = valuation_ctes() + "SELECT yahoo_ticker, date, close FROM calp"
QUOTE_COVERAGE_SQL = valuation_ctes() + """
SELECT t AS yahoo_ticker, bars, nulls AS null_closes, missing FROM miss
"""
PRICED_ASSETS_SQL = valuation_ctes() + "SELECT owner_id, asset_id, yahoo_ticker, yahoo_fx_ticker FROM priced"
UNPRICED_ASSETS_SQL = valuation_ctes() + """
SELECT p.owner_id, p.asset_id, p.yahoo_ticker,
       CASE WHEN m.bars = 0 THEN 'no_quotes' WHEN m.missing THEN 'sparse_quotes' ELSE 'no_fx_pair' END AS reason
FROM pairs p JOIN miss m ON m.t = p.yahoo_ticker
WHERE (p.owner_id, p.asset_id) NOT IN (SELECT (owner_id, asset_id) FROM priced)
"""
PORTFOLIO_TOTALS_SQL = valuation_ctes() + "SELECT DISTINCT owner_id, date, CAST(total AS DOUBLE) AS total FROM rep"
EFFECTIVE_TRADE_DATES_SQL = valuation_ctes() + """
SELECT * FROM (SELECT o.owner_id, o.date AS trade_date,
                      (SELECT min(a.date) FROM anchors a WHERE a.owner_id = o.owner_id AND a.date >= o.date)
                        AS effective_date
               FROM otd o) WHERE effective_date IS NOT NULL
"""
TRADE_DATE_POSITIONS_SQL = valuation_ctes() + """
SELECT o.owner_id, o.date, p.asset_id,
       CAST((SELECT arg_max(dp.pos_max, dp.date) FROM daypos dp
             WHERE dp.owner_id = o.owner_id AND dp.asset_id = p.asset_id AND dp.date <= o.date) AS DOUBLE)
         AS quantity
FROM otd o JOIN pairs p ON p.owner_id = o.owner_id
"""

# The exported long-form reports: a row per report, owner, date and column.
REPORT_EXPORT_SQL = valuation_ctes() + """
, fin AS (""" + PORTFOLIO_REPORT_FINAL + """)
SELECT 'quantities' AS report, owner_id, date, asset_id, name AS "column", CAST(quantity AS DECIMAL(20,2)) AS amount FROM fin
UNION ALL
SELECT 'values', owner_id, date, asset_id, name, CAST(value AS DECIMAL(20,2)) FROM fin
UNION ALL
SELECT 'proportions', owner_id, date, asset_id, name, CAST(proportion AS DECIMAL(20,2)) FROM fin
UNION ALL
SELECT DISTINCT 'values', owner_id, date, CAST(NULL AS BIGINT), 'total', CAST(total AS DECIMAL(20,2)) FROM fin
UNION ALL
SELECT DISTINCT 'proportions', owner_id, date, CAST(NULL AS BIGINT), 'total',
       CASE WHEN total <> 0 THEN CAST(100 AS DECIMAL(20,2)) END FROM fin
"""

# Pairwise return correlations per owner, by a self-join on owner and date.
RETURN_CORRELATIONS_SQL = valuation_ctes() + """
, pmx AS (SELECT owner_id, date, asset_id, price_eur FROM priced_held WHERE is_priced),
rets AS (SELECT owner_id, asset_id, date,
             CASE WHEN price_eur > 0 AND prev > 0 THEN price_eur / prev - 1 END AS ret
      FROM (SELECT *, lag(price_eur) OVER (PARTITION BY owner_id, asset_id ORDER BY date) AS prev FROM pmx)),
held_assets AS (SELECT DISTINCT owner_id, asset_id FROM pmx),
asset_pairs AS (SELECT x.owner_id, x.asset_id AS asset_a, y.asset_id AS asset_b
          FROM held_assets x JOIN held_assets y ON x.owner_id = y.owner_id AND x.asset_id < y.asset_id),
st AS (SELECT x.owner_id, x.asset_id AS asset_a, y.asset_id AS asset_b, COUNT(*) AS n,
              corr(x.ret, y.ret) AS c, var_pop(x.ret) AS va, var_pop(y.ret) AS vb
       FROM rets x JOIN rets y ON x.owner_id = y.owner_id AND x.date = y.date AND x.asset_id < y.asset_id
       WHERE x.ret IS NOT NULL AND y.ret IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.owner_id, p.asset_a, p.asset_b, coalesce(st.n, 0) AS n,
       CASE WHEN st.n >= 20 AND st.va > 0 AND st.vb > 0 THEN st.c END AS corr
FROM asset_pairs p LEFT JOIN st ON st.owner_id = p.owner_id AND st.asset_a = p.asset_a AND st.asset_b = p.asset_b
"""

# -- analytics over the report and the bars ------------------------------------------
_FIN = ", fin AS (" + PORTFOLIO_REPORT_FINAL + ")\n, tot AS (SELECT DISTINCT owner_id, date, total FROM fin)\n"

MAX_DRAWDOWN_SQL = valuation_ctes() + _FIN + """
, pk AS (SELECT *, max(total) OVER (PARTITION BY owner_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM tot),
dd AS (SELECT *, CASE WHEN peak > 0 THEN (peak - total) / peak ELSE 0 END AS dd FROM pk),
worst AS (SELECT owner_id, max(dd) AS mdd FROM dd GROUP BY owner_id),
trough AS (SELECT d.owner_id, min(d.date) AS trough_date FROM dd d JOIN worst w ON w.owner_id = d.owner_id
           WHERE w.mdd > 0 AND d.dd = w.mdd GROUP BY 1),
peak_day AS (SELECT t.owner_id, min(d.date) AS peak_date
             FROM trough t JOIN dd tp ON tp.owner_id = t.owner_id AND tp.date = t.trough_date
             JOIN dd d ON d.owner_id = t.owner_id AND d.date <= t.trough_date AND d.total = tp.peak GROUP BY 1)
SELECT w.owner_id, w.mdd AS max_drawdown, p.peak_date, t.trough_date
FROM worst w LEFT JOIN trough t ON t.owner_id = w.owner_id LEFT JOIN peak_day p ON p.owner_id = w.owner_id
"""

OWNER_CONCENTRATION_SQL = valuation_ctes() + _FIN + """
SELECT owner_id, date, count(*) FILTER (WHERE value > 0) AS positions,
       CASE WHEN max(total) = 0 THEN NULL
            ELSE sum(CASE WHEN value IS NOT NULL THEN (value / total) * (value / total) END) END AS hhi
FROM fin GROUP BY owner_id, date
"""

TOP_HOLDINGS_SQL = valuation_ctes() + _FIN + """
, last_day AS (SELECT owner_id, max(date) AS date FROM od GROUP BY owner_id)
SELECT owner_id, date, CAST(rnk AS INTEGER) AS rank, asset_id, name, value, proportion
FROM (SELECT f.*, row_number() OVER (PARTITION BY f.owner_id ORDER BY f.value DESC, f.asset_id) AS rnk
      FROM fin f JOIN last_day l ON l.owner_id = f.owner_id AND l.date = f.date WHERE f.value IS NOT NULL)
WHERE rnk <= 10
"""

PORTFOLIO_DAILY_RETURNS_SQL = valuation_ctes() + _FIN + """
SELECT owner_id, date, prev_total, total, total - prev_total AS change,
       CASE WHEN prev_total = 0 THEN NULL ELSE (total - prev_total) / prev_total * 100 END AS pct_change
FROM (SELECT *, lag(total) OVER (PARTITION BY owner_id ORDER BY date) AS prev_total FROM tot)
WHERE prev_total IS NOT NULL
"""

MOVING_AVERAGES_SQL = f"""
WITH b AS ({LATEST_BARS_SQL}),
w AS (SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
             avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS a20,
             count(close) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS c20,
             avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) AS a50,
             count(close) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) AS c50,
             avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) AS a200,
             count(close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) AS c200
      FROM b)
SELECT ticker, date, 20 AS period, CASE WHEN rn >= 20 AND c20 = 20 THEN a20 END AS ma FROM w
UNION ALL SELECT ticker, date, 50, CASE WHEN rn >= 50 AND c50 = 50 THEN a50 END FROM w
UNION ALL SELECT ticker, date, 200, CASE WHEN rn >= 200 AND c200 = 200 THEN a200 END FROM w
"""

ASSET_DAILY_RETURNS_SQL = f"""
WITH b AS ({LATEST_BARS_SQL}),
u AS (SELECT ticker, date, close,
             lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
             lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
      FROM b WHERE close IS NOT NULL)
SELECT ticker, date, prev_date, close, prev_close,
       CASE WHEN prev_close = 0 THEN NULL ELSE close / prev_close - 1 END AS ret
FROM u WHERE prev_date IS NOT NULL
"""

ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({ASSET_DAILY_RETURNS_SQL}),
w AS (SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
             stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS sd
      FROM r WHERE ret IS NOT NULL)
SELECT ticker, date, CASE WHEN rn >= 20 THEN sd END AS vol FROM w
"""

TRADE_PRICE_OUTLIERS_SQL = f"""
WITH l AS ({CLEAN_LEDGER_SQL}), b AS ({LATEST_BARS_SQL})
SELECT l.txn_seq, l.owner_id, l.asset_id, l.date, l.price_fx, b.close, l.price_fx / b.close - 1 AS deviation
FROM l JOIN asset_ids i ON i.asset_id = l.asset_id
JOIN b ON b.ticker = i.yahoo_ticker AND b.date = l.date
WHERE l.price_fx > 0 AND b.close > 0 AND abs(l.price_fx / b.close - 1) > 0.10
"""

PORTFOLIO_VALUES_SQL = valuation_ctes() + _FIN + "SELECT owner_id, date, asset_id, value, total FROM fin"
PORTFOLIO_PROPORTIONS_SQL = valuation_ctes() + _FIN + "SELECT owner_id, date, asset_id, proportion FROM fin"

_ACTIVE_TICKERS = f"SELECT DISTINCT yahoo_ticker FROM ({ACTIVE_ASSETS_SQL})"

SCAN_CLOSES_SQL = f"""
WITH a AS ({_ACTIVE_TICKERS}), b AS ({LATEST_BARS_SQL})
SELECT b.ticker, b.date, b.close FROM b JOIN a ON a.yahoo_ticker = b.ticker
WHERE b.date >= DATE '2025-01-01' AND b.date < DATE '2026-07-01'
"""

SCAN_OHLCV_SQL = f"""
WITH a AS ({_ACTIVE_TICKERS}), b AS ({LATEST_BARS_SQL})
SELECT b.ticker, b.date, b.open, b.high, b.low, b.close, b.volume FROM b JOIN a ON a.yahoo_ticker = b.ticker
WHERE b.date >= DATE '2025-01-01' AND b.date < DATE '2026-07-01'
"""

FX_GAPS_SQL = f"""
WITH cal AS ({trading_calendar_sql("2025-01-01", "2026-07-01")}),
fx_pairs AS (SELECT DISTINCT fx_ticker FROM fx_rates),
st AS (SELECT fx_ticker, date, count(*) FILTER (WHERE rate IS NOT NULL AND NOT isnan(rate)) AS ok
       FROM fx_rates GROUP BY 1, 2)
SELECT p.fx_ticker, c.date, CASE WHEN st.fx_ticker IS NULL THEN 'missing' ELSE 'null_rate' END AS kind
FROM fx_pairs p CROSS JOIN cal c LEFT JOIN st ON st.fx_ticker = p.fx_ticker AND st.date = c.date
WHERE st.fx_ticker IS NULL OR st.ok = 0
"""

STALE_QUOTES_SQL = f"""
WITH a AS ({_ACTIVE_TICKERS}),
q AS (SELECT ticker, max(date) AS d FROM quotes
      WHERE close IS NOT NULL AND NOT isnan(close) AND date <= DATE '2026-06-30' GROUP BY ticker)
SELECT a.yahoo_ticker, q.d AS last_close_date, CAST(DATE '2026-06-30' - q.d AS INTEGER) AS age_days,
       q.d IS NULL OR (DATE '2026-06-30' - q.d) > 5 AS stale
FROM a LEFT JOIN q ON q.ticker = a.yahoo_ticker
"""

FX_RATE_LOOKUP_SQL = f"""
WITH l AS ({CLEAN_LEDGER_SQL}),
req AS (SELECT DISTINCT i.yahoo_fx_ticker AS fx_ticker, l.date FROM l JOIN asset_ids i ON i.asset_id = l.asset_id
        WHERE i.yahoo_fx_ticker IS NOT NULL AND i.yahoo_fx_ticker <> 'EUREUR=X'),
r AS (SELECT fx_ticker, date, any_value(rate) AS rate FROM fx_rates GROUP BY 1, 2)
SELECT req.fx_ticker, req.date,
       CASE WHEN r.rate IS NULL OR isnan(r.rate) OR r.rate = 0 THEN NULL
            WHEN req.fx_ticker = 'EURUSD=X' THEN 1 / r.rate ELSE r.rate END AS rate
FROM req LEFT JOIN r ON r.fx_ticker = req.fx_ticker AND r.date = req.date
"""

ALLOCATION_BY_CURRENCY_SQL = valuation_ctes() + _FIN + """
SELECT owner_id, date, currency, value,
       CASE WHEN total = 0 THEN NULL ELSE round(value / total * 100 * 100, 0) / 100 END AS share
FROM (SELECT f.owner_id, f.date, coalesce(substr(i.yahoo_fx_ticker, 4, 3), 'unknown') AS currency,
             sum(f.value) AS value, max(f.total) AS total
      FROM fin f JOIN asset_ids i ON i.asset_id = f.asset_id GROUP BY 1, 2, 3)
"""

ALLOCATION_BY_CATEGORY_SQL = valuation_ctes() + _FIN + """
, info_values AS (SELECT asset_id, 'instrument' AS dimension, lower(trim(instrument)) AS v FROM asset_info
                  UNION ALL SELECT asset_id, 'geographical_area', lower(trim(geographical_area)) FROM asset_info
                  UNION ALL SELECT asset_id, 'industry', lower(trim(industry)) FROM asset_info),
cats AS (SELECT asset_id, dimension,
                CASE WHEN count(*) = count(v) AND min(v) = max(v) THEN min(v) ELSE 'unknown' END AS category
         FROM info_values GROUP BY 1, 2),
dims AS (SELECT * FROM (VALUES ('instrument'), ('geographical_area'), ('industry')) t(dimension))
SELECT owner_id, date, dimension, category, value,
       CASE WHEN total = 0 THEN NULL ELSE round(value / total * 100 * 100, 0) / 100 END AS share
FROM (SELECT f.owner_id, f.date, d.dimension, coalesce(c.category, 'unknown') AS category,
             coalesce(sum(f.value), 0) AS value, max(f.total) AS total
      FROM fin f CROSS JOIN dims d LEFT JOIN cats c ON c.asset_id = f.asset_id AND c.dimension = d.dimension
      GROUP BY 1, 2, 3, 4)
"""

MONTHLY_SNAPSHOTS_SQL = valuation_ctes() + _FIN + """
, month_end AS (SELECT owner_id, max(date) AS date FROM od GROUP BY owner_id, date_trunc('month', date))
SELECT f.owner_id, CAST(date_trunc('month', f.date) AS DATE) AS month, f.date, f.asset_id,
       f.quantity, f.value, f.proportion
FROM fin f JOIN month_end m ON m.owner_id = f.owner_id AND m.date = f.date
"""

DAILY_HOLDINGS_ASOF_SQL = valuation_ctes() + """
SELECT g.owner_id, g.date, g.asset_id,
       round(coalesce(CAST((SELECT sum(CAST(l.quantity AS DECIMAL(28,8))) FROM ledger l
                            WHERE l.owner_id = g.owner_id AND l.asset_id = g.asset_id AND l.date <= g.date)
                           AS DOUBLE), 0) * 100, 0) / 100 AS quantity
FROM grid g
"""

EUR_PRICES_FX_FFILL_SQL = valuation_ctes() + """
, fxok AS (SELECT fx_ticker, date, rate FROM fx WHERE rate IS NOT NULL)
SELECT s.yahoo_ticker, s.yahoo_fx_ticker, cp.date,
       CASE WHEN s.yahoo_fx_ticker = 'EUREUR=X' THEN cp.close
            ELSE coalesce(cp.close / nullif((SELECT arg_max(f.rate, f.date) FROM fxok f
                                             WHERE f.fx_ticker = s.yahoo_fx_ticker AND f.date <= cp.date), 0), 0)
       END AS price_eur
FROM series s JOIN calp cp ON cp.yahoo_ticker = s.yahoo_ticker
"""

CHART_SERIES_SQL = f"""
WITH a AS ({ACTIVE_ASSETS_SQL}), b AS ({LATEST_BARS_SQL}),
r AS (SELECT * FROM b WHERE date >= DATE '2025-01-01' AND date < DATE '2026-07-01'
        AND ticker IN (SELECT yahoo_ticker FROM a)),
w AS (SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
             avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS a20,
             count(close) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS c20,
             avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) AS a50,
             count(close) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) AS c50,
             avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) AS a200,
             count(close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) AS c200
      FROM r),
s AS (SELECT ticker, date, 'Close' AS series, close AS value FROM w
      UNION ALL SELECT ticker, date, 'MA20', CASE WHEN rn >= 20 AND c20 = 20 THEN a20 END FROM w
      UNION ALL SELECT ticker, date, 'MA50', CASE WHEN rn >= 50 AND c50 = 50 THEN a50 END FROM w
      UNION ALL SELECT ticker, date, 'MA200', CASE WHEN rn >= 200 AND c200 = 200 THEN a200 END FROM w)
SELECT a.owner_id, a.asset_id, a.name, s.date, s.series, s.value FROM a JOIN s ON s.ticker = a.yahoo_ticker
"""

TIME_WEIGHTED_RETURNS_SQL = valuation_ctes() + _FIN + """
, steps AS (SELECT owner_id, date, total, lag(date) OVER (PARTITION BY owner_id ORDER BY date) AS prev_date,
                   lag(total) OVER (PARTITION BY owner_id ORDER BY date) AS prev_total FROM tot),
factors AS (SELECT s.owner_id,
                   (s.total - coalesce((SELECT sum(l.amount) FROM prow l WHERE l.owner_id = s.owner_id
                                        AND l.date > s.prev_date AND l.date <= s.date), 0)) / s.prev_total AS factor
            FROM steps s WHERE s.prev_date IS NOT NULL AND s.prev_total > 0),
owners AS (SELECT DISTINCT owner_id FROM tot)
SELECT o.owner_id, coalesce(product(f.factor), 1) - 1 AS twr, count(f.factor) AS days
FROM owners o LEFT JOIN factors f ON f.owner_id = o.owner_id GROUP BY o.owner_id
"""

# The report with true holdings and carried rates, up to its unrounded shares.
_ACCURATE = """
, fxok AS (SELECT fx_ticker, date, rate FROM fx WHERE rate IS NOT NULL),
market AS (SELECT s.yahoo_ticker, s.yahoo_fx_ticker, cp.date, cp.close,
                  CASE WHEN s.yahoo_fx_ticker = 'EUREUR=X' THEN 1
                       ELSE (SELECT arg_max(f.rate, f.date) FROM fxok f
                             WHERE f.fx_ticker = s.yahoo_fx_ticker AND f.date <= cp.date) END AS rate
           FROM series s JOIN calp cp ON cp.yahoo_ticker = s.yahoo_ticker),
g AS (SELECT c.date, p.owner_id, p.asset_id, p.name, p.yahoo_ticker, p.yahoo_fx_ticker,
             (p.owner_id, p.asset_id) IN (SELECT (owner_id, asset_id) FROM priced) AS is_priced
      FROM pairs p, cal c),
h AS (SELECT g.owner_id, g.date, g.asset_id, g.name, g.yahoo_fx_ticker, g.is_priced, e.close, e.rate,
             round(coalesce(CAST((SELECT sum(CAST(l.quantity AS DECIMAL(28,8))) FROM ledger l
                                  WHERE l.owner_id = g.owner_id AND l.asset_id = g.asset_id AND l.date <= g.date)
                                 AS DOUBLE), 0) * 100, 0) / 100 AS quantity,
             CASE WHEN g.is_priced THEN coalesce(e.close / nullif(e.rate, 0), 0)
                  ELSE (SELECT arg_max(l.price_eur, (l.date, l.txn_seq)) FROM ledger l
                        WHERE l.owner_id = g.owner_id AND l.asset_id = g.asset_id AND l.date <= g.date
                          AND l.price_eur IS NOT NULL) END AS price_eur
      FROM g LEFT JOIN market e ON e.yahoo_ticker = g.yahoo_ticker AND e.yahoo_fx_ticker = g.yahoo_fx_ticker
           AND e.date = g.date),
r AS (SELECT *, round(price_eur * quantity * 100, 0) / 100 AS value,
             round(coalesce(sum(CAST(price_eur * quantity AS DECIMAL(30,10))) OVER (PARTITION BY owner_id, date), 0)
                   * 100, 0) / 100 AS total
      FROM h)
"""

PORTFOLIO_REPORT_ACCURATE_SQL = valuation_ctes() + _ACCURATE + """
SELECT owner_id, date, asset_id, name, quantity, price_eur, value, CAST(total AS DOUBLE) AS total,
       CASE WHEN value IS NULL OR total = 0 THEN NULL
            ELSE round(value / CAST(total AS DOUBLE) * 100 * 100, 0) / 100 END AS proportion
FROM r
"""

PORTFOLIO_VALUE_AT_RISK_SQL = valuation_ctes() + _ACCURATE + """
, moves AS (SELECT owner_id, asset_id, date, price_eur,
                   lag(price_eur) OVER (PARTITION BY owner_id, asset_id ORDER BY date) AS before FROM r),
today AS (SELECT owner_id, asset_id, date, value, total FROM r WHERE date = (SELECT max(date) FROM cal)),
results AS (SELECT t.owner_id, m.date, sum(CASE WHEN t.value IS NULL OR coalesce(m.before, 0) = 0 OR coalesce(m.price_eur, 0) = 0
                                                THEN 0 ELSE t.value * (m.price_eur / m.before - 1) END) AS result
            FROM today t JOIN moves m USING (owner_id, asset_id) WHERE m.date > (SELECT min(date) FROM cal) GROUP BY ALL),
tail AS (SELECT owner_id, result FROM results
         QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY result)
                 <= (count(*) OVER (PARTITION BY owner_id) * 5 + 99) // 100)
SELECT t.owner_id, t.date, CAST(max(t.total) AS DOUBLE) AS value,
       (SELECT count(*) FROM results x WHERE x.owner_id = t.owner_id) AS scenarios,
       (SELECT -max(result) FROM tail x WHERE x.owner_id = t.owner_id) AS value_at_risk,
       (SELECT -avg(result) FROM tail x WHERE x.owner_id = t.owner_id) AS expected_shortfall
FROM today t GROUP BY t.owner_id, t.date
"""

# What owners really had and paid on each calendar date, sold positions included.
_EXPOSURE = valuation_ctes(universe="ever_held", early_close="carry") + _ACCURATE + """
, flows AS (SELECT l.owner_id, l.asset_id, l.amount, l.date AS day, (SELECT min(date) FROM cal c WHERE c.date >= l.date) AS date,
                   coalesce(substr(p.yahoo_fx_ticker, 4, 3), 'unknown') AS currency
            FROM prow l JOIN pairs p ON p.owner_id = l.owner_id AND p.asset_id = l.asset_id
            WHERE l.date >= (SELECT min(date) FROM cal) AND l.date <= (SELECT max(date) FROM cal)),
balances AS (SELECT owner_id, coalesce(sum(value) FILTER (WHERE date = (SELECT min(date) FROM cal)), 0) AS opening,
                    coalesce(sum(value) FILTER (WHERE date = (SELECT max(date) FROM cal)), 0) AS closing FROM r GROUP BY owner_id),
paid AS (SELECT * FROM flows WHERE day > (SELECT min(date) FROM cal))
"""

CURRENCY_EXPOSURE_SQL = _EXPOSURE + """
SELECT h.owner_id, h.date, h.currency, h.exposure, coalesce(
           (SELECT sum(f.amount) FROM flows f WHERE (f.owner_id, f.date, f.currency) = (h.owner_id, h.date, h.currency)), 0) AS cash_flow
FROM (SELECT owner_id, date, coalesce(substr(yahoo_fx_ticker, 4, 3), 'unknown') AS currency, coalesce(sum(value), 0) AS exposure
      FROM r GROUP BY ALL) h
"""

# The statement without its rate, which no SQL states.
PERFORMANCE_STATEMENT_SQL = _EXPOSURE + """
SELECT *, closing - opening - invested + withdrawn AS gain
FROM (SELECT b.owner_id, b.opening, b.closing, coalesce(sum(p.amount) FILTER (WHERE p.amount > 0), 0) AS invested,
             coalesce(-sum(p.amount) FILTER (WHERE p.amount < 0), 0) AS withdrawn,
             count(p.day) FILTER (WHERE p.amount IS NULL) AS missing_amounts
      FROM balances b LEFT JOIN paid p ON p.owner_id = b.owner_id GROUP BY ALL)
"""

INDEX_FUND_SQL = _EXPOSURE + """
, fund AS (SELECT date, nullif(max(price_eur), 0) AS p FROM r WHERE asset_id = 1001 AND is_priced GROUP BY date),
units AS (SELECT b.*, b.opening / (SELECT p FROM fund WHERE date = (SELECT min(date) FROM cal))
                      + coalesce((SELECT sum(f.amount / fund.p) FROM paid f JOIN fund ON fund.date = f.date
                                  WHERE f.owner_id = b.owner_id), 0) AS fund_units FROM balances b)
SELECT owner_id, opening, closing, fund_units, fund_units * p AS fund_value, closing - fund_units * p AS difference
FROM units LEFT JOIN (SELECT p FROM fund WHERE date = (SELECT max(date) FROM cal)) ON true
"""

VALUE_CHANGE_SQL = _EXPOSURE + """
, steps AS (SELECT owner_id, asset_id, date, quantity AS q, price_eur AS p, coalesce(quantity * price_eur, 0) AS v,
                   CASE WHEN is_priced THEN close ELSE price_eur END AS l, CASE WHEN is_priced THEN rate ELSE 1 END AS x,
                   lag(date) OVER w AS ds, lag(q) OVER w AS qs, lag(p) OVER w AS ps, lag(v) OVER w AS vs,
                   lag(l) OVER w AS ls, lag(x) OVER w AS xs
            FROM r WINDOW w AS (PARTITION BY owner_id, asset_id ORDER BY date)),
months AS (SELECT owner_id, asset_id, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(vs, date) AS opening,
                  coalesce(sum(qs * (l - ls) / xs) FILTER (WHERE p > 0 AND ps > 0), 0) AS price_effect,
                  coalesce(sum(qs * l * (1 / x - 1 / xs)) FILTER (WHERE p > 0 AND ps > 0), 0) AS currency_effect,
                  arg_max(v, date) AS closing
           FROM steps WHERE ds IS NOT NULL GROUP BY ALL)
SELECT *, closing - opening - price_effect - currency_effect AS trade_effect FROM months
"""

PORTFOLIO_TURNOVER_SQL = valuation_ctes(universe="ever_held") + _FIN + """
, flows AS (SELECT owner_id, CAST(year(date) AS INTEGER) AS year,
                   coalesce(sum(amount) FILTER (WHERE quantity > 0), 0) AS bought,
                   coalesce(-sum(amount) FILTER (WHERE quantity < 0), 0) AS sold
            FROM prow WHERE date >= DATE '2025-01-01' AND date < DATE '2026-07-01' AND amount IS NOT NULL
            GROUP BY 1, 2),
yearly AS (SELECT owner_id, CAST(year(date) AS INTEGER) AS year, avg(total) AS avg_total FROM tot GROUP BY 1, 2)
SELECT coalesce(f.owner_id, y.owner_id) AS owner_id, coalesce(f.year, y.year) AS year,
       coalesce(f.bought, 0) AS bought, coalesce(f.sold, 0) AS sold, y.avg_total,
       CASE WHEN y.avg_total <> 0 THEN least(coalesce(f.bought, 0), coalesce(f.sold, 0)) / y.avg_total END AS turnover
FROM flows f FULL OUTER JOIN yearly y ON y.owner_id = f.owner_id AND y.year = f.year
"""
