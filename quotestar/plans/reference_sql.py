"""Reference SQL (DuckDB dialect) stating what many jobs return, for tests to compare against.

Each statement reads the input tables as views named after them (``stock_data_lines``,
``index_data_lines``, ``quote_archive``, ``watchlist_members``, ``company_info``,
``indices_info``, ``listings``, ``corporate_actions``, ``trading_calendar``) and states a job's result directly, without the job's distributed plan: the
strict cast, the staging rules, the star in both load modes, audits and dashboard measures.
Shared steps are written once as common table expressions and composed below.

NaN is tested on the value's text (``CAST(x AS VARCHAR) ILIKE '%nan'``): DuckDB's ``isnan``
returns false for some NaN bit patterns that Parquet files carry, while Spark's ``isnan`` does not.
"""

from __future__ import annotations

RUN_DATE = "2020-01-05"
PRICES = ["open", "high", "low", "close", "adj_close"]


def _with(*ctes: str, select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


def _price(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"AND length(regexp_extract({c}, '^[+-]?([0-9]+)', 1)) <= 10 "
            f"THEN TRY_CAST({c} AS DECIMAL(20,10)) END")


_DATE = ("CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') "
         "THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END")
_VOLUME = ("CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\\.0+)?') "
           "THEN TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS BIGINT) END")
_TEXT = {"open": "o", "high": "h", "low": "l", "close": "c", "adj_close": "a"}

# Both line tables with their kind, each field's empty text as NULL.
LINES_CTE = """lines AS (
  SELECT 'stock' AS kind, * FROM stock_data_lines
  UNION ALL BY NAME
  SELECT 'index' AS kind, * FROM index_data_lines
)"""

TYPED_CTE = """txt AS (
  SELECT kind, file_name, watchlist_id, run_date, landed_at, line_no, symbol AS raw_symbol,
         NULLIF(symbol, '') AS s, NULLIF("date", '') AS d, NULLIF(open, '') AS o, NULLIF(high, '') AS h,
         NULLIF(low, '') AS l, NULLIF(close, '') AS c, NULLIF(adj_close, '') AS a, NULLIF(volume, '') AS v
  FROM lines
),
typed AS (
  SELECT kind, file_name, watchlist_id, run_date, landed_at, line_no, raw_symbol,
         CASE WHEN strlen(s) <= 10 THEN s END AS symbol,
         {date} AS trade_date,
         {prices},
         {volume} AS volume,
         NULLIF(concat_ws('; ',
           CASE WHEN strlen(s) > 10 THEN 'symbol over 10 bytes' END,
           CASE WHEN d IS NOT NULL AND ({date}) IS NULL THEN 'bad date' END,
           {price_checks},
           CASE WHEN v IS NOT NULL AND ({volume}) IS NULL THEN 'bad volume' END), '') AS reject_reason
  FROM txt
)""".format(
    date=_DATE,
    volume=_VOLUME,
    prices=",\n         ".join(f"{_price(t)} AS {p}" for p, t in _TEXT.items()),
    price_checks=",\n           ".join(
        f"CASE WHEN {t} IS NOT NULL AND ({_price(t)}) IS NULL THEN 'bad {p}' END" for p, t in _TEXT.items()),
)

# The landing in force per file, and its lines when every line of it is valid.
STAGED_CTE = """cur AS (
  SELECT * FROM typed QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
),
staged AS (
  SELECT * FROM cur WHERE file_name NOT IN (SELECT file_name FROM cur WHERE reject_reason IS NOT NULL)
)"""

# The append-mode date dimension over all staged bars.
DATES_CTE = """dates AS (
  SELECT CAST(row_number() OVER (ORDER BY calendar_date ASC NULLS LAST) AS INTEGER) AS date_key, calendar_date
  FROM (SELECT DISTINCT trade_date AS calendar_date FROM staged)
)"""

_BAR_ORDER = "run_date DESC, " + ", ".join(f"{c} ASC NULLS LAST" for c in PRICES + ["volume"])

# One version per (symbol, trade_date) of the staged bars: the incremental star's bars.
LATEST_BARS_CTE = f"""latest AS (
  SELECT kind, symbol, trade_date, run_date, open, high, low, close, adj_close, volume FROM staged
  WHERE trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, symbol, trade_date ORDER BY {_BAR_ORDER}) = 1
)"""

# Keys of the incremental date dimension: by the first run date that staged a date, then date.
INCREMENTAL_DATES_CTE = """idates AS (
  SELECT CAST(row_number() OVER (ORDER BY first_run ASC, calendar_date ASC NULLS LAST) AS INTEGER) AS date_key,
         calendar_date, CAST(day(calendar_date) AS INTEGER) AS day, CAST(month(calendar_date) AS INTEGER) AS month,
         CAST(quarter(calendar_date) AS INTEGER) AS quarter, CAST(year(calendar_date) AS INTEGER) AS year
  FROM (SELECT trade_date AS calendar_date, min(run_date) AS first_run FROM staged GROUP BY trade_date)
)"""

SERIES_CTE = """series AS (
  SELECT symbol AS stock_symbol, trade_date AS calendar_date, open AS open_price, close AS close_price,
         high AS high_price, low AS low_price, volume
  FROM latest WHERE kind = 'stock'
)"""

INDEX_SERIES_CTE = """iseries AS (
  SELECT symbol AS index_symbol, trade_date AS calendar_date, open AS open_price, close AS close_price,
         high AS high_price, low AS low_price, volume
  FROM latest WHERE kind = 'index'
)"""

RETURNS_CTE = """returns AS (
  SELECT stock_symbol, calendar_date, prev_date, close_price, prev_close,
         CASE WHEN prev_close <> 0 THEN CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END
           AS simple_return,
         CASE WHEN prev_close <> 0 AND CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE) > 0
              THEN ln(CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE)) END AS log_return
  FROM (SELECT *, lag(calendar_date) OVER w AS prev_date, lag(close_price) OVER w AS prev_close
        FROM series WINDOW w AS (PARTITION BY stock_symbol ORDER BY calendar_date))
  WHERE prev_date IS NOT NULL
)"""

# The company and index lookups resolved to one row per symbol over loaded run dates.
LOOKUPS_CTE = """loads AS (SELECT DISTINCT run_date FROM lines),
company AS (
  SELECT symbol AS stock_symbol, name AS company_name, industry, sector FROM company_info
  WHERE run_date IN (SELECT run_date FROM loads)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_date DESC, name ASC NULLS LAST,
                             sector ASC NULLS LAST, industry ASC NULLS LAST) = 1
),
idx AS (
  SELECT symbol AS index_symbol, name AS index_name, description FROM indices_info
  WHERE run_date IN (SELECT run_date FROM loads)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_date DESC, name ASC NULLS LAST,
                             description ASC NULLS LAST) = 1
)"""

_ARCHIVE_ORDER = "fetched_at DESC, " + ", ".join(f"{c} ASC NULLS LAST" for c in PRICES + ["volume"])

ARCHIVE_LATEST_CTE = f"""alatest AS (
  SELECT * FROM quote_archive
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {_ARCHIVE_ORDER}) = 1
)"""

MEMBERS_CTE = """members AS (
  SELECT watchlist_id, upper(trim(symbol)) AS symbol, kind, added_on, removed_on
  FROM watchlist_members WHERE kind IS NOT NULL
)"""

_STAGED = [LINES_CTE, TYPED_CTE, STAGED_CTE]
_FACT_MEASURES = "open AS open_price, close AS close_price, high AS high_price, low AS low_price, volume"


def _lt(a: str, b: str) -> str:
    """a < b, false when either side is NULL or NaN."""
    return f"coalesce({a} < {b} AND NOT (CAST({a} AS VARCHAR) ILIKE '%nan') AND NOT (CAST({b} AS VARCHAR) ILIKE '%nan'), false)"


CAST_BAR_LINES_SQL = _with(LINES_CTE, TYPED_CTE, select="""
SELECT kind, file_name, landed_at, line_no, symbol, trade_date, open, high, low, close, adj_close, volume,
       reject_reason IS NULL AS valid, reject_reason
FROM typed""")

CURRENT_LANDED_LINES_SQL = _with(LINES_CTE, select="""
SELECT * FROM lines QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)""")

STAGE_RUN_DATE_SQL = _with(*_STAGED, select=f"""
SELECT kind, file_name, line_no, symbol, trade_date, open, high, low, close, adj_close, volume
FROM staged WHERE run_date = DATE '{RUN_DATE}'""")

DISTINCT_TRADE_DATES_SQL = _with(*_STAGED, select="SELECT DISTINCT kind, trade_date FROM staged")

DATE_DIMENSION_SQL = _with(*_STAGED, DATES_CTE, select="""
SELECT date_key, calendar_date, CAST(day(calendar_date) AS INTEGER) AS day,
       CAST(month(calendar_date) AS INTEGER) AS month, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(year(calendar_date) AS INTEGER) AS year
FROM dates""")

STOCK_DIMENSION_SQL = """
SELECT DISTINCT symbol AS stock_symbol, name AS company_name, industry, sector FROM company_info"""

MARKET_INDEX_DIMENSION_SQL = """
SELECT DISTINCT symbol AS index_symbol, name AS index_name, description FROM indices_info"""

MARKET_INDEX_FACT_SQL = _with(*_STAGED, DATES_CTE, select=f"""
SELECT d.date_key, s.symbol AS index_symbol, {_FACT_MEASURES}
FROM staged s JOIN dates d ON s.trade_date = d.calendar_date WHERE s.kind = 'index'""")

POPULATE_STAR_APPEND_SQL = _with(*_STAGED, DATES_CTE, select=f"""
SELECT d.date_key, d.calendar_date, s.symbol AS stock_symbol, {_FACT_MEASURES}
FROM staged s JOIN dates d ON s.trade_date = d.calendar_date WHERE s.kind = 'stock'""")

UPSERT_STAR_INCREMENTAL_SQL = _with(*_STAGED, LATEST_BARS_CTE, INCREMENTAL_DATES_CTE, select=f"""
SELECT d.date_key, d.calendar_date, b.symbol AS stock_symbol, {_FACT_MEASURES}
FROM latest b JOIN idates d ON b.trade_date = d.calendar_date WHERE b.kind = 'stock'""")

BEFORE_DATES_CTE = f"""before AS (
  SELECT CAST(row_number() OVER (ORDER BY calendar_date ASC NULLS LAST) AS INTEGER) AS date_key, calendar_date
  FROM (SELECT DISTINCT trade_date AS calendar_date FROM staged WHERE run_date < DATE '{RUN_DATE}')
),
arriving AS (
  SELECT DISTINCT trade_date AS calendar_date FROM staged WHERE run_date = DATE '{RUN_DATE}'
  AND NOT EXISTS (SELECT 1 FROM before b WHERE b.calendar_date IS NOT DISTINCT FROM trade_date)
)"""

ASSIGN_DATE_KEYS_SQL = _with(*_STAGED, BEFORE_DATES_CTE, select="""
SELECT date_key, calendar_date FROM before
UNION ALL
SELECT CAST((SELECT coalesce(max(date_key), 0) FROM before)
            + row_number() OVER (ORDER BY calendar_date ASC NULLS LAST) AS INTEGER), calendar_date
FROM arriving""")

LATEST_COMPANY_PER_SYMBOL_SQL = """
SELECT symbol AS stock_symbol, name AS company_name, industry, sector, run_date FROM company_info
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_date DESC, name ASC NULLS LAST,
                           sector ASC NULLS LAST, industry ASC NULLS LAST) = 1"""

LATEST_BAR_PER_KEY_SQL = _with(*_STAGED, LATEST_BARS_CTE, select="""
SELECT symbol, trade_date, run_date, open, high, low, close, adj_close, volume FROM latest WHERE kind = 'stock'""")

UNLOADED_BARS_SQL = _with(*_STAGED, select=f"""
SELECT file_name, line_no, symbol, trade_date, close FROM staged s
WHERE kind = 'stock' AND run_date = DATE '{RUN_DATE}'
  AND NOT EXISTS (SELECT 1 FROM staged e WHERE e.kind = 'stock' AND e.run_date < DATE '{RUN_DATE}'
                  AND e.symbol IS NOT DISTINCT FROM s.symbol AND e.trade_date IS NOT DISTINCT FROM s.trade_date)""")

FACT_KEY_VIOLATIONS_SQL = _with(*_STAGED, DATES_CTE, select="""
SELECT CASE WHEN s.kind = 'stock' THEN 'stock' ELSE 'index' END AS fact, d.date_key, s.symbol,
       count(*) AS row_count
FROM staged s JOIN dates d ON s.trade_date = d.calendar_date
GROUP BY s.kind, d.date_key, s.symbol
HAVING count(*) > 1 OR d.date_key IS NULL OR s.symbol IS NULL""")

DIMENSION_KEY_VIOLATIONS_SQL = """
SELECT 'stock' AS dimension, symbol, count(*) AS row_count
FROM (SELECT DISTINCT symbol, name, industry, sector FROM company_info)
GROUP BY symbol HAVING count(*) > 1 OR symbol IS NULL
UNION ALL
SELECT 'index', symbol, count(*)
FROM (SELECT DISTINCT symbol, name, description FROM indices_info)
GROUP BY symbol HAVING count(*) > 1 OR symbol IS NULL"""

ORPHAN_FACT_SYMBOLS_SQL = _with(*_STAGED, DATES_CTE, select="""
SELECT CASE WHEN s.kind = 'stock' THEN 'stock' ELSE 'index' END AS fact, s.symbol, count(*) AS row_count
FROM staged s JOIN dates d ON s.trade_date = d.calendar_date
WHERE s.symbol IS NOT NULL
  AND ((s.kind = 'stock' AND s.symbol NOT IN (SELECT symbol FROM company_info))
    OR (s.kind = 'index' AND s.symbol NOT IN (SELECT symbol FROM indices_info)))
GROUP BY s.kind, s.symbol""")

STOCK_STAR_VIEW_SQL = _with(*_STAGED, LATEST_BARS_CTE, INCREMENTAL_DATES_CTE, LOOKUPS_CTE, select="""
SELECT d.calendar_date, d.year, d.quarter, d.month, d.day, b.symbol AS stock_symbol, c.company_name,
       c.industry, c.sector, b.open AS open_price, b.close AS close_price, b.high AS high_price,
       b.low AS low_price, b.volume
FROM latest b JOIN idates d ON b.trade_date = d.calendar_date
LEFT JOIN company c ON c.stock_symbol = b.symbol
WHERE b.kind = 'stock'""")

INDEX_STAR_VIEW_SQL = _with(*_STAGED, LATEST_BARS_CTE, INCREMENTAL_DATES_CTE, LOOKUPS_CTE, select="""
SELECT d.calendar_date, d.year, d.quarter, d.month, d.day, b.symbol AS index_symbol, i.index_name,
       i.description, b.open AS open_price, b.close AS close_price, b.high AS high_price,
       b.low AS low_price, b.volume
FROM latest b JOIN idates d ON b.trade_date = d.calendar_date
LEFT JOIN idx i ON i.index_symbol = b.symbol
WHERE b.kind = 'index'""")

LANDED_FILE_INVENTORY_SQL = _with(LINES_CTE, TYPED_CTE, select="""
SELECT file_name, landed_at, any_value(kind) AS kind, any_value(watchlist_id) AS watchlist_id,
       any_value(run_date) AS run_date, count(*) AS lines, count(DISTINCT raw_symbol) AS symbols,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid_lines,
       landed_at = max(landed_at) OVER (PARTITION BY file_name) AS is_current
FROM typed GROUP BY file_name, landed_at""")

REPEATED_BAR_LINES_SQL = _with(LINES_CTE, select="""
SELECT file_name, landed_at, symbol, "date", close, count(*) AS copies FROM lines
GROUP BY file_name, landed_at, symbol, "date", open, high, low, close, adj_close, volume
HAVING count(*) > 1""")

CONFLICTING_BAR_VERSIONS_SQL = _with(*_STAGED, select="""
SELECT symbol, trade_date, count(DISTINCT struct_pack(open, high, low, close, adj_close, volume)) AS versions,
       min(close) AS min_close, max(close) AS max_close
FROM staged WHERE kind = 'stock' AND trade_date IS NOT NULL
GROUP BY symbol, trade_date
HAVING count(DISTINCT struct_pack(open, high, low, close, adj_close, volume)) > 1""")

OHLC_SANITY_VIOLATIONS_SQL = f"""
SELECT symbol, trade_date, fetched_at, rule FROM (
  SELECT symbol, trade_date, fetched_at, unnest([
    CASE WHEN {" AND ".join(f"({p} IS NULL OR (CAST({p} AS VARCHAR) ILIKE '%nan'))" for p in PRICES)} THEN 'empty_bar' END,
    CASE WHEN {_lt("high", "low")} THEN 'high_below_low' END,
    CASE WHEN {_lt("open", "low")} OR {_lt("high", "open")} THEN 'open_outside_range' END,
    CASE WHEN {_lt("close", "low")} OR {_lt("high", "close")} THEN 'close_outside_range' END,
    CASE WHEN {" OR ".join(f"coalesce({p} <= 0 AND NOT (CAST({p} AS VARCHAR) ILIKE '%nan'), false)" for p in PRICES)}
         THEN 'nonpositive_price' END,
    CASE WHEN coalesce(volume = 0, false) THEN 'zero_volume' END]) AS rule
  FROM quote_archive)
WHERE rule IS NOT NULL"""

MISSING_TRADING_DAYS_SQL = """
WITH days AS (SELECT DISTINCT trade_date FROM quote_archive),
spans AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM quote_archive GROUP BY symbol)
SELECT s.symbol, d.trade_date FROM spans s JOIN days d ON d.trade_date > s.lo AND d.trade_date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM quote_archive q WHERE q.symbol = s.symbol AND q.trade_date = d.trade_date)"""

CLOSE_RUNS_CTE = """marked AS (
  SELECT symbol, trade_date, close,
         CASE WHEN coalesce(close = lag(close) OVER w AND NOT (CAST(close AS VARCHAR) ILIKE '%nan') AND NOT (CAST(lag(close) OVER w AS VARCHAR) ILIKE '%nan'), false)
              THEN 0 ELSE 1 END AS new_run
  FROM alatest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
)"""

STALE_CLOSE_RUNS_SQL = _with(ARCHIVE_LATEST_CTE, CLOSE_RUNS_CTE, select="""
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS bars,
       any_value(close) AS close
FROM runs GROUP BY symbol, run
HAVING count(*) >= 3 AND any_value(close) IS NOT NULL AND NOT (CAST(any_value(close) AS VARCHAR) ILIKE '%nan')""")

CURRENT_WATCHLISTS_SQL = """
SELECT watchlist_id, upper(trim(symbol)) AS symbol, kind, min(added_on) AS added_on
FROM watchlist_members WHERE kind IS NOT NULL
GROUP BY watchlist_id, upper(trim(symbol)), kind
HAVING count(removed_on) = 0"""

_WIDTH_CHECK = "NULLIF(concat_ws('; ', {parts}), '')"


def _widths(limits: dict[str, int]) -> str:
    parts = ", ".join(f"CASE WHEN strlen({c}) > {n} THEN '{c} over {n} bytes' END" for c, n in limits.items())
    return _WIDTH_CHECK.format(parts=parts)


_COMPANY_WIDTHS = _widths({"symbol": 10, "name": 255, "sector": 255, "industry": 255})
_INDEX_WIDTHS = _widths({"symbol": 10, "name": 255, "description": 255})
CHECK_LOOKUP_WIDTHS_SQL = f"""
SELECT 'company' AS lookup, run_date, symbol, name, {_COMPANY_WIDTHS} IS NOT NULL AS too_wide,
       {_COMPANY_WIDTHS} AS reject_reason FROM company_info
UNION ALL
SELECT 'index', run_date, symbol, name, {_INDEX_WIDTHS} IS NOT NULL, {_INDEX_WIDTHS} FROM indices_info"""

TRAILING_WINDOW_BARS_SQL = f"""
SELECT * FROM quote_archive
WHERE trade_date >= DATE '{RUN_DATE}' - INTERVAL 7 DAY AND trade_date < DATE '{RUN_DATE}'"""

WATCHLIST_BAR_SCAN_SQL = _with(MEMBERS_CTE, select="""
SELECT m.kind, q.* FROM quote_archive q JOIN (SELECT DISTINCT symbol, kind FROM members) m ON q.symbol = m.symbol""")

ARCHIVE_LATEST_BARS_SQL = _with(ARCHIVE_LATEST_CTE, select="SELECT * FROM alatest")

SYMBOL_COVERAGE_SQL = _with(ARCHIVE_LATEST_CTE, select="""
SELECT q.symbol, min(q.trade_date) AS first_date, max(q.trade_date) AS last_date,
       count(DISTINCT q.trade_date) AS bars, count(*) AS rows,
       coalesce(any_value(e.empty_bars), 0) AS empty_bars
FROM quote_archive q
LEFT JOIN (SELECT symbol, count(*) FILTER (WHERE close IS NULL OR (CAST(close AS VARCHAR) ILIKE '%nan')) AS empty_bars
           FROM alatest GROUP BY symbol) e USING (symbol)
GROUP BY q.symbol""")

WATCHLIST_SYMBOL_POPULARITY_SQL = _with(MEMBERS_CTE, select="""
SELECT symbol, kind, count(DISTINCT watchlist_id) AS watchlists,
       count(DISTINCT watchlist_id) / (SELECT CAST(count(DISTINCT watchlist_id) AS DOUBLE) FROM watchlist_members)
         AS share
FROM members GROUP BY symbol, kind""")

LOOKUP_CHANGE_HISTORY_SQL = """
WITH per_run AS (
  SELECT symbol, run_date, name, sector, industry FROM company_info
  QUALIFY row_number() OVER (PARTITION BY symbol, run_date
                             ORDER BY name ASC NULLS LAST, sector ASC NULLS LAST, industry ASC NULLS LAST) = 1
),
starts AS (
  SELECT * FROM per_run
  QUALIFY lag(struct_pack(name, sector, industry)) OVER (PARTITION BY symbol ORDER BY run_date)
          IS DISTINCT FROM struct_pack(name, sector, industry)
)
SELECT symbol, name, sector, industry, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY symbol ORDER BY run_date) AS valid_to
FROM starts"""

MISSED_RUN_WEEKS_SQL = """
WITH runs AS (SELECT DISTINCT watchlist_id, run_date FROM stock_data_lines),
spans AS (SELECT watchlist_id, min(run_date) AS lo, max(run_date) AS hi FROM runs GROUP BY watchlist_id),
weeks AS (
  SELECT watchlist_id, CAST(unnest(generate_series(lo + INTERVAL 7 DAY, hi - INTERVAL 7 DAY, INTERVAL 7 DAY)) AS DATE)
         AS run_date
  FROM spans WHERE hi - lo > 7
)
SELECT watchlist_id, run_date FROM weeks
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.watchlist_id = weeks.watchlist_id AND r.run_date = weeks.run_date)"""

ACTIVE_VISIBLE_CTE = f"""active AS (
  SELECT watchlist_id, symbol, kind FROM members GROUP BY watchlist_id, symbol, kind
  HAVING bool_or(added_on IS NULL OR added_on <= DATE '{RUN_DATE}')
     AND NOT bool_or(removed_on IS NOT NULL AND removed_on <= DATE '{RUN_DATE}')
),
visible AS (
  SELECT * FROM quote_archive
  WHERE fetched_at < TIMESTAMP '{RUN_DATE} 00:00:00'
    AND trade_date >= DATE '{RUN_DATE}' - INTERVAL 7 DAY AND trade_date < DATE '{RUN_DATE}'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {_ARCHIVE_ORDER}) = 1
)"""

EXTRACT_WEEK_BARS_SQL = _with(MEMBERS_CTE, ACTIVE_VISIBLE_CTE, select="""
SELECT a.watchlist_id, a.kind, a.symbol, v.trade_date, v.open, v.high, v.low, v.close, v.adj_close, v.volume
FROM active a JOIN visible v ON v.symbol = a.symbol""")

RATIO_CTE = """ratios AS (
  SELECT symbol, trade_date, adj_close / close AS ratio FROM alatest
  WHERE NOT (CAST(adj_close AS VARCHAR) ILIKE '%nan') AND NOT (CAST(close AS VARCHAR) ILIKE '%nan') AND close <> 0 AND NOT (CAST(adj_close / close AS VARCHAR) ILIKE '%nan')
),
paired AS (
  SELECT *, lag(ratio) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_ratio FROM ratios
)"""

ADJUSTMENT_FACTOR_CHANGES_SQL = _with(ARCHIVE_LATEST_CTE, RATIO_CTE, select="""
SELECT symbol, trade_date, prev_ratio, ratio,
       CASE WHEN ratio / prev_ratio >= 1.5 OR ratio / prev_ratio <= 1 / 1.5 THEN 'split' ELSE 'dividend' END AS event
FROM paired WHERE prev_ratio IS NOT NULL AND abs(ratio / prev_ratio - 1) > 0.001""")

_SERIES = [*_STAGED, LATEST_BARS_CTE, SERIES_CTE]
_RETURNS = [*_SERIES, RETURNS_CTE]

DAILY_RETURNS_SQL = _with(*_RETURNS, select="SELECT * FROM returns")

WEEKLY_BARS_SQL = _with(*_SERIES, select="""
SELECT stock_symbol, CAST(date_trunc('week', calendar_date) AS DATE) AS week_start,
       list(open_price ORDER BY calendar_date)[1] AS open_price,
       list(close_price ORDER BY calendar_date)[-1] AS close_price,
       max(high_price) AS high_price, min(low_price) AS low_price, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS bars
FROM series GROUP BY stock_symbol, week_start""")

MONTHLY_INDEX_BARS_SQL = _with(*_STAGED, LATEST_BARS_CTE, INDEX_SERIES_CTE, select="""
SELECT index_symbol, CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month,
       list(open_price ORDER BY calendar_date)[1] AS open_price,
       list(close_price ORDER BY calendar_date)[-1] AS close_price,
       max(high_price) AS high_price, min(low_price) AS low_price, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS bars
FROM iseries GROUP BY index_symbol, year, month""")

MOVING_AVERAGE_CLOSE_SQL = _with(*_SERIES, select="""
SELECT stock_symbol, calendar_date, close_price,
       CASE WHEN count(*) OVER w >= 20 THEN avg(CAST(close_price AS DOUBLE)) OVER w END AS sma_20
FROM series
WINDOW w AS (PARTITION BY stock_symbol ORDER BY calendar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)""")

ROLLING_VOLATILITY_SQL = _with(*_RETURNS, select="""
SELECT s.stock_symbol, s.calendar_date,
       CASE WHEN count(*) OVER w >= 20 AND count(r.log_return) OVER w >= 2
            THEN stddev_samp(r.log_return) OVER w * sqrt(252) END AS vol_20
FROM series s LEFT JOIN returns r
  ON s.stock_symbol IS NOT DISTINCT FROM r.stock_symbol AND s.calendar_date = r.calendar_date
WINDOW w AS (PARTITION BY s.stock_symbol ORDER BY s.calendar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)""")

SECTOR_DAILY_VOLUME_SQL = _with(*_SERIES, LOOKUPS_CTE, select="""
SELECT c.sector, s.calendar_date, CAST(sum(s.volume) AS BIGINT) AS volume, count(*) AS stocks
FROM series s LEFT JOIN company c USING (stock_symbol)
GROUP BY c.sector, s.calendar_date""")

SECTOR_EQUAL_WEIGHT_RETURN_SQL = _with(*_RETURNS, LOOKUPS_CTE, select="""
SELECT c.sector, r.calendar_date, avg(r.simple_return) AS mean_return, count(*) AS stocks
FROM returns r LEFT JOIN company c USING (stock_symbol)
WHERE r.simple_return IS NOT NULL
GROUP BY c.sector, r.calendar_date""")

TOP_MOVERS_PER_DAY_SQL = _with(*_RETURNS, select="""
SELECT calendar_date, rank, stock_symbol, simple_return FROM (
  SELECT calendar_date, stock_symbol, simple_return,
         CAST(row_number() OVER (PARTITION BY calendar_date
                                 ORDER BY abs(simple_return) DESC, stock_symbol ASC NULLS LAST) AS INTEGER) AS rank
  FROM returns WHERE simple_return IS NOT NULL)
WHERE rank <= 5""")

WEEKLY_VWAP_PROXY_SQL = _with(*_SERIES, select="""
SELECT stock_symbol, CAST(date_trunc('week', calendar_date) AS DATE) AS week_start,
       CASE WHEN sum(volume) <> 0 THEN sum(CAST(close_price AS DOUBLE) * volume) / sum(volume) END AS vwap,
       CAST(sum(volume) AS BIGINT) AS volume
FROM series WHERE close_price IS NOT NULL AND volume IS NOT NULL
GROUP BY stock_symbol, week_start""")

OPENING_GAPS_SQL = _with(*_SERIES, select="""
SELECT stock_symbol, calendar_date, prev_close, open_price, gap,
       CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS direction
FROM (SELECT *, CASE WHEN prev_close <> 0 THEN CAST(open_price AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS gap
      FROM (SELECT *, lag(close_price) OVER (PARTITION BY stock_symbol ORDER BY calendar_date) AS prev_close
            FROM series))
WHERE abs(gap) > 0.05""")

ROLLING_52_WEEK_RANGE_SQL = _with(*_SERIES, select="""
SELECT stock_symbol, calendar_date,
       max(high_price) OVER (PARTITION BY stock_symbol ORDER BY calendar_date
                             RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW) AS high_52w,
       min(low_price) OVER (PARTITION BY stock_symbol ORDER BY calendar_date
                            RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW) AS low_52w,
       coalesce(high_price IS NOT NULL AND (
         max(high_price) OVER (PARTITION BY stock_symbol ORDER BY calendar_date
                               RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) IS NULL
         OR high_price > max(high_price) OVER (PARTITION BY stock_symbol ORDER BY calendar_date
                               RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)), false)
         AS new_high
FROM series""")

ADVANCE_DECLINE_SQL = _with(*_RETURNS, select="""
SELECT calendar_date, advancers, decliners, unchanged,
       CAST(sum(advancers - decliners) OVER (ORDER BY calendar_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS ad_line
FROM (SELECT calendar_date, count(*) FILTER (WHERE simple_return > 0) AS advancers,
             count(*) FILTER (WHERE simple_return < 0) AS decliners,
             count(*) FILTER (WHERE simple_return = 0) AS unchanged
      FROM returns WHERE simple_return IS NOT NULL GROUP BY calendar_date)""")


def _text(side: str) -> str:
    fields = ["symbol", '"date"', *PRICES, "volume"]
    return " || ',' || ".join(f"coalesce({side}.{name}, '')" for name in fields)


_BAD_FIELDS = ", ".join(f"CASE WHEN contains(reject_reason, '{reason}') THEN '{field}' END" for field, reason in
                        [("symbol", "symbol over"), ("date", "bad date"), *((p, f"bad {p}") for p in PRICES),
                         ("volume", "bad volume")])

QUARANTINED_LANDINGS_SQL = _with(LINES_CTE, TYPED_CTE, select=f"""
SELECT t.file_name, t.landed_at, t.line_no, t.kind, t.watchlist_id, t.run_date,
       t.landed_at = (SELECT max(landed_at) FROM lines x WHERE x.file_name = t.file_name) AS is_current,
       concat_ws(',', {_BAD_FIELDS}) AS bad_fields, {_text("l")} AS line_text, reject_reason
FROM typed t JOIN (SELECT DISTINCT * FROM lines) l USING (file_name, landed_at, line_no)
WHERE reject_reason IS NOT NULL""")

LOAD_RECONCILIATION_SQL = _with(*_STAGED, LATEST_BARS_CTE, select="""
SELECT kind, run_date, landed, landed - current AS replaced, current - staged AS rejected, undated, in_fact,
       staged - undated - in_fact AS absorbed
FROM (SELECT kind, run_date, count(*) AS landed FROM typed GROUP BY ALL)
LEFT JOIN (SELECT kind, run_date, count(*) AS current FROM cur GROUP BY ALL) USING (kind, run_date)
LEFT JOIN (SELECT k.kind, k.run_date, count(s.file_name) AS staged,
                  count(*) FILTER (WHERE s.file_name IS NOT NULL AND s.trade_date IS NULL) AS undated
           FROM (SELECT DISTINCT kind, run_date FROM typed) k LEFT JOIN staged s USING (kind, run_date)
           GROUP BY ALL) USING (kind, run_date)
LEFT JOIN (SELECT k.kind, k.run_date, count(b.kind) AS in_fact
           FROM (SELECT DISTINCT kind, run_date FROM typed) k LEFT JOIN latest b USING (kind, run_date)
           GROUP BY ALL) USING (kind, run_date)""")

WATCHLIST_VALUE_AT_RISK_SQL = _with(*_RETURNS, """held AS (
  SELECT m.watchlist_id, r.* FROM returns r JOIN (
    SELECT watchlist_id, upper(trim(symbol)) AS stock_symbol FROM watchlist_members WHERE kind = 'stock'
    GROUP BY ALL HAVING count(removed_on) = 0) m USING (stock_symbol)
  WHERE simple_return IS NOT NULL
),
daily AS (
  SELECT watchlist_id, calendar_date, avg(simple_return) AS r FROM held GROUP BY ALL
),
sorted AS (
  SELECT watchlist_id, list(r ORDER BY r) AS rs, stddev_samp(r) AS volatility FROM daily GROUP BY ALL
)""", select="""
SELECT watchlist_id, (SELECT count(DISTINCT stock_symbol) FROM held h WHERE h.watchlist_id = s.watchlist_id),
       len(rs), volatility, rs[(len(rs) + 19) // 20], list_avg(rs[1:(len(rs) + 19) // 20])
FROM sorted s""")

RETRIED_LANDING_DIFFS_SQL = _with(LINES_CTE, f"""ranked AS (
  SELECT DISTINCT *, dense_rank() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS landing FROM lines
),
a AS (SELECT * FROM ranked WHERE landing = 1 AND file_name IN (SELECT file_name FROM ranked WHERE landing = 2)),
b AS (SELECT * FROM ranked WHERE landing = 2)""", select=f"""
SELECT file_name, line_no, CASE WHEN b.landing = 2 THEN {_text("b")} END AS before_text,
       CASE WHEN a.landing = 1 THEN {_text("a")} END AS after_text
FROM a FULL JOIN b USING (file_name, line_no)
WHERE a.landing IS NULL OR b.landing IS NULL
   OR (a.symbol, a."date", a.open, a.high, a.low, a.close, a.adj_close, a.volume)
      IS DISTINCT FROM (b.symbol, b."date", b.open, b.high, b.low, b.close, b.adj_close, b.volume)""")

WATCHLIST_COVERAGE_GAPS_SQL = _with(MEMBERS_CTE, """landed AS (
  SELECT * FROM stock_data_lines QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
),
files AS (SELECT DISTINCT file_name, watchlist_id, run_date FROM landed)""", select="""
SELECT f.watchlist_id, f.run_date, m.symbol
FROM files f JOIN members m ON m.watchlist_id = f.watchlist_id AND m.kind = 'stock'
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.file_name = f.file_name AND upper(trim(l.symbol)) = m.symbol)
GROUP BY f.file_name, f.watchlist_id, f.run_date, m.symbol
HAVING bool_or(m.added_on IS NULL OR m.added_on <= f.run_date)
   AND NOT bool_or(m.removed_on IS NOT NULL AND m.removed_on <= f.run_date)""")

WATCHLIST_WEEKLY_PERFORMANCE_SQL = _with(LINES_CTE, TYPED_CTE, STAGED_CTE, """closes AS (
  SELECT file_name, watchlist_id, run_date, upper(trim(symbol)) AS symbol, trade_date, min(close) AS close
  FROM cur WHERE kind = 'stock' AND reject_reason IS NULL AND symbol IS NOT NULL AND trade_date IS NOT NULL
    AND close IS NOT NULL
  GROUP BY ALL
),
weeks AS (
  SELECT file_name, watchlist_id, run_date, symbol, CAST(arg_min(close, trade_date) AS DOUBLE) AS first_close,
         CAST(arg_max(close, trade_date) AS DOUBLE) AS last_close
  FROM closes GROUP BY ALL HAVING count(*) > 1
)""", select="""
SELECT watchlist_id, run_date, count(*) AS symbols, avg(last_close / first_close - 1) AS mean_return
FROM weeks WHERE first_close <> 0 GROUP BY file_name, watchlist_id, run_date""")

SEED_LOOKUP_FILES_SQL = """
SELECT 'company' AS lookup, symbol, name, sector, industry, NULL AS description FROM company_info
WHERE run_date = (SELECT min(run_date) FROM company_info)
UNION ALL
SELECT 'index', symbol, name, NULL, NULL, description FROM indices_info
WHERE run_date = (SELECT min(run_date) FROM indices_info)"""


def _view_ctes(name: str, last: str) -> str:
    """The stock view once the run dates up to ``last`` are loaded."""
    return f"""{name}_bars AS (
  SELECT * FROM staged WHERE kind = 'stock' AND trade_date IS NOT NULL AND run_date <= DATE '{last}'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {_BAR_ORDER}) = 1
),
{name}_company AS (
  SELECT * FROM company_info WHERE run_date <= DATE '{last}' AND run_date IN (SELECT run_date FROM lines)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_date DESC, name ASC NULLS LAST,
                             sector ASC NULLS LAST, industry ASC NULLS LAST) = 1
),
{name} AS (
  SELECT b.symbol, b.trade_date, struct_pack(c.name, c.sector, c.industry, open, close, high, low, volume) AS row_values
  FROM {name}_bars b LEFT JOIN {name}_company c ON b.symbol = c.symbol
)"""


REFRESH_STAR_VIEW_SQL = _with(*_STAGED, _view_ctes("before", "2019-06-30"), _view_ctes("after", RUN_DATE), """counts AS (
  SELECT CAST(year(a.trade_date) AS INTEGER) AS year, CAST(month(a.trade_date) AS INTEGER) AS month, count(*) AS view_rows,
         count(*) FILTER (WHERE b.trade_date IS NULL) AS added_rows,
         count(*) FILTER (WHERE b.trade_date IS NOT NULL AND a.row_values IS DISTINCT FROM b.row_values) AS changed_rows
  FROM after a LEFT JOIN before b ON a.trade_date = b.trade_date AND a.symbol IS NOT DISTINCT FROM b.symbol
  GROUP BY ALL
)""", select="SELECT *, added_rows + changed_rows > 0 AS rewritten FROM counts")

# Every audit of a declared key made anew over all rows up to each run date.
LOAD_AUDIT_LOG_SQL = _with(*_STAGED, """days AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous FROM (
    SELECT run_date FROM lines UNION SELECT run_date FROM company_info UNION SELECT run_date FROM indices_info)
),
dated AS (SELECT kind, trade_date, symbol, run_date, count(*) AS n FROM staged WHERE trade_date IS NOT NULL GROUP BY ALL),
described AS (
  SELECT 'stock' AS kind, symbol, run_date, struct_pack(a := name, b := sector, c := industry) AS description FROM company_info
  UNION ALL
  SELECT 'index', symbol, run_date, struct_pack(a := name, b := description, c := NULL) FROM indices_info
),
violated AS (
  SELECT d.run_date, kind || '_fact_key' AS audit, coalesce(symbol, '-') || ' ' || trade_date AS item
  FROM days d JOIN dated s ON s.run_date <= d.run_date
  GROUP BY d.run_date, kind, symbol, trade_date HAVING sum(n) > 1 OR symbol IS NULL
  UNION ALL
  SELECT DISTINCT d.run_date, kind || '_orphan', symbol FROM days d JOIN dated s ON s.run_date <= d.run_date
  WHERE symbol IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM described c WHERE c.kind = s.kind AND c.symbol = s.symbol AND c.run_date <= d.run_date)
  UNION ALL
  SELECT d.run_date, kind || '_dimension_key', symbol FROM days d JOIN described c ON c.run_date <= d.run_date
  GROUP BY d.run_date, kind, symbol HAVING count(DISTINCT description) > 1
),
audits AS (
  SELECT kind || audit AS audit FROM (SELECT unnest(['stock', 'index']) AS kind),
         (SELECT unnest(['_fact_key', '_orphan', '_dimension_key']) AS audit)
),
compared AS (  -- each violation at a run date and at the one before it
  SELECT d.run_date, audit, item, true AS now, false AS earlier FROM days d JOIN violated v USING (run_date)
  UNION ALL
  SELECT d.run_date, audit, item, false, true FROM days d JOIN violated v ON v.run_date = d.previous
),
items AS (SELECT run_date, audit, item, bool_or(now) AS now, bool_or(earlier) AS earlier FROM compared GROUP BY ALL)""", select="""
SELECT a.audit, d.run_date, count(*) FILTER (WHERE now) AS violations,
       count(*) FILTER (WHERE now AND NOT earlier) AS new_violations, count(*) FILTER (WHERE earlier AND NOT now) AS mended
FROM audits a CROSS JOIN days d LEFT JOIN items i ON i.audit = a.audit AND i.run_date = d.run_date GROUP BY ALL""")

STOCK_BENCHMARK_INDEX_SQL = _with(*_RETURNS, """index_returns AS (
  SELECT symbol AS index_symbol, trade_date AS calendar_date,
         CAST(close AS DOUBLE) / CAST(nullif(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) AS DOUBLE) - 1 AS ri
  FROM latest WHERE kind = 'index'
),
fits AS (
  SELECT stock_symbol, index_symbol, count(*) AS pairs,
         CASE WHEN min(ri) < max(ri) AND min(simple_return) < max(simple_return) THEN corr(simple_return, ri) END AS correlation,
         CASE WHEN min(ri) < max(ri) THEN covar_samp(simple_return, ri) / var_samp(ri) END AS beta
  FROM returns JOIN index_returns USING (calendar_date)
  WHERE simple_return IS NOT NULL AND ri IS NOT NULL AND stock_symbol IS NOT NULL AND index_symbol IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 30
)""", select="""
SELECT stock_symbol, index_symbol, pairs, correlation, beta, count(*) OVER (PARTITION BY stock_symbol) AS candidates
FROM fits WHERE correlation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY correlation DESC, index_symbol DESC) = 1""")


LOOKUP_HISTORY_CTE = f"history AS ({LOOKUP_CHANGE_HISTORY_SQL})"

ADJUSTED_PRICE_HISTORY_SQL = _with(*_SERIES, """actions AS (
  SELECT upper(trim(symbol)) AS symbol, kind, ex_date, value FROM corporate_actions
  WHERE kind IN ('dividend', 'split') AND ex_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), kind, ex_date
                             ORDER BY announced_at DESC NULLS LAST, action_id DESC) = 1
),
effects AS (
  SELECT symbol, kind, ex_date, CASE WHEN kind = 'split' THEN 1 / value ELSE 1 - value / (
    SELECT CAST(arg_max(close_price, calendar_date) AS DOUBLE) FROM series s
    WHERE s.stock_symbol = a.symbol AND s.calendar_date < a.ex_date AND s.close_price > 0) END AS effect
  FROM actions a
  WHERE value > 0 AND isfinite(value) AND ex_date <= (SELECT max(calendar_date) FROM series s WHERE s.stock_symbol = a.symbol)
),
factors AS (
  SELECT s.stock_symbol, s.calendar_date, coalesce(product(e.effect), 1) AS factor,
         coalesce(product(e.effect) FILTER (WHERE e.kind = 'split'), 1) AS split_factor
  FROM series s LEFT JOIN effects e ON e.symbol = s.stock_symbol AND e.ex_date > s.calendar_date AND e.effect > 0
  WHERE s.stock_symbol IS NOT NULL GROUP BY s.stock_symbol, s.calendar_date
)""", select="""
SELECT stock_symbol, calendar_date, close_price, factor, CAST(open_price AS DOUBLE) * factor AS adj_open,
       CAST(high_price AS DOUBLE) * factor AS adj_high, CAST(low_price AS DOUBLE) * factor AS adj_low,
       CAST(close_price AS DOUBLE) * factor AS adj_close, volume / split_factor AS adj_volume
FROM series JOIN factors USING (stock_symbol, calendar_date)""")

DASHBOARD_CUBE_SQL = _with(*_RETURNS, LOOKUP_HISTORY_CTE, """placed AS (
  SELECT year(s.calendar_date) AS year, quarter(s.calendar_date) AS quarter, month(s.calendar_date) AS month,
         h.sector, h.industry, s.stock_symbol, s.volume, CAST(s.close_price AS DOUBLE) * s.volume AS traded, r.simple_return
  FROM series s
  LEFT JOIN history h ON h.symbol = s.stock_symbol AND h.valid_from <= s.calendar_date
                     AND (h.valid_to IS NULL OR s.calendar_date < h.valid_to)
  LEFT JOIN returns r ON r.stock_symbol IS NOT DISTINCT FROM s.stock_symbol AND r.calendar_date = s.calendar_date
)""", select="""
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(quarter) = 0 THEN 'quarter'
            WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS time_level, year, quarter, month,
       CASE WHEN grouping(industry) = 0 THEN 'industry' WHEN grouping(sector) = 0 THEN 'sector' ELSE 'all' END AS group_level,
       sector, industry, count(DISTINCT stock_symbol) AS stocks, count(*) AS bars, CAST(sum(volume) AS BIGINT) AS volume,
       sum(traded) AS traded_value, avg(simple_return) AS mean_return
FROM placed GROUP BY ROLLUP (year, quarter, month), ROLLUP (sector, industry)""")

PLAN_REFETCH_SQL = _with(ARCHIVE_LATEST_CTE, """expected AS (
  SELECT DISTINCT upper(trim(l.symbol)) AS symbol, c.day FROM listings l JOIN trading_calendar c
  ON c.is_open AND l.listed_on <= c.day AND (l.delisted_on IS NULL OR c.day < l.delisted_on)
),
states AS (
  SELECT e.symbol, e.day, b.symbol IS NULL AS absent,
         b.symbol IS NULL OR b.close IS NULL OR CAST(b.close AS VARCHAR) ILIKE '%nan' AS missing
  FROM expected e LEFT JOIN alatest b ON b.symbol = e.symbol AND b.trade_date = e.day
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT missing) OVER (PARTITION BY symbol ORDER BY day) AS closes_before FROM states
)""", select="""
SELECT symbol, min(day) AS start_date, max(day) + 1 AS end_date, count(*) AS missing_days,
       count(*) FILTER (WHERE NOT absent) AS empty_days
FROM numbered WHERE missing GROUP BY symbol, closes_before""")

WATCHLIST_BACKTEST_SQL = _with(MEMBERS_CTE, ARCHIVE_LATEST_CTE, """usable AS (
  SELECT symbol, trade_date, adj_close FROM alatest
  WHERE adj_close > 0 AND isfinite(adj_close) AND NOT CAST(adj_close AS VARCHAR) ILIKE '%nan'
),
days AS (
  SELECT day, lead(day) OVER (ORDER BY day) AS next_day
  FROM (SELECT min(trade_date) AS day FROM usable GROUP BY date_trunc('month', trade_date))
),
active AS (
  SELECT watchlist_id, symbol, day, next_day FROM members CROSS JOIN days WHERE kind = 'stock'
  GROUP BY watchlist_id, symbol, day, next_day
  HAVING bool_or(added_on IS NULL OR added_on <= day) AND NOT bool_or(removed_on IS NOT NULL AND removed_on <= day)
),
parts AS (
  SELECT a.watchlist_id, a.day, a.next_day, a.symbol, u.adj_close AS bought FROM active a
  JOIN usable u ON u.symbol = a.symbol AND u.trade_date = a.day
),
held AS (
  SELECT p.watchlist_id, p.day, count(*) AS holdings, avg(u.adj_close / p.bought) AS growth
  FROM parts p ASOF LEFT JOIN usable u ON u.symbol = p.symbol AND coalesce(p.next_day, p.day) >= u.trade_date
  GROUP BY p.watchlist_id, p.day
),
line AS (
  SELECT f.watchlist_id, d.day, coalesce(h.holdings, 0) AS holdings, coalesce(h.growth, 1) AS growth
  FROM (SELECT watchlist_id, min(day) AS first_day FROM held GROUP BY watchlist_id) f
  JOIN days d ON d.day >= f.first_day LEFT JOIN held h ON h.watchlist_id = f.watchlist_id AND h.day = d.day
)""", select="""
SELECT watchlist_id, day AS rebalanced_on, holdings,
       100 * coalesce(product(growth) OVER (PARTITION BY watchlist_id ORDER BY day
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS value,
       lag(growth) OVER (PARTITION BY watchlist_id ORDER BY day) - 1 AS month_return
FROM line""")


def reference_sql() -> dict[str, str]:
    """Every statement above by the name of the job it states."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
