"""Schemas, widths and column orders of every table the warehouse reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 10)
PRICE_SQL = "decimal(20,10)"

# The eight bar fields of a landed file, in file order, and the file's header line.
BAR_FIELDS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]
CSV_HEADER = ["Symbol", "Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]

# Every field of a landed bar file is read as text and bound by position.
BAR_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in BAR_FIELDS])

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("watchlist_id", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
    + list(BAR_TEXT_SCHEMA.fields)
)

# Typed bar columns after the strict cast.
TYPED_BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]

# Lookup files: column order of the staging tables (symbol, then the descriptive text).
COMPANY_COLUMNS = ["symbol", "name", "sector", "industry"]
INDEX_COLUMNS = ["symbol", "name", "description"]

# Byte limits of the dimension columns (VARCHAR(n) counts bytes).
DIMENSION_WIDTHS = {"symbol": 10, "name": 255, "sector": 255, "industry": 255, "description": 255}
BAR_SYMBOL_WIDTH = 10

# Published column orders of the star tables.
DATE_DIMENSION_COLUMNS = ["date_key", "calendar_date", "day", "month", "quarter", "year"]
FACT_MEASURES = ["open_price", "close_price", "high_price", "low_price", "volume"]


def symbol_column(kind: str) -> str:
    if kind == "stock":
        return "stock_symbol"
    if kind == "index":
        return "index_symbol"
    raise ValueError(f"kind must be 'stock' or 'index', not {kind!r}")


STAR_DDL = {
    "date_dimension": "date_key INT, calendar_date DATE, day INT, month INT, quarter INT, year INT",
    "stock_dimension": "stock_symbol STRING, company_name STRING, industry STRING, sector STRING",
    "market_index_dimension": "index_symbol STRING, index_name STRING, description STRING",
    "stock_price_fact": (
        "date_key INT, stock_symbol STRING, open_price DECIMAL(20,10), close_price DECIMAL(20,10), "
        "high_price DECIMAL(20,10), low_price DECIMAL(20,10), volume BIGINT"
    ),
    "market_index_fact": (
        "date_key INT, index_symbol STRING, open_price DECIMAL(20,10), close_price DECIMAL(20,10), "
        "high_price DECIMAL(20,10), low_price DECIMAL(20,10), volume BIGINT"
    ),
}

STAGING_DDL = {
    "company_info_staging": "symbol STRING, name STRING, sector STRING, industry STRING, run_date DATE",
    "indices_info_staging": "symbol STRING, name STRING, description STRING, run_date DATE",
    "stock_data_staging": (
        "file_name STRING, landed_at TIMESTAMP_NTZ, line_no INT, symbol STRING, trade_date DATE, "
        "open DECIMAL(20,10), high DECIMAL(20,10), low DECIMAL(20,10), close DECIMAL(20,10), "
        "adj_close DECIMAL(20,10), volume BIGINT, run_date DATE"
    ),
    "index_data_staging": (
        "file_name STRING, landed_at TIMESTAMP_NTZ, line_no INT, symbol STRING, trade_date DATE, "
        "open DECIMAL(20,10), high DECIMAL(20,10), low DECIMAL(20,10), close DECIMAL(20,10), "
        "adj_close DECIMAL(20,10), volume BIGINT, run_date DATE"
    ),
}
