"""quotestar: a Spark-native warehouse for daily market price bars.

The library selects stock and index bars by watchlist and date window, lands them as dated CSV
files, loads them strictly into staging, and builds a star schema (date, stock and index
dimensions; stock and index price facts) with audits, dashboard views, analytics and streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
