"""The warehouse: staging batches with commit markers, the star schema, and its two load modes.

Layout under ``root`` (any Hadoop file system URI)::

    staging/bars/route=<table>/trade_month=<yyyyMM>/batch=<token>/
                                                   the two bar staging tables and the quarantine
                                                   (rejected landings' bad lines and reasons),
                                                   written together in one pass over the lines
    staging/<lookup table>/batch=<token>/          the two lookup staging tables
    staging/_batches/                              commit markers: the batch token in force for a run
                                                   date, and the trade months that it has bars of
    <database>/<table>/                            the five star tables (plus load lineage)

A batch becomes visible only when its marker is written, last; a rerun of R writes a new token
and then replaces R's marker, so readers switch from the old batch to the new one at once.

A load reads only what it changes: the markers name the months that a run date's bars fall in, and
months are folders, so neither older months' files nor their folders are looked at.

Two transform modes:

* ``append`` (:meth:`Warehouse.populate_star_append`) repeats the classic script: every run
  inserts the distinct dates again with new keys, both dimensions again, and joins every staged
  bar to every date row of its date, so repeats compound.
* ``incremental`` (:meth:`Warehouse.upsert_star`) holds the declared keys: date keys are given
  once and never change; bars and lookups resolve to one version per key (see
  :mod:`quotestar.operators.incremental`); only fact partitions (trade months) that a load
  touches are rewritten, so repeating a load changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.functions.calendar import calendar_parts
from quotestar.functions.ordering import pick_first
from quotestar.operators import incremental as inc
from quotestar.operators import star
from quotestar.operators.landing import route_lines
from quotestar.schemas import (
    DATE_DIMENSION_COLUMNS,
    FACT_MEASURES,
    STAGING_DDL,
    STAR_DDL,
    TYPED_BAR_COLUMNS,
    symbol_column,
)
from quotestar.session import path_exists

BAR_STAGING = {"stock": "stock_data_staging", "index": "index_data_staging"}
# Tables written by one routed write of the landed lines (route value -> table).
ROUTES = {**BAR_STAGING, "quarantine": "quarantine"}
LOOKUP_STAGING = {"company": "company_info_staging", "index": "indices_info_staging"}
# ``has_lines``: whether bar files landed on the run date, or lookup files only. ``months``: the trade
# months of its staged bars, undated ones aside.
MARKER_DDL = "run_date DATE, batch STRING, committed_at TIMESTAMP, has_lines BOOLEAN, months ARRAY<INT>"
UNDATED = 0  # stands for the month of bars without a date
FACTS = {"stock": "stock_price_fact", "index": "market_index_fact"}
STAGED_BAR_COLUMNS = ["file_name", "landed_at", "line_no", *TYPED_BAR_COLUMNS]
# Incremental facts also keep the bar's date, the run date it came from and its adjusted close,
# partitioned by trade month (yyyyMM) so a load rewrites only the months it touches.
FACT_STORE_DDL = {
    kind: STAR_DDL[table] + ", calendar_date DATE, loaded_run_date DATE, adj_close DECIMAL(20,10), trade_month INT"
    for kind, table in FACTS.items()
}
# Rows of a fact in one file: some 100 MB of Parquet.
ROWS_PER_FILE = 4_000_000
# Rows of a fact that one task sorts and writes to the folders of their months.
ROWS_PER_TASK = 250_000


class Warehouse:
    """A staging area and a star schema under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str = "transformed"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # ------------------------------------------------------------------ paths and reading
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def staging_path(self, table: str) -> str:
        if table in ROUTES.values():
            return self.path("staging", "bars", f"route={table}")
        return self.path("staging", table)

    def star_path(self, table: str) -> str:
        return self.path(self.database, table)

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def _read(self, path: str, ddl: str) -> DataFrame:
        """A table folder read with its declared schema (empty when the folder has no files)."""
        if self._exists(path):
            return self.spark.read.schema(ddl).parquet(path)
        return self.spark.createDataFrame([], T._parse_datatype_string(ddl))

    # ------------------------------------------------------------------ DDL (catalog tables)
    def ensure_staging(self) -> None:
        """Register the four staging tables if absent, each under its name as a view.

        Such a view shows the rows of each run date's batch in force. All batches, superseded and
        unfinished ones too, lie in the table ``<name>_batches`` behind it.
        """
        database = f"staging_{self.database}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self._create_table(f"{database}.committed", MARKER_DDL, self.staging_path("_batches"), None)
        for name, ddl in STAGING_DDL.items():
            parts = {"trade_month": "INT"} if name in ROUTES.values() else {}
            parts |= {"batch": "STRING"}
            columns = ", ".join([ddl, *(f"{part} {kind}" for part, kind in parts.items())])
            self._create_table(f"{database}.{name}_batches", columns, self.staging_path(name), ", ".join(parts))
            columns = ", ".join(column.split()[0] for column in ddl.replace("(20,10)", "").split(", "))
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW {database}.{name} AS
                SELECT {columns} FROM {database}.{name}_batches
                LEFT SEMI JOIN (SELECT run_date, max_by(batch, committed_at) AS batch
                                FROM {database}.committed GROUP BY run_date) USING (run_date, batch)""")

    def refresh_staging(self) -> None:
        """Make newly written batches known to the catalog."""
        database = f"staging_{self.database}"
        if self.spark.catalog.databaseExists(database):
            for name in (name for name in STAGING_DDL if self._exists(self.staging_path(name))):
                self.spark.sql(f"ALTER TABLE {database}.{name}_batches RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(f"{database}.committed")

    def ensure_star(self) -> None:
        """Create the namespace and the five star tables if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, ddl in STAR_DDL.items():
            self._create_table(f"{self.database}.{name}", ddl, self.star_path(name), None)

    def _create_table(self, name: str, ddl: str, location: str, partitioned: str | None) -> None:
        part = f" PARTITIONED BY ({partitioned})" if partitioned else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{part} LOCATION '{location}'")

    # ------------------------------------------------------------------ staging
    def markers(self) -> DataFrame:
        """The commit marker in force per run date: the latest committed batch."""
        marks = self._read(self.staging_path("_batches"), MARKER_DDL)
        return pick_first(marks, ["run_date"], [("committed_at", "desc"), ("batch", "asc")])

    def _in_force(self, run_dates: Iterable[dt.date] | None) -> list:
        marks = self.markers()
        if run_dates is not None:
            marks = marks.where(F.col("run_date").isin(list(run_dates)))
        # One row per run date (about 52 a year): small enough to plan with.
        return marks.select("run_date", "batch", "has_lines").collect()

    def landed_run_dates(self) -> list[dt.date]:
        """The staged run dates on which bar files landed."""
        return sorted(row.run_date for row in self._in_force(None) if row.has_lines)

    def touched_months(self, run_dates: Iterable[dt.date]) -> list[int]:
        """The trade months of all bars ever staged for some run dates, superseded batches included.

        Only these months of a fact can change when the run dates are loaded or loaded again.
        """
        marks = self._read(self.staging_path("_batches"), MARKER_DDL).where(F.col("run_date").isin(list(run_dates)))
        return sorted(row.month for row in marks.select(F.explode("months").alias("month")).distinct().collect())

    def _read_months(self, table: str, months: Iterable[int] | None) -> DataFrame:
        """A bar staging table's batches, or only the folders of some trade months."""
        path, ddl = self.staging_path(table), STAGING_DDL[table] + ", trade_month INT, batch STRING"
        if months is None:
            return self._read(path, ddl)
        folders = [folder for folder in (f"{path}/trade_month={month}" for month in months) if self._exists(folder)]
        if not folders:
            return self.spark.createDataFrame([], T._parse_datatype_string(ddl))
        return self.spark.read.schema(ddl).option("basePath", path).parquet(*folders)

    def staged(self, table: str, run_dates: Iterable[dt.date] | None = None,
               months: Iterable[int] | None = None) -> DataFrame:
        """Rows of a staging table from committed batches only; of bar tables, those of some trade months.

        The batch list prunes partitions; the (run_date, batch) pairs in force, one per run
        date, then keep only each run date's current batch.
        """
        pairs = self._in_force(run_dates)
        tokens = sorted({p.batch for p in pairs})
        if table in ROUTES.values():
            rows = self._read_months(table, months).drop("trade_month")
        else:
            rows = self._read(self.staging_path(table), STAGING_DDL[table] + ", batch STRING")
        rows = rows.where(F.col("batch").isin(tokens))
        keep = self.spark.createDataFrame([(p.run_date, p.batch) for p in pairs], "run_date DATE, batch STRING")
        rows = rows.join(F.broadcast(keep), ["run_date", "batch"], "left_semi")
        return rows.drop("batch")

    def stage(
        self,
        lines: DataFrame,
        company_info: DataFrame,
        indices_info: DataFrame,
        run_dates: list[dt.date] | None = None,
    ) -> str:
        """Stage one batch holding some run dates: bars strictly, lookups unchanged, marker last.

        ``lines`` are landed bar lines (with ``kind``); ``run_dates`` defaults to every run
        date of the lines or the lookups. Rejected landings go to quarantine with line numbers and reasons.
        Restaging a run date later writes a new batch whose marker supersedes the old one.
        Returns the batch token.
        """
        landed = set(run_dates or [])
        if run_dates is None:
            landed, *others = (
                {r.run_date for r in table.select("run_date").distinct().collect()}
                for table in (lines, company_info, indices_info))
            run_dates = landed.union(*others)
        run_dates = sorted(run_dates)
        token = uuid.uuid4().hex
        lines = lines.where(F.col("run_date").isin(run_dates))
        # Staged bars of both kinds and quarantined lines leave in one write, so the lines are
        # read, typed and checked once; each table reads its columns from its route folder.
        route_table = F.create_map(*[F.lit(x) for kv in ROUTES.items() for x in kv])
        month = F.when(F.col("route") != "quarantine", month_number(F.col("trade_date")))
        routed = route_lines(lines).select(
            *STAGED_BAR_COLUMNS, "kind", "reject_reason", "run_date", route_table[F.col("route")].alias("route"),
            F.coalesce(month, F.lit(UNDATED)).alias("trade_month"), F.lit(token).alias("batch"))
        # Rows of one month come together, so that a folder gets few files; large months stay split.
        dealt = routed.hint("rebalance", "route", "trade_month")
        parts = ["route", "trade_month", "batch"]
        dealt.write.mode("append").partitionBy(*parts).parquet(self.path("staging", "bars"))
        lookups = {"company": company_info.select("symbol", "name", "sector", "industry", "run_date"),
                   "index": indices_info.select("symbol", "name", "description", "run_date")}
        for kind, table in LOOKUP_STAGING.items():
            self._write_batch(lookups[kind].where(F.col("run_date").isin(run_dates)), table, token)
        months = self._batch_months(token)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marker = self.spark.createDataFrame(
            [(r, token, now, r in landed, months.get(r, [])) for r in run_dates], MARKER_DDL)
        marker.coalesce(1).write.mode("append").parquet(self.staging_path("_batches"))
        self.refresh_staging()
        return token

    def _batch_months(self, token: str) -> dict[dt.date, list[int]]:
        """The trade months that a new batch holds, per run date: one or two for a weekly run."""
        ddl = "run_date DATE, route STRING, trade_month INT, batch STRING"
        rows = self._read(self.path("staging", "bars"), ddl).where((F.col("batch") == token) & (F.col("trade_month") != UNDATED))
        found = rows.groupBy("run_date").agg(F.collect_set("trade_month").alias("months")).collect()
        return {row.run_date: sorted(row.months) for row in found}

    def _write_batch(self, rows: DataFrame, table: str, token: str) -> None:
        (rows.withColumn("batch", F.lit(token)).write.mode("append")
         .partitionBy("batch").parquet(self.staging_path(table)))

    def quarantine(self, run_dates: Iterable[dt.date] | None = None) -> DataFrame:
        ddl = ("kind STRING, file_name STRING, landed_at TIMESTAMP_NTZ, line_no INT, reject_reason STRING, "
               "run_date DATE, trade_month INT, batch STRING")
        pairs = self._in_force(run_dates)
        keep = self.spark.createDataFrame([(p.run_date, p.batch) for p in pairs], "run_date DATE, batch STRING")
        return (self._read(self.staging_path("quarantine"), ddl)
                .join(F.broadcast(keep), ["run_date", "batch"], "left_semi").drop("batch", "trade_month"))

    def staged_bars(self, run_dates: Iterable[dt.date] | None = None, months: Iterable[int] | None = None) -> DataFrame:
        """Committed staged bars of both kinds with a ``kind`` column."""
        frames = [self.staged(t, run_dates, months).withColumn("kind", F.lit(k)) for k, t in BAR_STAGING.items()]
        return frames[0].unionByName(frames[1])

    # ------------------------------------------------------------------ append mode
    def populate_star_append(self) -> None:
        """One run of the classic transform over all committed staging (duplicates compound)."""
        self.ensure_star()
        stock = self.staged("stock_data_staging")
        index = self.staged("index_data_staging")
        existing = self._read(self.star_path("date_dimension"), STAR_DDL["date_dimension"])
        dates = star.number_dates(star.union_dates(stock, index), offset=star.max_key(existing))
        calendar_parts(dates).select(*DATE_DIMENSION_COLUMNS).write.mode("append").parquet(
            self.star_path("date_dimension"))
        star.stock_dimension(self.staged("company_info_staging")).write.mode("append").parquet(
            self.star_path("stock_dimension"))
        star.market_index_dimension(self.staged("indices_info_staging")).write.mode("append").parquet(
            self.star_path("market_index_dimension"))
        # The facts read the date dimension after its insert, so earlier runs' rows join too.
        date_rows = self.spark.read.parquet(self.star_path("date_dimension"))
        for kind, bars in (("stock", stock), ("index", index)):
            fact = star.price_fact(bars, date_rows, kind)
            fact.write.mode("append").parquet(self.star_path(FACTS[kind]))
        self.refresh()

    def run_populate_script(self) -> None:
        """:meth:`populate_star_append` as the SQL script beside this module, over tables by name."""
        self.ensure_staging()
        self.refresh_staging()
        self.ensure_star()
        script = Path(__file__).with_name("populate_star.sql").read_text()
        self.spark.sql(script.format(star=self.database, staging=f"staging_{self.database}"))
        self.refresh()

    def refresh(self) -> None:
        for name in STAR_DDL:
            if self.spark.catalog.tableExists(f"{self.database}.{name}"):
                self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self._read(self.star_path(name), STAR_DDL[name])

    # ------------------------------------------------------------------ incremental mode
    def upsert_star(self, run_dates: Iterable[dt.date] | None = None) -> None:
        """Load committed batches into a star that holds its declared keys.

        Equal to loading the run dates one by one in ascending order; safe to repeat.
        """
        run_dates = self.landed_run_dates() if run_dates is None else sorted(run_dates)
        months = self.touched_months(run_dates)
        self.ensure_star()
        self._upsert_dates(self.staged_bars(run_dates, [*months, UNDATED]))
        self._upsert_lookups(run_dates)
        dates = self.spark.read.parquet(self.path(self.database, "_date_arrivals"))
        loaded = sorted({*self.loaded_run_dates(), *run_dates})
        for kind, table in BAR_STAGING.items():
            self._upsert_fact(kind, self.staged(table, loaded, months), months, dates)
        log = self.spark.createDataFrame([(r,) for r in run_dates], "run_date DATE")
        log.coalesce(1).write.mode("append").parquet(self.path(self.database, "_loads"))
        self.refresh()

    def _upsert_dates(self, bars: DataFrame) -> None:
        arrivals_path = self.path(self.database, "_date_arrivals")
        existing = self._read(arrivals_path, "date_key INT, calendar_date DATE, first_run_date DATE")
        new = inc.new_date_keys(inc.first_arrivals(bars), existing)
        new = new.select("date_key", "calendar_date", "first_run_date").checkpoint()
        new.write.mode("append").parquet(arrivals_path)
        # The dimension follows from the arrivals, so a load that stopped in between loses no date.
        arrivals = self.spark.read.parquet(arrivals_path)
        calendar_parts(arrivals).select(*DATE_DIMENSION_COLUMNS).write.mode("overwrite").parquet(
            self.star_path("date_dimension"))

    def loaded_run_dates(self) -> list[dt.date]:
        log = self._read(self.path(self.database, "_loads"), "run_date DATE")
        return [r.run_date for r in log.distinct().collect()]

    def _upsert_lookups(self, run_dates: list[dt.date] | None) -> None:
        """Publish one lookup row per symbol over every loaded run date's lookup batch.

        Lookups are small next to bars (one row per company and load), so each dimension is
        rebuilt from staging rather than merged; staging stays the durable source.
        """
        loaded = None
        if run_dates is not None:
            loaded = sorted(set(self.loaded_run_dates()) | set(run_dates))
        for kind, table in LOOKUP_STAGING.items():
            rows = self.staged(table, loaded)
            if kind == "company":
                dim = inc.latest_company(rows).select(
                    F.col("symbol").alias("stock_symbol"), F.col("name").alias("company_name"), "industry", "sector")
                name = "stock_dimension"
            else:
                dim = inc.latest_index(rows).select(
                    F.col("symbol").alias("index_symbol"), F.col("name").alias("index_name"), "description")
                name = "market_index_dimension"
            dim.write.mode("overwrite").parquet(self.star_path(name))

    def _upsert_fact(self, kind: str, bars: DataFrame, months: list[int], dates: DataFrame) -> None:
        """Rebuild some trade months of a fact from ``bars``, the staged ones of these months.

        ``bars`` are those of all loaded run dates, because the fact keeps one version per bar: it can't
        tell which one a bar had replaced that a new landing of the same run date now lacks.
        """
        path = self.star_path(FACTS[kind])
        sym = symbol_column(kind)
        candidates = inc.latest_bars(bars)
        keyed = candidates.join(F.broadcast(dates.select("date_key", F.col("calendar_date").alias("trade_date"))),
                                "trade_date")
        fact = keyed.select(
            "date_key", F.col("symbol").alias(sym), F.col("open").alias("open_price"),
            F.col("close").alias("close_price"), F.col("high").alias("high_price"),
            F.col("low").alias("low_price"), "volume", F.col("trade_date").alias("calendar_date"),
            F.col("run_date").alias("loaded_run_date"), "adj_close",
            month_number(F.col("trade_date")).alias("trade_month"),
        ).checkpoint()
        left = {row.trade_month for row in fact.select("trade_month").distinct().collect()}
        whole = any(self._exists(f"{path}/trade_month={month}") for month in months if month not in left)
        if whole:  # replacing partitions can't remove one, so the fact is written anew
            old = self._read(path, FACT_STORE_DDL[kind]).where(~F.col("trade_month").isin(months))
            fact = old.select(fact.columns).union(fact).checkpoint()
        write_clustered(fact, path, sym, whole)

    def fact(self, kind: str) -> DataFrame:
        """A fact's published columns plus calendar_date."""
        sym = symbol_column(kind)
        ddl = STAR_DDL[FACTS[kind]] + ", calendar_date DATE"
        return self._read(self.star_path(FACTS[kind]), ddl).select("date_key", "calendar_date", sym, *FACT_MEASURES)

    def fact_months(self, kind: str, months: Iterable[int]) -> DataFrame:
        """All stored columns of an incremental fact in some trade months; other months aren't read."""
        rows = self._read(self.star_path(FACTS[kind]), FACT_STORE_DDL[kind])
        return rows.where(F.col("trade_month").isin(list(months)))


def month_number(c: Column) -> Column:
    """The month of a date as a number, yyyyMM."""
    return (F.year(c) * 100 + F.month(c)).cast("int")


def write_clustered(fact: DataFrame, path: str, symbol: str, whole: bool = True) -> None:
    """Write a fact laid out like DISTKEY(date_key) SORTKEY(date_key, symbol), in a folder per trade month.

    Each file holds a contiguous range of keys, sorted, so a date range reads its months' folders
    and, in those, the row groups whose statistics fit. The number of tasks follows from the rows. As each
    writes neighbouring months, there are at most as many files more than months;
    a date with very many rows may span several. ``fact`` is read for its size, for the ranges and
    for its rows, so pass one that is checkpointed. Unless ``whole``, only the months in it are replaced.
    """
    keys = ["trade_month", "date_key", symbol]
    tasks = 1 + fact.count() // ROWS_PER_TASK
    writer = fact.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy("trade_month").parquet(path)


def save_by_date_key(spark: SparkSession, facts: dict[str, DataFrame], database: str, folder: str) -> dict[str, DataFrame]:
    """Store tables distributed by ``date_key``, like DISTKEY(date_key), so that joins on it need no shuffle.

    Each becomes a table of ``database`` under its name in ``facts``, with its files in ``folder``. All get the
    same number of buckets, which follows from the rows of the largest. The tables are read for their size and
    for their rows, so pass stored ones.
    """
    buckets = 1 + max(fact.count() for fact in facts.values()) // ROWS_PER_FILE
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, fact in facts.items():
        writer = fact.repartition(buckets, "date_key").write.bucketBy(buckets, "date_key").sortBy("date_key")
        writer.option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}")
    return {name: spark.table(f"{database}.{name}") for name in facts}


def read_months(spark: SparkSession, path: str, kind: str, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of a clustered fact in the trade months from ``first``'s to ``last``'s."""
    months = F.col("trade_month").between(first.year * 100 + first.month, last.year * 100 + last.month)
    return spark.read.schema(FACT_STORE_DDL[kind]).parquet(path).where(months)
