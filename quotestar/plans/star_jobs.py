"""Warehouse jobs over a data folder: staging, the star in both modes, and the weekly chain.

Every job takes ``(spark, data_dir)`` plus optional parameters and returns a DataFrame. Jobs
that write (staging, landing, star tables) do so in a fresh folder under the session's
checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotestar.functions.calendar import sundays, to_date
from quotestar.functions.symbols import active_members, active_members_at
from quotestar.operators import incremental as inc
from quotestar.operators import star
from quotestar.operators.audits import bad_lines, files_to_repair
from quotestar.operators.extract import extract_again, extract_week, extract_weeks
from quotestar.operators.landing import current_landings, staged_bars
from quotestar.plans.key_audits import KeyAudits
from quotestar.plans.star_view import StoredStarView
from quotestar.plans.warehouse import (
    FACT_STORE_DDL,
    FACTS,
    Warehouse,
    month_number,
    read_months,
    write_clustered,
)
from quotestar.session import apply_conf, scratch_dir, written
from quotestar.sources import csv_files
from quotestar.sources import tables as src
from quotestar.schemas import (
    CSV_HEADER,
    DATE_DIMENSION_COLUMNS,
    FACT_MEASURES,
    PRICE_FIELDS,
    STAR_DDL,
    symbol_column,
)

DEFAULT_RUN_DATE = "2020-01-05"
STAGED_COLUMNS = ["kind", "file_name", "line_no", "symbol", "trade_date", *PRICE_FIELDS, "volume"]
FACT_OUTPUT = ["date_key", "calendar_date", "stock_symbol", *FACT_MEASURES]


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse in a fresh folder, with its own catalog namespace."""
    apply_conf(spark)
    return Warehouse(spark, scratch_dir(spark, purpose), database=f"transformed_{uuid.uuid4().hex[:8]}")


def _staged_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_bars(src.bar_lines(spark, data_dir))


def stage_run_date(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Stage one run date as a committed batch and return its staged bar lines."""
    r = to_date(run_date)
    wh = new_warehouse(spark, "stage")
    wh.ensure_staging()
    lines = src.bar_lines(spark, data_dir).where(F.col("run_date") == F.lit(r))
    wh.stage(lines, src.company_info(spark, data_dir), src.indices_info(spark, data_dir), [r])
    return wh.staged_bars([r]).select(*STAGED_COLUMNS)


def _stage_everything(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    wh = new_warehouse(spark, purpose)
    wh.ensure_staging()
    wh.stage(src.bar_lines(spark, data_dir), src.company_info(spark, data_dir), src.indices_info(spark, data_dir))
    return wh


def _with_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    d = F.broadcast(dates.select("date_key", "calendar_date"))
    return fact.join(d, "date_key")


def populate_star_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every run date, run the append-mode transform once, return the stock fact."""
    wh = _stage_everything(spark, data_dir, "append")
    wh.populate_star_append()
    return _with_dates(wh.table("stock_price_fact"), wh.table("date_dimension")).select(*FACT_OUTPUT)


def populate_star_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every run date, run the transform's SQL script once, return all rows of the five tables."""
    wh = _stage_everything(spark, data_dir, "script")
    wh.run_populate_script()
    return star_rows(wh)


def star_rows(wh: Warehouse) -> DataFrame:
    """All rows of the star, one table below the other, with ``table_name``; columns that a table lacks are NULL."""
    renamed = {"stock_symbol": "symbol", "index_symbol": "symbol", "company_name": "name", "index_name": "name"}
    tables = [wh.table(name).withColumnsRenamed(renamed).withColumn("table_name", F.lit(name)) for name in STAR_DDL]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select("table_name", *DATE_DIMENSION_COLUMNS, "symbol", "name", "industry", "sector", "description",
                       *FACT_MEASURES)


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files in force into one CSV file per kind and year, and name every bad line in them.

    A line's number in the merged file follows from its place in its own file and from the sizes of the
    files before, so bad lines are traced to where they came from without numbering a year in one task.
    """
    apply_conf(spark)
    folder = scratch_dir(spark, "compacted")
    lines = current_landings(src.bar_lines(spark, data_dir)).withColumn("year", F.year("run_date"))
    lines = written(lines.withColumn("value", csv_files.csv_line()), "landings-in-force")
    order = ["run_date", "file_name", "line_no", "value"]
    files = lines.groupBy("kind", "year", "run_date", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    headers = files.select("kind", "year").distinct().withColumns(
        {"part": F.lit(0), "value": F.lit(",".join(CSV_HEADER)), **{name: F.lit(None) for name in order[:3]}})
    parts = headers.unionByName(lines.select("kind", "year", F.lit(1).alias("part"), *order))
    # One file each is the purpose here; the rows are sorted on disk if they don't fit in memory.
    parts = parts.repartition("kind", "year").sortWithinPartitions("kind", "year", "part", *map(F.asc_nulls_first, order))
    parts.select("kind", "year", "value").write.partitionBy("kind", "year").text(folder)

    earlier = Window.partitionBy("kind", "year").orderBy(*map(F.asc_nulls_first, order[:2]))
    before = F.sum("lines").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    before = files.select("kind", "year", "run_date", "file_name", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("kind", "file_name", "run_date").orderBy(*map(F.asc_nulls_first, order[2:])))
    places = lines.withColumn("own", own).join(before, ["kind", "year", "run_date", "file_name"]).select(
        "kind", "year", (F.col("before") + F.col("own") + 1).alias("line_no"),
        F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line_no"))

    records = csv_files.numbered_records(csv_files.with_places(spark.read.text(folder))).where("line_no > 1")
    kind, year = (F.regexp_extract("path", "/kind=([^/]+)/year=([^/]+)/", group) for group in (1, 2))
    read = csv_files.with_fields(records).select(
        kind.alias("kind"), year.try_cast("int").alias("year"), F.col("line_no").cast("long").alias("line_no"), "fields.*")
    # Stored, as each of the checks below would else take the lines apart anew.
    read = written(read, "compacted-lines")
    return bad_lines(read, ["kind", "year", "line_no"]).join(places, ["kind", "year", "line_no"]).select(
        "kind", "year", "line_no", "source_file", "source_line_no", "bad_fields", "line_text")


def append_replay_counts(spark: SparkSession, data_dir: str, transforms: int = 3) -> DataFrame:
    """Row counts of the five star tables after 1, 2, ... append-mode transforms."""
    wh = _stage_everything(spark, data_dir, "replay")
    rows = []
    for m in range(1, transforms + 1):
        wh.populate_star_append()
        for name in ("date_dimension", "stock_dimension", "market_index_dimension",
                     "stock_price_fact", "market_index_fact"):
            rows.append((m, name, wh.table(name).count()))
    return spark.createDataFrame(rows, "transforms int, table_name string, row_count bigint")


def clustered_facts(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write both append-mode facts clustered by date key; returns each kind's folder."""
    apply_conf(spark)
    folder = scratch_dir(spark, "clustered")
    staged = _staged_all(spark, data_dir)
    dates = star.date_dimension(staged).checkpoint()
    paths = {kind: f"{folder}/{table}" for kind, table in FACTS.items()}
    for kind, path in paths.items():
        fact = star.price_fact(staged.where(F.col("kind") == kind), dates, kind, keep_date=True)
        fact = fact.withColumn("trade_month", month_number(F.col("calendar_date"))).checkpoint()
        write_clustered(fact, path, symbol_column(kind))
    return paths


def write_clustered_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both facts with the date_key distribution and sort; read the index fact back."""
    path = clustered_facts(spark, data_dir)["index"]
    return spark.read.schema(FACT_STORE_DDL["index"]).parquet(path).select(
        "date_key", "calendar_date", "index_symbol", *FACT_MEASURES)


def clustered_fact_date_range(spark: SparkSession, data_dir: str, first: str = "2019-10-01",
                              last: str = "2019-12-31") -> DataFrame:
    """Per clustered fact, the files and rows that reading a range of dates takes, against all it has.

    The read takes whole months, so its rows are counted before those of other dates are dropped.
    """
    lo, hi = to_date(first), to_date(last)
    reports = []
    for kind, path in clustered_facts(spark, data_dir).items():
        file, rows = F.col("_metadata.file_path"), F.count(F.lit(1))
        everything = spark.read.schema(FACT_STORE_DDL[kind]).parquet(path).agg(
            rows.alias("total_rows"), F.count_distinct(file).alias("total_files"))
        read = read_months(spark, path, kind, lo, hi).agg(
            F.count_if(F.col("calendar_date").between(F.lit(lo), F.lit(hi))).alias("range_rows"),
            F.count_distinct(file).alias("scanned_files"), rows.alias("scanned_rows"))
        reports.append(everything.join(F.broadcast(read)).select(  # one row each
            F.lit(FACTS[kind]).alias("table_name"), "total_rows", "range_rows", "total_files", "scanned_files",
            "scanned_rows"))
    return reports[0].union(reports[1])


def upsert_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every run date, load them all incrementally, return the stock fact."""
    wh = _stage_everything(spark, data_dir, "incremental")
    wh.upsert_star()
    return wh.fact("stock").select(*FACT_OUTPUT)


def distinct_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trade dates per feed in staging, a NULL date counted once."""
    return _staged_all(spark, data_dir).select("kind", "trade_date").distinct()


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged_all(spark, data_dir)
    return star.date_dimension(staged)


def stock_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.stock_dimension(src.company_info(spark, data_dir))


def market_index_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.market_index_dimension(src.indices_info(spark, data_dir))


def market_index_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged_all(spark, data_dir)
    dates = star.date_dimension(staged)
    return star.price_fact(staged.where(F.col("kind") == "index"), dates, "index")


def assign_date_keys(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Date dimension after loading run date R on top of every earlier run date."""
    r = to_date(run_date)
    staged = _staged_all(spark, data_dir)
    before = star.number_dates(star.union_dates(staged.where(F.col("run_date") < F.lit(r))))
    before = before.checkpoint()
    arriving = staged.where(F.col("run_date") == F.lit(r)).select(
        F.col("trade_date").alias("calendar_date")).distinct().withColumn("first_run_date", F.lit(r))
    new = inc.new_date_keys(arriving, before).select("date_key", "calendar_date")
    return before.select("date_key", "calendar_date").unionByName(new)


def latest_company_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    c = inc.latest_company(src.company_info(spark, data_dir))
    return c.select(F.col("symbol").alias("stock_symbol"), F.col("name").alias("company_name"),
                    "industry", "sector", "run_date")


def latest_bar_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged_all(spark, data_dir).where(F.col("kind") == "stock")
    return inc.latest_bars(staged)


def unloaded_bars(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Staged stock bars of R whose (symbol, trade_date) no earlier run date staged."""
    r = to_date(run_date)
    staged = _staged_all(spark, data_dir).where(F.col("kind") == "stock")
    now = staged.where(F.col("run_date") == F.lit(r))
    earlier = staged.where(F.col("run_date") < F.lit(r))
    return inc.unloaded(now, earlier, ["symbol", "trade_date"]).select(
        "file_name", "line_no", "symbol", "trade_date", "close")


def incremental_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The incrementally loaded star of every run date, as DataFrames (no writes)."""
    apply_conf(spark)
    return inc.incremental_star(src.bar_lines(spark, data_dir), src.company_info(spark, data_dir),
                                src.indices_info(spark, data_dir))


def price_series(spark: SparkSession, data_dir: str, kind: str = "stock") -> DataFrame:
    """One kind's bars as loaded, one version per symbol and date; reads that kind's lines only."""
    apply_conf(spark)
    return inc.price_series(src.bar_lines(spark, data_dir, kind), kind)


def stock_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental stock fact with calendar parts and the company description."""
    v = incremental_views(spark, data_dir)
    dims = F.broadcast(v["date_dimension"])
    return (v["stock_fact"].drop("calendar_date").join(dims, "date_key")
            .join(v["stock_dimension"], "stock_symbol", "left")
            .select("calendar_date", "year", "quarter", "month", "day", "stock_symbol", "company_name",
                    "industry", "sector", *FACT_MEASURES))


def index_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    v = incremental_views(spark, data_dir)
    dims = F.broadcast(v["date_dimension"])
    return (v["index_fact"].drop("calendar_date").join(dims, "date_key")
            .join(v["market_index_dimension"], "index_symbol", "left")
            .select("calendar_date", "year", "quarter", "month", "day", "index_symbol", "index_name",
                    "description", *FACT_MEASURES))


def refresh_star_view(spark: SparkSession, data_dir: str, last_refresh: str = "2019-06-30",
                      run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Store the stock view as of one run date, load the run dates up to another and refresh it; report per month."""
    wh = _stage_everything(spark, data_dir, "view")
    view, landed = StoredStarView(wh), wh.landed_run_dates()
    before = [day for day in landed if day <= to_date(last_refresh)]
    after = [day for day in landed if to_date(last_refresh) < day <= to_date(run_date)]
    for run_dates in (before, after):
        wh.upsert_star(run_dates)
        report = view.refresh(run_dates)
    return report


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the declared keys as loads arrive: all but the last run date together, then the last one."""
    wh = new_warehouse(spark, "audits")
    tables = src.bar_lines(spark, data_dir), src.company_info(spark, data_dir), src.indices_info(spark, data_dir)
    days = reduce(DataFrame.union, [table.select("run_date") for table in tables]).distinct().collect()
    run_dates, audits = sorted(row.run_date for row in days), KeyAudits(wh)
    for load in filter(None, (run_dates[:-1], run_dates[-1:])):
        wh.stage(*tables, load)
        audits.update(load)
    return audits.log()


def seed_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both lookup files with the earliest load, seed again with the latest, read back."""
    root = scratch_dir(spark, "lookups")
    out = []
    for kind, table, cols in (("company", src.company_info(spark, data_dir), ["symbol", "name", "sector", "industry"]),
                              ("index", src.indices_info(spark, data_dir), ["symbol", "name", "description"])):
        bounds = table.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
        path = f"{root}/{kind}_info.csv"
        for d in (bounds.lo, bounds.hi):
            csv_files.seed_lookup(table.where(F.col("run_date") == F.lit(d)).select(*cols), path)
        back = csv_files.read_lookup_csv(spark, path, cols)
        out.append(back.select(
            F.lit(kind).alias("lookup"), "symbol", "name",
            *(F.col(c) if c in cols else F.lit(None).cast("string").alias(c)
              for c in ("sector", "industry", "description"))))
    return out[0].unionByName(out[1])


def load_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run date's bar and lookup files into staging; read all four tables by name."""
    wh = new_warehouse(spark, "staging")
    wh.ensure_staging()
    company, indices = (
        csv_files.through_files(table, wh.path("landing", name))
        for name, table in (("company_info", src.company_info(spark, data_dir)),
                            ("indices_info", src.indices_info(spark, data_dir))))
    wh.stage(src.bar_lines(spark, data_dir), company, indices)
    columns = ["run_date", "symbol", "trade_date", *PRICE_FIELDS, "volume", "name", "sector", "industry", "description"]
    tables = []
    for name in ("stock_data_staging", "index_data_staging", "company_info_staging", "indices_info_staging"):
        rows = spark.table(f"staging_{wh.database}.{name}")
        kept = [c for c in columns if c in rows.columns]
        tables.append(rows.select(F.lit(name).alias("table_name"), *kept))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return stacked.select("table_name", *columns)


def extract_week_bars(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Extract one run date's watchlist bars, land them as CSV, and return the extract."""
    apply_conf(spark)
    r = to_date(run_date)
    archive, members = src.quote_archive(spark, data_dir), src.watchlist_members(spark, data_dir)
    bars = extract_week(archive, members, r).checkpoint()
    land_extract(spark, bars, members, scratch_dir(spark, "landing"), r)
    return bars


def land_extract(spark: SparkSession, bars: DataFrame, members: DataFrame, root: str, run_date: dt.date) -> None:
    """Land one run date's extract: a CSV per watchlist and kind (header-only when empty)."""
    day = F.lit(run_date).alias("run_date")
    active = active_members(members, run_date).select("kind", "watchlist_id", day)
    for kind in ("stock", "index"):
        of_kind = F.col("kind") == kind
        csv_files.land_bars(spark, bars.where(of_kind).select("*", day), root, kind, active.where(of_kind))


def lookups_as_of(table: DataFrame, run_date: dt.date) -> DataFrame:
    """The lookup rows of the latest load on or before ``run_date``, staged as that run date."""
    upto = table.where(F.col("run_date") <= F.lit(run_date))
    latest = upto.agg(F.max("run_date").alias("run_date"))
    return upto.join(latest, "run_date", "left_semi").withColumn("run_date", F.lit(run_date))


def lookups_as_of_dates(table: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """:func:`lookups_as_of` for many run dates: each run date gets the latest load on or before it.

    Run dates and load dates (one row per week) are ordered together in one small window, and
    each run date takes the last load date seen before it; lookup rows then join on the load.
    """
    spark = table.sparkSession
    asked = spark.createDataFrame([(r,) for r in run_dates], "as_of DATE").select(
        F.col("as_of").alias("day"), "as_of", F.lit(None).cast("date").alias("load"))
    loads = table.select(F.col("run_date").alias("day"), F.lit(None).cast("date").alias("as_of"),
                         F.col("run_date").alias("load")).distinct()
    # One row per run date and load date: bounded by the calendar, so one ordered task.
    w = Window.orderBy("day", F.col("load").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    pick = (asked.unionByName(loads).withColumn("run_date", F.last("load", ignorenulls=True).over(w))
            .where(F.col("as_of").isNotNull() & F.col("run_date").isNotNull()).select("run_date", "as_of"))
    return table.join(pick, "run_date").withColumn("run_date", F.col("as_of")).drop("as_of")


def run_elt_week(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Extract, land, stage and load one run date into an empty warehouse; return the stock fact."""
    wh = new_warehouse(spark, "elt")
    run_elt(spark, data_dir, wh, [to_date(run_date)])
    return wh.fact("stock").select(*FACT_OUTPUT)


def run_elt(spark: SparkSession, data_dir: str, wh: Warehouse, run_dates: list[dt.date], days_back: int = 7) -> None:
    """The weekly chain for some run dates: extract, land, read back, stage, load incrementally."""
    stage_weeks(spark, data_dir, wh, run_dates, days_back)
    wh.upsert_star(run_dates)


def run_elt_append(spark: SparkSession, data_dir: str, first: str = "2019-12-15",
                   last: str = "2020-01-05") -> DataFrame:
    """The weekly chain week after week, with the append-mode transform over all staging each time."""
    wh = new_warehouse(spark, "elt-append")
    run_date = to_date(first)
    while run_date <= to_date(last):
        stage_weeks(spark, data_dir, wh, [run_date])
        wh.populate_star_append()
        run_date += dt.timedelta(days=7)
    return _with_dates(wh.table("stock_price_fact"), wh.table("date_dimension")).select(*FACT_OUTPUT)


def stage_weeks(spark: SparkSession, data_dir: str, wh: Warehouse, run_dates: list[dt.date], days_back: int = 7) -> None:
    """Extract some run dates' bars, land them and the lookups as files, and stage what the files hold.

    All run dates go through each step together (one job per step, one batch per run date), which equals
    running the chain for each date in turn.
    """
    archive, members = src.quote_archive(spark, data_dir), src.watchlist_members(spark, data_dir)
    company, indices = src.company_info(spark, data_dir), src.indices_info(spark, data_dir)
    landing = wh.path("landing")
    bars = extract_weeks(archive, members, run_dates, days_back).checkpoint()
    active = active_members_at(members, run_dates)
    for kind in ("stock", "index"):
        of_kind = F.col("kind") == kind
        csv_files.land_bars(spark, bars.where(of_kind), landing, kind, active.where(of_kind))
    lines = None
    for kind in ("stock", "index"):
        k = csv_files.read_bars_csv(spark, f"{landing}/{kind}_data", run_dates)
        lines = k if lines is None else lines.unionByName(k)
    comp, idx = (
        csv_files.through_files(lookups_as_of_dates(table, run_dates), wh.path("landing", f"{name}-{uuid.uuid4().hex}"))
        for name, table in (("company_info", company), ("indices_info", indices)))
    wh.ensure_staging()
    wh.stage(lines, comp, idx, run_dates)


def repair_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star, fetch every missing or rejected bar file again, reload; return the stock fact.

    The table ``repairs`` in the warehouse's folder lists the repaired files with the reason.
    """
    wh = _stage_everything(spark, data_dir, "repair")
    wh.upsert_star()
    repair(spark, data_dir, wh)
    return wh.fact("stock").select(*FACT_OUTPUT).drop("date_key")


def repair(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Land missing and rejected files again from the archive and reload their run dates."""
    archive, members = src.quote_archive(spark, data_dir), src.watchlist_members(spark, data_dir)
    lines, landing = src.bar_lines(spark, data_dir), wh.path("landing")
    run_dates = set()
    for kind in FACTS:
        files = files_to_repair(src.bar_lines(spark, data_dir, kind)).withColumn("kind", F.lit(kind)).checkpoint()
        files.write.mode("append").parquet(wh.path("repairs"))
        bars = extract_again(archive, members.where(F.col("kind") == kind), files)
        csv_files.land_bars(spark, bars, landing, kind, files)
        run_dates |= {row.run_date for row in files.select("run_date").distinct().collect()}
        if not files.isEmpty():
            again = csv_files.read_bars_csv(spark, f"{landing}/{kind}_data")
            lines = lines.unionByName(again, allowMissingColumns=True)
    if run_dates:
        wh.stage(lines, src.company_info(spark, data_dir), src.indices_info(spark, data_dir), sorted(run_dates))
        wh.upsert_star(run_dates)


def backfill_weeks(spark: SparkSession, data_dir: str, first: str = "2019-01-06", last: str = "2019-12-29",
                   in_turn: bool = False) -> DataFrame:
    """Run the weekly chain for every Sunday from ``first`` to ``last`` into one warehouse.

    By default all weeks go through each step together; ``in_turn`` runs them one by one,
    oldest first. Both give the same star.
    """
    wh = new_warehouse(spark, "backfill")
    weeks = sundays(first, last)
    if in_turn:
        for r in weeks:
            run_elt(spark, data_dir, wh, [r])
    else:
        run_elt(spark, data_dir, wh, weeks)
    return wh.fact("stock").select(*FACT_OUTPUT)


def backfill_overlapping_weeks(spark: SparkSession, data_dir: str, first: str = "2019-01-06", last: str = "2019-12-29",
                               days_back: int = 30) -> DataFrame:
    """Run the weekly chain with windows of ``days_back`` days, so that later runs fetch late and corrected bars.

    Returns each stock bar as its last run extracted it, with its first and last run date and whether a
    later run corrected it.
    """
    wh = new_warehouse(spark, "overlapping")
    run_elt(spark, data_dir, wh, sundays(first, last), days_back)
    values = F.struct(*(name.removesuffix("_price") for name in FACT_MEASURES))
    # Every watchlist of a run got the same bar, so any of its copies will do.
    fetched = wh.staged("stock_data_staging").groupBy("symbol", "trade_date").agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
        F.min_by(values, "run_date").alias("as_first"), F.max_by(values, "run_date").alias("as_last"))
    fact = wh.fact("stock")
    same = fact["stock_symbol"].eqNullSafe(fetched["symbol"]) & (fact["calendar_date"] == fetched["trade_date"])
    return fact.join(fetched, same).select(
        "stock_symbol", "calendar_date", "first_run", "last_run", *FACT_MEASURES,
        (~F.col("as_first").eqNullSafe(F.col("as_last"))).alias("corrected"))
