"""Audits of landings, staging and the star: the checks the declared keys never made."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.casting import cast_bar_text, shortest_decimal
from quotestar.functions.symbols import active_members_at, normalise_symbol
from quotestar.operators.incremental import latest_bars
from quotestar.operators.landing import (
    LINE_KEYS,
    current_landings,
    landing_validity,
    latest_landing_per_file,
    route_typed,
    split_routes,
    typed_lines,
)
from quotestar.operators.star import number_dates
from quotestar.schemas import BAR_FIELDS, PRICE_SQL
from quotestar.session import written


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key that occurs in more than one row or has a NULL part, with its row count."""
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where((F.col("row_count") > 1) | any_null))


def missing_keys(counts: DataFrame, dim: DataFrame, dim_key: str) -> DataFrame:
    """The rows of ``counts`` whose ``symbol`` is not NULL and missing from a dimension's key column."""
    return counts.where(F.col("symbol").isNotNull()).join(dim.select(F.col(dim_key).alias("symbol")), "symbol", "left_anti")


def staged_bar_counts(staged: DataFrame) -> DataFrame:
    """Staged bars per ``kind``, ``trade_date`` and ``symbol``: what the fact audits need, in one pass.

    In a single transform every date has one key, so the fact holds as many rows per date key and
    symbol as were staged per date and symbol.
    """
    return staged.groupBy("kind", "trade_date", "symbol").agg(F.count(F.lit(1)).alias("row_count"))


def fact_violations(counts: DataFrame) -> DataFrame:
    """:func:`key_violations` of both facts of one transform, from :func:`staged_bar_counts`."""
    dates = number_dates(counts.select(F.col("trade_date").alias("calendar_date")).distinct())
    dates = F.broadcast(dates.select("date_key", F.col("calendar_date").alias("trade_date")))  # one row a day
    bad = counts.where((F.col("row_count") > 1) | F.col("symbol").isNull())
    return bad.join(dates, "trade_date").select(F.col("kind").alias("fact"), "date_key", "symbol", "row_count")


def broken_key_starts(staged: DataFrame) -> DataFrame:
    """When fact keys began to be violated: ``trade_month``, ``kind``, ``symbol``, ``run_date``, ``violations``.

    ``staged`` are bars with ``run_date`` and ``trade_month``. A key (trade date and symbol) is violated from
    its second bar on, or from its first if the symbol is NULL. A symbol's first run date in a month has a row
    even without any violation. No result spans months, so months can be kept and replaced one by one.
    """
    key = ["trade_month", "kind", "trade_date", "symbol"]
    counts = staged.where(F.col("trade_date").isNotNull()).groupBy(*key, "run_date").agg(F.count(F.lit(1)).alias("bars"))
    # One entry per run date that landed the key: a few, whatever the number of copies.
    keys = counts.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("run_date", "bars"))).alias("runs"))
    first, second = (F.get("runs", F.lit(place)) for place in (0, 1))
    at_once = F.col("symbol").isNull() | (first["bars"] > 1)
    broken = F.when(at_once, first["run_date"]).otherwise(second["run_date"])
    starts = F.array(F.struct(first["run_date"].alias("run_date"), F.lit(0).alias("violations")),
                     F.struct(broken.alias("run_date"), F.lit(1).alias("violations")))
    rows = keys.select("trade_month", "kind", "symbol", F.inline(starts)).where("run_date is not null")
    return rows.groupBy("trade_month", "kind", "symbol", "run_date").agg(F.sum("violations").alias("violations"))


def key_audit_log(starts: DataFrame, company_info: DataFrame, indices_info: DataFrame, run_dates: DataFrame) -> DataFrame:
    """How every audit of a declared key stood at each run date: violations, new ones and mended ones.

    ``starts`` comes from :func:`broken_key_starts`. Audits are those of fact keys, of fact symbols that their
    dimension lacks, and of dimension keys, each over all rows with a run date up to the one named.
    """
    changes = [starts.select(F.concat("kind", F.lit("_fact_key")).alias("audit"), "run_date",
                             F.col("violations").alias("new"), F.lit(0).alias("mended"))]
    for kind, lookup in (("stock", company_info), ("index", indices_info)):
        described = lookup.groupBy("symbol").agg(F.min("run_date").alias("described"))
        orphans = starts.where((F.col("kind") == kind) & F.col("symbol").isNotNull()).groupBy("symbol").agg(
            F.min("run_date").alias("run_date")).join(described, "symbol", "left")
        orphans = orphans.where("described is null or described > run_date")
        # One entry per distinct description of a symbol.
        rows = lookup.groupBy(*(name for name in lookup.columns if name != "run_date")).agg(F.min("run_date").alias("since"))
        repeated = rows.groupBy("symbol").agg(F.sort_array(F.collect_list("since")).alias("since"))
        repeated = repeated.select(F.get("since", F.when(F.col("symbol").isNull(), 0).otherwise(1)).alias("run_date"))
        changes += [_changes(f"{kind}_orphan", orphans, "run_date", 1, 0), _changes(f"{kind}_orphan", orphans, "described", 0, 1),
                    _changes(f"{kind}_dimension_key", repeated, "run_date", 1, 0)]
    names = [f"{kind}_{audit}" for audit in ("fact_key", "orphan", "dimension_key") for kind in ("stock", "index")]
    every = run_dates.select(F.explode(F.array(*map(F.lit, names))).alias("audit"), "run_date", F.lit(0).alias("new"),
                             F.lit(0).alias("mended"))
    log = reduce(DataFrame.unionByName, changes, every).where("run_date is not null").groupBy("audit", "run_date").agg(
        F.sum("new").alias("new_violations"), F.sum("mended").alias("mended"))
    so_far = Window.partitionBy("audit").orderBy("run_date")  # a row per run date
    return log.select("audit", "run_date", F.sum(F.col("new_violations") - F.col("mended")).over(so_far).alias("violations"),
                      "new_violations", "mended")


def _changes(audit: str, rows: DataFrame, day: str, new: int, mended: int) -> DataFrame:
    return rows.select(F.lit(audit).alias("audit"), F.col(day).alias("run_date"), F.lit(new).alias("new"),
                       F.lit(mended).alias("mended"))


def overdue_files(arrivals: DataFrame, limit_days: int) -> DataFrame:
    """The weekly files that weren't there ``limit_days`` after the start of their run date, landed later or never.

    ``arrivals`` has each landed ``kind``, ``watchlist_id`` and ``run_date`` with its first ``landed_at``. A watchlist's
    file is expected on its earliest run date and every seventh day after it, up to its latest.
    """
    spans = arrivals.groupBy("kind", "watchlist_id").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    weeks = F.explode(F.sequence("first", "last", F.make_dt_interval(F.lit(7))))
    expected = spans.select("kind", "watchlist_id", weeks.alias("run_date"))
    deadline = F.col("run_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(limit_days))
    landed = expected.join(arrivals, ["kind", "watchlist_id", "run_date"], "left").withColumn("deadline", deadline)
    late = F.col("landed_at").isNull() | (F.col("landed_at") > F.col("deadline"))
    return landed.where(late).select("kind", "watchlist_id", "run_date", "deadline")


def landed_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landing: size, distinct symbols, invalid lines and whether it is in force."""
    typed = typed_lines(lines)
    validity = landing_validity(typed).select("file_name", "landed_at", "invalid_lines")
    info = lines.groupBy("file_name", "landed_at").agg(
        F.first("kind").alias("kind"), F.first("watchlist_id").alias("watchlist_id"),
        F.first("run_date").alias("run_date"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("symbol").alias("symbols"))
    latest = latest_landing_per_file(lines).withColumn("is_current", F.lit(True))
    return (info.join(validity, ["file_name", "landed_at"])
            .join(latest, ["file_name", "landed_at"], "left")
            .select("file_name", "landed_at", "kind", "watchlist_id", "run_date", "lines", "symbols",
                    "invalid_lines", F.coalesce("is_current", F.lit(False)).alias("is_current")))


def quarantined_landings(lines: DataFrame) -> DataFrame:
    """The bad lines of every landing that staging rejects, with the fields at fault.

    One bad line is enough to reject its landing. ``is_current`` tells whether the file still
    waits for a good landing.
    """
    latest = lines.groupBy("file_name").agg(F.max("landed_at").alias("latest"))
    return bad_lines(lines, LINE_KEYS).join(latest, "file_name").select(
        "file_name", "landed_at", "line_no", "kind", "watchlist_id", "run_date",
        (F.col("landed_at") == F.col("latest")).alias("is_current"), "bad_fields", "line_text", "reject_reason")


def bad_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """The lines that strict typing rejects: ``keep``, ``bad_fields``, ``line_text`` and ``reject_reason``."""
    typed = cast_bar_text(lines.withColumn("line_text", line_text()), keep=[*keep, "line_text"])
    # A reason names its field: "bad close", "symbol over 10 bytes".
    fields = F.transform(F.split("reject_reason", "; "), lambda reason: F.regexp_replace(reason, "^bad | over .*", ""))
    return typed.where(~F.col("valid")).select(
        *keep, F.array_join(fields, ",").alias("bad_fields"), "line_text", "reject_reason")


def load_reconciliation(lines: DataFrame) -> DataFrame:
    """What became of every landed line, counted per kind and run date.

    A line was replaced by a later landing of its file, rejected with its landing, staged without
    a date, put in the fact, or absorbed by an equal or winning line. The windows see one row per
    landing, not its lines.
    """
    typed = written(typed_lines(lines), "typed-lines")
    landings = typed.groupBy("kind", "run_date", "file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("trade_date").isNull()).alias("undated"))
    landing = Window.partitionBy("file_name", "landed_at")
    replaced = F.col("landed_at") < F.max("landed_at").over(Window.partitionBy("file_name"))
    outcome = F.when(replaced, "replaced").when(F.sum("invalid").over(landing) > 0, "rejected").otherwise("staged")
    landings = landings.withColumn("outcome", outcome)

    def total(column, outcome):
        return F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col(column))), F.lit(0))

    counts = landings.groupBy("kind", "run_date").agg(
        F.sum("lines").alias("landed_lines"), total("lines", "replaced").alias("replaced_lines"),
        total("lines", "rejected").alias("rejected_lines"), total("undated", "staged").alias("undated_lines"))
    staged = split_routes(route_typed(typed))[0]
    facts = [latest_bars(staged.where(F.col("kind") == kind)).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("fact_rows")).withColumn("kind", F.lit(kind)) for kind in ("stock", "index")]
    joined = counts.join(facts[0].unionByName(facts[1]), ["kind", "run_date"], "left").fillna(0, ["fact_rows"])
    rest = F.expr("landed_lines - replaced_lines - rejected_lines - undated_lines - fact_rows")
    return joined.withColumn("absorbed_lines", rest).select(
        *counts.columns, "fact_rows", "absorbed_lines")


def line_text(prefix: str = "") -> F.Column:
    """The eight bar fields joined by commas, NULL as empty."""
    return F.concat_ws(",", *[F.coalesce(F.col(f"{prefix}{c}"), F.lit("")) for c in BAR_FIELDS])


def retried_landing_diffs(lines: DataFrame) -> DataFrame:
    """Lines of a re-landed file that differ between its latest and previous landing."""
    landings = lines.select("file_name", "landed_at").distinct()
    w = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc())
    ranked = landings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    retried = ranked.groupBy("file_name").agg(F.max("_rank").alias("_n")).where(F.col("_n") == 2)
    pick = ranked.join(retried.select("file_name"), "file_name", "left_semi")
    tagged = lines.join(pick, ["file_name", "landed_at"])
    fields = F.struct(*BAR_FIELDS)
    after = tagged.where(F.col("_rank") == 1).select("file_name", "line_no", fields.alias("a"))
    before = tagged.where(F.col("_rank") == 2).select("file_name", "line_no", fields.alias("b"))
    # A file's lines can repeat a line number only through repeated copies; keep one per side.
    after = after.groupBy("file_name", "line_no").agg(F.min("a").alias("a"))
    before = before.groupBy("file_name", "line_no").agg(F.min("b").alias("b"))
    both = before.join(after, ["file_name", "line_no"], "full_outer")
    differs = both.where(~F.col("a").eqNullSafe(F.col("b")))

    def text(s):
        return F.when(F.col(s).isNotNull(), F.concat_ws(",", *[F.coalesce(F.col(f"{s}.{c}"), F.lit("")) for c in BAR_FIELDS]))

    return differs.select("file_name", "line_no", text("b").alias("before_text"), text("a").alias("after_text"))


def repeated_bar_lines(lines: DataFrame) -> DataFrame:
    """Groups of equal bar lines (NULLs equal) inside one landing, with their copies."""
    return (lines.groupBy("file_name", "landed_at", *BAR_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("file_name", "landed_at", "symbol", "date", "close", "copies"))


def conflicting_versions(staged: DataFrame) -> DataFrame:
    """(symbol, trade_date) keys whose staged bars disagree, with the close range."""
    version = F.struct("open", "high", "low", "close", "adj_close", "volume")
    return (staged.where(F.col("trade_date").isNotNull())
            .groupBy("symbol", "trade_date")
            .agg(F.countDistinct(version).alias("versions"), F.min("close").alias("min_close"),
                 F.max("close").alias("max_close"))
            .where(F.col("versions") > 1))


def coverage_gaps(stock_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Active stock members of each current stock landing with no line in it."""
    current = current_landings(stock_lines)
    files = current.select("file_name", "watchlist_id", "run_date").distinct()
    seen = current.select("file_name", normalise_symbol(F.col("symbol")).alias("symbol")).distinct()
    runs = files.select("watchlist_id", "run_date").distinct()
    stock_members = members.where(F.col("kind") == "stock")
    expected = active_members_at(stock_members.join(runs, "watchlist_id"))
    wanted = files.join(expected.select("watchlist_id", "run_date", "symbol"), ["watchlist_id", "run_date"])
    return wanted.join(seen, ["file_name", "symbol"], "left_anti").select("watchlist_id", "run_date", "symbol").distinct()


def archive_mismatch(stock_lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Valid current stock lines whose close matches no archived version of the bar."""
    typed = typed_lines(current_landings(stock_lines)).where(
        F.col("valid") & F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & F.col("close").isNotNull())
    versions = archive.select("symbol", "trade_date", shortest_decimal(F.col("close")).alias("close")).distinct()
    unmatched = typed.join(versions, ["symbol", "trade_date", "close"], "left_anti")
    stats = (archive.where(~F.isnan("close"))
             .groupBy("symbol", "trade_date")
             .agg(F.min("close").alias("archive_min_close"), F.max("close").alias("archive_max_close")))
    return unmatched.join(stats, ["symbol", "trade_date"], "left").select(
        "file_name", "line_no", "symbol", "trade_date", F.col("close").alias("landed_close"),
        "archive_min_close", "archive_max_close")


def missed_weeks(stock_lines: DataFrame) -> DataFrame:
    """Sundays strictly between a watchlist's first and last stock run on which it has no stock file.

    Runs themselves may have been on any day of the week.
    """
    runs = stock_lines.select("watchlist_id", "run_date").distinct()
    spans = runs.groupBy("watchlist_id").agg(
        F.next_day(F.min("run_date"), "Sun").alias("first"), F.date_sub(F.max("run_date"), 1).alias("last"))
    sundays = F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("run_date")
    return spans.where("first <= last").select("watchlist_id", sundays).join(runs, ["watchlist_id", "run_date"], "left_anti")


def files_to_repair(lines: DataFrame) -> DataFrame:
    """(watchlist_id, run_date, reason) of one kind's files whose week is missing or whose landing is rejected."""
    bad = typed_lines(current_landings(lines)).where(~F.col("valid"))
    rejected = bad.select("watchlist_id", "run_date", F.lit("rejected").alias("reason")).distinct()
    return missed_weeks(lines).withColumn("reason", F.lit("missing")).unionByName(rejected)


def weekly_performance(stock_lines: DataFrame) -> DataFrame:
    """Equal-weighted week return per landed stock file, from the lines it received.

    Lines are reduced to one row per landing and symbol before the landings in force are picked. Day and close
    go into one number, whose minimum is kept in place, as tasks would have to sort their lines for that of a struct.
    """
    typed = typed_lines(stock_lines).where(
        F.col("valid") & F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & F.col("close").isNotNull())
    sym = typed.withColumn("symbol", normalise_symbol(F.col("symbol")))
    # Closes have ten digits before the point at most, so days stand eleven digits further left.
    def place(day: str) -> Column:
        return F.unix_date(day).cast("decimal(7,0)") * F.lit(10**11).cast("decimal(12,0)")

    per = sym.groupBy("file_name", "landed_at", "watchlist_id", "run_date", "symbol").agg(
        F.min("trade_date").alias("first"), F.min(place("trade_date") + F.col("close")).alias("first_close"),
        F.max("trade_date").alias("last"), F.max(place("trade_date") - F.col("close")).alias("last_close"))
    per = per.join(latest_landing_per_file(stock_lines), ["file_name", "landed_at"], "left_semi").select(
        "watchlist_id", "run_date", "first", "last", (F.col("first_close") - place("first")).cast(PRICE_SQL).alias("first_close"),
        (place("last") - F.col("last_close")).cast(PRICE_SQL).alias("last_close"))
    ok = per.where((F.col("first") != F.col("last")) & (F.col("first_close") != 0))
    ret = F.try_divide(F.col("last_close").cast("double"), F.col("first_close").cast("double")) - 1
    return ok.withColumn("r", ret).groupBy("watchlist_id", "run_date").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("r").alias("mean_return"))


def distinct_symbols_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbol texts per day of the date text."""
    day = F.substring("date", 1, 10)
    return (lines.where(F.col("date").isNotNull()).groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_estimate")))


def heavy_volume_symbols(archive: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``min_share`` of all archived volume, with their share.

    Shares come from one partial aggregate per symbol, so the result is exact and the shuffle
    carries one row per symbol and task.
    """
    vol = archive.where(F.col("volume").isNotNull())
    per = vol.groupBy("symbol").agg(F.sum(F.col("volume").cast("double")).alias("v"))
    total = per.agg(F.sum("v").alias("total"))  # one row, joined to every symbol
    return (per.join(F.broadcast(total)).withColumn("share_estimate", F.try_divide("v", "total"))
            .where(F.col("share_estimate") >= min_share).select("symbol", "share_estimate"))
