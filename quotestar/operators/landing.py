"""Landed bar files: the landing in force, strict staging, and per-landing summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions.casting import cast_bar_text
from quotestar.functions.ordering import pick_first
from quotestar.session import written

LINE_KEYS = ["kind", "file_name", "watchlist_id", "run_date", "landed_at", "line_no"]


def latest_landing_per_file(lines: DataFrame) -> DataFrame:
    """(file_name, landed_at) of each file's latest landing; one small row per file."""
    return lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def current_landings(lines: DataFrame) -> DataFrame:
    """Lines of the landings in force: for each file_name only its latest landed_at.

    The per-file maximum is a partial aggregate (small shuffle); the lines then meet it in a
    semi join, which adaptive execution turns into a broadcast when the file list is small.
    """
    return lines.join(latest_landing_per_file(lines), ["file_name", "landed_at"], "left_semi")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line typed strictly, with ``valid`` and ``reject_reason``."""
    keep = [c for c in LINE_KEYS if c in lines.columns]
    return cast_bar_text(lines, keep=keep)


def landing_validity(typed: DataFrame) -> DataFrame:
    """One row per landing (file_name, landed_at): ``all_valid`` and the count of bad lines."""
    return typed.groupBy("file_name", "landed_at").agg(
        F.min(F.col("valid").cast("int")).cast("boolean").alias("all_valid"),
        F.sum((~F.col("valid")).cast("int")).alias("invalid_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


def route_lines(lines: DataFrame) -> DataFrame:
    """Every line of each file's latest landing with its ``route``: its kind, or ``quarantine``.

    A landing with any invalid line stages none of its lines: its invalid lines are routed to
    quarantine (keeping line number and reason) and its valid lines are dropped. Lines of older
    landings are dropped too. One pass over the lines serves every staging table: they are typed and
    written once, and then meet one small row per file (its latest landing and whether all of it is valid).
    """
    return route_typed(written(typed_lines(lines), "typed-lines"))


def route_typed(typed: DataFrame) -> DataFrame:
    """:func:`route_lines` for lines typed before. They are read twice, so pass a table that is written."""
    latest = pick_first(landing_validity(typed), ["file_name"], [("landed_at", "desc")])
    routed = typed.join(latest.select("file_name", "landed_at", "all_valid"), ["file_name", "landed_at"])
    route = (F.when(F.col("all_valid"), F.col("kind"))
             .when(~F.col("valid"), F.lit("quarantine")))
    return routed.withColumn("route", route).where(F.col("route").isNotNull()).drop("all_valid")


def stage_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict staging of landed lines: (staged, quarantined), the two sides of :func:`route_lines`.

    Staged rows keep the line keys and the typed bar columns; repeated lines stay repeated.
    """
    return split_routes(route_lines(lines))


def split_routes(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    staged = routed.where(F.col("route") != "quarantine").drop("route", "valid", "reject_reason")
    quarantined = routed.where(F.col("route") == "quarantine").drop("route")
    return staged, quarantined


def staged_bars(lines: DataFrame) -> DataFrame:
    """Only the staged lines of :func:`stage_lines`."""
    return stage_lines(lines)[0]
