"""The transform as a SQL script, merged landings, and loads that read only their months."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quotestar.plans import audit_jobs, star_jobs
from quotestar.sources import tables as src


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_the_script_fills_the_star_as_the_append_load_does(spark, tables):
    expected = star_jobs.new_warehouse(spark, "append")
    expected.stage(src.bar_lines(spark, tables), src.company_info(spark, tables), src.indices_info(spark, tables))
    expected.populate_star_append()
    rows = star_jobs.star_rows(expected)
    found = star_jobs.populate_star_sql(spark, tables)
    assert found.exceptAll(rows).isEmpty() and rows.exceptAll(found).isEmpty()
    expected.run_populate_script()  # on top of the first run: everything again, with new date keys
    assert expected.table("date_dimension").count() == 2 * found.where("table_name = 'date_dimension'").count()


def test_merged_files_name_every_bad_line(spark, tables):
    found = star_jobs.compact_landed_files(spark, tables).collect()
    bad = audit_jobs.quarantined_landings(spark, tables).where("is_current").collect()

    def trace(row, file, line):
        return row["kind"], row[file], row[line] or 0, row["bad_fields"], row["line_text"]

    assert sorted(trace(row, "source_file", "source_line_no") for row in found) == sorted(
        trace(row, "file_name", "line_no") for row in bad)
    keys = [(row["kind"], row["year"], row["line_no"]) for row in found]
    assert len(set(keys)) == len(keys) > 0 and min(line for *_, line in keys) > 1


def test_merged_lines_are_taken_apart_once(spark, small_dir):
    plan = star_jobs.compact_landed_files(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_csv" not in plan and "csvtostructs" not in plan.lower()


def test_a_load_reads_only_the_months_it_touches(spark, small_dir):
    week = dt.date(2020, 1, 5)
    lines, lookups = src.bar_lines(spark, small_dir), (src.company_info(spark, small_dir), src.indices_info(spark, small_dir))
    loaded, expected = (star_jobs.new_warehouse(spark, name) for name in ("months", "whole"))
    loaded.stage(lines.where(F.col("run_date") < F.lit(week)), *lookups)
    loaded.upsert_star()
    loaded.stage(lines.where(F.col("run_date") == F.lit(week)), *lookups, [week])
    months = loaded.touched_months([week])
    assert months and set(months) <= {201912, 202001}
    read = loaded.staged_bars(None, months).inputFiles()
    assert {int(re.search(r"trade_month=(\d+)", file)[1]) for file in read} == set(months)
    loaded.upsert_star([week])
    expected.stage(lines.where(F.col("run_date") <= F.lit(week)), *lookups)
    expected.upsert_star()
    for kind in ("stock", "index"):
        columns = [name for name in expected.fact(kind).columns if name != "date_key"]
        one, other = (wh.fact(kind).select(columns) for wh in (loaded, expected))
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
