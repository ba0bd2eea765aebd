"""Deterministic "one winner per key" selection that stays skew-safe.

A winner is chosen with ``min`` over a struct of sort keys and payload. Unlike a window with
``row_number``, ``min`` is a partial aggregate: each map task reduces its rows of a key to one
before the shuffle, so a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Order = Sequence[tuple[str, str]]  # (column, "asc" | "desc"); NULLs always sort last


def _descending(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return -F.timestamp_diff("MICROSECOND", epoch, c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"cannot order {dtype} descending")


def sort_key(df: DataFrame, order: Order) -> Column:
    """A struct whose ascending order is ``order`` with NULLs last in every position."""
    parts = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        value = c if direction == "asc" else _descending(c, df.schema[name].dataType)
        parts += [c.isNull().alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*parts)


def pick_first(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (NULLs last); all columns kept.

    Remaining ties are broken by the other columns in order, ascending, so the result never
    depends on partitioning. NULL keys form their own group.
    """
    payload = [c for c in df.columns if c not in keys]
    tie = [c for c in payload if c not in {n for n, _ in order}]
    full_order = list(order) + [(c, "asc") for c in tie if _orderable(df.schema[c].dataType)]
    winner = F.min(F.struct(sort_key(df, full_order).alias("k"), F.struct(*payload).alias("p")))
    out = df.groupBy(*keys).agg(winner.alias("_w"))
    return out.select(*keys, *[F.col(f"_w.p.{c}").alias(c) for c in payload]).select(*df.columns)


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.MapType, T.BinaryType))
