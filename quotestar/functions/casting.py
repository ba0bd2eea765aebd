"""Strict typing of landed bar text, and byte-width checks of lookup text.

Everything is built from JVM-side expressions (regular expressions, ``try_cast``,
``try_to_date``), so the checks stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.schemas import BAR_FIELDS, BAR_SYMBOL_WIDTH, PRICE_FIELDS, PRICE_SQL

# Accepted text shapes, to the very end: \z, unlike $, allows no final line break. Prices: optional sign, up to
# ten digits, optional point and digits.
PRICE_PATTERN = r"^[+-]?[0-9]{1,10}(\.[0-9]+)?\z"
# Dates: yyyy-MM-dd, optionally followed by a midnight time.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
# Volumes: a whole number, optionally written with a zero fraction.
VOLUME_PATTERN = r"^([+-]?[0-9]+)(?:\.0+)?\z"


def empty_as_null(c: Column) -> Column:
    """Any empty field is NULL."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def price_from_text(text: Column) -> Column:
    """Decimal(20,10) from plain decimal text, rounded half up; NULL when the text is not valid."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_SQL))


def date_from_text(text: Column) -> Column:
    """Date from yyyy-MM-dd text (optionally with ' 00:00:00'); NULL when not a real date."""
    return F.when(text.rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def volume_from_text(text: Column) -> Column:
    """Bigint from whole-number text ('100.0' is 100); NULL when not whole or beyond 64 bits."""
    return F.regexp_extract(text, VOLUME_PATTERN, 1).try_cast("bigint")  # no match gives an empty text, and that NULL


def cast_bar_text(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the eight text fields of bar lines and mark invalid lines.

    Input has the text columns symbol, date, open, high, low, close, adj_close, volume. Output
    keeps the columns in ``keep`` and adds the typed fields (NULL where invalid), ``valid`` and
    ``reject_reason`` (NULL when valid, else the failed checks joined by '; '). NULL fields are
    valid and stay NULL; an empty field counts as NULL. No trimming; case is kept.
    """
    keep = keep or []
    text = {c: empty_as_null(F.col(c)) for c in BAR_FIELDS}
    typed = {
        "symbol": F.when(F.octet_length(text["symbol"]) <= BAR_SYMBOL_WIDTH, text["symbol"]),
        "date": date_from_text(text["date"]),
        **{c: price_from_text(text[c]) for c in PRICE_FIELDS},
        "volume": volume_from_text(text["volume"]),
    }
    # Values are typed in a step of their own, so that the checks below read them instead of typing anew.
    corrupt = F.col("_corrupt_record").isNotNull() if "_corrupt_record" in df.columns else F.lit(False)
    step = df.select(
        *keep, corrupt.alias("corrupt"), *(value.alias(c) for c, value in typed.items()),
        *(text[c].isNotNull().alias(f"has_{c}") for c in BAR_FIELDS))
    reasons = {"symbol": f"symbol over {BAR_SYMBOL_WIDTH} bytes"} | {c: f"bad {c}" for c in BAR_FIELDS[1:]}
    problems = [F.when(F.col(f"has_{c}") & F.col(c).isNull(), F.lit(reason)) for c, reason in reasons.items()]
    problems.append(F.when(F.col("corrupt"), F.lit("wrong number of fields")))
    out = step.select(
        *keep, *(F.col(c).alias("trade_date" if c == "date" else c) for c in typed),
        F.nullif(F.concat_ws("; ", *problems), F.lit("")).alias("reject_reason"),
    )
    return out.withColumn("valid", F.col("reject_reason").isNull())


def width_problems(limits: dict[str, int]) -> Column:
    """Reason text naming each column whose UTF-8 byte length exceeds its limit; NULL if none."""
    parts = [
        F.when(F.octet_length(F.col(c)) > n, F.lit(f"{c} over {n} bytes")) for c, n in limits.items()
    ]
    reason = F.concat_ws("; ", *parts)
    return F.when(reason == "", F.lit(None).cast("string")).otherwise(reason)


def shortest_decimal(c: Column) -> Column:
    """A double as decimal(20,10): its shortest decimal text rounded half up; NaN gives NULL."""
    return F.when(~F.isnan(c), c.cast("string").try_cast(PRICE_SQL))


def plain_text(c: Column) -> Column:
    """A double as plain decimal text (no exponent), NaN and NULL as NULL, for CSV landing."""
    s = c.cast("string")
    wide = s.try_cast("decimal(38,20)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(wide, r"0+$", ""), r"\.$", ".0")
    return F.when(F.isnan(c) | c.isNull(), F.lit(None).cast("string")).when(
        s.contains("E"), trimmed
    ).otherwise(s)
