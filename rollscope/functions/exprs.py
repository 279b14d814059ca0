"""Scalar column expressions.

All of them compile to JVM expressions inside whole-stage code generation; none
evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# A base-10 integer with an optional sign, after surrounding spaces are removed.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number such as 45, 37.5, .5 or -3.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp, as written (no zone shift for NTZ values)."""
    return F.to_date(_col(ts))


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` month label of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def ts_bound(df: DataFrame, column: str, day: date | datetime) -> Column:
    """A literal for comparing ``df[column]`` with midnight of ``day``.

    The literal gets the column's own timestamp type, so that the comparison
    stays a plain range predicate that Parquet pushdown understands.
    """
    text = day.isoformat() if isinstance(day, date) and not isinstance(day, datetime) else str(day)
    kind = "timestamp_ntz" if isinstance(df.schema[column].dataType, TimestampNTZType) else "timestamp"
    return F.lit(text).cast(kind)


def parse_seller_ref(ref: Column | str) -> Column:
    """Seller id from its text form: trimmed, base-10, optional sign, 64-bit.

    Anything else (``''``, ``'TEST'``, ``'3.0E9'``, ``'12a4'``, overflow) gives
    NULL instead of an error.
    """
    t = F.trim(_col(ref))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def is_malformed_seller_ref(ref: Column | str) -> Column:
    """True for a non-NULL reference that :func:`parse_seller_ref` rejects."""
    c = _col(ref)
    return c.isNotNull() & parse_seller_ref(c).isNull()


def parse_stock_pct(text: Column | str) -> Column:
    """Stock percentage from text: trimmed plain decimal number, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def is_malformed_stock_pct(text: Column | str) -> Column:
    c = _col(text)
    return c.isNotNull() & parse_stock_pct(c).isNull()


def percent(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` with true division; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)


def round_half_up(c: Column | str, dp: int) -> Column:
    """Round half away from zero (``F.round``, not banker's rounding)."""
    return F.round(_col(c), dp)


def regroup_tier(tier: Column | str, mapping: Iterable[tuple[str, str]], null_as: str | None = None) -> Column:
    """Map tier labels through ``mapping``; other labels are kept unchanged."""
    c = _col(tier)
    pairs = list(mapping)
    if not pairs:
        out = c
    else:
        expr = F.when(c == F.lit(pairs[0][0]), F.lit(pairs[0][1]))
        for src, dst in pairs[1:]:
            expr = expr.when(c == F.lit(src), F.lit(dst))
        out = expr.otherwise(c)
    if null_as is not None:
        out = F.coalesce(out, F.lit(null_as))
    return out


def tier_rank(tier: Column | str, order: Iterable[str]) -> Column:
    """1-based position of ``tier`` in ``order``; unknown labels rank last."""
    c = _col(tier)
    labels = list(order)
    expr = F.when(c == F.lit(labels[0]), F.lit(1))
    for i, label in enumerate(labels[1:], start=2):
        expr = expr.when(c == F.lit(label), F.lit(i))
    return expr.otherwise(F.lit(len(labels) + 1))


def conversion_badge(rate: Column | str, low: float, high: float) -> Column:
    """Traffic light: red below ``low``, green from ``high``, yellow between; NULL stays NULL."""
    r = _col(rate)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r < F.lit(low), F.lit("red"))
        .when(r >= F.lit(high), F.lit("green"))
        .otherwise(F.lit("yellow"))
    )


def change_badge(change: Column | str) -> Column:
    """Red for a fall, green for zero or a rise, NULL for NULL."""
    c = _col(change)
    return F.when(c < 0, F.lit("red")).when(c >= 0, F.lit("green"))
