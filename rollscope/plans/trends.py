"""How each seller's payment volume moves: the day it shifted, and the month to come.

Payments are summed per seller and day or month first. What is left of a seller is a
row per day, which windows follow in order, or one short array of months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import calendar_day
from rollscope.plans.funnels import converted_contacts
from rollscope.plans.volume import paying_rows, seller_monthly_volume
from rollscope.sources.tables import Tables

EXACT = "decimal(38,0)"


def daily_cents(payments: DataFrame, start: date, end: date) -> DataFrame:
    """Per seller and day in ``[start, end)`` with payments their sum in cents; ``at`` counts the days since ``start``."""
    day = F.date_diff(calendar_day("approved_ts"), F.lit(start))
    return paying_rows(payments, start, end).groupBy("seller_id", day.alias("at")).agg(F.sum((F.col("amount_usd") * 100).cast("bigint")).alias("cents"))


def best_split(daily: DataFrame, days: int, least_days: int) -> DataFrame:
    """Per seller the split of all ``days`` into two parts whose daily sums lie closest to their own means.

    With ``n`` days before the split and ``first`` as their sum, the squared differences fall by
    ``(days * first - n * total)^2 / (days * n * (days - n))``. Between two days with payments ``first`` stays the
    same, and then no split is better than both the first and the last one, so only these are compared.
    Gains are rounded to find the few splits that can be best; exact gains decide among them, and the
    earliest of equal ones wins. ``spread`` is ``days`` times all squared differences. Sellers without any,
    or with a day of unknown amounts, have no row.
    """
    by_day = Window.partitionBy("seller_id").orderBy("at")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = daily.select(
        "seller_id", "at", "cents", F.sum("cents").over(so_far).alias("upto"), F.sum("cents").over(all_days).alias("total"),
        F.lag("at", 1, -1).over(by_day).alias("previous"), F.lead("at").over(by_day).alias("next"),
    )
    whole = lambda c: c.cast(EXACT)
    gap = lambda n, first: days * first - n * F.col("total")
    weight = lambda n: F.lit(days).cast("bigint") * n * (days - n)

    # Splits as (whether allowed, n, first): the first and last since the previous day with payments, and the first after the last such day.
    before, low, high = F.col("upto") - F.col("cents"), F.greatest(F.col("previous") + 1, F.lit(least_days)), F.least(F.col("at"), F.lit(days - least_days))
    after = F.greatest(F.col("at") + 1, F.lit(least_days))
    ends = [(low <= high, low, before), (low < high, high, before), (F.col("next").isNull() & (after <= days - least_days), after, F.col("upto"))]

    gains = [F.when(allowed, gap(n, first).cast("double") * gap(n, first) / weight(n)) for allowed, n, first in ends]
    squares = F.sum(whole(F.col("cents")) * whole(F.col("cents"))).over(all_days)
    likely = (
        sums.withColumn("gain", F.greatest(*gains))
        .select(
            "*", F.max("gain").over(all_days).alias("most"), F.every(F.col("cents").isNotNull()).over(all_days).alias("known"),
            (whole(days * whole(squares)) - whole(whole(F.col("total")) * whole(F.col("total")))).alias("spread"),
        )
        .where(F.col("known") & (F.col("spread") > 0) & (F.col("gain") >= F.col("most") * (1 - 1e-12)))
    )
    splits = [F.when(allowed, F.struct(n.alias("n"), first.alias("first"), whole(gap(n, first)).alias("gap"), whole(weight(n)).alias("weight"))) for allowed, n, first in ends]
    # The gain as a whole number and a fraction: equal fractions give equal doubles, and others differ by far more than a rounding error.
    squared, divisor = whole(F.col("split.gap") * F.col("split.gap")), F.col("split.weight")
    rest = squared % divisor
    gain = F.struct(whole((squared - rest) / divisor), rest.cast("double") / divisor.cast("double"), -F.col("split.n"))
    return (
        likely.select("seller_id", "total", "spread", F.explode(F.array(*splits)).alias("split"))
        .where(F.col("split").isNotNull())
        .groupBy("seller_id")
        .agg(F.max_by(F.struct("split.n", "split.first", "total", "spread"), gain).alias("best"))
        .select("seller_id", "best.*")
    )


def volume_change_points(t: Tables, p: Params = DEFAULTS, least_days: int = 14, days_before: int = 14) -> DataFrame:
    """The day on which each seller's daily payment volume shifted, and the last chat without an order shortly before.

    The day splits the volume months into two parts of at least ``least_days`` whose daily
    sums lie closest to their own means, ``before_usd`` and ``after_usd``. ``explained`` is the share
    of the squared differences that the split removes. ``blocked_day`` is the latest day with an
    unconverted in-scope chat, from ``days_before`` days before the shift to its day. Sellers whose days
    are all alike have no row. Exact for sellers with up to 10^15 cents in these months.
    """
    days = (p.volume_end - p.volume_start).days
    number = lambda c: c.cast("double")
    n, first, total = F.col("n"), F.col("first"), F.col("total")
    gap = number(days * first - n * total)
    shifts = best_split(daily_cents(t.payments, p.volume_start, p.volume_end), days, least_days).select(
        "seller_id", F.date_add(F.lit(p.volume_start), n).alias("change_day"),
        (number(first) / n / 100).alias("before_usd"), (number(total - first) / (days - n) / 100).alias("after_usd"),
        (gap * gap / (n * (days - n)) / number(F.col("spread"))).alias("explained"),
    )
    blocked = converted_contacts(t, p).where(~F.col("converted")).groupBy("seller_id").agg(F.collect_set("day").alias("blocked"))
    near = F.filter("blocked", lambda day: day.between(F.date_sub("change_day", days_before), F.col("change_day")))
    return shifts.join(blocked, "seller_id", "left").withColumn("blocked_day", F.array_max(near)).drop("blocked")


def months_between(start: date, end: date) -> list[str]:
    """Month keys from the month of ``start`` to the month of ``end``, both included."""
    return [f"{m // 12}-{m % 12 + 1:02}" for m in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)]


def seller_volume_forecast(t: Tables, p: Params = DEFAULTS, first_forecast: int = 2, weight: float = 0.4) -> DataFrame:
    """Each seller's expected payment volume for a month, from the months before it alone.

    Forecast are the month after the volume months and those of them that have at least ``first_forecast``
    before them, for sellers with an earlier payment. Volumes are smoothed exponentially from the
    seller's first month on, the latest month counting ``weight``. Logarithms are smoothed, not
    dollars, so that one exceptional month does not carry the forecast. A month of refunds counts as 0.
    ``actual_usd`` is NULL for the month that the payments don't reach.
    """
    months = months_between(p.volume_start, p.volume_end)
    in_month = lambda c, m: F.max(F.when(F.col("month") == m, F.col(c)))
    volumes = seller_monthly_volume(t, p).groupBy("seller_id").agg(F.array(*(in_month("volume_usd", m) for m in months[:-1])).alias("usd"))
    forecasts = F.explode(F.array(*(F.struct(F.lit(m).alias("month"), F.lit(k).alias("known")) for k, m in enumerate(months) if k >= first_forecast)))

    def smooth(level: Column, usd: Column) -> Column:
        value = F.log1p(F.greatest(F.coalesce(usd.cast("double"), F.lit(0.0)), F.lit(0.0)))
        return F.when(level.isNotNull(), level + weight * (value - level)).when(usd.isNotNull(), value)

    known = F.slice("usd", F.lit(1), F.col("forecast.known"))
    actual = F.when(F.col("forecast.known") < len(months) - 1, F.coalesce(F.get("usd", F.col("forecast.known")), F.lit(0))).cast("decimal(28,2)")
    return (
        volumes.select("seller_id", "usd", forecasts.alias("forecast"))
        .select("seller_id", F.col("forecast.month").alias("month"), F.expm1(F.aggregate(known, F.lit(None).cast("double"), smooth)).alias("forecast_usd"), actual.alias("actual_usd"))
        .where("forecast_usd is not null")
    )
