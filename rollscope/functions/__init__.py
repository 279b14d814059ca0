"""Column expressions shared by the analyses (built-in Spark functions only)."""

from rollscope.functions.exprs import (
    calendar_day,
    change_badge,
    conversion_badge,
    month_key,
    parse_seller_ref,
    parse_stock_pct,
    percent,
    regroup_tier,
    round_half_up,
    tier_rank,
    ts_bound,
)

__all__ = [
    "calendar_day",
    "change_badge",
    "conversion_badge",
    "month_key",
    "parse_seller_ref",
    "parse_stock_pct",
    "percent",
    "regroup_tier",
    "round_half_up",
    "tier_rank",
    "ts_bound",
]
