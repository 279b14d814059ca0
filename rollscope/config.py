"""Parameters of the analyses, kept in one frozen dataclass.

Every value has the default used by the original analysis; callers override
single fields with ``dataclasses.replace(DEFAULTS, field=value)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Params:
    # Country sites in scope.
    sites: tuple[str, ...] = ("MLB", "MLA", "MLM", "MLC")
    # First calendar day of the observed period; it has no upper bound.
    start: date = date(2026, 4, 1)
    # Segmentation snapshot that labels every month, and the one after it.
    snapshot_date: date = date(2026, 4, 1)
    next_snapshot_date: date = date(2026, 5, 1)
    # Cohort months: the base month and the month compared with it.
    base_month: str = "2026-04"
    next_month: str = "2026-05"
    # Months covered by the seller volume tables (first day, exclusive end).
    volume_start: date = date(2026, 3, 1)
    volume_end: date = date(2026, 7, 1)
    # Support line and chat typification in scope (exact text).
    flavor: str = "support"
    topic: str = "Coil shipping"
    # Supply-order classes.
    flow_type: str = "PAPER_ROLL"
    self_service_centers: tuple[str, ...] = ("FAQ", "PROACTIVO_WIDGET")
    proactive_center: str = "PROACTIVO_CX"
    chat_channel: str = "CHAT"
    portal_channel: str = "PORTAL"
    emergency_center: str = "CX"
    emergency_type: str = "EMERGENCY"
    unit_cost_usd: float = 4.5
    # Internal test accounts left out of the analyses.
    excluded_sellers: tuple[int, ...] = (2990000007, 2990000013)
    excluded_segments: tuple[str, ...] = ("BIG SELLERS",)
    default_segment: str = "SEM SEGMENTO"
    default_sub_segment: str = "LOLO"
    # Tier merging for the report: small-business and large-merchant sub-tiers
    # collapse into one tier each, and the "no segment" label joins LOLO.
    tier_mapping: tuple[tuple[str, str], ...] = (
        ("SMB1", "SMB"),
        ("SMB2", "SMB"),
        ("SMB3", "SMB"),
        ("LM1", "LM"),
        ("LM2", "LM"),
        ("SEM SEGMENTO", "LOLO"),
    )
    # Report order of the merged tiers; anything else sorts after them.
    tier_order: tuple[str, ...] = ("LM", "CORP", "SMB", "HILO", "LOLO", "MILO")
    # Tiers that would lose the emergency channel under the proposed policy.
    blocked_tiers: tuple[str, ...] = ("HILO", "LOLO", "MILO")
    # Run-rate projection: months observed and months left in the year.
    elapsed_months: float = 2.1
    remaining_months: float = 7.0
    # Conversion badge thresholds, in percent.
    band_low: float = 30.0
    band_high: float = 35.0
    # Delivered status, compared after upper-casing and without trimming.
    delivered_status: str = "DELIVERED"

    @property
    def base_start(self) -> date:
        return _month_start(self.base_month)

    @property
    def next_start(self) -> date:
        return _month_start(self.next_month)

    @property
    def next_end(self) -> date:
        y, m = self.next_start.year, self.next_start.month
        return date(y + m // 12, m % 12 + 1, 1)


def _month_start(key: str) -> date:
    y, m = key.split("-")
    return date(int(y), int(m), 1)


DEFAULTS = Params()
