"""Semantics pinned on the hand-made tables of ``edge_fixture``."""

import pytest

from rollscope.plans import funnels, report, supply, volume
from tests import edge_fixture as fx

P = fx.PARAMS


@pytest.fixture(scope="module")
def t(spark):
    return fx.build(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_funnel_keeps_unknown_sellers_as_blocked(t):
    # Excluded and unknown sellers' chats are blocked; orders can exceed chats;
    # the June order has no chat month and is lost.
    assert [tuple(r) for r in funnels.monthly_funnel(t, P).collect()] == [
        ("2026-04", "SEM SEGMENTO", 5, 5, 0, 0, 0, 0.0),
        ("2026-04", "SMB", 4, 2, 2, 2, 1, 50.0),
        ("2026-05", "SMB", 1, 0, 1, 2, 1, 200.0),
    ]


def test_seller_outcomes_credits_proactive_orders(t):
    assert rows(funnels.seller_outcomes(t, P)) == sorted(
        [
            (1, "MLB", "SMB", "SMB1", "B", "Pedido realizado"),
            (2, "MLB", "SMB", "SMB2", "A", "Pedido realizado"),
            (3, "MLB", "BIG SELLERS", "LM1", "C", "Pedido realizado"),
            (1, "MLB", "SMB", "SMB1", "B", "Sem pedido"),
            (4, "MLB", "SEM SEGMENTO", "LOLO", None, "Sem pedido"),
            (4, "MLA", "SEM SEGMENTO", "LOLO", None, "Sem pedido"),
            (6, "MLB", "SEM SEGMENTO", "LOLO", None, "Sem pedido"),
        ],
        key=repr,
    )


def test_delivery_funnel(t):
    assert rows(funnels.delivery_funnel(t, P)) == sorted(
        [("SMB1", 4, 3, 2), ("SMB2", 1, 0, 0), ("LM1", 1, 1, 0), ("LOLO", 3, 0, 0)], key=repr
    )


def test_conversion_funnel_is_delivery_funnel_without_delivered(t):
    assert rows(funnels.conversion_funnel(t, P)) == rows(
        funnels.delivery_funnel(t, P).select("sub_segment", "contacts", "converted")
    )


def test_portal_rate_counts_shipment_rows(t):
    assert rows(supply.portal_delivery_rate(t, P)) == [("SMB2", 2, 1, 50.0)]


def test_stock_is_weighted_by_chats(t):
    # (30 + 30 + 90) / 3: the reading of S1 counts once per chat of its day.
    assert rows(supply.stock_at_order(t, P)) == sorted([("SMB1", 50.0), ("LM1", None)], key=repr)


def test_emergency_cost_counts_repeated_snapshot_rows(t):
    assert rows(supply.emergency_cost(t, P)) == sorted([("HILO", 2, 9.0), ("SMB2", 1, 4.5)], key=repr)


def test_volume_band_counts_all_active_sellers(t):
    assert rows(report.volume_band_counts(t, P)) == sorted(
        [("LM1", "C", 1), ("SMB1", "B", 1), ("SMB1", "C", 1), ("SMB2", "A", 1)], key=repr
    )


def test_cohort_volume_impact(t):
    # Unmerged labels are not in the report order, so they sort after LOLO.
    assert [tuple(r) for r in volume.cohort_volume_impact(t, P).collect()] == [
        ("LOLO", 2, 200.0, 250.0, 25.0),
        ("SMB1", 1, 100.0, 150.0, 50.0),
        ("SMB2", 1, 0.0, 10.0, None),
    ]


def test_scorecard_merges_tiers_before_counting(t):
    assert rows(report.segment_scorecard(t, P)) == sorted(
        [
            ("LM", "C", 1, 1, 100.0, None, 0, 0.0),
            ("SMB", "A", 5, 3, 60.0, 50.0, 1, 4.5),
            ("HILO", None, 0, 0, None, None, 2, 9.0),
            ("LOLO", None, 3, 0, 0.0, None, 0, 0.0),
        ],
        key=repr,
    )


def test_scorecard_totals(t):
    total = [r for r in report.scorecard_totals(report.segment_scorecard(t, P)).collect() if r.sub_segment == "Total"]
    assert [tuple(r) for r in total] == [("Total", None, 9, 4, None, None, 3, 13.5)]


def test_cohort_impact_table_merges_before_averaging(t):
    assert [tuple(r) for r in volume.cohort_impact_table(t, P).collect()] == [
        ("SMB", 4, 2, 50.0, 80.0, 60.0),
        ("LOLO", 3, 2, 200.0, 250.0, 25.0),
    ]


def test_headline_kpis(t):
    (k,) = report.headline_kpis(report.segment_scorecard(t, P), P).collect()
    # pooled 4/9; mean of 100, 60 and 0 over tiers with chats
    assert tuple(k) == (3, 13.5, 4.5, 44.4, 53.3)


def test_projection_share_and_savings(t):
    costs = report.merged_emergency_cost(t, P)
    (pr,) = report.cost_projection(costs, P).collect()
    assert tuple(pr) == (13.5, 6.43, 45.0, 58.5)
    (sh,) = report.cost_share(costs, P).collect()
    assert tuple(sh) == (9.0, 13.5, 66.7)
    (sv,) = report.blocking_savings(costs, P).collect()
    assert tuple(sv) == (39.0, 30.0)


def test_policy_scenarios_cover_every_subset(t):
    out = {r.blocked: r for r in report.policy_scenarios(report.merged_emergency_cost(t, P), P).collect()}
    assert len(out) == 63
    assert out["HILO"].selected_usd == 9.0 and out["SMB"].selected_usd == 4.5
    assert out["LM,CORP,SMB,HILO,LOLO,MILO"].share_pct == pytest.approx(100.0)


def test_empty_scorecard_has_no_total_row(spark, t):
    empty = report.segment_scorecard(t, P).limit(0)
    assert report.scorecard_totals(empty).count() == 0
    (k,) = report.headline_kpis(empty, P).collect()
    assert k.emergency_orders == 0 and k.pooled_conversion_pct is None


def test_order_lead_time_splits_chats_by_order_side(t):
    # Chats 1 and 2 come after seller 1's 08:00 order; chat 11 is an hour
    # before its first order; chat 5 two hours before seller 3's order. Chat 3
    # only has an order after midnight, so it is not converted.
    got = {r.sub_segment: tuple(r)[1:] for r in funnels.order_lead_time(t, P).collect()}
    assert got["SMB"] == pytest.approx((3, 1, 2, 0, 100 / 3, 60.0, 60.0))
    assert got["LM"] == (1, 1, 0, 0, 100.0, 120.0, 120.0)
    assert set(got) == {"SMB", "LM"}


def test_seller_contact_frequency_counts_per_seller_and_site(t):
    got = {(r.month, r.sub_segment): r for r in funnels.seller_contact_frequency(t, P).collect()}
    # Seller 1 opened three April chats; seller 4 counts once per site, both
    # in the catch-all tier (inactive on MLB, no row on MLA).
    smb = got[("2026-04", "SMB")]
    assert (smb.contacting_sellers, smb.chats, smb.repeat_sellers, smb.max_chats) == (2, 4, 1, 3)
    lolo = got[("2026-04", "LOLO")]
    assert (lolo.contacting_sellers, lolo.chats, lolo.repeat_sellers, lolo.max_chats) == (3, 3, 0, 1)
    assert got[("2026-05", "SMB")].chats == 1
    assert set(got) == {("2026-04", "SMB"), ("2026-04", "LM"), ("2026-04", "LOLO"), ("2026-05", "SMB")}


def test_stock_at_emergency_compares_order_kinds(t):
    got = {r.sub_segment: tuple(r)[1:] for r in supply.stock_at_emergency(t, P, low_at=50.0).collect()}
    # Seller 2's emergency order has no shipment; the other SMB orders have
    # readings 30 and 90 on two of six orders.
    assert got["SMB"] == (1, 0, None, None, 6, 2, 60.0, 50.0)
    assert got["HILO"] == (1, 0, None, None, 1, 0, None, None)
    assert got["LM"] == (0, 0, None, None, 1, 0, None, None)


def test_shipment_lead_time_uses_first_delivered_status(t):
    got = {(r.sub_segment, r.kind): tuple(r)[2:] for r in supply.shipment_lead_time(t, P).collect()}
    # Orders 101 (S1) and 108 (S8) are delivered on 20 April at noon, 244 and
    # 96 hours after they were placed; S6 has no shipment rows.
    assert got[("SMB", "other")] == pytest.approx((6, 3, 2, 170.0, 229.2))
    assert got[("SMB", "emergency")] == (1, 0, 0, None, None)
    assert got[("LM", "other")] == (1, 1, 0, None, None)
    assert set(got) == {("SMB", "other"), ("SMB", "emergency"), ("LM", "other"), ("HILO", "other"), ("HILO", "emergency")}


def test_emergency_after_blocked_chat_looks_back_window_days(t):
    # Seller 2's blocked chat on 11 April is seven days before its emergency
    # order of 18 April; seller 5 never chatted.
    short = {r.sub_segment: tuple(r)[1:] for r in supply.emergency_after_blocked_chat(t, P).collect()}
    assert short == {"SMB": (1, 0, 0.0, 0.0), "HILO": (1, 0, 0.0, 0.0)}
    wide = {r.sub_segment: tuple(r)[1:] for r in supply.emergency_after_blocked_chat(t, P, window_days=7).collect()}
    assert wide == {"SMB": (1, 1, 100.0, 4.5), "HILO": (1, 0, 0.0, 0.0)}


def test_reading_delay_is_signed_minutes_to_first_reading(t):
    got = {r.sub_segment: tuple(r)[1:] for r in supply.reading_delay(t, P).collect()}
    # S1 is read at noon on 10 April, four hours after order 101; S6 was read
    # 35,940 minutes before order 106.
    assert got == {"SMB": (2, 1, 0, 0, -17850.0, pytest.approx(-3378.0))}


def test_emergency_after_blocked_chat_rejects_negative_window(t):
    with pytest.raises(ValueError):
        supply.emergency_after_blocked_chat(t, P, window_days=-1)
