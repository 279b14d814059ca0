"""Scalar expressions: parsing, rounding, tier merging and badges."""

from rollscope.config import DEFAULTS
from rollscope.functions.exprs import (
    change_badge,
    conversion_badge,
    parse_seller_ref,
    parse_stock_pct,
    percent,
    regroup_tier,
    round_half_up,
    tier_rank,
)


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_seller_ref_parsing(spark):
    refs = ["3001", " 3001 ", "+12", "-7", "TEST", "", "n/a", "3.0E9", "12a4", None, "99999999999999999999"]
    got = [r[0] for r in one_column(spark, refs, "r string").select(parse_seller_ref("r")).collect()]
    assert got == [3001, 3001, 12, -7, None, None, None, None, None, None, None]


def test_stock_parsing(spark):
    texts = ["45", " 37.5 ", ".5", "n/a", "", None, "1e2", "NaN", "12%"]
    got = [r[0] for r in one_column(spark, texts, "s string").select(parse_stock_pct("s")).collect()]
    assert got == [45.0, 37.5, 0.5, None, None, None, None, None, None]


def test_percent_divides_first_and_guards_zero(spark):
    df = spark.createDataFrame([(23, 80), (1, 0), (None, 5)], "n long, d long")
    got = [r[0] for r in df.select(round_half_up(percent("n", "d"), 1)).collect()]
    assert got == [28.7, None, None]


def test_round_half_away_from_zero(spark):
    df = one_column(spark, [0.25, -0.25, 2.5], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 1)).collect()] == [0.3, -0.3, 2.5]


def test_regroup_and_rank(spark):
    tiers = ["SMB1", "SMB3", "LM2", "SEM SEGMENTO", "CORP", "MILO", None, "OTHER"]
    df = one_column(spark, tiers, "t string")
    merged = [r[0] for r in df.select(regroup_tier("t", DEFAULTS.tier_mapping, null_as="LOLO")).collect()]
    assert merged == ["SMB", "SMB", "LM", "LOLO", "CORP", "MILO", "LOLO", "OTHER"]
    ranks = [r[0] for r in df.select(tier_rank(regroup_tier("t", DEFAULTS.tier_mapping), DEFAULTS.tier_order)).collect()]
    assert ranks == [3, 3, 1, 5, 2, 6, 7, 7]


def test_badges(spark):
    df = one_column(spark, [29.99, 30.0, 34.99, 35.0, None], "r double")
    assert [r[0] for r in df.select(conversion_badge("r", 30, 35)).collect()] == ["red", "yellow", "yellow", "green", None]
    df = one_column(spark, [-0.1, 0.0, 3.0, None], "c double")
    assert [r[0] for r in df.select(change_badge("c")).collect()] == ["red", "green", "green", None]
