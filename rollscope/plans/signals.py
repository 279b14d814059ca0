"""Signs that ordering by chat fails: days out of line, and what the unserved chats were about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import percent
from rollscope.operators.aggregates import stage_counts
from rollscope.operators.matching import order_day_flags, same_day_flag
from rollscope.operators.scopes import chat_orders, topic_contacts
from rollscope.plans.funnels import converted_contacts
from rollscope.sources.tables import Tables

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def unusual_days(t: Tables, p: Params = DEFAULTS, most_spreads: float = 4.5) -> DataFrame:
    """Per site and day with in-scope chats: conversion, its usual level for that weekday, and whether it departs from it.

    Usual is the median of the site's same weekdays; ``spread_pct`` is the site's median distance from
    it. Medians keep single broken days from moving the level they are held against. A day is
    unusual if it is more than ``most_spreads`` times the spread away.
    """
    days = stage_counts(converted_contacts(t, p), ["site", "day"], ("converted",)).withColumn("conversion_pct", percent("converted", "contacts"))
    distance = F.abs(F.col("conversion_pct") - F.col("expected_pct"))
    return (
        days.withColumn("expected_pct", F.median("conversion_pct").over(Window.partitionBy("site", F.weekday("day"))))
        .withColumn("spread_pct", F.median(distance).over(Window.partitionBy("site")))
        .withColumn("unusual", distance > most_spreads * F.col("spread_pct"))
    )


def subject_terms_by_outcome(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """For each word in the subjects of in-scope chats, how strongly it goes with chats left without an order.

    Words are runs of letters, combining marks and digits, in lower case; a chat has each of its words
    once. ``log_odds`` compares the odds of the word among unconverted and converted chats that have any
    word, half a chat added to every count; it is positive for words of unconverted chats.
    """
    rows = same_day_flag(topic_contacts(t.contacts, p, also=("subject",)), order_day_flags(chat_orders(t.service_orders, p)))
    words = F.transform(F.regexp_extract_all("subject", F.lit(WORD), F.lit(0)), F.lower)
    rows = rows.select("contact_id", "hit", F.coalesce(words, F.array().cast("array<string>")).alias("words"))
    chats = rows.groupBy("contact_id").agg(F.max("hit").alias("converted"), F.max(F.size("words") > 0).alias("worded")).where("worded")
    split = (F.count_if(~F.col("converted")), F.count_if("converted"))
    totals = chats.agg(split[0].alias("all_blocked"), split[1].alias("all_converted"))
    counts = (
        rows.select("contact_id", F.explode("words").alias("word")).distinct().join(chats, "contact_id")
        .groupBy("word").agg(split[0].alias("blocked"), split[1].alias("converted"))
    )
    odds = lambda part, whole: F.log((F.col(part) + 0.5) / (F.col(whole) - F.col(part) + 0.5))
    return counts.join(F.broadcast(totals)).select("word", "blocked", "converted", (odds("blocked", "all_blocked") - odds("converted", "all_converted")).alias("log_odds"))
