"""Page text and vector search on small rows built here."""

import math
import random
import time
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rollscope.llm.pages import extract_main_text, main_text, match, parse
from rollscope.llm.vectors import cheapest_reach, hilbert_keys, nearest_vectors, top_scores


def test_the_template_is_what_pages_of_a_host_share(spark):
    page = "<body><div class=x>Site name</div><div><p>{0} one &amp; only<p>{0}  two<br>more</div><div>All rights</div>"
    named = "<nav>menu</nav><article><h1>Title</h1><p>Same text</p><div class='comments'>nice!</div></article><footer>{0}</footer>"
    rows = [(i, f"http://plain.example/{i}", page.format(w)) for i, w in enumerate(("alpha", "beta", "gamma", "delta", "omega", "sigma"))]
    rows += [(10 + i, f"http://named.example/{i}", named.format(i)) for i in range(3)] + [(20, None, None), (21, "x", ""), (22, "x", "<p>alone <b>unclosed")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "alpha one & only\nalpha two more" and got[5] == "sigma one & only\nsigma two more"
    assert [got[i] for i in (10, 11, 12)] == ["Title\nSame text"] * 3
    assert (got[20], got[21], got[22]) == ("", "", "alone unclosed")


def test_names_that_only_mention_asides_hide_nothing():
    article = (
        "<div class='entry-header'><h1>Title</h1></div><div class=header>Lead</div><h2 id='related-work'>Related</h2><section id='search-algorithms'>Search</section>"
        "<section id=search>More</section><div class='comment-list'>nice!</div><div id=related>others</div><div class='wide ad-slot-3'>buy</div>"
    )
    text = "Title\nLead\nRelated\nSearch\nMore"
    for start in ("<body class='no-sidebar'><article class='has-comments'>", "<html class=menu><body class='has-header-image search'><div role=main class=banner>"):
        assert main_text(parse(f"{start}{article}"), None) == text
    assert main_text(parse(f"<body class='no-sidebar'><div class='site-header'>Site</div>{article}"), None) == "Title\nRelated\nSearch"


def test_asides_in_an_article_are_known_by_one_word():
    article = "<h1 class='share-price'>Title</h1><p>Text</p><div class='user-comments'>nice!</div><form class=x>mail</form><div class='newsletter-signup box'>join</div><ul class='share-buttons'><li>post</ul>"
    assert main_text(parse(f"<div class='with-comments'><article>{article}</article></div>")) == "Title\nText"


def test_deep_elements_are_read_and_hidden_alike():
    for deep in (160, 5_000):
        start, end = "<div>" * deep, "</div>" * deep
        page = f"<article>{start}<p>Text<script>code()</script><style>a b</style><nav>menu<nav>more</nav>last</nav><p>End{end}</article>"
        assert main_text(parse(page)) == "Text\nEnd"


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div>Site name</div><p>One story<p>of two lines"
    rows = [(i, "http://copies.example/", page) for i in range(30)] + [(50 + i, "http://mixed.example/", page) for i in range(6)]
    rows += [(90 + i, "http://mixed.example/", f"<body><div>Site name</div><p>Other {i}<p>story {i}") for i in range(2)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(30)} == {"Site name\nOne story\nof two lines"}
    assert {got[50 + i] for i in range(6)} == {"One story\nof two lines"} and got[91] == "Other 1\nstory 1"


def test_wide_pages_align_in_seconds():
    row = lambda i: f"<tr><td>{i}<td><b>x</b>" if i % 7 else f"<tr><td>{i}"
    a, b = (parse("<table>" + "".join(map(row, range(start, start + 10_000))) + "</table>") for start in (0, 3))
    started = time.monotonic()
    pairs = []
    assert match(a, b, pairs) > 10_000 and len(pairs) > 10_000
    assert time.monotonic() - started < 20


def best_match(a, b):
    """Simple tree matching by its definition."""
    if a.tag != b.tag:
        return 0
    best = defaultdict(int)
    for i, x in enumerate(a.children()):
        for j, y in enumerate(b.children()):
            best[i, j] = max(best[i - 1, j], best[i, j - 1], best[i - 1, j - 1] + best_match(x, y))
    return 1 + max(best.values(), default=0)


def test_short_cuts_find_the_largest_match():
    rng = random.Random(4)

    def tree(depth):
        return "".join(f"<{(tag := rng.choice('bui'))}>{tree(depth - 1)}</{tag}>" for _ in range(rng.randrange(4) if depth else 0))

    for _ in range(150):
        a, b = parse(tree(3)), parse(tree(3))
        pairs = []
        assert match(a, b, pairs) == match(a, b) == best_match(a, b) == len(pairs)


def test_size_does_not_change_how_pages_align():
    rng = random.Random(7)
    for many in (30, 1_200):
        items = "".join(rng.choice(("<i>{0}</i>", "<i><b>{0}</b></i>", "<u>{0}</u>")).format(k) for k in range(many))
        a, b = parse(f"<div>{items}<q>last</q></div>"), parse(f"<div><s>first</s>{items}</div>")
        pairs = []
        assert match(a, b, pairs) == len(pairs) == a.size - 1
        assert all(x.text() == y.text() for x, y in pairs if x.tag in ("i", "b", "u"))
    for deep in (20, 3_000):
        a, b = (parse("<div>" * deep + end) for end in ("<i>one</i><b>two</b>", "<b>two</b>"))
        pairs = []
        assert match(a, b, pairs) == len(pairs) == deep + 2


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_hilbert_neighbours_are_adjacent():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512)) and np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def vectors(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(400, 12)).round(3)
    matrix[50:120] = matrix[0]  # a third of the queries' best partners tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(matrix)]
    rows += [(1000, None, "x"), (1020, [float("nan")] * 12, "x"), (1040, [math.inf] * 12, "x"), (1060, [None] * 12, "x"), (1080, [], "x")]
    return matrix, spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")


def expected(scores, query, k):
    ids = np.delete(np.arange(len(scores)), query)
    return [(int(i), scores[i]) for i in ids[np.lexsort((ids, -scores[ids]))][:k]]


def test_exact_top_scores(spark):
    matrix, rows = vectors(spark)
    whole = np.floor(matrix * 1024).astype(int)
    for groups in (16384, 60):
        got = top_scores(rows, F.col("vec_id") % 20 == 0, group_rows=groups, block_rows=16).orderBy("query_id", "rank").collect()
        for q in range(0, 400, 20):
            assert [(r["vec_id"], r["score"]) for r in got if r["query_id"] == q] == expected(whole @ whole[q], q, 10)
        assert {r["query_id"] for r in got} == set(range(0, 400, 20))


def test_nearest_vectors(spark):
    matrix, rows = vectors(spark)
    got = nearest_vectors(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    hits = sum(len({r["vec_id"] for r in got if r["query_id"] == q} & {i for i, _ in expected(matrix @ matrix[q], q, 20)}) for q in range(0, 400, 20))
    assert len(got) == 400 and hits >= 0.9 * 400
    assert all(math.isclose(r["score"], matrix[r["query_id"]] @ matrix[r["vec_id"]], abs_tol=1e-9) for r in got)


def test_nearest_vectors_in_small_windows(spark):
    rng = np.random.default_rng(8)
    noise = rng.normal(size=(4000, 32))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    uneven = noise * rng.uniform(0.2, 1, (4000, 1))
    for matrix in (noise, uneven):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
        got = nearest_vectors(rows, F.col("vec_id") % 20 == 0, window_rows=128).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
        hits = sum(len({*r["ids"]} & {i for i, _ in expected(matrix @ matrix[r["query_id"]], r["query_id"], 20)}) for r in got)
        assert hits >= 0.9 * 200 * 20


def test_reach_follows_from_known_neighbours():
    close = pd.DataFrame({0: [0, 1, 0, 9], 1: [5, 0, 8, 1]})
    assert cheapest_reach(close, [40, 40], 1.0, 0) == (2, 1)
    assert cheapest_reach(close, [40, 40], 0.75, 0) == (2, 0)
    assert cheapest_reach(close, [4, 4], 1.0, 0) == (1, 4)


def test_repeated_ids_take_one_place(spark):
    matrix, rows = vectors(spark)
    some, whole = rows.where("vec_id % 20 between 1 and 9"), np.floor(matrix * 1024).astype(int)
    same = some.crossJoin(spark.range(12)).drop("id")
    shorter = some.crossJoin(spark.range(30)).withColumn("embedding", F.expr("transform(embedding, x -> x * (0.5 + id / 100))")).drop("id")
    for more in (same, shorter):
        exact, near = (search(rows.unionByName(more), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect() for search in (top_scores, nearest_vectors))
        for q in range(0, 400, 20):
            assert [(r["vec_id"], r["score"]) for r in exact if r["query_id"] == q] == expected(whole @ whole[q], q, 10)
            assert np.allclose([r["score"] for r in near if r["query_id"] == q], [s for _, s in expected(matrix @ matrix[q], q, 20)])


def test_no_vectors(spark):
    _, rows = vectors(spark)
    for search in (nearest_vectors, top_scores):
        assert search(rows.where("vec_id >= 1000"), F.lit(True)).count() == 0
        assert search(rows.where("vec_id = 1"), F.lit(True)).count() == 0
