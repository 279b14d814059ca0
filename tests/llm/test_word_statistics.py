"""Phrases, source vocabularies and similar texts against brute-force versions, on small rows with odd cases among them."""

import random
import re
from collections import Counter, defaultdict
from functools import partial

import pytest

from rollscope.llm import divergence, phrases, similar_texts
from rollscope.llm.grams import hash_filter

COMMON = "the of and river stone window garden paper".split()
ODD = [None, "", " \n\t", "x", "...", "The of. The of", "É ñ ß 漢字\x1c  😀 the\tof", "the river stone " * 3_000, "the river, " * 400]


def made_up_text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    text = " ".join(rng.choice(COMMON if rng.random() < 0.7 else [f"w{rng.randrange(40)}"]).capitalize() for _ in range(words))
    return re.sub(r" (\w*[aeiou] )", lambda m: rng.choice([" ", " ", "\t", ", ", "\n"]) + m[1], text)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(i, t) for i, t in enumerate(ODD)] + [(100 + i, made_up_text(i)) for i in range(60)]
    texts += [(200 + i, made_up_text(i // 3, 80 + i)) for i in range(30)] + [(300, made_up_text(1)), (300, made_up_text(1)), (300, "another text"), (None, made_up_text(2)), (None, "only here and nowhere else at all")]
    rows = [(i, t, ["aa", "bb", None][n % 7 % 3], [None, "s1", "s2", "ß"][n % 4], "clash", "clash", 7) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n string, ID string, rank int").repartition(5).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("most", [2000, 5])
def test_phrases(docs, most, monkeypatch):
    monkeypatch.setattr(phrases, "PATH_WORDS", 5)
    least = 6
    found, words = defaultdict(Counter), Counter()
    for r in docs.collect():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(r["text"])):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[r["lang"] or "und"] += len(own)
            found[r["lang"] or "und"].update(tuple(own[i : i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    want = set()
    for lang, f in found.items():
        phrase = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        outer = Counter()
        for p, a in phrase.items():
            for inner in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                outer[inner] = max(outer[inner], a)
        ranked = []
        for p, a in phrase.items():
            if 100 * outer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want |= {(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)}
    got = [tuple(r) for r in phrases.collocations(docs, least, most=most).collect()]
    assert len(got) == len(want) > 10 and set(got) == want


def divergence_by_hand(rows, least, most):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, terms = r["lang"] or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(r["text"]))
        counts[lang, r["source"] or ""].update(terms)
        docs[lang].update(set(terms))
    want = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, d in docs[lang].items() if d >= least]
        sources = [s for own, s in counts if own == lang]

        def shares(*groups):
            n = {t: sum(counts[lang, s][t] for s in groups) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}

        whole, own = shares(*sources), {s: shares(s) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])[:most]
            want |= {(lang, s, part, o.decode(), -v, i) for part, items in (("pair", pairs), ("term", terms)) for i, (v, o) in enumerate(items, 1)}
    return want


@pytest.mark.parametrize("least, most, block", [(3, 50, 256), (3, 4, 2), (500, 50, 1)])
def test_source_divergence(docs, least, most, block, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK", block)
    monkeypatch.setattr(divergence, "TERMS_PER_TASK", 10)
    got = [tuple(r) for r in divergence.source_divergence(docs, least, most).collect()]
    want = divergence_by_hand(docs.collect(), least, most)
    assert len(got) == len(want) and set(got) == want


def near_copies(seed: int, many: int, words: int, changes: int) -> list[str]:
    """Copies of one text, each with some words replaced, so that few pairs of them are similar."""
    rng = random.Random(seed)
    base = [f"b{seed}x{k}" for k in range(words)]
    texts = []
    for n in range(many):
        copy = list(base)
        for k in range(rng.randrange(changes + 1)):
            copy[rng.randrange(words)] = f"n{n}k{k}"
        texts.append(" ".join(copy))
    return texts


def test_similar_texts(spark, docs, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 4)
    texts = near_copies(1, 150, 120, 5) + near_copies(2, 60, 14, 1) + near_copies(3, 40, 40, 2) + ["a b c d e f g h", "a b c d e f g h i", "a b c d", "A B\nC D"]
    both = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = []
    for i, text in both.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        rows.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group[top(a)] = top(b)
    least = defaultdict(list)
    for k, (i, _) in enumerate(rows):
        least[top(k)] += [i] if i is not None else []
    want = Counter((i, len(x), min(least[top(k)], default=None)) for k, (i, x) in enumerate(rows))
    assert Counter(map(tuple, similar_texts.similar_text_groups(both).collect())) == want


def test_many_repeated_shingles_bring_no_other_sets_together(spark, monkeypatch):
    # Filters this full mark every shingle, as larger ones do for very large tables.
    monkeypatch.setattr(similar_texts, "hash_filter", partial(hash_filter, bits=64))
    monkeypatch.setattr(similar_texts, "SLICE", 100, raising=False)
    heads = [[7, *range(1000 * i, 1000 * i + 41)] for i in range(1, 31)] + [[*range(30), 900 + i] for i in range(2)]
    rows = [(i + (i > 9) * (1 << 33), bytes([i]), 100, head) for i, head in enumerate(heads)]
    sets = spark.createDataFrame(rows, "row long, id binary, n long, head array<long>")
    assert {r["id"][0] for r in similar_texts.listed(sets, 80).collect()} == {30, 31}


def test_boundary_follows_the_cost():
    assert similar_texts.boundary({10: 100}, {10: 10}, 80) < 10  # short lists are cheaper to scan
    assert similar_texts.boundary({10: 100}, {10: 10_000}, 80) == 12  # long ones are not; the next larger size, 13, is similar to none of 10


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (phrases.collocations(none), divergence.source_divergence(none), similar_texts.similar_text_groups(none)):
        assert made.count() == 0
