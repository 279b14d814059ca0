"""Main text of web pages by wrapper induction.

Pages of one host share a template. The DOM trees of some of a host's pages are
aligned by simple tree matching: aligned nodes whose text never changes are the
template, the others are slots. Every page is then aligned with that wrapper, and
what lies in slots is its content.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Generator, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain, groupby, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text, and words that mark such an element in its class, id or role.
HIDDEN = frozenset("head script style noscript template iframe object svg canvas form button select textarea nav aside footer dialog".split())
ASIDE = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb breadcrumbs cookie "
    "cookies consent notice alert popup modal newsletter subscribe share sharing social related recommended comment comments respond disqus "
    "header masthead footer complementary contentinfo search".split()
)
# Words that say nothing about an element's content: "site-footer" and "comment-list" mean a footer and comments, "entry-header" no site header.
NEUTRAL = frozenset("site posts links list box container wrapper widget area bar block slot form".split())
CONTENT = frozenset(("html", "body", "main", "article"))  # their classes describe the page, as in "no-sidebar"
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul caption".split()
)
# An open element that a start tag ends, unless one of the fences lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
# Inside an article one such word in a class or role is enough: "user-comments" and "newsletter-signup" are no part of it.
TELLING = frozenset("ad ads advert adverts advertisement comments cookie cookies disqus newsletter promo share sharing signup sponsored subscribe".split())


@lru_cache(4096)
def aside_words(names: str) -> frozenset[str]:
    """The words of ``ASIDE`` in those of the names (of a class, id or role) that hold no other words but neutral ones."""
    words = ({w for w in re.split(r"[^a-z]+", name) if w} - NEUTRAL for name in names.lower().split())
    return frozenset(chain.from_iterable(w for w in words if w <= ASIDE))


@lru_cache(4096)
def telling_words(names: str) -> frozenset[str]:
    """The words of ``TELLING`` in the names of a class or role."""
    return TELLING.intersection(re.split(r"[^a-z]+", names.lower()))


class Node:
    """An element: its tag, the words that mark it as no article text, and its parts in order (texts and elements)."""

    __slots__ = ("tag", "marks", "parts", "slot", "shape", "size", "page", "start", "end")

    def __init__(self, tag: str, marks: frozenset[str] = frozenset(), page: list[str] | None = None, start: int = 0) -> None:
        self.tag, self.marks, self.parts, self.slot = tag, marks, [], False
        self.shape, self.size = hash(tag), 1  # of the whole subtree; see measure()
        self.page, self.start, self.end = page or [""], start, start  # where its text lies in that of the page

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def text(self) -> str:
        return self.page[0][self.start : self.end]


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing elements whose end tags were left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts, self.length, self.page = [], 0, [""]
        self.root = Node("", page=self.page)
        self.open = [self.root]

    def close_from(self, i: int) -> None:
        for node in self.open[i:]:
            node.end = self.length
        del self.open[i:]

    def finish(self) -> Node:
        self.close()
        self.close_from(0)
        self.page[0] = "".join(self.texts)
        return self.root

    def end(self, tags: set[str], fences: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.close_from(i)
                return
            if self.open[i].tag in fences:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end({"p"}, {"td", "th", "table", "button", "object"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        tag = "main" if ("role", "main") in attrs else tag
        marks = frozenset()
        if attrs and tag not in CONTENT:
            # Ids of headings, and of sections in an article, are link targets made from their titles.
            titled = tag in HEADINGS or tag == "section" and any(n.tag in ("article", "main") for n in self.open)
            marks = marks.union(*(aside_words(v) for k, v in attrs if v and (k in ("class", "role") or k == "id" and not titled)))
            telling = frozenset().union(*(telling_words(v) for k, v in attrs if v and k in ("class", "role")))
            if telling and tag not in HEADINGS and any(n.tag in ("article", "main") for n in self.open):
                marks |= telling
        node = Node(tag, marks, self.page, self.length)
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.end({tag}, set())

    def handle_data(self, data):
        self.open[-1].parts.append(data)
        self.texts.append(data)
        self.length += len(data)


def measure(root: Node) -> Node:
    """``root`` with the shape (a hash of all tags in their places) and the size of every subtree."""
    order = [root]
    for node in order:
        order += node.children()
    for node in reversed(order):
        below = node.children()
        node.shape, node.size = hash((node.tag, *(c.shape for c in below))), 1 + sum(c.size for c in below)
    return root


def parse(html: str) -> Node:
    """The tree of a page."""
    builder = TreeBuilder()
    builder.feed(html)
    return measure(builder.finish())


def match(a: Node, b: Node, pairs: list[tuple[Node, Node]] | None = None) -> int:
    """Simple tree matching: the size of the largest order-preserving match of two trees with equal roots.

    With ``pairs``, the matched nodes are added to it. Subtrees of equal shape match in
    full, and so do equal children at both ends of two elements, whatever lies between: only
    the rest is weighed, and no two shapes twice. Trees may be of any depth and width.
    """
    scores: dict[tuple[int, int], int] = {}
    if (known := plain_match(a, b, pairs, scores)) is not None:
        return known
    steps, total = [align(a, b, pairs, scores)], None
    while steps:  # instead of recursion, which has a limit
        try:
            steps.append(align(*steps[-1].send(total), scores))
            total = None
        except StopIteration as end:
            steps.pop()
            total = end.value
    return total


def plain_match(a: Node, b: Node, pairs: list[tuple[Node, Node]] | None, scores: dict[tuple[int, int], int]) -> int | None:
    """The match of two trees if no children have to be weighed for it, else None."""
    if a.tag != b.tag:
        return 0
    if a.shape == b.shape:
        if pairs is not None:
            same = [(a, b)]
            for x, y in same:
                same += zip(x.children(), y.children())
            pairs += same
        return a.size
    if a.size == 1 or b.size == 1:
        if pairs is not None:
            pairs.append((a, b))
        return 1
    return scores.get((a.shape, b.shape)) if pairs is None else None


def align(a: Node, b: Node, pairs: list[tuple[Node, Node]] | None, scores: dict[tuple[int, int], int]) -> Generator[tuple, int, int]:
    """The match of two elements with children; yields the children (with ``pairs`` or None) whose match it needs first."""
    if pairs is not None:
        pairs.append((a, b))
    left, right, total = a.children(), b.children(), 1
    first, last = 0, 0
    while first < min(len(left), len(right)) and left[first].shape == right[first].shape:
        total += plain_match(left[first], right[first], pairs, scores)
        first += 1
    while last < min(len(left), len(right)) - first and left[-1 - last].shape == right[-1 - last].shape:
        total += plain_match(left[-1 - last], right[-1 - last], pairs, scores)
        last += 1
    left, right = left[first : len(left) - last], right[first : len(right) - last]
    if left and right:
        rows, columns = ({n.shape: n for n in side} for side in (left, right))
        weights = np.zeros((len(rows), len(columns)), np.int32)
        for i, x in enumerate(rows.values()):
            for j, y in enumerate(columns.values()):
                known = plain_match(x, y, None, scores)
                weights[i, j] = (yield x, y, None) if known is None else known
        places = [{shape: i for i, shape in enumerate(kinds)} for kinds in (rows, columns)]
        row, column = (np.array([place[n.shape] for n in side]) for place, side in zip(places, (left, right)))

        def below(above: np.ndarray, i: int) -> np.ndarray:
            """The best totals with child ``i`` on the left too, for each number of children on the right."""
            best = above.copy()
            np.maximum(best[1:], above[:-1] + weights[row[i]][column], out=best[1:])
            return np.maximum.accumulate(best)

        # Only some lines of the table are kept; those between are made again on the way back.
        step = isqrt(len(left)) + 1
        line = np.zeros(len(right) + 1, np.int32)
        kept = []
        for i in range(len(left)):
            if i % step == 0:
                kept.append(line)
            line = below(line, i)
        total += int(line[-1])
        i, j = (len(left), len(right)) if pairs is not None else (0, 0)
        while i and j:
            start = (i - 1) // step * step
            best = [kept[start // step]]
            for k in range(start, i):
                best.append(below(best[-1], k))
            while i > start and j:
                weight, here, above = weights[row[i - 1], column[j - 1]], best[i - start], best[i - start - 1]
                if weight and here[j] == above[j - 1] + weight:
                    i, j = i - 1, j - 1
                    if plain_match(left[i], right[j], pairs, scores) is None:
                        yield left[i], right[j], pairs
                elif here[j] == above[j]:
                    i -= 1
                else:
                    j -= 1
    scores[a.shape, b.shape] = total
    return total


class Wrapper:
    """The template of a host, learnt from every page shown to it.

    It is the tree of the first page. A node is a slot once its text differs, or the node is missing, in
    another page. Copies of one page say nothing about the template, so a page counts only if its text is new.
    """

    def __init__(self) -> None:
        self.tree: Node | None = None
        self.seen: set[int] = set()

    def learn(self, page: Node) -> None:
        key = hash(page.text())
        if key in self.seen:
            return
        self.seen.add(key)
        if self.tree is None:
            self.tree = page
            return
        pairs: list[tuple[Node, Node]] = []
        match(self.tree, page, pairs)
        matched, todo = {id(a): b for a, b in pairs}, [self.tree]
        while todo:
            node = todo.pop()
            other = matched.get(id(node))
            node.slot = node.slot or other is None or node.text().split() != other.text().split()
            todo += node.children() if node.slot else ()  # below an equal node all is equal

    def template(self, page: Node) -> set[int]:
        """The ids of the nodes of ``page`` that are template; none if only one text was learnt."""
        if len(self.seen) < 2:
            return set()
        pairs: list[tuple[Node, Node]] = []
        match(page, self.tree, pairs)
        return {id(a) for a, b in pairs if not b.slot and (words := a.text().split()) and words == b.text().split()}


def main_text(page: Node, wrapper: Wrapper | None = None) -> str:
    """The blocks of the page's content, a line each.

    Template nodes are left out, and so are slots marked as menus, adverts, comments
    and the like. If the page names its article or main part, that part is the
    content as a whole, because copies of one article look like a template.
    """
    hidden = lambda n, inside=False: n.tag in HIDDEN or bool(n.marks - {"header"} if inside else n.marks)  # an article's header has its title
    roots, todo = [], [page]
    while todo:
        node = todo.pop()
        if hidden(node):
            continue
        if node.tag in ("article", "main"):
            roots.append(node)
        else:
            todo += reversed(node.children())
    inside = bool(roots)
    template = wrapper.template(page) if wrapper and not inside else set()
    blocks: list[str] = []
    parts: list[Node | str | None] = list(reversed(roots or [page]))
    while parts:
        part = parts.pop()
        if part is None:  # the end of a block
            blocks.append("\n")
        elif isinstance(part, str):
            blocks.append(" ".join(re.split(r"\s+", part)))
        elif not hidden(part, inside) and (inside or id(part) not in template and part.tag != "header"):
            blocks.append("\n" if part.tag in BLOCKS else " " if part.tag in ("br", "td", "th") else "")
            if part.tag in BLOCKS:
                parts.append(None)
            parts += reversed(part.parts)
    lines = (" ".join(line.split()) for line in "".join(blocks).split("\n"))
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, ahead: int = 8) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html), from its whole html (NULL: empty text).

    Pages are brought together by host, and each is shown to the host's wrapper before the text of
    the page ``ahead`` places earlier is read; a task never holds more pages than that at once.
    A host with more than a thousandth of all pages (at most a thousand hosts) is
    dealt out in parts of that size, each with a wrapper of its own. Pages without
    a host in their url share one group.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.coalesce(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1), F.lit(""))).alias("host"))
    share = max(20.0, pages.count() / 1000)
    large = hosted.groupBy("host").count().where(F.col("count") > share).select("host", F.ceil(F.col("count") / share).alias("parts"))
    dealt = (
        hosted.join(F.broadcast(large), "host", "left")
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))))
        .repartition("host", "part").sortWithinPartitions("host", "part", "page_id")
        .select("page_id", "url", "html", "host", "part")
    )

    def read_texts(group: Iterator[tuple[object, str, Node]]) -> Iterator[tuple[object, str, str]]:
        wrapper, held = Wrapper(), deque()
        for page in group:
            wrapper.learn(page[2])
            held.append(page)
            if len(held) > ahead:
                page_id, url, tree = held.popleft()
                yield page_id, url, main_text(tree, wrapper)
        for page_id, url, tree in held:
            yield page_id, url, main_text(tree, wrapper)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = (row for batch in chain([first], batches) for row in batch.to_pylist())
        for _, group in groupby(rows, lambda row: (row["host"], row["part"])):
            texts = read_texts((row["page_id"], row["url"], parse(row["html"] or "")) for row in group)
            while some := list(islice(texts, 500)):
                ids, urls, found = zip(*some)
                arrays = [pa.array(ids, first.schema.field("page_id").type), pa.array(urls, pa.string()), pa.array(found, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return dealt.mapInArrow(extract, f"page_id {kind}, url string, text string")
