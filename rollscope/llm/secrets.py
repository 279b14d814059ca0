"""Secret scan: known credential patterns plus strings that a primed compressor finds novel.

Near words such as "password" or "token", a real secret is a string that
neither the code around it nor common identifiers explain. The scan measures
how many bytes a candidate adds to the compressed size of its surroundings,
with zstandard primed by the corpus's own identifiers, and reports candidates
that hardly compress. What was reported counts as sensitive context for what
follows, so that a key of many lines is found to its end.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from rollscope.llm.batches import add_columns

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
SENSITIVE = re.compile(
    r"passw|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|bearer|authorization", re.IGNORECASE | re.ASCII
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
LETTERS = "eeeeeeeeeeeetttttttttaaaaaaaaoooooooiiiiiiinnnnnnnsssssshhhhhhrrrrrrddddllllcccuuummmwwffggyyppbbvk"  # about as often as in English
LONG = re.compile(r"[A-Za-z0-9+/=]{30,}")
CANDIDATE_CHARACTER = re.compile(r"[A-Za-z0-9+/_=-]")
IDENTIFIER = re.compile(r"[A-Za-z_]{4,32}")
KINDS = ("assign", "access", "hex", "novel")
REACH = 80  # characters before and after a sensitive word in which candidates are sought, across lines
AROUND = 200  # characters on each side of a candidate that may explain it
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("value", StringType())]))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the three fixed patterns as (start, place of the kind in KINDS, end)."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]


def sensitive_windows(text: str) -> Iterator[tuple[int, int]]:
    """Disjoint ranges around sensitive words, from ``REACH`` characters before the first to ``REACH`` past the last."""
    start = end = -1
    for m in SENSITIVE.finditer(text):
        if m.start() - REACH > end:
            if end >= 0:
                yield start, end
            start = max(0, m.start() - REACH)
        end = min(len(text), m.end() + REACH)
    if end >= 0:
        yield start, end


def identifier_dictionary(docs: DataFrame, most: int = 4000) -> bytes:
    """The ``most`` most frequent identifiers near sensitive words in the whole corpus, commonest last.

    Identifiers have letters and underscores only and occur more than once, so a
    secret does not explain itself unless it is repeated and has no digit.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                for a, b in sensitive_windows(text):
                    seen.update(IDENTIFIER.findall(text, a, b))
            yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())}, pa.schema({"word": pa.string(), "n": pa.int64()}))

    top = (
        docs.select("text").where("text is not null").mapInArrow(count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "word").limit(most).collect()
    )
    return "\n".join(r["word"] for r in reversed(top)).encode()


class Novelty:
    """Marginal compressed size of a string after its surroundings and the identifier dictionary."""

    def __init__(self, identifiers: bytes) -> None:
        primer = zstandard.ZstdCompressionDict(identifiers.ljust(8, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primer.precompute_compress(level=3)
        # Characters drawn from common identifiers show the compressor how often each occurs, however short the text.
        self.usual = "".join(random.Random(1).choices(identifiers.decode() + LETTERS, k=2 * AROUND))
        self.compressor = zstandard.ZstdCompressor(dict_data=primer, write_content_size=False)

    def share(self, before: str, candidate: str, after: str) -> float:
        """Bytes that ``candidate`` adds, per byte of its own. Long strings around it, such as lines of a key, don't explain it."""
        before, after = LONG.sub("", before), LONG.sub("", after)
        around, own = f"{self.usual}\n{before}{after}\n{before}".encode(), candidate.encode()
        return (len(self.compressor.compress(around + own)) - len(self.compressor.compress(around))) / len(own)


def novel_spans(text: str, known: list[tuple[int, int]], novelty: Novelty, least: float) -> Iterator[tuple[int, int]]:
    """Strings near sensitive words that stay large when compressed and don't overlap ``known`` spans."""
    known, at, done = sorted(known), 0, 0
    for a, b in sensitive_windows(text):
        a = max(a, done)
        while a > done and CANDIDATE_CHARACTER.match(text, a - 1):  # the window may start inside a string
            a -= 1
        while (m := CANDIDATE.search(text, a)) and m.start() < b:
            start, a = m.span()
            while at < len(known) and known[at][1] <= start:
                at += 1
            if at < len(known) and known[at][0] < a:
                b = max(b, a + REACH)
            elif novelty.share(text[max(0, start - AROUND) : start], text[start:a], text[a : a + AROUND]) >= least:
                yield start, a
                b = max(b, a + REACH)
        done = max(a, b)


def find_secrets(docs: DataFrame, identifiers: bytes, least_novelty: float = 0.85, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: array of (kind, start, end, value), in order of start, then kind.

    Positions are code points of the whole text, the end exclusive. Kinds
    ``assign``, ``access`` and ``hex`` are pattern matches; ``novel`` are
    other strings near a sensitive word of which at least ``least_novelty``
    of the bytes stay after compression. A NULL text is empty and has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifiers)

    def scan(column: pa.Array) -> list[pa.Array]:
        novelty, rows = Novelty(shared.value), []
        for text in column.to_pylist():
            text = text or ""
            spans = known_spans(text)
            novel = novel_spans(text, [(s, e) for s, _, e in spans], novelty, least_novelty)
            spans += [(start, 3, end) for start, end in novel]
            rows.append([{"kind": KINDS[k], "start": s, "end": e, "value": text[s:e]} for s, k, e in sorted(spans)])
        kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "value": pa.string()})
        return [pa.array(rows, pa.list_(kind))]

    return add_columns(docs, "text", [StructField("secrets", SPANS)], scan, keep)
