"""Byte-level BPE encoding and decoding through a table of distinct words.

BPE never merges across words, so a word always gives the same ids. Each task
splits its texts into words, encodes every distinct word once, and joins the
ids back by position. Decoding joins ids to the bytes of their pieces.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField
from tokenizers import Tokenizer

from rollscope.llm.batches import add_columns

# The word pattern that byte-level BPE vocabularies of this family are built with.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class WordTable:
    """Ids of distinct words, as packed 32-bit integers; emptied when it holds ``most_words``."""

    def __init__(self, vocabulary: str, most_words: int = 200_000) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: np.int32(i).tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.most_words, self.ids = most_words, dict(self.special)

    def words(self, text: str) -> list[str]:
        """``text`` cut into words; code points newer than Python's tables are left to the tokenizer's own splitter."""
        if text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text)):
            return WORD.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """The packed ids of one text, special tokens written in it included."""
        words = []
        for part in self.cut.split(text) if self.cut and self.cut.search(text) else [text]:
            words += [part] if part in self.special else self.words(part)
        if len(self.ids) > self.most_words:
            self.ids = dict(self.special)
        if new := list(set(words).difference(self.ids)):
            for word, found in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
                self.ids[word] = np.array(found.ids, np.int32).tobytes()
        return b"".join(map(self.ids.__getitem__, words))


@cache
def word_table(vocabulary: str) -> WordTable:
    """One table for each worker process; it outlives a batch."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTable(vocabulary)


def read_vocabulary(path: str) -> str:
    """A byte-level BPE vocabulary file as text, which is sent to the tasks (the file need not exist there)."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    splitter = spec.get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return text


def read_pieces(vocabulary: str) -> list[bytes]:
    """The bytes of every id's piece; byte-level pieces spell each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    spec = json.loads(vocabulary)
    pieces = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    table = [b""] * (max(pieces.values()) + 1)
    for piece, i in pieces.items():
        table[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return table


def encode_column(texts: pa.Array, table: WordTable) -> pa.Array:
    """The ids of each text as a list; a NULL or empty text has none."""
    packed = [table.encode(t or "") for t in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def decode_column(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """The text of each list of ids: every id meets its piece, and the pieces' bytes lie in order."""
    data = pieces.take(ids.flatten()).cast(pa.large_binary())
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))])
    starts = np.frombuffer(data.buffers()[1], np.int64)[data.offset :][bounds] if len(data) else bounds
    held = memoryview(data.buffers()[2] or b"")
    return pa.array([str(held[a:b], "utf-8", "replace") for a, b in zip(starts[:-1], starts[1:])], pa.string())


IDS = StructField("ids", ArrayType(IntegerType()))
DECODED = StructField("decoded", StringType())


def encode_texts(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text; a NULL or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return add_columns(docs, "text", [IDS], lambda texts: [encode_column(texts, word_table(shared.value))], keep)


def decode_ids(rows: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """``rows`` with ``decoded``, the text of column ``ids``; NULL ids give empty text.

    Bytes that are no valid UTF-8 become the replacement character. An id
    outside the vocabulary is an error.
    """
    shared = rows.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))
    return add_columns(rows, "ids", [DECODED], lambda ids: [decode_column(ids, pa.array(shared.value, pa.binary()))], keep)


def round_trip(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids`` and the text ``decoded`` from them, in one pass over the texts."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, read_pieces(vocabulary)))

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = encode_column(texts, word_table(shared.value[0]))
        return [ids, decode_column(ids, pa.array(shared.value[1], pa.binary()))]

    return add_columns(docs, "text", [IDS, DECODED], both, keep)
