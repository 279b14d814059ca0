"""Words as 64-bit hashes, and filters of fixed size over such hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_WORDS = 250_000  # words whose hashes a task remembers
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, an odd number that spreads bits


class WordHashes(dict):
    """The hash of each word (as bytes), 0 for ``mark`` alone; a repeated word is looked up instead of hashed again."""

    def __init__(self, mark: bytes | None = None) -> None:
        super().__init__()
        self.mark = mark

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        value = self[word] = 0 if word == self.mark else xxhash.xxh3_64_intdigest(word) or 1
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes; the order within a pair matters."""
    mixed = (left * FACTOR ^ right) * FACTOR
    return mixed ^ mixed >> np.uint64(32)


def parts_of(data: bytes, separator: bytes, size: int = 4 << 20) -> Iterator[bytes]:
    """``data`` in parts of about ``size`` bytes, each but the last ending with ``separator``."""
    start = 0
    while start < len(data):
        end = data.find(separator, start + size)
        end = len(data) if end < 0 else end + len(separator)
        yield data[start:end]
        start = end


def hash_filter(rows: DataFrame, column: str, bits: int = 1 << 26) -> np.ndarray:
    """A bitmap in which every hash in ``column`` (long) is marked; others are marked too, but rarely.

    Its size is fixed (8 MB by default), and so is what reaches Spark's driver. A table
    with more hashes than fit well marks more of the others.
    """
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = rows.select(place.alias("place")).selectExpr("int(shiftright(place, 6)) AS word", "shiftleft(1L, int(place & 63)) AS bit")
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are marked in a bitmap made by ``hash_filter``."""
    place = hashes & np.uint64(len(table) * 64 - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def pieces(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``size`` bytes (or one larger row)."""
    for batch in batches:
        step = max(1, batch.num_rows * size // max(batch.nbytes, size))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
