"""Helpers that run vectorised text functions over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rollscope.session import new_run_folder


PIECE_BYTES = 4 << 20  # batches are worked on in pieces of about this size


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back, so that later steps don't compute them again."""
    path = new_run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def add_columns(
    rows: DataFrame,
    source: str,
    fields: Sequence[StructField],
    make: Callable[[pa.Array], list[pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``rows`` with new columns that ``make`` computes from column ``source``.

    ``make`` gets a piece of an Arrow batch of the column at a time and returns one array
    per field. Columns in ``keep`` (default: all) stay; one whose name equals a
    new field's, whatever its case, gives way to the new one.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([*(rows.schema[c] for c in kept), *fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = max(1, whole.num_rows * PIECE_BYTES // max(whole.nbytes, PIECE_BYTES))
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                made = make(batch.column(source))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], names)

    return rows.select(*dict.fromkeys([*kept, source])).mapInArrow(run, schema)


def runs_of_texts(texts: Sequence[str], most_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding up to ``most_chars`` characters (or one longer text)."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > most_chars:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def hashed_ngrams(texts: Sequence[str], size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of lower-cased texts padded with one space each side.

    Returns all hashes in text order (each below ``2 ** bits``) and the offset
    of each text's first one, with the total at the end. A text shorter than
    the n-gram is padded to yield one n-gram.
    """
    padded = [f" {t.lower()} ".ljust(size) for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    last = len(chars) - size + 1
    mixed = np.zeros(last, np.uint32)
    for k in range(size):
        mixed = (mixed ^ chars[k : k + last]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    hashes = mixed & np.uint32((1 << bits) - 1)
    ends = np.cumsum(lengths)
    inside = np.ones(len(chars), bool)  # n-grams that don't cross into the next text
    for k in range(1, size):
        inside[ends - k] = False
    return hashes[inside[:last]], np.concatenate([[0], np.cumsum(lengths - size + 1)])
