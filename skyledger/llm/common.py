"""Helpers shared by the text operators: table access, shared scratch tables and word hashing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import ensure_checkpoint_dir

#: A word is a run of characters other than the ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTES = b" \t\n\r\x0b\x0c"

#: Texts are taken out of an Arrow batch in slices of this many, so that few exist as Python strings at once.
SLICE_ROWS = 256


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint directory and read it back.

    This cuts the lineage with files that every executor can read, so a lost
    executor costs a re-read instead of a recomputation, and Spark knows the
    table's size when it chooses joins.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int = 4) -> Column:
    """Stable fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def texts(column: pa.Array) -> Iterator[str | None]:
    """The strings of an Arrow column, a slice at a time."""
    for start in range(0, len(column), SLICE_ROWS):
        yield from column.slice(start, SLICE_ROWS).to_pylist()


def columns_of(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Rows of an Arrow batch as tuples, a slice at a time."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        part = batch.slice(start, SLICE_ROWS)
        yield from zip(*(part.column(n).to_pylist() for n in names))


_IS_WORD = np.ones(256, np.int8)
_IS_WORD[list(SPACE_BYTES)] = 0
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown by doubling."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 12, 1 << int(n - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hash of every word of a UTF-8 text, in order, from one running sum over its bytes."""
    if not data:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = _IS_WORD[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * powers_of(_BASE, len(raw)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers_of(_INVERSE, len(raw))[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole text when it has fewer words, at least one."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out += words[k:len(words) - size + 1 + k] * np.uint64(2 * k * k * 0x632BE5AB + 2 * k + 1)
    return mixed(out)


#: A side of a join with at most this many short rows is sent whole to every executor.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """Mark a table of short rows for a broadcast join if a count shows that it is small; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and give its rows a ``number``, from 0 on without gaps."""
    rows = materialise(df.withColumn("_row", F.monotonically_increasing_id()), name)
    part = F.shiftright("_row", 33)  # such an id holds the partition, then the row in it
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one short row for each partition
    starts = (rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    return (rows.withColumn("_part", part).join(small(starts), "_part")
            .withColumn("number", F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_row", "_start"))
