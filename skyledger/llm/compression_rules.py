"""Quality rules from how well a text compresses.

Repetitive text compresses far better than prose of its length, random text
far worse. The ratio (zstandard bytes over UTF-8 bytes) is taken of the whole
document and of its chunks, once for each size of ``CHUNK_BYTES``: small chunks
find short runs of noise, large ones passages that repeat at a distance. The last
chunk is what remains, so every byte is tested. Short texts compress less, so the
accepted band depends on the length. A document is kept when its own ratio lies
in its band and, at every chunk size, at most ``MAX_BAD_CHUNKS`` of its bytes lie
in chunks that leave theirs.

Null and empty texts have no words and fail the base rules.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import SPACE_BYTES, read_table, shingle_hashes, texts, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LEVEL = 3
CHUNK_BYTES = (256, 1024, 4096)
MAX_BAD_CHUNKS = 0.25
#: Bytes from which a band holds, and the least and largest accepted ratio, for prose in alphabetic scripts.
BANDS = [
    (0, 0.65, 4.00),
    (60, 0.60, 1.60),
    (120, 0.53, 1.10),
    (250, 0.51, 0.95),
    (500, 0.48, 0.85),
    (1000, 0.445, 0.80),
    (2000, 0.43, 0.75),
    (4000, 0.405, 0.72),
    (8000, 0.39, 0.70),
    (16000, 0.36, 0.70),
]


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words (as hashes) that lie in a run of ``window`` words found at least twice in the text, the first included."""
    if len(words) <= window:
        return 0
    runs = shingle_hashes(words, window)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    covered = np.zeros(len(words) + 1, np.int64)
    covered[starts] += 1
    covered[starts + window] -= 1
    return int((np.cumsum(covered) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def in_band(size: int, compressed: int, bands: list[tuple[int, float, float]] = BANDS) -> bool:
    _, least, most = bands[bisect_right(bands, size, key=lambda band: band[0]) - 1]
    return least * size <= compressed <= most * size


def bad_share(data: bytes, chunk: int, compressor: zstandard.ZstdCompressor) -> float:
    """Share of the bytes that lie in chunks outside their band; 0 for a text of one chunk, which is judged as a whole."""
    if len(data) <= chunk:
        return 0.0
    chunks = [data[i:i + chunk] for i in range(0, len(data), chunk)]
    return sum(len(x) for x in chunks if not in_band(len(x), len(compressor.compress(x)))) / len(data)


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio, bad_chunks, in_bands of one text."""
    text = text or ""
    data = text.encode()
    words = word_hashes(data)
    n_spaces = len(data) - len(data.translate(None, SPACE_BYTES))
    bad = max(bad_share(data, chunk, compressor) for chunk in CHUNK_BYTES)
    size = len(compressor.compress(data))
    return (len(words), len(text) - n_spaces, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(text),
            repeated_words(words), size / max(len(data), 1), bad,
            in_band(len(data), size) and bad <= MAX_BAD_CHUNKS)


_FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
           "n_repeat_words": pa.int64(), "ratio": pa.float64(), "bad_chunks": pa.float64(), "in_bands": pa.bool_()}


def text_measures(text: Column) -> Column:
    """Struct of the measures of a text column."""

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "ratio double, bad_chunks double, in_bands boolean")
    def measures(values: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        rows = [measure(t, compressor) for t in texts(values)]
        columns = zip(*rows) if rows else [[] for _ in _FIELDS]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _FIELDS.values())],
                                          list(_FIELDS))

    return measures(text)


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document; base_failed: too few words or too many in repeated runs."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (docs.select(F.col(doc_id).alias("doc_id"), text_measures(F.col(text)).alias("found"))
            .select("doc_id", "found.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("in_bands")))


def document_compression(spark: SparkSession, root: str) -> DataFrame:
    """The compression verdict on every document."""
    return judge(read_table(spark, root, "documents"))
