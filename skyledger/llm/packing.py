"""Packing by power-of-two decomposition: training sequences that never mix documents.

A document's ids, closed by an end id, are cut into pieces whose lengths are
powers of two: as many of the greatest length as fit, then the binary digits of
the rest, longest first. Every piece is a sequence of its own. Sequences of equal
length form a bucket and have consecutive numbers, the shortest bucket first, so
a range of numbers is a batch of one shape; there is no padding at all.

Null and empty texts have the end id alone and give one piece of length 1.
Repeated rows and rows without an id are packed like any other.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.common import columns_of, materialise, read_table, small

LONGEST = 1024
END_ID = 0
ID_BYTES = 4
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Characters that count as white space for the tokenizer.
_WHITE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: No token crosses these chunks: a word with the blank before it, or white space.
CHUNKS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: How the tokenizer cuts a chunk further, for the characters below.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+| +")
_PLAIN = re.compile(f"[ -~{chr(0xA1)}-{chr(0x24F)}]+")
#: Chunks, and the pieces in them, remembered by a worker before it starts anew.
KEPT_CHUNKS = 800_000
#: Ids in a batch that leaves a worker.
BATCH_IDS = 1 << 20


class ChunkEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the chunks it has seen.

    The result equals the tokenizer's own for the whole text. Chunks of Latin
    letters and signs go straight to the tokenizer's model, others through the
    whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        by_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {i: by_bytes.pre_tokenize_str(chr(i))[0][0] for i in [*range(32, 127), *range(0xA1, 0x250)]}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()
        return ids

    def _chunk(self, chunk: str) -> bytes:
        blank = self.byte_letters[32] if chunk[0] == " " else ""
        word = chunk[1:] if blank else chunk
        if word.isascii():
            if word.isalpha():
                return self._piece(blank + word)
            if word[:-1].isalpha() and word[-1] in ".,;:!?":
                return self._piece(blank + word[:-1]) + self._piece(word[-1])
        if not _PLAIN.fullmatch(chunk):
            return self._whole(chunk)
        return b"".join([self._piece(p.translate(self.byte_letters)) for p in PIECES.findall(chunk)])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        text = text or ""
        if any(s in text for s in self.special):
            return self._whole(text)
        chunks = CHUNKS.findall(text)
        try:
            return b"".join([self.chunks[c] for c in chunks])
        except KeyError:
            if len(self.chunks) > KEPT_CHUNKS:
                self.chunks.clear()
                self.pieces.clear()
            for chunk in set(chunks).difference(self.chunks):
                self.chunks[chunk] = self._chunk(chunk)
            return b"".join([self.chunks[c] for c in chunks])


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The process's encoder for a tokenizer file; workers keep it from task to task."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def binary_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``n``, as few as possible, the longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def cut_documents(docs: DataFrame, tokenizer: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """(part, place, doc_id, start, length, doc_tokens, ids) of every piece, written once.

    ``place`` counts the pieces of one length within a task's ``part``. ``ids`` are little-endian unsigned 32-bit integers.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError(f"the greatest length must be a power of two, not {longest}")
    end = array("I", [end_id]).tobytes()
    names = ["part", "place", "doc_id", "start", "length", "doc_tokens", "ids"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, places, rows, size = encoder(tokenizer).encode, Counter(), [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for part, doc_id, text in columns_of(batch, "part", "doc_id", "text"):
                ids = encode(text) + end
                n, start = len(ids) // ID_BYTES, 0
                for length in binary_lengths(n, longest):
                    rows.append((part, places[length], doc_id, start, length, n, ids[start * ID_BYTES:(start + length) * ID_BYTES]))
                    places[length] += 1
                    start += length
                size += n
                if size >= BATCH_IDS:
                    yield packed()
                    rows, size = [], 0
        if rows:
            yield packed()

    return materialise(docs.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(
        cut, "part int, place long, doc_id long, start long, length long, doc_tokens long, ids binary"), "packed-pieces")


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", longest: int = LONGEST,
         end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): one row for each piece, which fills its sequence."""
    pieces = cut_documents(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
                           tokenizer, longest, end_id)
    counts = materialise(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "packed-counts")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shorter = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)  # one row for each length
    buckets = counts.groupBy("length").agg(F.sum("n").alias("n")).select(
        "length", F.coalesce(F.sum("n").over(shorter), F.lit(0)).alias("bucket"))
    starts = (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(buckets), "length")
              .select("length", "part", (F.col("bucket") + F.col("before")).alias("first")))
    return pieces.join(small(starts), ["length", "part"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens", (F.col("first") + F.col("place")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every piece of every document, and the sequence that it fills."""
    return pack(read_table(spark, root, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
