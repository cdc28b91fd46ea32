"""Token ids in compressed byte planes.

Texts become ids, each document followed by an end id. The ids of a shard form
one binary file: a header, a chunk index, a document index, and the chunks. A
chunk holds ``CHUNK_IDS`` ids (the last of a shard fewer) as four byte planes,
first the low byte of every id, then the next, each a zstandard frame of its
own: high bytes are nearly constant and shrink to almost nothing. The chunk
index gives the place of every frame, so a reader decodes only what it needs.

File layout, little-endian: ``TPL1``; the number of chunks, documents and ids
(unsigned 64-bit); for each chunk four frame sizes (unsigned 32-bit); for each
document its id (signed 64-bit) and number of ids (unsigned 64-bit); the frames.

Shards hold ranges of document ids in ascending order. Spark writes them as
rows (shard, file), so any storage that Spark can write to will do, and a
task that is run again replaces its rows. Null and empty texts have the end id
alone; documents with equal ids stay next to each other; documents without an
id come last, in the order of their texts, and have ``NO_ID`` in the index.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.common import columns_of, materialise, read_table

MAGIC = b"TPL1"
#: Stands in a file's document index for a missing document id.
NO_ID = -2**63
CHUNK_IDS = 1 << 16
#: A shard file is closed when it holds this many ids, or after the document that passes it.
SHARD_IDS = 1 << 22
END_ID = 2
PLANES = 4
LEVEL = 3
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Up to here lower case works letter by letter and no composition applies, so that pieces can be split in advance.
PLAIN_LIMIT = "İ"
#: Python splits at these separators, tokenizers do not.
NOT_SPLITTING = "\x1c\x1d\x1e\x1f"
#: Words and pieces remembered by a worker before it starts anew.
KEPT_WORDS = 800_000
KEPT_PIECES = 800_000


class WordEncoder:
    """Encodes texts with a byte-pair tokenizer whose pieces never cross white space, remembering words it has seen.

    The result equals the tokenizer's own for the whole text. Words of plain
    Latin letters are split into pieces here and go straight to the tokenizer's
    model; others go through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        by_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {i: by_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(33, ord(PLAIN_LIMIT))}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            letters = piece if piece.isascii() else piece.translate(self.byte_letters)
            ids = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        if max(word) >= PLAIN_LIMIT or "<|" in word:
            return self._whole(word)
        if word.isalpha():
            return self._piece(word.lower())
        if word[-1] in ".,;:!?" and word[:-1].isalpha():
            return self._piece(word[:-1].lower()) + self._piece(word[-1])
        return b"".join([self._piece(p) for p in PIECES.findall(word.lower())])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        text = text or ""
        if any(c in text for c in NOT_SPLITTING):
            return self._whole(text)
        words = text.split()
        try:
            return b"".join([self.words[w] for w in words])
        except KeyError:
            if len(self.words) > KEPT_WORDS:
                self.words.clear()
            if len(self.pieces) > KEPT_PIECES:
                self.pieces.clear()
            for word in set(words).difference(self.words):
                self.words[word] = self._word(word)
            return b"".join([self.words[w] for w in words])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; workers keep it from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def pack(documents: list[tuple[int, bytes]]) -> bytes:
    """One shard file of (document id, ids) pairs."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    data = b"".join(ids for _, ids in documents)
    sizes, frames = [], []
    for start in range(0, len(data), PLANES * CHUNK_IDS):
        block = np.frombuffer(data[start:start + PLANES * CHUNK_IDS], np.uint8).reshape(-1, PLANES)
        planes = [compressor.compress(plane.tobytes()) for plane in np.ascontiguousarray(block.T)]
        sizes.append([len(p) for p in planes])
        frames += planes
    index = np.array([(i, len(ids) // PLANES) for i, ids in documents], "<i8")
    return b"".join([MAGIC, struct.pack("<3Q", len(sizes), len(documents), len(data) // PLANES),
                     np.array(sizes, "<u4").tobytes(), index.tobytes(), *frames])


def unpack(file: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, ids) of every document of a shard file, decoding chunk by chunk."""
    if file[:4] != MAGIC:
        raise ValueError("not a token plane file")
    n_chunks, n_docs, _ = struct.unpack_from("<3Q", file, 4)
    sizes = np.frombuffer(file, "<u4", n_chunks * PLANES, 28).reshape(-1, PLANES)
    index = np.frombuffer(file, "<i8", 2 * n_docs, 28 + 4 * sizes.size).reshape(-1, 2)
    at = 28 + 4 * sizes.size + index.nbytes
    decompressor = zstandard.ZstdDecompressor()
    ids, chunk = np.empty(0, "<u4"), 0
    for doc_id, n in index.tolist():
        parts, have = [ids], len(ids)
        while have < n:
            planes = []
            for size in sizes[chunk].tolist():
                planes.append(np.frombuffer(decompressor.decompress(file[at:at + size]), np.uint8))
                at += size
            parts.append(np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel())
            have += len(parts[-1])
            chunk += 1
        ids = np.concatenate(parts)
        yield doc_id, ids[:n]
        ids = ids[n:]


def write_shards(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> DataFrame:
    """Encode all texts into shard files, in ascending order of document id: (part, shard, n_ids, file)."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, waiting, size, shard, part = encoder(tokenizer).encode, [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([size], pa.int64()),
                 pa.array([pack(waiting)], pa.binary())], ["part", "shard", "n_ids", "file"])

        for batch in batches:
            for part, i, t in columns_of(batch, "part", "doc_id", "text"):
                waiting.append((NO_ID if i is None else i, encode_text(t) + end))
                size += len(waiting[-1][1]) // PLANES
                if size >= SHARD_IDS:
                    yield closed()
                    waiting, size, shard = [], 0, shard + 1
        if waiting:
            yield closed()

    order = F.asc_nulls_last("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")).asc()
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    return materialise(ordered.mapInArrow(encode, "part int, shard int, n_ids long, file binary"), "token-shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from the shard files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, file = batch.column("start")[row].as_py(), batch.column("file")[row].as_py()
                ids, n, crc = (np.array(x, np.int64) for x in
                               zip(*((i, len(x), zlib.crc32(x.tobytes())) for i, x in unpack(file))))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start + np.cumsum(n) - n), pa.array(n),
                                                  pa.array(crc)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one short row for each file
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return (shards.join(starts, ["part", "shard"]).select("start", "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written."""
    return read_shards(write_shards(read_table(spark, root, "documents"), tokenizer_path()))
