"""Near-duplicate documents: a Jaccard join of word shingles by banded MinHash.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of at least ``THRESHOLD``. Groups are the connected
documents.

1. Documents with the same words in the same order are copies; they are
   counted and go on as one.
2. Every text has ``TREES`` bands of MinHash values, all of one length: the longest,
   up to ``MAX_DEPTH``, with which two texts at the threshold agree in at least one
   band with probability ``RECALL``.
3. Texts with an equal band are compared exactly, on their shingle sets. Large
   buckets are dealt out in blocks, and each pair of blocks is a piece of work
   of bounded size. A pair counts in the first band in which it meets. Only sums
   of links and one row for each linked text leave a piece, never its pairs.
4. Links are joined to groups by passing on the least label.

A text of fewer than five words is one shingle. Null texts and texts without a
word have no links and are groups of their own. Repeated rows count as copies.
A group's id is its least document id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import columns_of, materialise, mixed, read_table, shingle_hashes, small, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
MAX_DEPTH = 12
RECALL = 0.995
#: Texts of a bucket in each of its blocks.
BLOCK_TEXTS = 256
_SLICE = 2048


def prefix_depth(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix with which two texts of similarity ``threshold`` agree in some band often enough."""
    depth = MAX_DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < recall:
        depth -= 1
    return depth


def labels(shingles: np.ndarray, depth: int) -> np.ndarray:
    """The bands of a text, ``depth`` MinHash values each, as one 64-bit number for each band."""
    rng = np.random.default_rng(5)
    masks = rng.integers(0, 2**32, (TREES * depth, 1), dtype=np.uint32)
    factors = rng.integers(0, 2**32, (TREES * depth, 1), dtype=np.uint32) | np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * depth, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SLICE):
        np.minimum(least, ((values[start:start + _SLICE] ^ masks) * factors).min(axis=1), out=least)
    rows = least.reshape(TREES, depth).astype(np.uint64)
    out = np.arange(TREES, dtype=np.uint64)
    for k in range(depth):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, k] + np.uint64(1))
    return out.view(np.int64)


def _digest(words: np.ndarray) -> bytes | None:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None


def _signatures(docs: DataFrame, depth: int) -> DataFrame:
    """(doc_id, copy, keys): a digest of the word sequence and the label prefixes; null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, keys = [], [], []
            for i, text in columns_of(batch, "doc_id", "text"):
                words = word_hashes((text or "").encode())
                ids.append(i)
                copies.append(_digest(words))
                keys.append(labels(shingle_hashes(words, SHINGLE_WORDS), depth).tobytes() if len(words) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(copies, pa.binary()), pa.array(keys, pa.binary())],
                ["doc_id", "copy", "keys"])

    return docs.mapInArrow(sign, "doc_id long, copy binary, keys binary")


def _buckets(copies: DataFrame) -> DataFrame:
    """(copy, tree, piece, side): the pieces of work of each text that shares a prefix with another."""
    key = F.substring("keys", F.col("tree") * 8 + 1, F.lit(8))
    entries = (copies.select("copy", "keys", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
               .select("copy", "tree", F.xxhash64("tree", key).alias("bucket")))
    shared = (entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
              .select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks")))
    return (entries.join(shared, "bucket")
            .withColumn("block", F.pmod(F.xxhash64("copy"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("copy", "tree", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
                    .alias("piece"), F.when(F.col("block") == F.col("other"), 0)
                    .when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side")))


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """(copy, shingles): sorted distinct shingle hashes of the texts given."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, sets = [], []
            for text, in columns_of(batch, "text"):
                words = word_hashes((text or "").encode())
                found = shingle_hashes(words, SHINGLE_WORDS)
                copies.append(_digest(words))
                sets.append(np.unique((found >> np.uint64(32)).astype("<u4")).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(copies, pa.binary()), pa.array(sets, pa.binary())],
                                             ["copy", "shingles"])

    return docs.mapInArrow(cut, "copy binary, shingles binary")


def similar(sets: list[np.ndarray], wanted: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which wanted pairs of sets have at least the Jaccard similarity ``threshold``, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets], float)
    wanted = wanted & (np.minimum.outer(sizes, sizes) >= threshold * np.maximum.outer(sizes, sizes) - 1e-9)
    if not wanted.any():
        return wanted
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    often = np.bincount(column) > 1
    number = np.cumsum(often) - 1
    row, column = row[often[column]], number[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return wanted & (shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6)


def _compare(tree: int, side: np.ndarray, copies: list[bytes], n: np.ndarray, keys: list[bytes],
             shingles: list[bytes]) -> Iterator[tuple[bytes, int, bytes]]:
    """(copy, links, root) of the texts of one piece that are linked to another one there."""
    label = np.array([np.frombuffer(k, np.int64) for k in keys])
    wanted = ~np.eye(len(copies), dtype=bool)
    if side[0]:
        wanted &= side[:, None] != side[None, :]
    for earlier in range(tree):
        wanted &= label[:, None, earlier] != label[None, :, earlier]
    if not wanted.any():
        return
    linked = similar([np.frombuffer(s, "<u4") for s in shingles], wanted)
    links = linked @ n
    root = np.arange(len(copies))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(copies)).min(axis=1))
        if (least == root).all():
            break
        root = least
    for i in np.flatnonzero(links):
        yield copies[i], int(links[i]), copies[root[i]]


def _links(pieces: DataFrame) -> DataFrame:
    """(copy, links, root) for each piece; its rows must carry the text's number of copies, keys and shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> Iterator[pa.RecordBatch]:
            piece = table["piece"].to_numpy()
            ends = np.append(np.flatnonzero(piece[1:] != piece[:-1]) + 1, len(piece))
            columns = [table[c].to_pylist() for c in ("copy", "keys", "shingles")]
            tree, side, n = (table[c].to_numpy() for c in ("tree", "side", "n"))
            found, a = [], 0
            for b in ends.tolist():
                if b - a > 1:
                    copies, keys, shingles = (c[a:b] for c in columns)
                    found += _compare(int(tree[a]), side[a:b], copies, n[a:b], keys, shingles)
                a = b
            if found:
                copies, links, roots = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(copies, pa.binary()), pa.array(links, pa.int64()),
                                                  pa.array(roots, pa.binary())], ["copy", "links", "root"])

        rest = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                table = pa.Table.from_batches([batch.slice(start, 1000)])
                table = pa.concat_tables([rest, table]) if rest is not None else table
                piece = table["piece"].to_numpy()
                last = int(np.searchsorted(piece, piece[-1]))  # where the last piece begins; it may go on
                yield from result(table.slice(0, last)) if last else ()
                rest = table.slice(last)
        if rest is not None:
            yield from result(rest)

    return (pieces.repartition("piece").sortWithinPartitions("piece")
            .mapInArrow(compare, "copy binary, links long, root binary"))


def connected(edges: DataFrame) -> DataFrame:
    """(copy, label): the least member of each connected part of the graph of ``edges`` (copy, root)."""
    both = materialise(edges.filter("copy != root").select("copy", "root")
                       .unionAll(edges.filter("copy != root").select("root", "copy")).distinct(), "near-edges")
    found = materialise(both.groupBy("copy").agg(F.min("root").alias("root"))
                        .select("copy", F.least("copy", "root").alias("label")), "near-labels")
    while True:
        near = (both.join(found.withColumnRenamed("copy", "root"), "root").groupBy("copy")
                .agg(F.min("label").alias("near")))
        nearer = found.join(near, "copy").select("copy", "label", F.least("label", "near").alias("next"))
        jump = found.select(F.col("copy").alias("next"), F.col("label").alias("far"))
        step = materialise(nearer.join(jump, "next", "left")
                           .select("copy", "label", F.least("next", "far").alias("next")), "near-labels")
        found = step.select("copy", F.col("next").alias("label"))
        if step.filter("next != label").isEmpty():
            return found


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links): every document's group and the number of other documents it is linked to."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = materialise(_signatures(docs, prefix_depth()), "near-signatures")
    copies = materialise(signed.dropna(subset=["copy"]).groupBy("copy").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n"), F.any_value("keys").alias("keys")), "near-copies")
    buckets = materialise(_buckets(copies), "near-buckets")
    wanted = materialise(buckets.select("copy").distinct().join(copies, "copy"), "near-wanted")
    texts = docs.join(small(wanted.select(F.col("first").alias("doc_id")).distinct()), "doc_id")
    sets = materialise(_shingle_sets(texts).dropDuplicates(["copy"]).join(wanted, "copy"), "near-shingles")
    links = materialise(_links(buckets.join(sets, "copy").select("piece", "tree", "side", "copy", "n", "keys", "shingles")),
                        "near-links")
    label = connected(links)
    linked = (copies.select("copy", "first").join(label, "copy")
              .join(links.groupBy("copy").agg(F.sum("links").alias("links")), "copy"))
    classes = linked.groupBy("label").agg(F.min("first").alias("class_id"))
    linked = materialise(linked.join(classes, "label").select("copy", "class_id", "links"), "near-classes")
    rows = copies.select("copy", "first", "n").join(linked, "copy", "left")
    return (signed.select("doc_id", "copy").join(rows, "copy", "left")
            .select("doc_id", F.coalesce("class_id", "first", "doc_id").alias("class_id"),
                    (F.coalesce("n", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return group_near_duplicates(read_table(spark, root, "documents"))
