"""Line deduplication with a deletion-neighbourhood join.

A line goes when an earlier line of the corpus equals it or lies within one
character edit of it; order is by document id, then by place in the document.
Lines of at least ``MIN_EDIT_CHARS`` characters are compared with edits, shorter ones
only for equality; lines without a word always stay.

1. Equal lines are reduced to their first place.
2. One edit leaves the first or the second half of a line as it is, so only
   lines that share a half with a line of suitable length can have a neighbour.
3. These lines emit the hash of every variant with one character deleted. Lines
   with an equal variant from the same place differ in that character; a line
   equal to another's variant lacks that character. Least places by variant,
   not pairs, give every line its earliest neighbour.
4. The edit distance of these pairs is verified.

A line near an earlier line goes even if that one goes too. Null texts stay
null, empty ones empty. Rows with equal ids count as one document and lose the
same lines; rows without an id come back whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.common import columns_of, materialise, mixed, powers_of, read_table, small

MIN_EDIT_CHARS = 20
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)
_SPACES = [9, 10, 11, 12, 13, 32]


def _sums(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a text, and running sums from which the hash of any part follows."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mixed(codes + np.uint64(1)) * powers_of(_BASE, len(codes) or 1)[:len(codes)], out=sums[1:])
    return codes, sums


def _part(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the characters from start to end; equal strings have equal hashes wherever they stand."""
    return (sums[end] - sums[start]) * powers_of(_INVERSE, len(sums))[start]


def line_keys(text: str) -> tuple[np.ndarray, ...]:
    """Number, hash, length and four half keys of every line with a word.

    The halves are cut for the longer line of a pair: as a line of its own length, and of one character more.
    """
    codes, sums = _sums(text)
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    starts = np.append(0, ends[:-1] + 1)
    words = np.append(0, np.cumsum(~np.isin(codes, _SPACES)))
    number = np.flatnonzero(words[ends] > words[starts])
    starts, ends = starts[number], ends[number]
    n = ends - starts
    halves = []
    for longer in (n, n + 1):
        cut = longer // 2
        size = longer.astype(np.uint64) * np.uint64(4)
        halves += [mixed(_part(sums, starts, starts + cut) + mixed(size + np.uint64(1))),
                   mixed(_part(sums, ends - (longer - cut), ends) + mixed(size + np.uint64(2)))]
    return number, mixed(_part(sums, starts, ends)), n, *halves


def variants(line: str) -> np.ndarray:
    """Hashes of a line with each of its characters deleted, then of the line itself."""
    _, sums = _sums(line)
    whole = np.append(sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE), sums[-1])
    return mixed(whole)


HALVES = ["head", "tail", "longer_head", "longer_tail"]


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, number, line, n, halves) of every line with a word."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for i, text in columns_of(batch, "doc_id", "text"):
                keys = line_keys(text)
                ids.append(np.full(len(keys[0]), i, np.int64))
                found.append(keys)
            if found:
                number, line, n, *halves = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(number.astype(np.int32)), pa.array(line.view(np.int64)),
                     pa.array(n.astype(np.int32)), *[pa.array(h.view(np.int64)) for h in halves]],
                    ["doc_id", "number", "line", "n", *HALVES])

    halves = ", ".join(f"{h} long" for h in HALVES)
    return docs.dropna().mapInArrow(cut, f"doc_id long, number int, line long, n int, {halves}")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, text) of the lines at the wanted places."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for numbers, text in columns_of(batch, "numbers", "text"):
                lines = text.split("\n")
                found += [lines[k] for k in numbers if k < len(lines)]
            hashes = [int(variants(x)[-1:].view(np.int64)[0]) for x in found]
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(found, pa.string())], ["line", "text"])

    places = materialise(wanted.groupBy("doc_id").agg(F.collect_list("number").alias("numbers")), "line-places")
    return docs.dropna().join(small(places), "doc_id").mapInArrow(take, "line long, text string")


def _neighbours(lines: DataFrame) -> DataFrame:
    """(line, near): for each line (line, doc_id, number, text) the earliest one a character away, if earlier."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line, doc_id, number, text in columns_of(batch, "line", "doc_id", "number", "text"):
                found = variants(text).view(np.int64)
                place = np.arange(len(found), dtype=np.int32)
                place[-1] = -1
                fixed = [np.full(len(found), x, t) for x, t in ((line, np.int64), (doc_id, np.int64), (number, np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, place, *fixed)],
                                                 ["variant", "place", "line", "doc_id", "number"])

    keys = lines.mapInArrow(emit, "variant long, place int, line long, doc_id long, number int")
    own = F.struct("doc_id", "number", "line")
    same, all_of = Window.partitionBy("variant", "place"), Window.partitionBy("variant")
    nearest = F.when(F.col("place") < 0, F.min("own").over(all_of)).otherwise(
        F.least(F.min("own").over(same), F.min(F.when(F.col("place") < 0, F.col("own"))).over(all_of)))
    return (keys.select("variant", "place", own.alias("own")).repartition("variant").withColumn("near", nearest)
            .filter("near < own").groupBy(F.col("own.line").alias("line")).agg(F.min("near").alias("near"))
            .select("line", F.col("near.line").alias("near")))


def deduplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every document without its repeated lines."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    place = F.min(F.struct("doc_id", "number"))
    first = materialise(_lines(docs).groupBy("line").agg(place.alias("first"), *[F.any_value(c).alias(c) for c in ("n", *HALVES)])
                        .select("line", "first.*", "n", *HALVES), "lines")
    halves = first.filter(F.col("n") >= MIN_EDIT_CHARS).select("line", F.explode(F.array(*HALVES)).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a < b").select("half")
    wanted = materialise(halves.join(shared, "half").select("line").distinct()
                         .join(first.select("line", "doc_id", "number"), "line"), "lines-wanted")
    lines = materialise(_texts_of(docs, wanted).dropDuplicates(["line"]).join(wanted, "line"), "line-texts")
    pairs = (_neighbours(lines).join(lines.select("line", "text"), "line")
             .join(lines.select(F.col("line").alias("near"), F.col("text").alias("near_text")), "near"))
    gone = materialise(pairs.filter(F.levenshtein("text", "near_text", 1) >= 0).select("line"), "lines-gone")
    kept = first.join(small(gone), "line", "left_anti").groupBy("doc_id").agg(F.collect_list("number").alias("numbers"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out, n_lines, n_dropped = [], [], [], []
            for i, value, numbers in columns_of(batch, "doc_id", "text", "numbers"):
                lines = [] if value is None else value.split("\n")
                stay = set(range(len(lines)) if i is None else numbers or ())
                words = [bool(x.strip(" \t\r\x0b\x0c")) for x in lines]
                rest = [x for k, x in enumerate(lines) if k in stay or not words[k]]
                ids.append(i)
                out.append(None if value is None else "\n".join(rest))
                n_lines.append(sum(words))
                n_dropped.append(len(lines) - len(rest))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.string()),
                                              pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             ["doc_id", "text", "n_lines", "n_dropped"])

    return docs.join(kept, "doc_id", "left").mapInArrow(
        rebuild, "doc_id long, text string, n_lines long, n_dropped long")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return deduplicate_lines(read_table(spark, root, "documents"))
