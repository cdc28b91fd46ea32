"""Benchmark decontamination: BM25 over an index of test items, pruned by block maxima.

Test items are cut in segments of at most ``PASSAGE_WORDS`` words and indexed.
An item's impacts are BM25 weights divided by the segment's score for its own
text, so one threshold suits short and long items. Every passage of a training
document (windows of ``PASSAGE_WORDS`` words, half overlapping) is a query that
retrieves every segment scoring at least ``MIN_SCORE``. Segments lie in blocks;
a passage looks into a block only when the sum of its words' largest impacts
there reaches the threshold. This skips no segment that could.

A retrieved item is verified: of the three-word runs of its question and of its
answer a minimum share must occur in the document. An item without an answer is
verified by the runs of its whole text alone, so that a copy counts whichever
part of the item it leaves out; its answer overlap is null.

Words are compared in lower case without ASCII punctuation. Null and empty texts and
items match nothing; repeated items are reported by each of their ids, in
ascending order. The index is built for ``MAX_ITEMS`` items at a time and the
corpus is searched once for each such part, so any number of items is possible.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import read_table, shingle_hashes, texts, word_hashes

PASSAGE_WORDS = 64
MIN_SCORE = 0.5
K1 = 1.2
B = 0.75
#: Blocks of an index; their bounds are a dense table of this width, so they cost little for every word.
BLOCKS = 32
RUN_WORDS = 3
MIN_QUESTION = 0.5
MIN_ANSWER = 0.25
MAX_ITEMS = 20_000

_PLAIN = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def plain_words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower().encode().translate(_PLAIN))


@dataclass
class ItemIndex:
    """Postings by term: segment numbers in ascending order with impacts; for each term its largest impact in every block."""

    terms: np.ndarray
    starts: np.ndarray
    segments: np.ndarray
    impacts: np.ndarray
    block_segments: int
    block_impacts: np.ndarray
    item_of: np.ndarray
    items: list[tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, rows: list[tuple[int, str | None, str | None]]) -> ItemIndex:
        """Index (id, question, answer) rows."""
        items, segments, item_of = [], [], []
        for item_id, question, answer in sorted(rows, key=lambda r: (r[0], r[1] or "", r[2] or "")):
            words, own = plain_words(question), plain_words(answer)
            whole = np.concatenate([words, own])
            if not len(whole):
                continue
            runs = [shingle_hashes(part, RUN_WORDS) for part in (words, own)]
            for part in np.array_split(whole, -(-len(whole) // PASSAGE_WORDS)):
                segments.append(part)
                item_of.append(len(items))
            items.append((item_id, *runs))
        lengths = np.array([len(s) for s in segments], float)
        number = np.repeat(np.arange(len(segments)), lengths.astype(int))
        terms, term = np.unique(np.concatenate([*segments, np.empty(0, np.uint64)]), return_inverse=True)
        pairs, n = np.unique(term * max(len(segments), 1) + number, return_counts=True)
        term, segment = np.divmod(pairs, max(len(segments), 1))
        found_in = np.bincount(term, minlength=len(terms))
        idf = np.log(1 + (len(segments) - found_in + 0.5) / (found_in + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean()) if len(lengths) else lengths
        impact = idf[term] * n * (K1 + 1) / (n + norm[segment])
        impact /= np.bincount(segment, impact * n, len(segments))[segment]
        block_segments = -(-len(segments) // BLOCKS) or 1
        largest = np.zeros((len(terms), BLOCKS), np.float32)
        np.maximum.at(largest, (term, segment // block_segments), impact.astype(np.float32))
        return cls(terms, np.searchsorted(term, np.arange(len(terms) + 1)), segment, impact, block_segments, largest,
                   np.array(item_of, int), items)

    @staticmethod
    def _postings(starts: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all postings of the terms, and for each the number of its term in the list."""
        n = starts[term + 1] - starts[term]
        owner = np.repeat(np.arange(len(term)), n)
        return np.arange(len(owner)) + np.repeat(starts[term] - np.cumsum(n) + n, n), owner

    @staticmethod
    def _by_passage(half: np.ndarray, column: np.ndarray, weight: np.ndarray, halves: int, columns: int) -> np.ndarray:
        """Sums by passage and column; a passage is two neighbouring halves."""
        sums = np.bincount(half * columns + column, weight, halves * columns).reshape(halves, columns)
        return sums[:-1] + sums[1:]

    def retrieve(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the items of which some segment scores enough for some passage."""
        if not len(self.terms) or not len(words):
            return np.empty(0, int)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        term, half = at[known], known // (PASSAGE_WORDS // 2)
        halves = len(words) // (PASSAGE_WORDS // 2) + 2
        if not len(known):
            return np.empty(0, int)
        first = np.flatnonzero(np.append(True, half[1:] != half[:-1]))
        bound = np.zeros((halves, BLOCKS), np.float32)
        bound[half[first]] = np.add.reduceat(self.block_impacts[term], first)
        reached = bound[:-1] + bound[1:] >= MIN_SCORE - 1e-4
        if not reached.any():
            return np.empty(0, int)
        near = np.zeros((halves, BLOCKS), bool)
        near[:-1] |= reached
        near[1:] |= reached
        used = near.any(axis=1)[half]
        place, owner = self._postings(self.starts, term[used])
        half = half[used][owner]
        inside = near[half, self.segments[place] // self.block_segments]
        place, half = place[inside], half[inside]
        columns, column = np.unique(self.segments[place], return_inverse=True)
        score = self._by_passage(half, column, self.impacts[place], halves, len(columns))
        return np.unique(self.item_of[columns[(score >= MIN_SCORE - 1e-9).any(axis=0)]])

    def matches(self, text: str | None) -> list[dict]:
        """Verified items of a document."""
        words = plain_words(text)
        found = self.retrieve(words)
        if not len(found):
            return []
        runs = np.unique(np.concatenate([shingle_hashes(words, k) for k in range(1, RUN_WORDS + 1)]))
        out = []
        for i in found.tolist():
            item_id, question, answer = self.items[i]
            shares = [float(np.isin(part, runs).mean()) if len(part) else None for part in (question, answer)]
            if all(share is None or share >= least for share, least in zip(shares, (MIN_QUESTION, MIN_ANSWER))):
                out.append({"item_id": item_id, "question_overlap": shares[0], "answer_overlap": shares[1]})
        return out


MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("question_overlap", pa.float64()),
                              ("answer_overlap", pa.float64())]))


def item_matches(text: Column, index: ItemIndex) -> Column:
    """Array of the verified test items of a text column."""

    @F.arrow_udf("array<struct<item_id: long, question_overlap: double, answer_overlap: double>>")
    def matches(values: pa.Array) -> pa.Array:
        return pa.array([index.matches(t) for t in texts(values)], MATCHES)

    return matches(text)


def indexes(items: DataFrame, item_id: str = "item_id", question: str = "text",
            answer: str | None = None) -> list[ItemIndex]:
    """Indexes over all items, each of about ``MAX_ITEMS``."""
    rows = items.select(F.col(item_id).cast("long").alias("i"), F.col(question).alias("q"),
                        (F.col(answer) if answer else F.lit(None)).cast("string").alias("a"))
    parts = -(-rows.count() // MAX_ITEMS)
    return [ItemIndex.build([tuple(r) for r in rows.filter(F.pmod(F.xxhash64("i", "q"), F.lit(parts)) == k).collect()])
            for k in range(parts)]


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, question_overlap, answer_overlap) for every document that holds a test item."""
    found = F.concat(F.array().cast("array<struct<item_id: long, question_overlap: double, answer_overlap: double>>"),
                     *[item_matches(F.col(text), index) for index in indexes(items)])
    return (docs.select(F.col(doc_id).alias("doc_id"), F.explode(found).alias("found"))
            .select("doc_id", "found.*"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Test items found in the documents."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
