"""Phrase collocations by set-oriented mining of occurrence relations.

The occurrences of a language's frequent phrases of one length form a relation
(block, position, phrase), written in order of position. Phrases one word longer
arise from joining the relation with itself on block and adjacent position: the
phrase at a position and the one that begins a word later overlap in all but
their outer words. Their occurrences are grouped and counted, and a semi-join
with the frequent groups leaves the next relation. The end of a piece takes a
position of its own, so no phrase crosses it.

1. Count words; those with at least ``LEAST`` occurrences get numbers.
2. The first relation holds these numbers, in blocks of whole documents.
3. Join, group, count and semi-join once for each further length.
4. Counts of all first and last parts of a phrase follow from the phrases that
   it was joined from, length by length, and give its score.

A phrase of three or more words is identified by the numbers of its two parts,
so counts are exact; words are looked up by a 64-bit hash of language and word.
Null texts count as empty, and null languages as ``und``. Repeated rows count
each time; ids play no part.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.common import columns_of, materialise, mixed, numbered, read_table, word_hashes

UNDETERMINED = "und"
LEAST = 100
LONGEST = 5
TOP = 2000
#: Shares of a hot language that rank their phrases on their own before the final ranking.
RANK_SALTS = 32
#: A block is closed by the document with which it reaches this many bytes of text.
BLOCK_BYTES = 1 << 19
#: Different words that a task counts before it passes them on.
KEPT_WORDS = 200_000
#: Occurrences that a task sorts at a time to count them.
SORTED_KEYS = 1 << 20
#: With at most this many frequent phrases of a length every task gets them all; else each block gets its own.
SHARED_PHRASES = 4_000_000

_UPPER = bytes(range(65, 91))
_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower-case letters, blanks for tabs, line feeds for all ends of pieces.
_PLAIN = bytes.maketrans(_UPPER + b"\t" + _ENDS, _UPPER.lower() + b" " + b"\n" * len(_ENDS))


#: Blocks that a task hands to Python at a time, and short rows that it takes back at a time.
BATCH_BLOCKS = 4
BATCH_ROWS = 1 << 16


@contextmanager
def _few_blocks_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Blocks are large rows, so few of them may travel together; the session's own limit holds again afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BLOCKS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _in_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, BATCH_ROWS) for start in range(0, batch.num_rows, BATCH_ROWS))


def _rows(docs: DataFrame, text: str, lang: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit(UNDETERMINED)).alias("lang"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in found.items():
                yield from _in_slices(pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()),
                     pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"]))
            found.clear()

        for batch in batches:
            for text, lang in columns_of(batch, "text", "lang"):
                found[lang].update(text.encode().translate(_PLAIN).split())
                if sum(map(len, found.values())) > KEPT_WORDS:
                    yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_keys(lang: str, data: bytes) -> np.ndarray:
    """Key of every word of a prepared text, 0 between pieces; the same word of another language has another key."""
    raw = np.frombuffer(data, np.uint8)
    word = (raw != 32) & (raw != 10)
    first = word.copy()
    first[1:] &= ~word[:-1]
    place = np.cumsum(first)  # words begun so far
    ends = np.unique(place[raw == 10])
    keys = (mixed(word_hashes(data) + np.uint64(zlib.crc32(lang.encode()))) | np.uint64(1)).view(np.int64)
    return np.insert(keys, ends, 0)


@dataclass
class Blocks:
    """Occurrences in blocks (lang, places, keys), read within the task that uses them, so that a task has one Python process."""

    rows: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[str, np.ndarray, np.ndarray]]]


def word_blocks(docs: DataFrame) -> Blocks:
    """The word keys of whole documents of one language, in order."""

    def block(lang: str, data: list[bytes]) -> tuple[str, np.ndarray, np.ndarray]:
        keys = word_keys(lang, b"\n".join(data))
        places = np.flatnonzero(keys)
        return lang, places, keys[places]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        waiting, size = defaultdict(list), Counter()
        for batch in batches:
            for text, lang in columns_of(batch, "text", "lang"):
                waiting[lang].append(text.encode().translate(_PLAIN))
                size[lang] += len(text) + 1
                if size[lang] >= BLOCK_BYTES:
                    size.pop(lang)
                    yield block(lang, waiting.pop(lang))
        for lang, data in waiting.items():
            yield block(lang, data)

    return Blocks(docs, hashed)


def adjacent(places: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge join of a relation with itself on adjacent places: the first place, and both numbers in one key."""
    first = np.flatnonzero(np.diff(places) == 1)
    return places[first], numbers[first].astype(np.int64) << 32 | numbers[first + 1]


def renumber(keys: np.ndarray, known: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Semi-join: the number of every key among the sorted ``known`` ones, 0 for the others."""
    if not len(known):
        return np.zeros(len(keys), np.uint32)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, numbers[at], np.uint32(0))


RELATION = "lang string, gaps binary, numbers binary"


def only_frequent(blocks: Blocks, frequent: DataFrame, name: str) -> DataFrame:
    """(lang, gaps, numbers): the relation of the ``frequent`` (key, number) phrases among ``blocks``, written once.

    A place is the sum of the gaps up to it.
    """
    read = blocks.read

    def reduced(lang: str, places: np.ndarray, keys: np.ndarray, known: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        found = renumber(keys, known, numbers)
        gaps = np.diff(places[found > 0], prepend=0).astype(np.uint32)
        return pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([gaps.tobytes()], pa.binary()),
                                           pa.array([found[found > 0].tobytes()], pa.binary())], ["lang", "gaps", "numbers"])

    if frequent.count() <= SHARED_PHRASES:
        rows = frequent.select("key", "number").toArrow()
        order = np.argsort(rows["key"].to_numpy())
        shared = frequent.sparkSession.sparkContext.broadcast(
            (rows["key"].to_numpy()[order], rows["number"].to_numpy()[order].astype(np.uint32)))

        def with_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, places, keys in read(batches):
                yield reduced(lang, places, keys, *shared.value)

        return materialise(blocks.rows.mapInArrow(with_all, RELATION), name)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, places, keys in read(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([places.astype(np.int64).tobytes()], pa.binary()),
                                              pa.array([keys.tobytes()], pa.binary())], ["lang", "places", "keys"])

    rows = materialise(blocks.rows.mapInArrow(whole, "lang string, places binary, keys binary")
                       .withColumn("block", F.monotonically_increasing_id()), f"{name}-keys")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys = np.unique(np.frombuffer(batch["keys"][row].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), batch["block"][row].as_py())), pa.array(keys)],
                                                 ["block", "key"])

    own = (rows.select("block", "keys").mapInArrow(distinct, "block long, key long").join(frequent.select("key", "number"), "key")
           .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("key", "number"))).alias("own"))
           .select("block", F.col("own.key").alias("known"), F.col("own.number").alias("own_numbers")))

    def with_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                known, numbers = (np.array(batch[c][row].as_py() or [], np.int64) for c in ("known", "own_numbers"))
                places, keys = (np.frombuffer(batch[c][row].as_py(), np.int64) for c in ("places", "keys"))
                yield reduced(batch["lang"][row].as_py(), places, keys, known, numbers.astype(np.uint32))

    return materialise(rows.join(own, "block", "left").drop("block").mapInArrow(with_own, RELATION), name)


def longer_blocks(relation: DataFrame) -> Blocks:
    """The phrases one word longer in a relation."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(batch.num_rows):
                gaps, numbers = (np.frombuffer(batch[c][row].as_py(), np.uint32) for c in ("gaps", "numbers"))
                yield batch["lang"][row].as_py(), *adjacent(np.cumsum(gaps, dtype=np.int64), numbers)

    return Blocks(relation, join)


def key_counts(blocks: Blocks) -> DataFrame:
    """(key, n) over all blocks."""
    read = blocks.read

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            return _in_slices(pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"]))

        for _, _, keys in read(batches):
            waiting.append(keys)
            size += len(waiting[-1])
            if size >= SORTED_KEYS:
                yield from counted()
                waiting, size = [], 0
        if waiting:
            yield from counted()

    return blocks.rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _numbered_from_one(frequent: DataFrame, name: str) -> DataFrame:
    """Numbers fit 32 bits: a length with more frequent phrases than that fails instead of mixing them up."""
    in_range = F.when(F.col("number") < 2**32 - 1, F.col("number") + 1).otherwise(F.raise_error(F.lit("too many frequent phrases")))
    return materialise(numbered(frequent, name).withColumn("number", in_range.cast("long")), name)


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, text: str = "text",
                     lang: str = "lang") -> tuple[DataFrame, list[DataFrame]]:
    """All words of each language (lang, total), and for each length the frequent phrases.

    Their columns: lang, number, words, n, and the counts of the phrase's first parts and of its last parts, both from
    one word on up to all but one; ``first`` and ``last`` are the numbers of the longest of these.
    """
    docs = _rows(docs, text, lang)
    words = materialise(word_counts(docs), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))

    @F.arrow_udf("long")
    def key_of(langs: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([int(word_keys(a, b.encode())[0]) for a, b in zip(langs.to_pylist(), found.to_pylist())], pa.int64())

    known = _numbered_from_one(words.filter(F.col("n") >= least).withColumn("key", key_of("lang", "word")), "frequent-words")
    none = F.array().cast("array<long>")
    levels = [known.select("lang", "number", F.array("word").alias("words"), "n", none.alias("firsts"), none.alias("lasts"),
                           F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))]
    relation = only_frequent(word_blocks(docs), known, "occurrences-1")
    with _few_blocks_at_a_time(docs.sparkSession):
        for length in range(2, longest + 1):
            keys = longer_blocks(relation)
            known = _numbered_from_one(key_counts(keys).filter(F.col("n") >= least), f"frequent-{length}")
            parts = known.select("number", "n", F.shiftrightunsigned("key", 32).alias("first"),
                                 F.col("key").bitwiseAND(F.lit(2**32 - 1)).alias("last"))
            shorter = levels[-1]
            head = shorter.select(F.col("number").alias("first"), "lang", F.col("words").alias("head"), F.col("firsts"), F.col("n").alias("head_n"))
            tail = shorter.select(F.col("number").alias("last"), F.col("words").alias("tail"), F.col("lasts"), F.col("n").alias("tail_n"))
            levels.append(materialise(parts.join(head, "first").join(tail, "last").select(
                "lang", "number", F.concat("head", F.slice("tail", -1, 1)).alias("words"), "n",
                F.concat("firsts", F.array("head_n")).alias("firsts"), F.concat("lasts", F.array("tail_n")).alias("lasts"), "first", "last"),
                f"phrases-{length}"))
            if length < longest:
                relation = only_frequent(keys, known, f"occurrences-{length}")
    return totals, levels


def worst_cut(a: Column, total: Column, firsts: Column, lasts: Column) -> Column:
    """(score, cut, l, r) of the cut with the least floor(1000 * a * total / (l * r)), the first of equal ones."""

    def cut(left: Column, k: Column) -> Column:
        right = F.element_at(lasts, -1 - k)
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a.cast("decimal(15,0)") * total.cast("decimal(18,0)"),
                                left.cast("decimal(18,0)") * right.cast("decimal(18,0)"))
        return F.struct(score.alias("score"), (k + 1).alias("cut"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(firsts, cut))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``top`` phrases.

    A phrase goes when a longer frequent one occurs as often, for then it never stands alone. That longer one may be
    taken one word longer: every phrase between the two occurs as often as well.
    """
    totals, levels = frequent_phrases(docs, least, longest, text, lang)
    kept = []
    for phrases, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            inside = longer.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("number"), F.col("n").alias("n"))
            phrases = phrases.join(inside, ["number", "n"], "left_anti")
        kept.append(phrases)
    rows = kept[0]
    for more in kept[1:]:
        rows = rows.unionByName(more)
    scored = (rows.join(F.broadcast(totals), "lang")  # one row for each language
              .withColumn("worst", worst_cut(F.col("n"), F.col("total"), F.col("firsts"), F.col("lasts")))
              .select("lang", F.concat_ws(" ", "words").alias("phrase"), F.col("n").alias("a"), "worst.l", "worst.r",
                      F.col("total").alias("n"), "worst.score"))
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_SALTS))).orderBy(*order)
    return (scored.withColumn("part_rank", F.row_number().over(part)).filter(F.col("part_rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
