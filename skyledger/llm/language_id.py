"""Language identification by ranked n-gram profiles.

A language's profile is its most frequent character n-grams (one to three
letters, words padded with a blank) in order of frequency. A document is
compared with every profile by the out-of-place distance: how far each of the
document's own most frequent n-grams lies from its rank in the profile, with
the full penalty for one that the profile lacks.

Null or empty texts and texts without a letter get the language ``und`` and the
score 0. Equal frequencies are ordered by code point and equal distances by
language name, so repeated rows get equal answers. Without any labelled text
every document is ``und``.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.common import columns_of, fold, read_table, texts

UNDETERMINED = "und"
PROFILE_SIZE = 300
#: Counting joins texts up to about this many characters before it sorts their n-grams.
COUNT_CHARS = 500_000
#: Shares of a hot language that rank their n-grams on their own before the final ranking.
RANK_SALTS = 32

_BLANK = 32
_lower: list[np.ndarray] = []


def _lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank for what is no letter."""
    if not _lower:
        table = np.full(sys.maxunicode + 1, _BLANK, np.int64)
        for code in range(sys.maxunicode + 1):
            letter = chr(code)
            if letter.isalpha():
                table[code] = ord(letter.lower()[0])
        _lower.append(table)
    return _lower[0]


def ngrams(text: str) -> np.ndarray:
    """Every n-gram of one to three characters, its code points packed in 21 bits each; words have a blank around them."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    c = np.full(len(codes) + 2, _BLANK, np.int64)
    c[1:-1] = _lower_letters()[codes]
    letter = c != _BLANK
    if not letter.any():
        return np.empty(0, np.int64)
    letter[1:] |= letter[:-1]  # of several blanks the first stays
    letter[0] = c[1] != _BLANK
    c = c[letter]
    if c[0] != _BLANK:
        c = np.concatenate([[_BLANK], c])
    pairs = c[:-1] << 21 | c[1:]
    return np.concatenate([c[c != _BLANK], pairs, pairs[:-1] << 21 | c[2:]])


def ngram_text(gram: int) -> str:
    """The characters of a packed n-gram."""
    return "".join(chr(c) for c in (gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF) if c)


def ngram_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, gram, n) over all rows with a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, chars, totals = defaultdict(list), defaultdict(int), {}

        def add(name: str) -> None:
            grams, n = np.unique(ngrams("\n".join(waiting.pop(name))), return_counts=True)
            chars.pop(name)
            if name in totals:
                grams, where = np.unique(np.concatenate([totals[name][0], grams]), return_inverse=True)
                n = np.bincount(where, np.concatenate([totals[name][1], n])).astype(np.int64)
            totals[name] = grams, n

        for batch in batches:
            for value, name in columns_of(batch, "text", "lang"):
                waiting[name].append(value)
                chars[name] += len(value)
                if chars[name] >= COUNT_CHARS:
                    add(name)
        for name in list(waiting):
            add(name)
        for name, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(grams), pa.array(n)],
                                             ["lang", "gram", "n"])

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    return (rows.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def fit_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, gram, rank): the ``size`` most frequent n-grams of each language, rank 0 first."""
    order = F.desc("n"), F.asc("gram")
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("gram"), F.lit(RANK_SALTS))).orderBy(*order)
    whole = Window.partitionBy("lang").orderBy(*order)
    return (ngram_counts(docs, text, lang)
            .withColumn("part_rank", F.row_number().over(part)).filter(F.col("part_rank") <= size)
            .withColumn("rank", F.row_number().over(whole) - 1).filter(F.col("rank") < size)
            .select("lang", "gram", "rank"))


@dataclass
class Profiles:
    """All profiles as one table: a row for each n-gram, a column for each language, -1 where a profile lacks it."""

    langs: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def collect(cls, profiles: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
        """Bring profiles to the driver: at most ``size`` rows for each language."""
        rows = profiles.select("lang", "gram", "rank").collect()
        langs = sorted({r.lang for r in rows})
        grams = np.array(sorted({r.gram for r in rows}), np.int64)
        ranks = np.full((len(grams) + 1, len(langs)), -1, np.int32)
        at = {g: i for i, g in enumerate(grams.tolist())}
        for r in rows:
            ranks[at[r.gram], langs.index(r.lang)] = r.rank
        return cls(langs, grams, ranks, size)

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least distance, and one minus that distance as a share of the largest possible."""
        grams, n = np.unique(ngrams(text or ""), return_counts=True)
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-n, kind="stable")[:self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        places = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(places.argmin())
        return self.langs[best], 1.0 - float(places[best]) / (self.size * len(top))


def identify(text: Column, profiles: Profiles) -> Column:
    """struct(lang_pred, score) of a text column."""

    @F.arrow_udf("lang_pred string, score double")
    def nearest(values: pa.Array) -> pa.Array:
        found = [profiles.nearest(t) for t in texts(values)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return nearest(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language and score of every document, with profiles learned outside the held-out fold.

    A document without an id is in no fold: its ``held_out`` is null, and nothing is learned from it.
    """
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id")) == 2
    profiles = Profiles.collect(fit_profiles(docs.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
