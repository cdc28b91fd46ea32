"""How the vocabulary of each source differs from that of other sources of its language.

The kept terms, those in at least ``LEAST_DOCS`` documents of a language, are compiled
into a minimal acyclic transducer: a deterministic automaton without two equal
states, whose outputs add up to a term's place in lexicographic order. The texts
stream through it once more and are counted by that ordinal, so that no term text
is shuffled or grouped in this pass, and equal values are ordered by ordinal.

1. Document frequencies of all terms; the kept ones, sorted, get ordinals.
2. Each range of the sorted terms becomes a transducer, built by one task. Up to
   ``SHARED_TERMS`` terms go to all workers at once; a larger vocabulary takes several
   passes over the texts, each with its own ranges.
3. Counts by source and ordinal become smoothed shares p = 1 + floor(SCALE * (count + 2) / (N + 2 * V)).
4. Two sets of shares differ by the sum of floor((p - q)**2 / (p + q)) over all kept terms.

Null texts, languages and sources count as ''. Sources without a kept term stay.
Repeated rows count each time. All arithmetic is on integers.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.common import columns_of, materialise, read_table, small

LEAST_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Terms that all workers hold at a time.
SHARED_TERMS = 4_000_000
#: Terms in the transducer that one task builds.
RANGE_TERMS = 250_000
#: Different terms that a task counts before it passes them on.
KEPT_TERMS = 400_000
#: Sources are compared in squares of this many.
SOURCE_BLOCK = 128

_UPPER = bytes(range(65, 91))
_OTHERS = bytes(c for c in range(128) if not chr(c).isalpha())
#: Lower-case letters; every other ASCII character becomes a blank. Letters beyond ASCII keep their bytes.
_PLAIN = bytes.maketrans(_UPPER + _OTHERS, _UPPER.lower() + b" " * len(_OTHERS))


def terms(text: str) -> list[bytes]:
    """Runs of letters of a text, as UTF-8; only A to Z are lower-cased."""
    return text.encode().translate(_PLAIN).split()


@dataclass
class Transducer:
    """Transitions sorted by state and byte: where they lead, and how many entries they pass over.

    ``final`` marks the states in which an entry ends; ``size`` entries lead from the state ``start`` to one of them.
    """

    keys: np.ndarray
    targets: np.ndarray
    passed: np.ndarray
    final: np.ndarray
    start: int
    size: int

    @classmethod
    def build(cls, entries: Iterator[bytes]) -> Transducer:
        """The minimal transducer of sorted different entries; only the path of the last entry is not yet minimal."""
        states: dict[tuple, int] = {}
        counts, final, edges = [], [], []  # of finished states

        def finished(node: list) -> int:
            signature = (node[0], *node[1])
            state = states.get(signature)
            if state is None:
                state = states[signature] = len(counts)
                n = int(node[0])
                for byte, target in node[1]:
                    edges.append((state << 8 | byte, target, n))
                    n += counts[target]
                counts.append(n)
                final.append(node[0])
            return state

        path, last = [[False, []]], b""
        for entry in entries:
            common = next((k for k, (a, b) in enumerate(zip(entry, last)) if a != b), min(len(entry), len(last)))
            while len(path) > common + 1:
                node = path.pop()
                path[-1][1].append((last[len(path) - 1], finished(node)))
            path += [[False, []] for _ in entry[common:]]
            path[-1][0] = True
            last = entry
        while len(path) > 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], finished(node)))
        start = finished(path[0])
        keys, targets, passed = np.array(sorted(edges), np.int64).reshape(-1, 3).T
        return cls(keys, targets, passed, np.array(final), start, counts[start])

    def ordinals(self, entries: list[bytes]) -> np.ndarray:
        """Place of every entry among those compiled, -1 for others; all entries move on byte by byte together."""
        data = np.frombuffer(b"".join(entries), np.uint8)
        length = np.array([len(e) for e in entries], np.int64)
        begin = np.cumsum(length) - length
        out = np.full(len(entries), -1, np.int64)
        active, state, total = np.arange(len(entries)), np.full(len(entries), self.start), np.zeros(len(entries), np.int64)
        step = 0
        while len(active):
            ended = length[active] == step
            accepted = ended & self.final[state]
            out[active[accepted]] = total[accepted]
            active, state, total = active[~ended], state[~ended], total[~ended]
            if not len(active) or not len(self.keys):
                break
            wanted = state << 8 | data[begin[active] + step]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[at] == wanted
            active, state, total = active[found], self.targets[at[found]], total[found] + self.passed[at[found]]
            step += 1
        return out


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(lang, term) in at least ``least_docs`` documents of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, seen in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(list(seen), pa.binary()).cast(pa.string()),
                     pa.array(list(seen.values()), pa.int64())], ["lang", "term", "n"])
            found.clear()

        for batch in batches:
            for text, lang in columns_of(batch, "text", "lang"):
                found[lang].update(set(terms(text)))
                if sum(map(len, found.values())) > KEPT_TERMS:
                    yield from counted()
        yield from counted()

    return (docs.select("text", "lang").mapInArrow(count, "lang string, term string, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_docs).select("lang", "term"))


def _entry(lang: Column | str, term: Column | str) -> Column:
    """Language and term in one binary string; a term holds no zero byte, so entries of a language stay together in order."""
    return F.concat(F.col(lang).cast("binary"), F.lit(b"\x00"), F.col(term).cast("binary"))


def vocabulary(kept: DataFrame) -> DataFrame:
    """(range, entry, ordinal, lang, term): the kept terms in order, in ranges of bounded size."""
    kept = materialise(kept.withColumn("entry", _entry("lang", "term")), "kept-terms")
    ranges = kept.count() // RANGE_TERMS + 1
    placed = materialise(kept.repartitionByRange(ranges, "entry").withColumn("range", F.spark_partition_id()), "kept-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one short row for each range
    starts = placed.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("entry")) - 1
    return materialise(placed.withColumn("place", place).join(F.broadcast(starts), "range")
                       .select("range", "entry", (F.col("start") + F.col("place")).alias("ordinal"), "lang", "term"), "vocabulary")


def transducers(words: DataFrame) -> DataFrame:
    """(range, first, start, n, transducer): the transducer of each range of the vocabulary, with its first entry and ordinal."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in columns_of(batch, "range", "entry", "ordinal"))
        for number, own in groupby(rows, key=itemgetter(0)):
            _, first, start = next(own)
            made = Transducer.build(chain([first], map(itemgetter(1), own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([first], pa.binary()), pa.array([start], pa.int64()),
                 pa.array([made.size], pa.int64()), pa.array([pickle.dumps(made)], pa.binary())],
                ["range", "first", "start", "n", "transducer"])

    return (words.select("range", "entry", "ordinal").repartition("range").sortWithinPartitions("range", "entry")
            .mapInArrow(build, "range int, first binary, start long, n long, transducer binary"))


def term_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, source, ordinal, n): occurrences of kept terms, found by sending the texts through the transducers."""
    built = materialise(transducers(words), "transducers")
    groups, held = [[]], 0
    for row in built.select("range", "n").orderBy("range").collect():
        if held + row.n > SHARED_TERMS and groups[-1]:
            groups.append([])
            held = 0
        groups[-1].append(row.range)
        held += row.n
    found = []
    for group in groups:
        rows = built.filter(F.col("range").isin(group)).orderBy("first").collect() if group else []
        shared = docs.sparkSession.sparkContext.broadcast(
            ([bytes(r.first) for r in rows], [r.start for r in rows], [bytes(r.transducer) for r in rows]))
        found.append(docs.mapInArrow(_counter(shared), "lang string, source string, ordinal long, n long"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionAll(more)
    return rows.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _counter(shared):
    """A function that counts the kept terms of Arrow batches (text, lang, source)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, starts, packed = shared.value
        machines = [pickle.loads(p) for p in packed]
        known: dict[bytes, int] = {}
        found = defaultdict(Counter)

        def learn(entries: list[bytes]) -> None:
            """Send entries through the transducer in whose range they lie."""
            by_range = np.searchsorted(np.array(firsts, object), np.array(entries, object), side="right") - 1
            for k in np.unique(by_range):
                some = [e for e, r in zip(entries, by_range) if r == k]
                places = machines[k].ordinals(some) if k >= 0 else np.full(len(some), -1)
                known.update(zip(some, np.where(places >= 0, places + starts[max(k, 0)], -1).tolist()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), seen in found.items():
                head = lang.encode() + b"\x00"
                entries = [head + t for t in seen]
                new = [e for e in entries if e not in known]
                if len(known) + len(new) > 2 * KEPT_TERMS:
                    known.clear()
                    new = entries
                if new and machines:
                    learn(new)
                places = np.array([known.get(e, -1) for e in entries], np.int64)
                n = np.array(list(seen.values()), np.int64)[places >= 0]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                                                  pa.array(places[places >= 0]), pa.array(n)], ["lang", "source", "ordinal", "n"])
            found.clear()

        for batch in batches:
            for text, lang, source in columns_of(batch, "text", "lang", "source"):
                found[lang, source].update(terms(text))
                if sum(map(len, found.values())) > KEPT_TERMS:
                    yield from counted()
        yield from counted()

    return count


def share(n: Column, total: Column, size: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences in a vocabulary of ``size`` terms, times SCALE, plus 1."""
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)"), (total + 2 * size).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)**2 / (p + q)); shares are at most SCALE + 1, so the square fits a long."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_values(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value) for every two sources of a language, by number, a before b.

    Sources are compared in blocks. A task adds up whole terms, so only one sum for each pair leaves it. Terms that
    no source of two blocks has are added at the end: for them all shares are those of a count of 0.
    """
    blocks = groups.groupBy("lang").agg((F.floor(F.max("number") / SOURCE_BLOCK) + 1).cast("int").alias("blocks"))
    block = F.floor(F.col("number") / SOURCE_BLOCK).cast("int")
    own = (counts.select("lang", "ordinal", block.alias("block"), F.struct("number", "p").alias("has"))
           .groupBy("lang", "ordinal", "block").agg(F.collect_list("has").alias("has")).join(F.broadcast(blocks), "lang")
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .groupBy("lang", "ordinal", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
           .agg(F.flatten(F.collect_list("has")).alias("has")))
    base = {}
    for row in groups.select("lang", "number", "p0", "size").collect():  # one row for each source of a language
        base.setdefault(row.lang, {})[row.number] = (row.p0, row["size"])
    shared = counts.sparkSession.sparkContext.broadcast(
        {lang: np.array([rows[k][0] for k in range(len(rows))], np.int64) for lang, rows in base.items()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = {}, Counter()
        for batch in batches:
            for lang, x, y, has in columns_of(batch, "lang", "x", "y", "has"):
                none = shared.value[lang]
                left, right = (np.arange(k * SOURCE_BLOCK, min((k + 1) * SOURCE_BLOCK, len(none))) for k in (x, y))
                p = none.copy()
                for one in has:
                    p[one["number"]] = one["p"]
                a, b = p[left][:, None], p[right][None, :]
                value = (a - b) ** 2 // (a + b)
                if (lang, x, y) in sums:
                    sums[lang, x, y] += value
                else:
                    sums[lang, x, y] = value
                seen[lang, x, y] += 1
        for (lang, x, y), value in sums.items():
            a, b = (k.ravel() for k in np.indices(value.shape))
            keep = (a + x * SOURCE_BLOCK) < (b + y * SOURCE_BLOCK)
            n = int(keep.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array((a + x * SOURCE_BLOCK)[keep]), pa.array((b + y * SOURCE_BLOCK)[keep]),
                 pa.array(value.ravel()[keep]), pa.array(np.full(n, seen[lang, x, y]))], ["lang", "a", "b", "value", "seen"])

    added = (own.select("lang", "x", "y", "has").mapInArrow(add, "lang string, a long, b long, value long, seen long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    one, two = (groups.select("lang", F.col("number").alias(k), F.col("p0").alias(f"p_{k}"), "size") for k in "ab")
    pairs = one.join(two.drop("size"), "lang").filter("a < b").join(added, ["lang", "a", "b"], "left")
    unseen = F.col("size") - F.coalesce("seen", F.lit(0))
    return pairs.select("lang", "a", "b", (F.coalesce("value", F.lit(0)) + unseen * difference(F.col("p_a"), F.col("p_b"))).alias("value"))


def audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = LEAST_DOCS,
          top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): every other source by difference, and the terms a source has more of.

    Part ``pair`` ranks all other sources of the language; part ``term`` the ``top`` terms whose share exceeds the language's.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])
    words = vocabulary(kept_terms(docs, least_docs))
    counts = materialise(term_counts(docs, words), "term-counts")
    sizes = words.groupBy("lang").agg(F.count("*").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long")  # one row for each source
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .na.fill(0, ["total", "size"]).withColumn("number", number))
    groups = materialise(groups.withColumn("p0", F.when(F.col("size") > 0, share(F.lit(0), F.col("total"), F.col("size"))).otherwise(1)),
                         "source-groups")
    shares = materialise(counts.join(small(groups.drop("p0")), ["lang", "source"])
                         .withColumn("p", share(F.col("n"), F.col("total"), F.col("size"))), "term-shares")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    both = pair_values(shares, groups)
    names = groups.select("lang", F.col("number").alias("a"), "source"), groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    pairs = (both.unionByName(both.select("lang", F.col("a").alias("b"), F.col("b").alias("a"), "value"))
             .join(names[0], ["lang", "a"]).join(names[1], ["lang", "b"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))

    whole = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
    everything = totals.groupBy("lang").agg(F.sum("total").alias("total"))
    whole = (whole.join(F.broadcast(everything), "lang").join(F.broadcast(sizes), "lang")
             .select("lang", "ordinal", share(F.col("n"), F.col("total"), F.col("size")).alias("q")))
    by_ordinal = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    best = (shares.select("lang", "source", "ordinal", "p").join(whole, ["lang", "ordinal"]).filter("p > q")
            .withColumn("value", difference(F.col("p"), F.col("q"))).withColumn("rank", F.row_number().over(by_ordinal))
            .filter(F.col("rank") <= top))
    found = best.join(words.select("ordinal", F.col("term").alias("item")), "ordinal").select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.unionByName(found)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of each language of the documents."""
    return audit(read_table(spark, root, "documents"))
