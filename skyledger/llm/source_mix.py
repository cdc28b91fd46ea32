"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mixture is counted in blocks of ``BLOCK_WORDS`` words. The sources' targets
say how they share it: the highest quotients target / (2k + 1) get the blocks,
which gives every source a whole number. A source's documents lie in shards, in
seeded order; the words of a shard, end to end, form its blocks. The source's
quota goes to its shards in the same way, and inside a shard a draw with a
seeded start takes blocks at even distances. A quota beyond the shard's blocks
takes all of them once for each full round, and draws the rest.

Null and empty texts have size 0 and take nothing. A null source is a source of
its own, last in order. Equal quotients go to the source first in order, then
to the lower shard. Rows with equal ids count as separate documents. An empty
table gives an empty result. One row for each source and shard comes to the
driver, at most ``MAX_SHARDS`` for a source whatever its size. The driver's memory
thus bounds the number of distinct sources: host names are fine, page addresses are not.
"""

from __future__ import annotations

import heapq
import math
import zlib
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.common import WORD_PATTERN, materialise, read_table, small

BLOCK_WORDS = 64
#: Words of a source for each of its shards, until it has MAX_SHARDS.
SHARD_WORDS = 1 << 20
MAX_SHARDS = 2048
#: Size of the mixture as a share of all words.
SHARE = 1.5
#: Weights of the sources in order, repeated as needed.
WEIGHTS = (3, 1, 2)
MAX_REPEATS = 2
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, repeats: int = MAX_REPEATS) -> list[float]:
    """Split ``total`` by weight, none above ``repeats`` times its size; the excess is shared again by weight."""
    targets, open_at, left = [0.0] * len(sizes), list(range(len(sizes))), float(total)
    while open_at:
        weight = sum(weights[i] for i in open_at)
        full = [i for i in open_at if left * weights[i] >= repeats * sizes[i] * weight]
        if not full:
            for i in open_at:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
            left -= targets[i]
        open_at = [i for i in open_at if i not in set(full)]
    return targets


def apportion(shares: list[float], seats: int) -> list[int]:
    """Sainte-Laguë seats: the ``seats`` highest quotients share / (2k + 1), earlier entries first in a tie.

    All quotients above a common bound are counted at once; only the last few seats are dealt one by one.
    """
    values = np.maximum(np.asarray(shares, float), 0.0)
    if seats <= 0 or not values.sum():
        return [0] * len(values)
    won = np.floor(values * max(seats - len(values), 0) / values.sum() + 0.5).astype(np.int64)
    queue = [(-v / (2 * k + 1), i) for i, (v, k) in enumerate(zip(values.tolist(), won.tolist())) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-values[i] / (2 * int(won[i]) + 1), i))
    return won.tolist()


def _drawn(position: Column) -> Column:
    """Words before ``position`` in the shard's drawn blocks."""
    block = F.floor(position / BLOCK_WORDS)

    def upto(k: Column) -> Column:
        return F.floor((k + F.col("start")) * F.col("rest") / F.col("blocks"))

    return (BLOCK_WORDS * (upto(block) - upto(F.lit(0)))
            + (upto(block + 1) - upto(block)) * (position - BLOCK_WORDS * block)).cast("long")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document; taken counts words, with repeats."""
    spark = docs.sparkSession
    sized = materialise(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                                    word_count(F.col(text)).alias("size")), "mix-sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes))
    quotas = apportion(targets, round(sum(targets) / BLOCK_WORDS))
    per_source = spark.createDataFrame(
        [(r.source, i, s, t, min(MAX_SHARDS, math.ceil(s / SHARD_WORDS) or 1))
         for i, (r, s, t) in enumerate(zip(sources, sizes, targets))],
        "source string, source_no int, source_size long, target double, shards int").withColumnRenamed("source", "name")
    placed = (sized.join(small(per_source), F.col("source").eqNullSafe(F.col("name")))
              .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("shard", F.pmod(F.col("order"), F.col("shards")).cast("int")))
    shards = sorted(placed.groupBy("source_no", "shard").agg(F.sum("size").alias("size")).collect())
    own_shards = {i: list(rows) for i, rows in groupby(shards, key=lambda r: r.source_no)}
    plan = []
    for i, quota in enumerate(quotas):
        own = own_shards[i]
        for r, won in zip(own, apportion([r["size"] for r in own], quota)):
            blocks = math.ceil(r["size"] / BLOCK_WORDS) or 1
            won = min(won, MAX_REPEATS * blocks)
            plan.append((i, r.shard, blocks, won // blocks, won % blocks, zlib.crc32(f"{seed}:{i}:{r.shard}".encode()) % blocks))
    drawn = spark.createDataFrame(plan, "source_no int, shard int, blocks long, rounds long, rest long, start long")
    before = (Window.partitionBy("source_no", "shard").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.withColumn("end", F.sum("size").over(before))
            .join(small(drawn), ["source_no", "shard"])
            .select("doc_id", "size", "source_size", "target",
                    (F.col("rounds") * F.col("size") + _drawn(F.col("end")) - _drawn(F.col("end") - F.col("size")))
                    .alias("taken")))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mixture takes of every document."""
    return mix(read_table(spark, root, "documents"))
