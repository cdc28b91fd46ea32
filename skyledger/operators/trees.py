"""Decision tree ensembles grown on Spark: random forests and boosted trees.

Training rows are binned once and kept as blocks of small numbers. Large nodes
are split from histograms that all blocks add up. Once a node of a forest has at
most ``SUBTREE_ROWS`` rows, these go to one task, which grows the rest of its
subtree, so a forest needs few passes over the rows whatever its depth. The
targets of boosted trees change with every tree; their nodes are all split from
histograms, one short job for each level, which adds up only the smaller child of each node.

A numeric input goes left up to a limit; a code goes right if it equals one level,
as its one-hot column would. With two classes the reduction of squared error that
ranks splits is that of the Gini impurity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32
# Rows of a node that one task may hold to grow its subtree; they take about 150 bytes each.
SUBTREE_ROWS = 3_000_000
# Boosted trees between two checkpoints of the rows' scores.
TREES_PER_CHECKPOINT = 20


@dataclass(frozen=True)
class Layout:
    """Bins of the inputs: the upper limits of each numeric one, then the number of levels of each code."""

    limits: list[list[float]]
    levels: list[int]

    @cached_property
    def numeric(self) -> int:
        return len(self.limits)

    @cached_property
    def bins(self) -> list[int]:
        """Bins of each column; the last one of a code holds unknown levels."""
        return [len(x) + 1 for x in self.limits] + [n + 1 for n in self.levels]

    @cached_property
    def first(self) -> np.ndarray:
        """Encoded feature of each column, for codes that of their first level."""
        return np.r_[np.arange(self.numeric), self.numeric + np.cumsum([0, *self.levels])[:-1]].astype(int)

    @cached_property
    def n_features(self) -> int:
        return self.numeric + sum(self.levels)

    def feature(self, column: np.ndarray, code: np.ndarray) -> np.ndarray:
        return self.first[column] + np.where(column < self.numeric, 0, code)

    def encode(self, columns: list) -> np.ndarray:
        """Bin numbers, one line for each column."""
        out = np.empty((len(columns), len(columns[0])), np.uint8 if max(self.bins) <= 256 else np.uint32)
        for c, values in enumerate(columns):
            out[c] = np.searchsorted(self.limits[c], values) if c < self.numeric else values
        return out


def column_limits(values: np.ndarray) -> list[float]:
    """Limits between all values if they are few, else at equal shares of the rows."""
    distinct = np.unique(values)
    if len(distinct) <= MAX_BINS:
        return ((distinct[1:] + distinct[:-1]) / 2).tolist()
    cuts = np.unique(np.quantile(values, np.arange(1, MAX_BINS) / MAX_BINS, method="inverted_cdf"))
    return cuts[cuts < distinct[-1]].tolist()


@dataclass(frozen=True)
class Rule:
    """How trees grow: levels, rows of a leaf, features tried at each node, and the weights of labels 0 and 1."""

    depth: int
    min_leaf: int
    tried: int
    weights: tuple[float, float] = (1.0, 1.0)

    def weighted(self, n, total):
        """Weight and weighted target sum of rows, from their number and target sum."""
        low, high = self.weights
        return (n, total) if low == high == 1.0 else (low * n + (high - low) * total, high * total)

    def fit(self, n, total):
        weight, target = self.weighted(n, total)
        return target * target / np.maximum(weight, 1e-12)


class Nodes(NamedTuple):
    """Nodes of trees. ``left`` is -1 at leaves; the right child follows the left one."""

    column: np.ndarray
    code: np.ndarray
    left: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    gain: np.ndarray


class Splits(NamedTuple):
    """Best split of each node: what it gains (0: none), its column and bin, rows and target sum on the left."""

    gain: np.ndarray
    column: np.ndarray
    code: np.ndarray
    left_n: np.ndarray
    left_total: np.ndarray


def joined(parts: list[Nodes]) -> Nodes:
    return Nodes(*map(np.concatenate, zip(*parts)))


def leaves(nodes: Nodes, numeric: int, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches from the node ``at``."""
    at, rows, flat, width = at.copy(), np.arange(codes.shape[1]), codes.ravel(), codes.shape[1]
    while True:
        here = at[rows]
        left = nodes.left[here]
        inner = left >= 0
        if not inner.all():
            rows, here, left = rows[inner], here[inner], left[inner]
        if not len(rows):
            return at
        column, code = nodes.column[here], nodes.code[here]
        value = flat[column.astype(np.int64) * width + rows]
        at[rows] = left + np.where(column < numeric, value > code, value == code)


def features_tried(rng: np.random.Generator, nodes: int, layout: Layout, rule: Rule) -> np.ndarray | None:
    """For each node the features that it may split on, drawn without repeats; None if it may use all."""
    total = layout.n_features
    if rule.tried >= total:
        return None
    drop = 2 * rule.tried > total  # then it is shorter to draw the others
    count = total - rule.tried if drop else rule.tried
    drawn = np.empty((nodes, count), int)
    for i, last in enumerate(range(total - count, total)):
        pick = rng.integers(0, last + 1, nodes)
        drawn[:, i] = np.where((drawn[:, :i] == pick[:, None]).any(axis=1), last, pick)
    tried = np.full((nodes, total), drop)
    tried[np.arange(nodes)[:, None], drawn] = not drop
    return tried


def best_splits(cells: Callable, n: np.ndarray, total: np.ndarray, layout: Layout, rule: Rule) -> Splits:
    """Best split of each node. ``cells(c)`` gives node, bin, rows and target sum of the column's occupied bins, in order."""
    whole = rule.fit(n, total)
    best = Splits(1e-9 * (1 + whole), *np.zeros((2, len(n)), int), *np.zeros((2, len(n))))
    found = np.zeros(len(n), bool)
    for c in range(len(layout.bins)):
        node, code, left_n, left_total = cells(c)
        if not len(node):
            continue
        start = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        length = np.diff(np.r_[start, len(node)])
        if c < layout.numeric:
            run_n, run_total = np.cumsum(left_n), np.cumsum(left_total)
            left_n = run_n - np.repeat(run_n[start] - left_n[start], length)
            left_total = run_total - np.repeat(run_total[start] - left_total[start], length)
        else:
            left_n, left_total = n[node] - left_n, total[node] - left_total
        right_n = n[node] - left_n
        gain = rule.fit(left_n, left_total) + rule.fit(right_n, total[node] - left_total) - whole[node]
        gain[np.minimum(left_n, right_n) < rule.min_leaf] = 0
        top = np.maximum.reduceat(gain, start)
        hits = np.flatnonzero(gain == np.repeat(top, length))
        hits = hits[np.r_[True, node[hits[1:]] != node[hits[:-1]]]]  # the first of equals
        hits = hits[top > best.gain[node[start]]]
        at = node[hits]
        found[at] = True
        for kept, new in zip(best, (gain, np.full(len(node), c), code, left_n, left_total)):
            kept[at] = new[hits]
    return best._replace(gain=np.where(found, best.gain, 0))


def grow(n: np.ndarray, total: np.ndarray, depth: int, rule: Rule, find: Callable) -> tuple[Nodes, np.ndarray]:
    """Nodes below one or more roots, level by level, and the level of each.

    ``find(nodes, start, n, total)`` returns the best splits of the nodes from ``start`` on.
    """
    nodes, start, level = None, 0, []
    while True:
        weight, target = rule.weighted(n, total)
        blank = np.zeros(len(n), np.int32)
        leaf = Nodes(blank, blank.copy(), blank - 1, (target / np.maximum(weight, 1e-12)).astype(np.float32),
                     np.asarray(weight, np.float32), np.zeros(len(n), np.float32))
        nodes = joined([nodes, leaf]) if nodes else leaf
        level.append(len(n))
        if len(level) > depth:
            break
        splits = find(nodes, start, n, total)
        inner = np.flatnonzero(splits.gain > 0)
        if not len(inner):
            break
        at = start + inner
        start += len(n)
        nodes.column[at], nodes.code[at], nodes.gain[at] = splits.column[inner], splits.code[inner], splits.gain[inner]
        nodes.left[at] = start + 2 * np.arange(len(inner))
        left_n, left_total = splits.left_n[inner], splits.left_total[inner]
        n, total = (np.stack([a, b[inner] - a], axis=1).ravel() for a, b in ((left_n, n), (left_total, total)))
    return nodes, np.repeat(np.arange(len(level)), level)


def packed(n: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Lines of numbers to add up for each row, and how to read the rows and the target sum from their sums.

    Whole targets share one number with the row count as long as every sum is exact.
    """
    unit = 2.0 ** np.ceil(np.log2(2 * np.abs(total).sum() + 2))
    if n.sum() * unit >= 2.0 ** 52 or (total != np.rint(total)).any():
        return np.stack([n, total]), tuple

    def read(sums: np.ndarray) -> tuple:
        count = np.rint(sums[0] / unit)
        return count, sums[0] - count * unit

    return (n * unit + total)[None], read


def occupied(key: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that occur, in order, with the sums of each line of ``values``, whose first is never 0."""
    if size <= 8 * len(key):
        sums = np.stack([np.bincount(key, line, size) for line in values])
        cell = np.flatnonzero(sums[0])
        return cell, sums[:, cell]
    order = np.argsort(key, kind="stable")
    key = key[order]
    start = np.flatnonzero(np.diff(key, prepend=-1))
    return (key[start], np.add.reduceat(values[:, order], start, axis=1)) if len(key) else (key, values[:, :0])


def subtree(codes: np.ndarray, n: np.ndarray, total: np.ndarray, depth: int, layout: Layout, rule: Rule,
            rng: np.random.Generator) -> Nodes:
    """The tree below a node, from its rows."""
    at = np.zeros(len(n), np.int64)
    values, read = packed(n, total)

    def find(nodes: Nodes, start: int, node_n: np.ndarray, node_total: np.ndarray) -> Splits:
        nonlocal codes, values, at
        if start:
            rows = np.flatnonzero(nodes.left.take(at) >= 0)
            if len(rows) < len(at):
                codes, values, at = codes.take(rows, axis=1), values.take(rows, axis=1), at.take(rows)
            column, code = nodes.column.take(at), nodes.code.take(at)
            value = codes.ravel().take(column * np.int64(len(at)) + np.arange(len(at)))
            at = nodes.left.take(at) + np.where(column < layout.numeric, value > code, value == code).astype(np.int64)
        local = at - start
        tried = features_tried(rng, len(node_n), layout, rule)

        def cells(c: int) -> tuple:
            bins, rows = layout.bins[c], None
            if c >= layout.numeric:
                usable = np.zeros((len(node_n), bins), bool)
                usable[:, :-1] = True if tried is None else tried[:, layout.first[c]:layout.first[c] + bins - 1]
                key = local * bins + codes[c]
                rows = np.flatnonzero(usable.ravel().take(key)) if usable.any() else np.zeros(0, int)
                key = key.take(rows)
            elif tried is None:
                key = local * bins + codes[c]
            else:
                usable = tried[:, c].copy()
                rows = np.flatnonzero(usable.take(local)) if usable.any() else np.zeros(0, int)
                key = local.take(rows) * bins + codes[c].take(rows)
            cell, sums = occupied(key, values if rows is None or len(rows) == len(local) else values.take(rows, axis=1), len(node_n) * bins)
            return cell // bins, cell % bins, *read(sums)

        return best_splits(cells, node_n, node_total, layout, rule)

    return grow(np.array([n.sum()]), np.array([total.sum()]), depth, rule, find)[0]


def histogram(codes: np.ndarray, local: np.ndarray, n: np.ndarray, total: np.ndarray, nodes: int, layout: Layout) -> np.ndarray:
    """Rows and target sums in every bin of every column, for each node."""
    return np.concatenate([np.stack([np.bincount(local * bins + codes[c], w, nodes * bins) for w in (n, total)]).reshape(2, nodes, bins)
                           for c, bins in enumerate(layout.bins)], axis=2)


def histogram_splits(sums: np.ndarray, n: np.ndarray, total: np.ndarray, layout: Layout, rule: Rule,
                     rng: np.random.Generator) -> Splits:
    """Best split of each node, from its histogram."""
    first = np.cumsum([0, *layout.bins])
    tried = features_tried(rng, len(n), layout, rule)

    def cells(c: int) -> tuple:
        own = sums[:, :, first[c]:first[c + 1]]
        usable = own[0] > 0
        if c >= layout.numeric:
            usable[:, -1] = False
        if tried is not None:
            usable[:, :layout.bins[c] - (c >= layout.numeric)] &= (
                tried[:, [c]] if c < layout.numeric else tried[:, layout.first[c]:layout.first[c] + layout.levels[c - layout.numeric]])
        node, code = np.nonzero(usable)
        return node, code, own[0][usable], own[1][usable]

    return best_splits(cells, n, total, layout, rule)


@dataclass
class TreeModel:
    """Trees that add up: the first node and the factor of each, and the importance of every encoded feature."""

    layout: Layout
    nodes: Nodes
    roots: list[int]
    scales: list[float]
    importance: list[float]

    def output(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(codes.shape[1])
        for root, scale in zip(self.roots, self.scales):
            out += scale * self.nodes.value[leaves(self.nodes, self.layout.numeric, codes, np.full(codes.shape[1], root))]
        return out

    def add_output(self, encoded: DataFrame, inputs: list[str], out: str) -> DataFrame:
        """Add the sum over all trees to rows that have the model's input columns."""
        model = encoded.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def output(*columns: pd.Series) -> pd.Series:
            return pd.Series(model.value.output(model.value.layout.encode(columns)))

        return encoded.withColumn(out, output(*inputs))


def shares(layout: Layout, nodes: Nodes, tree: np.ndarray, n_trees: int) -> np.ndarray:
    """What each feature gains in each tree."""
    inner = np.flatnonzero(nodes.left >= 0)
    key = tree[inner] * layout.n_features + layout.feature(nodes.column[inner], nodes.code[inner])
    return np.bincount(key, nodes.gain[inner], n_trees * layout.n_features).reshape(n_trees, -1).astype(float)


def importance(gains: np.ndarray) -> list[float]:
    """Mean share of each feature in the gain of a tree."""
    per_tree = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    return (per_tree.sum(axis=0) / max(per_tree.sum(), 1e-300)).tolist()


def row_blocks(rows: DataFrame, inputs: list[str], targets: list[str], layout: Layout) -> RDD:
    """One block for each partition: its number, the bins of its rows, and their targets."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(layout.encode([b[c].to_numpy() for c in inputs]), b[targets].to_numpy(np.float32).T) for b in batches if len(b)]
        if parts:
            codes, values = (np.concatenate(p, axis=1) for p in zip(*parts))
            yield pd.DataFrame({"codes": [codes.tobytes()], "targets": [values.tobytes()]})

    kind = layout.encode([[]] * len(layout.bins)).dtype
    packed = rows.select(*inputs, *targets).mapInPandas(pack, "codes binary, targets binary").rdd
    return packed.mapPartitionsWithIndex(lambda k, part: (
        (k, np.frombuffer(r[0], kind).reshape(len(inputs), -1), np.frombuffer(r[1], np.float32).reshape(len(targets), -1))
        for r in part)).persist(StorageLevel.MEMORY_AND_DISK)


def fit_forest(blocks: RDD, target: int, trees: int, layout: Layout, rule: Rule, seed: int) -> TreeModel:
    """A random forest over bootstrap samples of the rows; its output is the mean of its trees."""

    def bags(block: tuple) -> Iterator[tuple]:
        """Each tree with its rows in the block, how often it has them, and their target sums."""
        k, codes, targets = block
        for tree in range(trees):
            n = np.random.default_rng([seed, tree, k]).poisson(1.0, codes.shape[1])
            rows = np.flatnonzero(n)
            yield tree, codes[:, rows], n[rows].astype(np.float64), n[rows] * targets[target][rows].astype(np.float64)

    def placed(block: tuple, nodes: Nodes, wanted: np.ndarray) -> Iterator[tuple]:
        """The rows of each tree in the block that lie in a wanted leaf, leaf by leaf."""
        for tree, codes, n, total in bags(block):
            at = leaves(nodes, layout.numeric, codes, np.full(len(n), tree))
            for node in np.unique(at):
                if wanted[node]:
                    rows = np.flatnonzero(at == node)
                    yield int(node), codes[:, rows], n[rows], total[rows]

    def find(nodes: Nodes, start: int, n: np.ndarray, total: np.ndarray) -> Splits:
        """Splits of the nodes that are too large for one task."""
        out = Splits(np.zeros(len(n)), *np.zeros((2, len(n)), int), *np.zeros((2, len(n))))
        wanted = np.r_[np.zeros(start, bool), n > SUBTREE_ROWS]
        if wanted.any():
            sums = blocks.flatMap(lambda block: (
                (node, histogram(codes, np.zeros(len(k), int), k, t, 1, layout)) for node, codes, k, t in placed(block, nodes, wanted)))
            for node, split in sums.reduceByKey(np.add).map(lambda x: (x[0], histogram_splits(
                    x[1], n[[x[0] - start]], total[[x[0] - start]], layout, rule, np.random.default_rng([seed, x[0]])))).collect():
                for kept, new in zip(out, split):
                    kept[node - start] = new[0]
        return out

    sizes = sum(blocks.map(lambda block: np.array([(n.sum(), total.sum()) for _, _, n, total in bags(block)])).collect())
    top, level = grow(sizes[:, 0], sizes[:, 1], rule.depth, rule, find)
    tree = np.arange(len(top.left))
    for node in np.flatnonzero(top.left >= 0):
        tree[top.left[node]:top.left[node] + 2] = tree[node]
    wanted = (top.left < 0) & (level < rule.depth)

    def finish(group: tuple) -> tuple:
        node, parts = group
        _, codes, n, total = zip(*sorted(parts, key=lambda part: part[0]))
        nodes = subtree(np.concatenate(codes, axis=1), np.concatenate(n).astype(np.float64), np.concatenate(total).astype(np.float64),
                        rule.depth - int(level[node]), layout, rule, np.random.default_rng([seed, node]))
        return node, nodes._replace(gain=nodes.gain[:0]), shares(layout, nodes, np.zeros(len(nodes.left), int), 1)[0]

    rows = blocks.flatMap(lambda block: ((node, (block[0], codes, n.astype(np.uint8), t.astype(np.float32)))
                                         for node, codes, n, t in placed(block, top, wanted)))
    gains = shares(layout, top, tree, trees)
    parts, size = [top._replace(gain=top.gain[:0])], len(top.left)
    for node, below, gained in sorted(rows.groupByKey(min(int(wanted.sum()), 2000) or 1).map(finish).collect(), key=lambda x: x[0]):
        gains[tree[node]] += gained
        # The subtree's first node takes the place of the leaf, the others follow at the end.
        moved = below._replace(left=np.where(below.left >= 0, below.left + size - 1, -1).astype(np.int32))
        for kept, new in zip(top[:5], moved):
            kept[node] = new[0]
        parts.append(Nodes(*(x[1:] for x in moved)))
        size += len(below.left) - 1
    return TreeModel(layout, joined(parts), list(range(trees)), [1 / trees] * trees, importance(gains))


def on_grid(values: np.ndarray) -> np.ndarray:
    """Values rounded so far that their sums are exact, in whatever order they are added."""
    return np.rint(values * 2.0 ** 20) / 2.0 ** 20


def fit_boosted(blocks: RDD, target: int, rounds: int, rate: float, sample: float, positive_weight: float, layout: Layout,
                rule: Rule, seed: int) -> TreeModel:
    """Boosted trees for a 0/1 label under logistic loss; twice their output is the log-odds.

    Each tree is fitted to the loss gradients that the earlier ones leave, on a sample of the rows.
    """
    numeric, first = layout.numeric, np.zeros(1, int)

    def begin(block: tuple) -> tuple:
        k, codes, targets = block
        sign = np.where(targets[target] > 0, 1, -1).astype(np.int8)
        return k, codes, sign, np.zeros(len(sign)), sign.astype(np.float32)

    def advance(nodes: Nodes, scale: float) -> Callable:
        def add(block: tuple) -> tuple:
            k, codes, sign, score, _ = block
            score = score + scale * nodes.value[leaves(nodes, numeric, codes, np.zeros(len(sign), int))]
            return k, codes, sign, score, on_grid(4 * sign / (1 + np.exp(2 * sign * score))).astype(np.float32)
        return add

    # The blocks keep their numbers, so the trees do not depend on how many tasks share them.
    tasks = blocks.coalesce(min(blocks.getNumPartitions(), blocks.context.defaultParallelism))
    before, state = None, tasks.map(begin).persist(StorageLevel.MEMORY_AND_DISK)
    parts, roots, size = [], [], 0
    for tree in range(rounds):
        def level_sums(nodes: Nodes, wanted: np.ndarray, state: RDD = state, tree: int = tree) -> np.ndarray:
            """Histograms of the wanted nodes."""
            place = np.full(len(nodes.left), -1)
            place[wanted] = np.arange(len(wanted))

            def sums(block: tuple) -> np.ndarray:
                k, codes, sign, _, gradient = block
                at = place[leaves(nodes, numeric, codes, np.zeros(len(sign), int))]
                rows = np.flatnonzero((np.random.default_rng([seed, tree, k]).random(len(sign)) < sample) & (at >= 0))
                weight = on_grid(np.where(sign[rows] > 0, positive_weight, 1.0))
                return histogram(codes.take(rows, axis=1), at[rows], weight, on_grid(weight * gradient[rows]), len(wanted), layout)

            return sum(state.mapPartitions(lambda part: [sum(map(sums, part))]).collect())

        root = Nodes(*np.zeros((2, 1), np.int32), np.full(1, -1, np.int32), *np.zeros((3, 1), np.float32))
        above = level_sums(root, first)
        if before is not None:
            before.unpersist()

        def find(nodes: Nodes, start: int, n: np.ndarray, total: np.ndarray) -> Splits:
            """Only the smaller child of each node is added up; the other one has the rest of the node's sums."""
            nonlocal above
            if start:
                parents = np.flatnonzero(nodes.left >= 0)[-len(n) // 2:]
                smaller = np.argmin(n.reshape(-1, 2), axis=1)
                own = level_sums(nodes, start + 2 * np.arange(len(smaller)) + smaller)
                rest = above[:, parents - (start - above.shape[1])] - own
                left = (smaller == 0)[:, None]
                above = np.stack([np.where(left, own, rest), np.where(left, rest, own)], axis=2).reshape(2, len(n), -1)
            return histogram_splits(above, n, total, layout, rule, np.random.default_rng([seed, tree, start]))

        n, total = above[:, :, :layout.bins[0]].sum(axis=2)
        nodes, _ = grow(n, total, rule.depth, rule, find)
        scale = rate if tree else 1.0
        parts.append(nodes._replace(left=np.where(nodes.left >= 0, nodes.left + size, -1).astype(np.int32)))
        roots.append(size)
        size += len(nodes.left)
        before, state = state, state.map(advance(nodes, scale)).persist(StorageLevel.MEMORY_AND_DISK)
        if tree % TREES_PER_CHECKPOINT == TREES_PER_CHECKPOINT - 1:
            state.checkpoint()
    before.unpersist()
    state.unpersist()
    nodes = joined(parts)
    tree = np.repeat(np.arange(rounds), [len(p.left) for p in parts])
    return TreeModel(layout, nodes._replace(gain=nodes.gain[:0]), roots, [1.0] + [rate] * (rounds - 1),
                     importance(shares(layout, nodes, tree, rounds)))
