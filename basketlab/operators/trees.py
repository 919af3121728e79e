"""Deep classification trees, single or as a forest, that no machine has to hold whole.

An unpruned tree has about as many nodes as there are training rows, so a
forest of them outgrows the driver. Here a tree is grown in two steps:

1. While a node has more than ``fit_rows`` rows, its best split is found from
   sums over all executors. These few upper nodes are the tree's *top*.
2. The rows below each leaf of the top go to one task, which grows the rest of
   the tree, a *piece*. Pieces are kept as a table and never collected.

Features are cut into at most 32 bins, splits have the lowest Gini impurity,
and nodes are split until they are pure, no split helps or ``max_depth`` is
reached. A forest draws every tree's rows with replacement and looks at a few
random features per node. Its probability is the mean of its trees' leaves.

A score depends on a row's bins only, so each distinct vector of bins is
scored once: the vectors meet the pieces in groups of bounded size.
"""

from __future__ import annotations

import json
import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.adaboost import FIT_ROWS, group_cuts
from basketlab.session import ensure_checkpoint_dir

TREE_ROWS = 1_000_000
"""Rows from which one task grows a piece of a tree; it needs about 200 MB for them."""
SCORED_ROWS = 2_000_000
"""Vectors that one task scores with a group of pieces."""
GROUP_NODES = 8_000_000
"""Nodes of the pieces that one task scores with, 10 bytes each."""
BINS = 32
LEAF = 255
PIECE = "tree int, leaf int, nodes long, feature binary, cut binary, child binary, score binary"


@dataclass
class Nodes:
    """Nodes of a tree or a piece: rows with a bin <= cut go to ``child``, others to the node after it."""

    feature: np.ndarray   # LEAF where the node isn't split
    cut: np.ndarray
    child: np.ndarray
    score: np.ndarray     # share of label 1

    def find(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        at = np.zeros(len(bins), np.int32)
        rows = np.arange(len(bins)) if self.feature[0] != LEAF else np.arange(0)
        while len(rows):
            node = at[rows]
            node = self.child[node] + (bins[rows, self.feature[node]] > self.cut[node])
            at[rows] = node
            rows = rows[self.feature[node] != LEAF]
        return at

    def to_lists(self) -> list[list]:
        return [self.feature.tolist(), self.cut.tolist(), self.child.tolist(), self.score.tolist()]

    @classmethod
    def of(cls, feature, cut, child, score) -> "Nodes":
        """From lists, or from the bytes of a piece."""
        kinds = (np.uint8, np.uint8, np.int32, np.float32)
        return cls(*(np.frombuffer(v, k) if isinstance(v, bytes) else np.array(v, k)
                     for v, k in zip((feature, cut, child, score), kinds)))


def _gain(total: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the best cut of a feature and its gain, from weights by (node, bin)."""
    left, left_pos = np.cumsum(total, 1), np.cumsum(positive, 1)
    all_, all_pos = left[:, -1:], left_pos[:, -1:]
    right, right_pos = all_ - left, all_pos - left_pos
    with np.errstate(divide="ignore", invalid="ignore"):
        # Twice p * (1 - p) * weight is the weighted impurity; the factor doesn't matter.
        after = left_pos * (left - left_pos) / left + right_pos * (right - right_pos) / right
        gain = (all_pos * (all_ - all_pos) / all_) - after
    gain[(left <= 0) | (right <= 0)] = -1.0
    cut = gain.argmax(1)
    return cut, gain[np.arange(len(cut)), cut]


def _drawn_features(rng: np.random.Generator, nodes: int, n_features: int, tried: int) -> np.ndarray:
    """For each node, the features that it tries."""
    if tried >= n_features:
        return np.tile(np.arange(n_features), (nodes, 1))
    return rng.random((nodes, n_features)).argpartition(tried, axis=1)[:, :tried]


def grow(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, depth: int, tried: int,
         rng: np.random.Generator) -> Nodes:
    """Grow a tree of at most ``depth`` levels of splits over rows held in memory."""
    weights = weights.astype(np.float64)
    rows, node = np.arange(len(labels)), np.zeros(len(labels), np.int64)  # rows of open nodes, by node
    levels, count, start = [], 1, 0
    while True:
        total = np.bincount(node, weights[rows], count)
        positive = np.bincount(node, weights[rows] * labels[rows], count)
        feature, cut = np.full(count, LEAF, np.uint8), np.zeros(count, np.uint8)
        open_ = (positive > 0) & (positive < total) & (len(levels) < depth)
        keep = open_[node]
        rows, node = rows[keep], (np.cumsum(open_) - 1)[node[keep]]
        known = np.flatnonzero(open_)
        order = np.argsort(node, kind="stable")
        rows, node = rows[order], node[order]
        for first in range(0, len(known), 8192):  # bounds the memory of the sums
            last = min(first + 8192, len(known))
            lo, hi = np.searchsorted(node, (first, last))
            r, n = rows[lo:hi], node[lo:hi] - first
            w, features = weights[r], _drawn_features(rng, last - first, bins.shape[1], tried)
            best = np.full(last - first, 1e-9)
            for f in features.T:
                cell = n * BINS + bins[r, f[n]]
                size = (last - first) * BINS
                c, gain = _gain(np.bincount(cell, w, size).reshape(-1, BINS),
                                np.bincount(cell, w * labels[r], size).reshape(-1, BINS))
                better = gain > best
                best[better] = gain[better]
                feature[known[first:last][better]], cut[known[first:last][better]] = f[better], c[better]
        split = feature != LEAF
        child = np.where(split, start + count + 2 * (np.cumsum(split) - 1), 0).astype(np.int32)
        levels.append((feature, cut, child, (positive / np.maximum(total, 1e-300)).astype(np.float32)))
        if not split.any():
            return Nodes(*(np.concatenate(v) for v in zip(*levels)))
        of_row = known[node]
        keep = split[of_row]
        rows, of_row = rows[keep], of_row[keep]
        start += count
        node = child[of_row] - start + (bins[rows, feature[of_row]] > cut[of_row])
        count = 2 * int(split.sum())


def _vectors(features: list[str], cuts: list[list[float]]) -> Column:
    """The bin of every feature, a byte each."""
    edges = [np.array(c) for c in cuts]

    @F.pandas_udf("binary")
    def binned(values: pd.DataFrame) -> pd.Series:
        found = [np.searchsorted(e, values.iloc[:, i].to_numpy(), side="right") for i, e in enumerate(edges)]
        data, n = np.stack(found, axis=1).astype(np.uint8).tobytes(), len(edges)
        return pd.Series([data[i:i + n] for i in range(0, len(data), n)])

    return binned(F.struct(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]))


def _matrix(vectors: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.uint8).reshape(-1, n_features)


@dataclass
class DeepTrees:
    """Fitted trees: their tops, and the table of their pieces."""

    features: list[str]
    cuts: list[list[float]]
    tops: list[Nodes]
    pieces: DataFrame

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "cuts": self.cuts, "tops": [t.to_lists() for t in self.tops]})

    @classmethod
    def from_json(cls, text: str, pieces: DataFrame) -> "DeepTrees":
        d = json.loads(text)
        return cls(d["features"], d["cuts"], [Nodes.of(*t) for t in d["tops"]], pieces)

    def save(self, path: str) -> None:
        self.pieces.write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, text: str, path: str) -> "DeepTrees":
        return cls.from_json(text, spark.read.schema(PIECE).parquet(path))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of label 1 and ``predict`` (probability > 0.5); keeps every row."""
        binned = df.withColumn("_vector", _vectors(self.features, self.cuts))
        scores = self._scores(binned.select("_vector").distinct(), df.count())
        return (binned.join(scores, "_vector").drop("_vector")
                .withColumn("predict", (F.col("probability") > 0.5).cast("int")))

    def _groups(self, group_nodes: int) -> dict[tuple[int, int], int]:
        """Deal the pieces into groups of about ``group_nodes`` nodes, or smaller ones to use all cores."""
        groups, before = {}, 0
        # One row per piece: a few for each tree.
        sizes = sorted(map(tuple, self.pieces.select("tree", "leaf", "nodes").collect()))
        cores = self.pieces.sparkSession.sparkContext.defaultParallelism
        group_nodes = min(group_nodes, 1 + sum(n for _, _, n in sizes) // cores)
        for tree, leaf, nodes in sizes:
            groups[tree, leaf] = before // group_nodes
            before += nodes
        return groups

    def _scores(self, vectors: DataFrame, n_vectors: int, group_nodes: int = GROUP_NODES,
                scored_rows: int = SCORED_ROWS) -> DataFrame:
        """The probability of each of about ``n_vectors`` distinct vectors."""
        tops, n_features, groups = self.tops, len(self.features), self._groups(group_nodes)
        parts = 1 + n_vectors // scored_rows
        members: dict[int, dict[int, list[int]]] = {}
        for (tree, leaf), group in groups.items():
            members.setdefault(group, {}).setdefault(tree, []).append(leaf)
        whole = {g for g, trees in members.items()
                 if any(len(leaves) == (tops[t].feature == LEAF).sum() for t, leaves in trees.items())}

        def deal(batches):
            for batch in batches:
                bins = _matrix(batch.column(0), n_features)
                part = zlib.crc32(bins.tobytes()) % parts
                for group, trees in members.items():
                    mine = bins
                    if group not in whole:  # only the vectors that end in one of its pieces
                        mine = bins[np.any([np.isin(tops[t].find(bins), leaves) for t, leaves in trees.items()], axis=0)]
                    yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([part], pa.int32()),
                                                      pa.array([mine.tobytes()])], ["group", "part", "bins"])

        def score(blocks: pa.Table, pieces: pa.Table) -> pa.Table:
            bins = _matrix(blocks.column("bins"), n_features)
            total, found = np.zeros(len(bins)), {}
            for i, tree in enumerate(pieces.column("tree").to_pylist()):
                if tree not in found:
                    found = {tree: tops[tree].find(bins)}
                rows = np.flatnonzero(found[tree] == pieces.column("leaf")[i].as_py())
                nodes = Nodes.of(*(pieces.column(c)[i].as_py() for c in ("feature", "cut", "child", "score")))
                total[rows] += nodes.score[nodes.find(bins[rows])]
            data = pa.py_buffer(bins.tobytes())
            fixed = pa.Array.from_buffers(pa.binary(n_features), len(bins), [None, data])
            return pa.table({"_vector": fixed.cast(pa.binary()), "total": total})

        tasks = parts * max(len(members), 1)
        keys = ("group", "part")
        known = F.create_map(*[F.lit(v) for (t, leaf), g in groups.items() for v in (f"{t}:{leaf}", g)])
        pieces = (self.pieces.withColumn("group", F.element_at(known, F.concat_ws(":", "tree", "leaf")))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
        blocks = vectors.mapInArrow(deal, "group int, part int, bins binary")
        summed = (blocks.repartition(tasks, *keys).groupBy(*keys)
                  .cogroup(pieces.repartition(tasks, *keys).groupBy(*keys))
                  .applyInArrow(score, "_vector binary, total double"))
        return summed.groupBy("_vector").agg((F.sum("total") / len(tops)).alias("probability"))


def _rng(*numbers: int) -> np.random.Generator:
    return np.random.default_rng(numbers)


def _grow_tops(blocks: DataFrame, tops: list[Nodes], draw, n_features: int, tried: int, depth: int,
               fit_rows: int, seed: int) -> tuple[dict[tuple[int, int], int], set[tuple[int, int]]]:
    """Split the upper nodes of all trees until no leaf has more than ``fit_rows`` rows.

    Returns the depth of every leaf, and the leaves that need no piece.
    """
    depths, closed = {(t, 0): 0 for t in range(len(tops))}, set()
    large = set(depths)
    while large:
        def sums(batches, large=large):
            found: dict[tuple[int, int], np.ndarray] = {}
            for tree, leaf, labels, weights, bins in draw(batches, {t for t, _ in large}):
                if (tree, leaf) in large:
                    cells = np.arange(n_features) * BINS + bins
                    both = [np.bincount(cells.ravel(), np.repeat(w, n_features), n_features * BINS)
                            for w in (weights, weights * labels, np.ones(len(labels)))]
                    found[tree, leaf] = found.get((tree, leaf), 0) + np.stack(both)
            for (tree, leaf), s in found.items():
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([leaf], pa.int32()),
                                                  pa.array([s.tobytes()])], ["tree", "leaf", "sums"])

        def choose(table: pa.Table) -> pa.Table:
            tree, leaf = table.column("tree")[0].as_py(), table.column("leaf")[0].as_py()
            total, positive, rows = sum(np.frombuffer(s).reshape(3, n_features, BINS)
                                        for s in table.column("sums").to_pylist())
            mine = _drawn_features(_rng(seed, tree, leaf), 1, n_features, tried)[0]
            cuts, gains = _gain(total[mine], positive[mine])
            best = int(gains.argmax())
            f, c = int(mine[best]), int(cuts[best])
            left, n = slice(0, c + 1), rows[f].sum()
            pos, pos_l = positive[f].sum(), positive[f][left].sum()
            all_, all_l = total[f].sum(), total[f][left].sum()
            split = gains[best] > 1e-9
            return pa.table({"tree": pa.array([tree], pa.int32()), "leaf": pa.array([leaf], pa.int32()),
                             "feature": pa.array([f if split else LEAF], pa.int32()), "cut": pa.array([c], pa.int32()),
                             "score": [pos / all_], "left": [pos_l / max(all_l, 1)],
                             "right": [(pos - pos_l) / max(all_ - all_l, 1)],
                             "n": [float(n)], "n_left": [float(rows[f][left].sum())]})

        chosen = (blocks.mapInArrow(sums, "tree int, leaf int, sums binary").groupBy("tree", "leaf")
                  .applyInArrow(choose, "tree int, leaf int, feature int, cut int, score double, left double, "
                                        "right double, n double, n_left double").collect())
        large = set()
        for r in chosen:
            top, at = tops[r.tree], depths[r.tree, r.leaf]
            top.score[r.leaf] = r.score
            if r.n <= fit_rows:  # the first look only tells how many rows a tree has
                continue
            if r.feature == LEAF or at == depth:
                closed.add((r.tree, r.leaf))
                continue
            child = len(top.feature)
            top.feature[r.leaf], top.cut[r.leaf], top.child[r.leaf] = r.feature, r.cut, child
            tops[r.tree] = Nodes.of(*(np.append(v, new) for v, new in zip(
                (top.feature, top.cut, top.child, top.score), ([LEAF] * 2, [0] * 2, [0] * 2, [r.left, r.right]))))
            del depths[r.tree, r.leaf]
            for leaf, n in ((child, r.n_left), (child + 1, r.n - r.n_left)):
                depths[r.tree, leaf] = at + 1
                if n > fit_rows:
                    large.add((r.tree, leaf))
    return depths, closed


def fit_trees(df: DataFrame, features: list[str], n_trees: int = 1, max_depth: int = 30, forest: bool = False,
              seed: int = 42, label: str = "label", fit_rows: int = TREE_ROWS) -> DeepTrees:
    """Fit deep trees on every row of ``df``, whose features must not be NULL.

    ``forest`` draws rows with replacement for each tree, and the square root
    of the number of features for each node.
    """
    spark, n_features = df.sparkSession, len(features)
    ensure_checkpoint_dir(spark)
    tried = math.ceil(math.sqrt(n_features)) if forest else n_features
    rows = df.select(F.col(label).cast("int").alias("y"), F.lit(0).alias("g"),
                     *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    n_rows = rows.count()
    if not n_rows:
        constant = spark.createDataFrame([(0, 0, 1, bytes([LEAF]), b"\0", bytes(4), np.float32(0.5).tobytes())], PIECE)
        return DeepTrees(features, [[0.0]] * n_features, [Nodes.of([LEAF], [0], [0], [0.5])], constant)
    cuts = group_cuts(rows, {0: n_rows}, n_features, BINS, FIT_ROWS)[0]

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0).to_numpy().astype(np.uint8).tobytes()]),
                 pa.array([_matrix(batch.column(1), n_features).tobytes()])], ["labels", "bins"])

    # Kept, so that a repeated task draws the same rows again.
    blocks = (rows.select("y", _vectors([f"x{i}" for i in range(n_features)], cuts).alias("v"))
              .mapInArrow(pack, "labels binary, bins binary").checkpoint())
    tops = [Nodes.of([LEAF], [0], [0], [0.5]) for _ in range(n_trees)]

    def draw(batches, trees):
        """The rows of each tree in each block, by the leaf of its top."""
        for batch in batches:
            for y, x in zip(*(c.to_pylist() for c in batch.columns)):
                labels, bins, block = np.frombuffer(y, np.uint8), np.frombuffer(x, np.uint8).reshape(-1, n_features), zlib.crc32(x)
                for tree in sorted(trees):
                    weights = np.ones(len(labels), np.uint8)
                    if forest:
                        weights = _rng(seed, tree, block).poisson(1.0, len(labels)).astype(np.uint8)
                    mine = np.flatnonzero(weights)
                    leaves = tops[tree].find(bins[mine])
                    for leaf in np.unique(leaves).tolist():
                        at = mine[leaves == leaf]
                        yield tree, leaf, labels[at], weights[at], bins[at]

    depths, closed = {(t, 0): 0 for t in range(n_trees)}, set()
    if n_rows > fit_rows:
        depths, closed = _grow_tops(blocks, tops, draw, n_features, tried, max_depth, fit_rows, seed)

    def deal(batches):
        for tree, leaf, *data in draw(batches, range(n_trees)):
            if (tree, leaf) not in closed:
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([leaf], pa.int32()),
                                                  *(pa.array([d.tobytes()]) for d in data)],
                                                 ["tree", "leaf", "labels", "weights", "bins"])

    def piece(table: pa.Table) -> pa.Table:
        tree, leaf = table.column("tree")[0].as_py(), table.column("leaf")[0].as_py()
        labels, weights, bins = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint8)
                                 for c in ("labels", "weights", "bins"))
        nodes = grow(bins.reshape(-1, n_features), labels, weights, max_depth - depths[tree, leaf], tried,
                     _rng(seed, tree, leaf))
        return pa.table({"tree": pa.array([tree], pa.int32()), "leaf": pa.array([leaf], pa.int32()),
                         "nodes": [len(nodes.feature)], "feature": [nodes.feature.tobytes()], "cut": [nodes.cut.tobytes()],
                         "child": [nodes.child.tobytes()], "score": [nodes.score.tobytes()]})

    pieces = (blocks.mapInArrow(deal, "tree int, leaf int, labels binary, weights binary, bins binary")
              .repartition(len(depths), "tree", "leaf").groupBy("tree", "leaf").applyInArrow(piece, PIECE))
    if closed:
        ready = [(t, leaf, 1, bytes([LEAF]), b"\0", bytes(4), tops[t].score[leaf].tobytes()) for t, leaf in closed]
        pieces = pieces.unionByName(spark.createDataFrame(ready, PIECE))
    return DeepTrees(features, cuts, tops, pieces.checkpoint())
