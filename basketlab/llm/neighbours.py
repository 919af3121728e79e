"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

The trees are built on a bounded sample; every vector is then sorted into one
leaf of each. A query walks all trees through one shared priority queue, nearest
splitting plane first, until the leaves it has seen hold its share of the
vectors. Vectors and queries meet leaf by leaf, in blocks of bounded size
however full a leaf is, and the exact cosine ranks what a query finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_VECTORS = 20_000
TREES = 8
MAX_DEPTH = 5
LEAF_VECTORS = 64
"""A leaf with fewer sampled vectors isn't split."""
SEARCH_SHARE = 1.3
"""Leaves are searched until their sampled vectors, summed over all trees, are this many times the sample.

With T trees that is a share of about 1 - (1 - SEARCH_SHARE / T) ** T of all vectors. Vectors
without any structure need so much; for clustered ones, less does.
"""
BLOCK = 4096


@dataclass
class Forest:
    """Splitting planes of all trees. Child n >= 0 is a node, child -1 - n is leaf n."""

    planes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaf_sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        right = vectors @ self.planes.T > self.cuts
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for t, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (at >= 0).any():
                inner = np.flatnonzero(at >= 0)
                at[inner] = self.children[at[inner], right[inner, at[inner]].astype(int)]
            out[:, t] = -1 - at
        return out

    def search(self, query: np.ndarray, share: float) -> list[int]:
        """Leaves in the order of the shared queue, until they hold the share."""
        margins = (self.planes @ query - self.cuts).tolist()
        queue, found, held = [(0.0, root) for root in self.roots], [], 0
        queue.sort()
        while queue and held < share * self.leaf_sizes[0]:
            far, node = heappop(queue)
            while node >= 0:
                side = int(margins[node] > 0)
                heappush(queue, (max(far, abs(margins[node])), int(self.children[node, 1 - side])))
                node = int(self.children[node, side])
            found.append(-1 - node)
            held += self.leaf_sizes[-node]
        return found


def build_forest(sample: np.ndarray, trees: int = TREES, depth: int = MAX_DEPTH, leaf: int = LEAF_VECTORS, seed: int = 0) -> Forest:
    """Split the sample at medians along random directions; leaf_sizes[0] is the sample's size."""
    draw = np.random.default_rng(seed)
    planes, cuts, children, sizes = [], [], [], [len(sample)]

    def grow(rows: np.ndarray, level: int) -> int:
        if level < depth and len(rows) >= 2 * leaf:
            plane = draw.normal(size=sample.shape[1])
            plane /= np.linalg.norm(plane)
            along = sample[rows] @ plane
            cut = float(np.median(along))
            right = along > cut
            if right.any():
                node = len(planes)
                planes.append(plane)
                cuts.append(cut)
                children.append([0, 0])
                children[node] = [grow(rows[~right], level + 1), grow(rows[right], level + 1)]
                return node
        sizes.append(len(rows))
        return -(len(sizes) - 1)

    roots = [grow(np.arange(len(sample)), 0) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(np.array(planes).reshape(-1, width), np.array(cuts), np.array(children, np.int64).reshape(-1, 2), roots, np.array(sizes))


def unit_vectors(batch: pa.RecordBatch, column: str, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the batch with a usable vector, and these at length 1.

    Null and zero vectors, those with null or non-finite components, and those
    of another width than asked for are left out.
    """
    rows, found = [], []
    for i, v in enumerate(batch.column(column).to_pylist()):
        if v and (width is None or len(v) == width) and None not in v:
            rows.append(i)
            found.append(v)
    if not found:
        return np.zeros(0, np.int64), np.zeros((0, width or 0))
    vectors = np.array(found, np.float64)
    largest = np.abs(vectors).max(axis=1)
    good = np.isfinite(largest) & (largest > 0)
    vectors = vectors[good] / largest[good, None]
    return np.array(rows)[good], vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(column: str) -> F.Column:
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(column).isNotNull() & ~F.coalesce(F.exists(column, odd), F.lit(True)) & F.exists(column, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SEARCH_SHARE, sample_size: int = SAMPLE_VECTORS, seed: int = 0) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score (the cosine).

    Both tables have vec_id and embedding. A vector is no candidate for a query
    with its own vec_id. Vectors null, zero or with null or non-finite components
    take no part, nor do those whose width isn't the most common one. Equal
    scores rank by vec_id. Rows that repeat a vec_id count once. A sample of at
    most sample_size vectors, drawn by a hash of vec_id, reaches the driver.
    """
    clean = lambda t: t.select("vec_id", "embedding").where(_usable("embedding") & F.col("vec_id").isNotNull())
    vectors, queries = clean(vectors), clean(queries)
    width = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = width["width"]
    drawn = vectors.where(F.size("embedding") == width).orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(sample_size).toArrow()
    _, sample = unit_vectors(pa.Table.to_batches(drawn.combine_chunks())[0], "embedding", width)
    forest = build_forest(sample, seed=seed)

    def spread(searching: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, unit = unit_vectors(batch, "embedding", width)
                if not len(rows):
                    continue
                leaves = [forest.search(u, share) for u in unit] if searching else forest.leaves(unit).tolist()
                counts = [len(x) for x in leaves]
                at = np.repeat(np.arange(len(rows)), counts)
                flat = pa.array(unit[at].reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows[at])), pa.array([x for y in leaves for x in y], pa.int64()), pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * width, pa.int32()), flat)],
                    ["vec_id", "leaf", "unit"],
                )

        return run

    placed = vectors.mapInArrow(spread(False), "vec_id long, leaf long, unit array<double>")
    asked = queries.mapInArrow(spread(True), "vec_id long, leaf long, unit array<double>")
    # A row per leaf, of which the forest has a fixed number.
    blocks = lambda t, name: t.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(placed.select("leaf"), "v_blocks").join(blocks(asked.select("leaf"), "q_blocks"), "leaf"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    placed = placed.join(sizes, "leaf").withColumn("v", block("v_blocks")).withColumn("q", every("q_blocks")).select("leaf", "v", "q", "vec_id", "unit")
    asked = asked.join(sizes, "leaf").withColumn("q", block("q_blocks")).withColumn("v", every("v_blocks")).select("leaf", "v", "q", "vec_id", "unit")

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: t.column("unit").combine_chunks().flatten().to_numpy().reshape(-1, width)
        found = []
        if left.num_rows and right.num_rows:
            ids, unit = left.column("vec_id").to_numpy(), matrix(left)
            _, first = np.unique(ids, return_index=True)
            ids, unit = ids[first], unit[first]
            for query, u in zip(right.column("vec_id").to_pylist(), matrix(right)):
                scores = np.round(unit @ u, 13)
                scores[ids == query] = -9
                near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
                near = near[np.lexsort((ids[near], -scores[near]))][:k]
                found += [(query, int(ids[i]), float(scores[i])) for i in near if scores[i] > -9]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "near": pa.array(columns[2], pa.float64())})

    found = placed.groupBy("leaf", "v", "q").cogroup(asked.groupBy("leaf", "v", "q")).applyInArrow(rank, "query_id long, vec_id long, near double")
    best = Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")
    top = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return exact_scores(top, vectors, queries).select("query_id", "rank", "vec_id", "score")


def exact_scores(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Add score: the cosine of query_id's and vec_id's original vectors in double precision.

    Each vector is divided by a power of two near its largest component, which
    changes no digit and keeps squares of very small and very large ones in range.
    """

    def wide(c: str) -> F.Column:
        plain = F.transform(c, lambda x: x.cast("double"))
        scale = F.pow(F.lit(2.0), F.floor(F.log2(F.array_max(F.transform(plain, lambda x: F.abs(x))))))
        return F.zip_with(plain, F.array_repeat(scale, F.size(c)), lambda x, by: x / by)

    one = lambda t, key, name: t.groupBy(F.col("vec_id").alias(key)).agg(F.first("embedding").alias(name))
    rows = pairs.join(one(queries, "query_id", "a"), "query_id").join(one(vectors, "vec_id", "b"), "vec_id").withColumns({"a": wide("a"), "b": wide("b")})
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    return rows.withColumn("score", dot("a", "b") / (F.sqrt(dot("a", "a")) * F.sqrt(dot("b", "b")))).drop("a", "b")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
