"""Find near-duplicate documents by tensored MinHash banding and exact verification.

Each shingle set gets a few small collections of MinHash values, and every pair
of collections forms the key of one hash table: n collections serve n (n - 1) / 2
tables, so that few hashes do the work of many. Documents that share a key are
candidates. A link counts only if the full sets confirm it.

Large groups of copies never meet in one task, nor are their pairs written out:

1. Equal sets are one node, the smallest doc_id.
2. Each node is compared with the smallest node it shares a key with; confirmed
   links give first components.
3. Where a key still joins several components, its nodes outside the largest one
   are guests of that component. While a component has many, each is compared
   with one more of its nodes, a new one in every turn.
4. The guests left are compared with the nodes they share a key with. Both sides
   are cut into blocks, and every two blocks meet in a group of their own.
   After this, any two nodes with a common key are either connected or compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import words
from basketlab.llm.graph import components
from basketlab.session import new_run_dir

SHINGLE_WORDS = 5
PERCENT = 80
COLLECTIONS = 14
HASHES = 3
"""With these, a pair at a similarity of 0.8 has no common key in 7 of 10,000 cases, a closer one more seldom."""
BLOCK_NODES = 1024

_MULTIPLIERS = words.mix(np.arange(1, COLLECTIONS * HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z; none without words."""
    found = words.split_words(texts, lower=True)
    hashes, bounds = words.shingles(found.hashes(), found.bounds, size)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the set as two numbers, and the collections of MinHash values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            sets = shingle_sets(block.column("text"), size)
            counts = np.array([len(s) for s in sets])
            filled, every = np.flatnonzero(counts), np.concatenate([*sets, np.zeros(0, np.uint64)])
            starts = (np.cumsum(counts) - counts)[filled]
            small = np.zeros((COLLECTIONS, len(sets)), np.uint64)
            both = np.zeros((2, len(sets)), np.uint64)
            if len(filled):
                for i, factor in enumerate(_MULTIPLIERS):
                    least = np.minimum.reduceat(every * factor, starts)
                    small[i // HASHES, filled] = words.mix(small[i // HASHES, filled] + least)
                both[0, filled] = np.add.reduceat(words.mix(every + np.uint64(1)), starts)
                both[1, filled] = np.add.reduceat(words.mix(every + np.uint64(2)), starts)
            flat = pa.array(small.T.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(counts, pa.int64()), *map(pa.array, both.view(np.int64)), pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * COLLECTIONS, pa.int32()), flat)],
                ["doc_id", "n_shingles", "set_a", "set_b", "small"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, small array<long>")


def similar(a: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets have 100 * intersection >= percent * union with a; all sets are sorted."""
    sizes = np.array([len(s) for s in others])
    every = np.concatenate(others)
    hit = a[np.minimum(np.searchsorted(a, every), len(a) - 1)] == every
    shared = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= percent * (len(a) + sizes - shared)


def _as_set(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def _confirmed(visits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of those visits whose members are similar to the set of their home."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("members").to_pylist(), batch.column("of_home").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([bool(similar(_as_set(x), [_as_set(y)], percent)[0]) for x, y in pairs], pa.bool_()))

    homes = sets.select(F.col("node").alias("home"), F.col("members").alias("of_home"))
    return visits.join(homes, "home").select("a", "b", "members", "of_home").mapInArrow(run, "a long, b long")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels (node, component) after links between components."""
    merged = components(links).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return labels.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def _open_keys(keyed: DataFrame, labels: DataFrame) -> DataFrame:
    """key, node, component and main, the key's largest component, for all keys that join several components."""
    keyed = keyed.select("key", "node").join(labels, "node")
    main = keyed.groupBy("key", "component").count().groupBy("key").agg(F.count("*").alias("parts"), F.max(F.struct("count", -F.col("component"))).alias("top"))
    main = main.where("parts > 1").select("key", (-F.col("top.col2")).alias("main"))
    return keyed.join(main, "key").select("key", "node", "component", "main").checkpoint()


def _link_crowds(shared: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The labels and open keys after guests of crowded components were compared with one node in each turn.

    Of the nodes that stand for their keys in a turn, a guest visits the one it
    meets under most keys, as that is likely to be close. Turns end when one
    leaves more than nine tenths of the guests.
    """
    keys, before, turn = shared, 0, 0
    while True:
        keys = _open_keys(keys, labels)
        crowded = keys.where("component != main").select("main", "node").distinct().groupBy("main").count().where(F.col("count") > BLOCK_NODES).checkpoint()
        guests = crowded.agg(F.sum("count")).first()[0]
        if not guests or before and 10 * guests > 9 * before:
            return labels, keys
        before, turn = guests, turn + 1
        rows = keys.join(F.broadcast(crowded), "main", "left_semi")
        homes = rows.where("component = main").groupBy("key").agg(F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("home"))
        visits = rows.where("component != main").join(homes, "key").groupBy("node").agg(F.mode(F.struct("home", "component", "main"), True).alias("visit"))
        visits = visits.select("node", "visit.home", F.col("visit.component").alias("a"), F.col("visit.main").alias("b"))
        labels = _merge(labels, _confirmed(visits.join(sets.select("node", "members"), "node"), sets, percent)).checkpoint()


def _last_links(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) between all components that the open keys join."""
    nodes = keys.groupBy("main", "node", "component").agg(F.collect_list("key").alias("keys")).checkpoint()
    guest = F.col("component") != F.col("main")
    blocks = nodes.groupBy("main").agg(*(F.ceil(n / BLOCK_NODES).cast("int").alias(name) for n, name in ((F.count("*"), "blocks"), (F.count_if(guest), "guest_blocks"))))
    # Only components of more than one block are looked up: few enough for every task, so that no component is gathered in one.
    nodes = nodes.join(F.broadcast(blocks.where("blocks > 1")), "main", "left").fillna(1, ["blocks", "guest_blocks"]).join(sets.select("node", "members"), "node")
    own = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    stay = nodes.select("main", own("blocks").alias("block"), each("guest_blocks").alias("guest_block"), "component", "keys", "members")
    visit = nodes.where(guest).select("main", each("blocks").alias("block"), own("guest_blocks").alias("guest_block"), "component", "keys", "members")
    visit = visit.toDF("to", "at", "guest_at", "component", "keys", "members")  # columns of its own, apart from those of stay

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        links = set()
        if left.num_rows and right.num_rows:
            main, parts = left.column("main")[0].as_py(), left.column("component").to_numpy()
            others = [_as_set(x) for x in left.column("members").to_pylist()]
            lists = left.column("keys").to_pylist()
            known, rows = np.array([k for x in lists for k in x]), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            order = np.argsort(known)
            known, rows = known[order], rows[order]
            for part, found, members in zip(*(right.column(c).to_pylist() for c in ("component", "keys", "members"))):
                near = np.zeros(len(parts), bool)
                for first, end in zip(np.searchsorted(known, found), np.searchsorted(known, found, "right")):
                    near[rows[first:end]] = True
                near = np.flatnonzero(near & ((parts == main) | (parts < part)))  # two guests visit each other: once is enough
                if len(near):
                    links.update((part, int(x)) for x in np.unique(parts[near[similar(_as_set(members), [others[i] for i in near], percent)]]))
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return stay.groupBy("main", "block", "guest_block").cogroup(visit.groupBy("to", "at", "guest_at")).applyInArrow(compare, "a long, b long")


def find_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if the shingles they share are at least percent % of
    those that either has. component_id is the smallest doc_id that links lead
    to; kept marks that document. A text with fewer words than a shingle has one
    shingle, all its words; one without words, or null, has none and no links.
    Rows that repeat a doc_id and its text are returned as often as they come;
    rows without doc_id are left out, other columns dropped.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "near_duplicates")

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    documents = documents.select("doc_id", "text").where("doc_id is not null")
    signed = saved(signatures(documents, size), "signatures")
    alike = ["set_a", "set_b", "n_shingles"]
    nodes = signed.where("n_shingles > 0").groupBy(*alike, "small").agg(F.min("doc_id").alias("node"))
    tables = [F.xxhash64(F.lit(n), F.col("small")[i], F.col("small")[j]) for n, (i, j) in enumerate(combinations(range(COLLECTIONS), 2))]
    keys = nodes.select("node", F.explode(F.array(*tables)).alias("key")).repartition("key")
    common = keys.groupBy("key").agg(F.min("node").alias("home"), F.count("*").alias("nodes")).where("nodes > 1")
    shared = saved(keys.join(common, "key").select("key", "node", "home"), "shared_keys")

    homes = shared.groupBy("node").agg(F.min("home").alias("home"))
    texts = documents.join(homes, documents["doc_id"] == homes["node"]).select("node", "home", "text")
    sets = saved(_with_sets(texts, size).dropDuplicates(["node"]), "sets")
    first = sets.where("home < node").select(F.col("node").alias("a"), F.col("home").alias("b"), "home", "members")
    labels = _merge(sets.select("node", F.col("node").alias("component")), _confirmed(first, sets, percent)).checkpoint()
    labels, keys = _link_crowds(shared, sets, labels, percent)
    labels = _merge(labels, _last_links(keys, sets, percent))

    classes = nodes.drop("small").join(labels, "node", "left").select(*alike, F.coalesce("component", "node").alias("component"))
    found = signed.drop("small").join(classes, alike, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _with_sets(texts: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(block.column("text"), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([block.column("node"), block.column("home"), sets], ["node", "home", "members"])

    return texts.mapInArrow(run, "node long, home long, members binary")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents by two-word shingles."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=2)
