"""Bottom-k fingerprints of documents: small, mergeable sketches of their shingle sets.

A fingerprint is the k smallest hashes of a text's distinct word shingles. The
fingerprint of a text made of several parts is the merge of theirs, so very
long documents can be sketched in pieces and corpora shard by shard. Two
fingerprints estimate the resemblance (Jaccard similarity) and containment of
their shingle sets; one estimates how many distinct shingles there are. With
fewer than k shingles all of these are exact.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
RANGE_BYTES = 32 << 20
MAX_RANGES = 100_000
"""Documents in sequence are dealt into ranges of about RANGE_BYTES of text; with MAX_RANGES ranges, these grow."""


def sketch(texts: pa.Array, k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The k smallest distinct shingle hashes of each text, ascending; none without words."""
    found = words.split_words(texts)
    hashes, bounds = words.shingles(found.hashes(), found.bounds, size)
    return [np.unique(hashes[a:b])[:k] for a, b in zip(bounds, bounds[1:])]


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The fingerprint of the union of both shingle sets."""
    return np.union1d(a, b)[:k]


def distinct_count(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**64 / float(a[k - 1])


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated size of the intersection over that of the union; 1 for two empty sets."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    shared = np.intersect1d(a, b, assume_unique=True)
    return float(np.count_nonzero(shared <= both[-1]) / len(both))


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of a's shingles that b has too; 1 if a is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_count(merge(a, b, k), k) / distinct_count(a, k))


def to_string(a: np.ndarray) -> str:
    """A fingerprint as text: base64 of its little-endian hashes."""
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def from_string(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def fingerprint(documents: DataFrame, k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint, n_shingles (estimated).

    A null text counts as empty; an empty text has the empty fingerprint.
    Repeated rows are returned as often as they come; other columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            found = sketch(block.column("text"), k, size)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([to_string(a) for a in found], pa.string()), pa.array([distinct_count(a, k) for a in found], pa.float64())],
                ["doc_id", "fingerprint", "n_shingles"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fingerprint string, n_shingles double")


def with_successor(documents: DataFrame, ranges: int) -> DataFrame:
    """Deal documents out by doc_id ranges, each sorted by descending doc_id and followed by its successor.

    The successor of the smallest doc_id is the largest. A row that only stands
    there as the successor of its range's last row has follows = true. The
    range bounds are approximate quantiles; per range one doc_id reaches the
    driver, never a text. A null doc_id sorts last.
    """
    rows = documents.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), "doc_id", "text")
    cuts = rows.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    cuts = sorted({float(c) for c in cuts or []})
    deal = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place_", outputCol="range")
    rows = deal.transform(rows.withColumn("place_", F.col("place").cast("double"))).drop("place_")
    heads = sorted(rows.groupBy("range").agg(F.max("place")).collect(), reverse=True)
    follow = [(after[1], before[0]) for before, after in zip(heads, heads[1:] + heads[:1])]
    spark = documents.sparkSession
    ends = rows.drop("range").join(F.broadcast(spark.createDataFrame(follow, "place long, range double")), "place")
    every = rows.withColumn("follows", F.lit(False)).unionByName(ends.withColumn("follows", F.lit(True)))
    return every.repartitionById(ranges, F.col("range").cast("int")).sortWithinPartitions("follows", F.desc("place"), "text")


def compare_with_edits(documents: DataFrame, k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint each text and an edit of it, and compare them, to show what a fingerprint can tell.

    In the edited text the last half of the characters (rounded down) gives way
    to as many of the first characters of the next document by descending
    doc_id; after the last comes the first. Returns one row per document: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (resemblance to the edited text and to the next document),
    held_in_edited (containment) and n_shingles. A null text counts as empty.
    """
    size_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(MAX_RANGES, max(documents.sparkSession.sparkContext.defaultParallelism, size_bytes // RANGE_BYTES))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "held_in_edited", "n_shingles"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each document with its sketch and its successor's."""
        before = None
        for block in words.blocks(batches):
            texts = [x or "" for x in block.column("text").to_pylist()]
            for row in zip(block.column("doc_id").to_pylist(), texts, sketch(block.column("text"), k, size), block.column("follows").to_pylist()):
                if before is not None and not before[3]:
                    yield before, row
                before = row

    def output(found: list[tuple]) -> pa.RecordBatch:
        edited = [a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2] for a, b in found]
        after = sketch(pa.array(edited, pa.string()), k, size)
        rows = [
            (a[0], len(a[1]), hashlib.sha256(text.encode()).hexdigest(), to_string(a[2]), to_string(e), resemblance(a[2], e, k), resemblance(a[2], b[2], k), containment(a[2], e, k), distinct_count(a[2], k))
            for (a, b), text, e in zip(found, edited, after)
        ]
        return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in names[2:5]), *((n, pa.float64()) for n in names[5:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, chars = [], 0
        for pair in pairs(batches):
            found.append(pair)
            chars += len(pair[0][1])
            if chars > words.BLOCK_BYTES:
                yield output(found)
                found, chars = [], 0
        if found:
            yield output(found)

    return with_successor(documents, ranges).select("doc_id", "text", "follows").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, held_in_edited double, n_shingles double"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
