"""Remove passages that an earlier document has too, by suffix automata over reference shards.

A passage counts from a given number of words, the window. To bring equal
windows together without comparing all documents, each window names an anchor:
the five words in it with the smallest hash. Neighbouring windows mostly share
it, so a document falls into short runs with one anchor each.

1. Anchors that only one document has can't be in a repeated window; their runs
   are left out. That spares most of the text.
2. The runs of an anchor form a reference shard. The shard's documents stream
   through a suffix automaton of it, which tells for each window the first
   document that has it.
3. What an earlier document has is removed.

The automata are not broadcast, as together they grow with the corpus; anchors
deal them out. An anchor with very many runs would make too large a shard. Of
its runs, those that repeat an earlier document's run as a whole are found by
joining equal runs; only the others are cut into single windows, which are
grouped as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import words
from basketlab.llm.columns import numbered
from basketlab.llm.suffix_automaton import SuffixAutomaton

WINDOW_WORDS = 50
ANCHOR_WORDS = 5
SHARD_RUNS = 2_000
"""Runs that a shard may have before its anchor is split; an automaton of so many takes about 20 MB."""
RUN_WINDOWS = 64

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def anchored_runs(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window (by its first word in the row), number of windows and anchor of each run."""
    found = words.split_words(texts)
    hashes, bounds = found.hashes(), found.bounds
    count, width = len(hashes) - size + 1, size - ANCHOR_WORDS + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = np.zeros(len(hashes) - ANCHOR_WORDS + 1, np.uint64)
    for k in range(ANCHOR_WORDS):
        grams = grams * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(grams)]
    least, span = words.mix(grams), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:count], least[width - span : width - span + count])
    per_row = np.diff(bounds)
    row = np.repeat(np.arange(len(per_row)), per_row)
    whole = np.flatnonzero(np.arange(count) + size <= bounds[row[:count] + 1])
    if not len(whole):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least, row = least[whole], row[whole]
    new = np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]))
    starts = np.flatnonzero(new)
    since = np.arange(len(whole)) - np.repeat(starts, np.diff(np.append(starts, len(whole))))
    starts = np.flatnonzero(since % RUN_WINDOWS == 0)
    return row[starts], whole[starts] - bounds[row[starts]], np.diff(np.append(starts, len(whole))), least[starts]


def _anchors(documents: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            row, _, _, anchor = anchored_runs(block.column("text"), size)
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(row)), pa.array(anchor.view(np.int64))], ["doc_id", "anchor"])

    return documents.mapInArrow(run, "doc_id long, anchor long")


def _runs(flagged: DataFrame, size: int, crowded: bool) -> DataFrame:
    """The runs with an anchor that other documents have, of either the crowded anchors or the rest: doc_id, start, anchor, run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            shared, split = ([set(x) for x in block.column(c).to_pylist()] for c in ("shared_", "crowded_"))
            texts, docs = block.column("text").to_pylist(), block.column("doc_id").to_pylist()
            out, at, found = [], -1, []
            row, start, count, anchor = anchored_runs(block.column("text"), size)
            for r, s, n, a in zip(row.tolist(), start.tolist(), count.tolist(), anchor.view(np.int64).tolist()):
                if a not in shared[r] or (a in split[r]) != crowded:
                    continue
                if r != at:
                    at, found = r, _WORD.findall(texts[r].encode())
                out.append((docs[r], s, a, b" ".join(found[s : s + n + size - 1]).decode()))
            columns = list(zip(*out)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    types = {"doc_id": pa.int64(), "start": pa.int64(), "anchor": pa.int64(), "run": pa.string()}
    return flagged.mapInArrow(run, "doc_id long, start long, anchor long, run string")


def _windows(runs: DataFrame, size: int) -> DataFrame:
    """The single windows of runs, under a 128-bit hash of their words: doc_id, start, window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, starts, hashes = [], [], []
            for doc, start, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "run"))):
                found = text.encode().split(b" ")
                for i in range(len(found) - size + 1):
                    docs.append(doc)
                    starts.append(start + i)
                    hashes.append(hashlib.blake2b(b" ".join(found[i : i + size]), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(hashes, pa.binary())], ["doc_id", "start", "window"])

    return runs.mapInArrow(run, "doc_id long, start long, window binary")


def _search_crowded(runs: DataFrame, size: int) -> DataFrame:
    """Windows that an earlier document has, for anchors of any number of runs: doc_id, starts.

    A document loses every window of a run that an earlier one has too. Only the
    first document with a run has to look for its windows in other runs.
    """
    runs = runs.select("doc_id", "start", "run")
    known = runs.join(runs.groupBy("run").agg(F.min("doc_id").alias("first")), "run")
    n_windows = F.size(F.split("run", " ")) - size + 1
    whole = known.where("first < doc_id").select("doc_id", F.sequence("start", F.col("start") + n_windows - 1).alias("starts"))

    windows = _windows(known.where("first = doc_id"), size)
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(firsts, "window").where("first < doc_id").select("doc_id", F.array("start").alias("starts"))
    return whole.union(single)


def _search_shards(runs: DataFrame, size: int) -> DataFrame:
    """Windows that an earlier document has: doc_id, starts. Each anchor is a shard, read in one go."""

    def shard(rows: list[tuple]) -> Iterator[tuple]:
        texts: dict[str, int] = {}
        for doc, _, _, run in rows:
            texts[run] = min(doc, texts.get(run, doc))
        if len(texts) == 1:
            firsts = {run: [first] * (run.count(" ") + 2 - size) for run, first in texts.items()}
        else:
            automaton = SuffixAutomaton()
            for run, first in texts.items():
                automaton.add(run.split(" "), first)
            firsts = {run: automaton.first_references(run.split(" "), size) for run in texts}
        for doc, start, _, run in rows:
            if starts := [start + i for i, first in enumerate(firsts[run]) if first < doc]:
                yield doc, starts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["doc_id", "starts"])

        waiting, out = [], []
        for rows in batches:
            for row in zip(*(c.to_pylist() for c in rows.columns)):
                if waiting and waiting[0][2] != row[2]:
                    out += shard(waiting)
                    waiting = []
                    if len(out) > 10_000:
                        yield batch(out)
                        out = []
                waiting.append(row)
        yield batch(out + [*(shard(waiting) if waiting else ())])

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, starts array<long>")


def find_repeats(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents with a window that a document with smaller doc_id has: doc_id, starts.

    starts lists the first words of these windows, counted from 0. Repeats within
    one document don't count. Rows with null doc_id or text have none.
    """
    documents = documents.where("doc_id is not null")
    # The filter, always true here, makes both uses below the same to Spark, which then moves the anchors once.
    anchors = _anchors(documents.select("doc_id", "text"), size).where("anchor is not null and doc_id is not null").repartition("anchor")
    common = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("runs"))
    common = common.where("first < last").select("anchor", (F.col("runs") > SHARD_RUNS).alias("crowded"))
    flags = anchors.join(common, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared_"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded_"))
    flagged = documents.join(flags, "doc_id")

    crowded = _search_crowded(_runs(flagged.where(F.size("crowded_") > 0), size, crowded=True), size)
    found = _search_shards(_runs(flagged, size, crowded=False), size).union(crowded)
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def _with_repeats(documents: DataFrame, size: int) -> DataFrame:
    """Documents with starts_ as last column.

    Every join here deals the same columns out by doc_id, so Spark moves the
    texts once.
    """
    found = find_repeats(documents, size).withColumnRenamed("starts", "starts_")
    joined = documents.where("doc_id is not null").join(found, "doc_id", "left").select(*documents.columns, "starts_")
    return joined.union(documents.where("doc_id is null").withColumn("starts_", F.lit(None).cast("array<long>")))


def kept_words(text: str | None, starts: list[int] | None, size: int) -> tuple[list[bytes], int]:
    """The words outside the windows that begin at starts, and how many words there were."""
    found = _WORD.findall((text or "").encode())
    if not starts:
        return found, len(found)
    change = np.zeros(len(found) + 1, np.int64)
    at = np.unique(starts)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return [found[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()], len(found)


def remove_repeats(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the passages that an earlier one has; all columns stay.

    A text that loses words has the others joined by single spaces; every other
    text stays as it is. Documents of which nothing is left go.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            texts = []
            for text, starts in zip(block.column("text").to_pylist(), block.column("starts_").to_pylist()):
                texts.append(b" ".join(kept_words(text, starts, size)[0]).decode() if starts else text)
            gone = pa.array([not (starts and not text) for text, starts in zip(texts, block.column("starts_").to_pylist())], pa.bool_())
            field = block.schema.field("text")
            yield block.set_column(block.schema.get_field_index("text"), field, pa.array(texts, field.type)).drop_columns(["starts_"]).filter(gone)

    plain = numbered(documents, ["doc_id", "text"])
    return _with_repeats(plain, size).mapInArrow(run, plain.schema).toDF(*documents.columns)


def repeat_digests(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and a checksum of the kept words joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            found = [kept_words(t, s, size) for t, s in zip(block.column("text").to_pylist(), block.column("starts_").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([n for _, n in found], pa.int64()), pa.array([n - len(k) for k, n in found], pa.int64()), pa.array([hashlib.sha256(b" ".join(k)).hexdigest() for k, _ in found], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return _with_repeats(documents.select("doc_id", "text"), size).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents lose if passages of 13 words that an earlier document has are removed."""
    return repeat_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), size=13)
