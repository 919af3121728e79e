"""Sampled segmentation of texts into SentencePiece pieces, and decoding.

Training on sampled segmentations makes a model robust to how words are cut.
A forward pass over the piece lattice sums the probability of all ways to reach
each position; a backward pass then draws pieces from the end to the start in
exact proportion to it. Random numbers depend on the seed, the document's key
and the place in the text alone, so a document is always cut the same way,
however the job is run. Decoding gives back the very same text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketlab.llm import words
from basketlab.llm.pieces import PreTokens, Vocabulary, cut_long, pre_tokens, read_model, trie_levels, vocabulary

SHARPNESS = 1.0
"""Power to which piece probabilities are raised: 0 cuts at random, high values nearly always alike."""


def sample(found: PreTokens, pieces: Vocabulary, seeds: np.ndarray, sharpness: float = SHARPNESS) -> tuple[np.ndarray, np.ndarray]:
    """Draw one segmentation per text; returns the ids of all texts in a row and the texts' bounds."""
    terminal = np.zeros(len(found.starts), np.int64)
    forward = np.zeros(1 + int((found.ends - found.starts).sum()))
    first_edge = np.zeros(len(forward), np.int64)
    sources, ids, shares, edges = [], [], [], 0
    for level in trie_levels(found, pieces, terminal):
        weight = forward[level.source] + sharpness * pieces.scores[level.piece]
        first = np.searchsorted(level.node, np.arange(level.first, level.last))
        at = level.node - level.first
        top = np.maximum.reduceat(weight, first)
        share = np.exp(weight - top[at])
        total = np.add.reduceat(share, first)
        forward[level.first : level.last] = top + np.log(total)
        first_edge[level.first : level.last] = edges + first
        sums = np.cumsum(share)
        below = np.concatenate([[0], sums])[first]
        share = (sums - below[at]) / total[at]
        share[np.append(first[1:], len(share)) - 1] = 2
        sources.append(level.source)
        ids.append(level.piece)
        shares.append(share)
        edges += len(share)
    if not edges:
        return np.zeros(0, np.int32), np.zeros(len(found.bounds), np.int64)
    source, piece, share = np.concatenate(sources), np.concatenate(ids).astype(np.int32), np.concatenate(shares)

    per_text = np.diff(found.bounds)
    nth = np.arange(len(found.place)) - np.repeat(found.bounds[:-1], per_text)
    state = words.mix(np.repeat(seeds, per_text) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    node, open_ = terminal[found.place], np.arange(len(found.place))
    drawn, counts = [], np.zeros(len(found.place), np.int64)
    while len(open_):
        state = words.mix(state + np.uint64(0xA0761D6478BD642F))
        draw = (state >> np.uint64(11)) * 2.0**-53
        edge = first_edge[node]
        behind = np.flatnonzero(share[edge] <= draw)
        while len(behind):
            edge[behind] += 1
            behind = behind[share[edge[behind]] <= draw[behind]]
        drawn.append((open_, piece[edge]))
        counts[open_] += 1
        node = source[edge]
        more = node > 0
        open_, node, state = open_[more], node[more], state[more]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]), np.int32)
    for step, (at, ids_) in enumerate(drawn):
        out[ends[at] - 1 - step] = ids_
    return out, np.concatenate([[0], ends])[found.bounds]


def encode_sampled(documents: DataFrame, model_path: str, seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """One row per document: doc_id, ids, n_pieces, and lossless: whether the ids decode to the text.

    A null text counts as empty and has no pieces. Rows with the same doc_id
    and text are cut alike; a null doc_id is a key like any other. Other columns
    are dropped.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for block in words.blocks(batches, max_bytes=4 * words.BLOCK_BYTES):
            keys = block.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
            seeds = words.mix(keys.astype(np.uint64) + words.mix(np.full(1, seed, np.uint64)))
            ids, bounds = sample(cut_long(pre_tokens(block.column("text")), pieces), pieces, seeds, sharpness)
            raw, offsets = words.utf8(block.column("text"))
            same = [pieces.decode(ids[a:b]) == raw[s:e].tobytes() for a, b, s, e in zip(bounds, bounds[1:], offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.array(np.diff(bounds)), pa.array(same, pa.bool_())],
                ["doc_id", "ids", "n_pieces", "lossless"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_pieces long, lossless boolean")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """One row per row of doc_id and ids: doc_id and text. Null or no ids give the empty text."""
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            texts = [pieces.decode(np.array(x or [], np.int64)).decode() for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sampled segmentation of every document."""
    return encode_sampled(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
