"""Count the tokens of documents under a unigram model without writing the tokens.

The distinct pre-tokens of a block go into a trie. The best score of a prefix
and the number of pieces behind it are computed once per trie node, from the
nodes above it; a pre-token's count is read at the node where it ends, and a
document's count is the sum over its pre-tokens.

A BPE model merges pieces by rank and knows no probabilities, so for one the
count is an estimate: summed over a corpus it is about 1% above the tokenizer's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketlab.llm import words
from basketlab.llm.pieces import PreTokens, Vocabulary, cut_long, pre_tokens, read_model, trie_levels, vocabulary


def terminal_counts(found: PreTokens, pieces: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Number of pieces and score of the best segmentation of each distinct pre-token.

    Of equally good ones, that whose last piece is shortest counts.
    """
    terminal = np.zeros(len(found.starts), np.int64)
    counts, scores = [np.zeros(1, np.int64)], [np.zeros(1)]
    room = 1 + int((found.ends - found.starts).sum())
    count, best = np.zeros(room, np.int64), np.zeros(room)
    for level in trie_levels(found, pieces, terminal):
        score = best[level.source] + pieces.scores[level.piece]
        first = np.searchsorted(level.node, np.arange(level.first, level.last))
        top = np.maximum.reduceat(score, first)
        best[level.first : level.last] = top
        hit = np.flatnonzero(score == top[level.node - level.first])
        chosen = hit[np.searchsorted(level.node[hit], np.arange(level.first, level.last))]
        count[level.first : level.last] = count[level.source[chosen]] + 1
    return count[terminal], best[terminal]


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_pre_tokens, log_probability of its best segmentation.

    A null or empty text has no tokens. Repeated rows are returned as often as
    they come; other columns are dropped.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for block in words.blocks(batches, max_bytes=4 * words.BLOCK_BYTES):
            whole = pre_tokens(block.column("text"))
            found = cut_long(whole, pieces)
            counts, scores = terminal_counts(found, pieces)
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[found.place])])[found.bounds])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(total(counts)), pa.array(np.diff(whole.bounds)), pa.array(total(scores))],
                ["doc_id", "n_tokens", "n_pre_tokens", "log_probability"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_pre_tokens long, log_probability double")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
