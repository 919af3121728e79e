"""Tokenising, counting, sampling and packing against the public tokenizer libraries and brute force."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketlab.llm import byte_pairs, packing, piece_sampling, pieces, token_counts
from tests.llm.rows import ODD_TEXTS, empty, odd_documents


@pytest.fixture(scope="module")
def bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def expected_ids(path: str, texts: list[str | None] = ODD_TEXTS) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_encoding_equals_the_tokenizers_library(bpe_path):
    ids, bounds = byte_pairs.encode_texts(pa.array(ODD_TEXTS, pa.string()), byte_pairs.read_vocabulary(bpe_path))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected_ids(bpe_path)


def test_added_tokens_in_texts_get_their_own_ids(bpe_path):
    end = "<|endoftext|>"
    texts = [f"a {end} b", end, f"a  {end}\n{end}b\n\n{end} ", f"x{end}{end}'s", f"a\u2003{end} é\xa0b", f"\n{end}\t{end}  c", "<|endoftext| >", f"a {end.upper()}"]
    ids, bounds = byte_pairs.encode_texts(pa.array(texts), byte_pairs.read_vocabulary(bpe_path))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected_ids(bpe_path, texts)
    assert len(ids[: bounds[1]]) == 4


def test_packing_keeps_every_token_in_gapless_sequences(spark, bpe_path):
    packed = packing.pack_documents(odd_documents(spark), bpe_path, max_tokens=64, with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in packed:
        documents[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
    for doc, ids in enumerate(expected_ids(bpe_path)):
        rows = sorted(documents[doc], key=lambda r: r["piece"])
        assert [i for r in rows for i in r["ids"]] == [*ids, 2]
        assert [r["piece"] for r in rows] == list(range(len(rows)))
        assert all(r["length"] == 64 for r in rows[1:]) and all(a["start"] + a["length"] == b["start"] for a, b in zip(rows, rows[1:]))
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda r: r["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end <= 64
    assert packing.pack_documents(empty(odd_documents(spark)), bpe_path).count() == 0


def test_packing_is_as_tight_over_many_tasks(spark, bpe_path, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    packed = packing.pack_documents(documents.repartition(200), bpe_path)
    tokens, sequences = packed.agg(functions.sum("length"), functions.count_distinct("sequence_id")).first()
    assert sequences <= -(-tokens // packing.MAX_TOKENS) + 2


@pytest.mark.parametrize("seed", range(4))
def test_local_search_empties_sequences(seed):
    draw = np.random.default_rng(seed)
    lengths = draw.integers(1, 60, 400).tolist() if seed else [6, 6, 4, 4, 7, 3, 5, 5] * 5
    bins = packing.pack_lengths(lengths, 100 if seed else 10)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= (100 if seed else 10) for b in bins)
    assert len(bins) <= -(-sum(lengths) // (100 if seed else 10)) + 1
    assert len(bins) <= len(packing.best_fit(lengths, 100 if seed else 10))


@pytest.mark.parametrize("small, full", [(150, 1000), (140, 990)])
def test_local_search_exchanges_one_piece_for_two_of_any_length(small, full):
    lengths = [700, 250, 600, small]
    bins = packing._Search(lengths, [[0, 1], [2, 3]], 1000).run()
    assert sorted(sum(lengths[i] for i in b) for b in bins) == [700, full]


def best_segmentation(text: str | None, known: dict[bytes, float]) -> float:
    data = b" " + text.encode() if text else b""
    best = [0.0]
    for end in range(1, len(data) + 1):
        best.append(max(best[start] + known[data[start:end]] for start in range(max(0, end - 48), end) if data[start:end] in known))
    return best[-1]


def test_token_counts_follow_the_best_segmentation(spark, piece_path):
    vocabulary = pieces.vocabulary(pieces.read_model(piece_path))
    known = {vocabulary.pieces[i]: vocabulary.scores[i] for i in vocabulary.ids}
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(odd_documents(spark), piece_path).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0]["n_tokens"] == rows[1]["n_tokens"] == 0
    for doc, text in enumerate(ODD_TEXTS):
        assert rows[doc]["log_probability"] == pytest.approx(best_segmentation(text, known))
    assert token_counts.count_tokens(empty(odd_documents(spark)), piece_path).count() == 0


def test_token_counts_are_near_those_of_the_tokenizer(spark, piece_path, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").where("text is not null")
    texts = [r["text"] for r in documents.select("text").collect()]
    expected = sum(map(len, SentencePieceProcessor(model_file=piece_path).encode(texts, num_threads=4)))
    assert token_counts.count_tokens(documents, piece_path).agg({"n_tokens": "sum"}).first()[0] == pytest.approx(expected, rel=0.02)


def test_long_texts_without_spaces(spark, piece_path):
    vocabulary = pieces.vocabulary(pieces.read_model(piece_path))
    known = {vocabulary.pieces[i]: vocabulary.scores[i] for i in vocabulary.ids}
    letters = list("日本語の文章は空白を含まないことが多い") + ["the", "ing", "=="]
    long = "".join(np.random.default_rng(3).choice(letters, 100_000))
    rows = [(0, long), (1, long), (2, "==" * 2000), (3, f"{long[:500]} {long[:500]}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    counts = {r["doc_id"]: r for r in token_counts.count_tokens(documents, piece_path).collect()}
    assert [counts[doc]["n_pre_tokens"] for doc in range(4)] == [1, 1, 1, 2]
    for doc, text in rows:
        assert counts[doc]["log_probability"] == pytest.approx(best_segmentation(text, known))
    encoded = piece_sampling.encode_sampled(documents, piece_path)
    assert encoded.where("lossless and n_pieces > 0").count() == 4


def test_sampled_pieces_decode_to_the_text_and_repeat(spark, piece_path):
    encoded = piece_sampling.encode_sampled(odd_documents(spark), piece_path, seed=7).cache()
    rows = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert encoded.where("not lossless").count() == 0
    again = piece_sampling.encode_sampled(odd_documents(spark).repartition(1), piece_path, seed=7)
    assert rows == {r["doc_id"]: r["ids"] for r in again.collect()}
    assert rows[6] != rows[7]  # the same text under two keys
    assert {r["doc_id"]: r["text"] for r in piece_sampling.decode(encoded, piece_path).collect()} == {i: x or "" for i, x in enumerate(ODD_TEXTS)}


def test_samples_are_drawn_in_proportion_to_their_probability(piece_path):
    vocabulary = pieces.vocabulary(pieces.read_model(piece_path))
    known = {vocabulary.pieces[i]: vocabulary.scores[i] for i in vocabulary.ids}
    ways = {(): 0.0}
    text, weights = b" the", {}
    while ways:
        done = {w: p for w, p in ways.items() if sum(map(len, w)) == len(text)}
        weights |= done
        ways = {(*w, text[sum(map(len, w)) : end]): p + known[text[sum(map(len, w)) : end]] for w, p in ways.items() if w not in done for end in range(sum(map(len, w)) + 1, len(text) + 1) if text[sum(map(len, w)) : end] in known}
    count = 20_000
    ids, bounds = piece_sampling.sample(pieces.pre_tokens(pa.array(["the"] * count)), vocabulary, np.arange(count, dtype=np.uint64), sharpness=0.2)
    drawn = Counter(tuple(vocabulary.pieces[i] for i in ids[a:b]) for a, b in zip(bounds, bounds[1:]))
    total = sum(np.exp(0.2 * p) for p in weights.values())
    for way, score in weights.items():
        assert drawn[way] / count == pytest.approx(np.exp(0.2 * score) / total, abs=0.015)
