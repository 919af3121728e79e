"""Byte-level BPE encoding of whole blocks of texts.

A text is first cut at white space, where no token can cross, into chunks such
as " word". Each distinct chunk of a block is encoded once and its ids are laid
out for every place where it stands, so frequent words cost next to nothing.
The ids equal those of the tokenizers library for the same vocabulary file:
where a text holds the string of an added token, it gets that token's id.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from basketlab.llm import words

#: The split pattern that byte-level vocabularies of this kind are defined with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space beyond the six single-byte characters that chunks are cut at.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SEPARATED = re.compile(" ?[^ \t\n\v\f\r]+")


def read_vocabulary(path: str) -> str:
    """Read a tokenizers JSON file, where the job is defined; tasks get its content."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Build the encoder once in each process."""
    content = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    if any(t[flag] for t in content["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")) or any(re.search(r"\s", t) for t in special):
        raise ValueError("added tokens that depend on the text around them, or hold white space, are not supported")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in content["model"]["merges"]]
    order = [content["model"]["vocab"][m] for m in merged]
    if order != sorted(order):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    return tiktoken.Encoding("byte_pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _encode_chunks(chunks: list[str], encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all chunks in a row, and where each chunk's begin.

    Simple chunks are joined by line feeds, each of which is one token then.
    Chunks with an added token are not simple.
    """
    line_feed = encoding.encode_ordinary("\n")[0]
    added = encoding.special_tokens_set
    simple = [bool(_SEPARATED.fullmatch(c)) and not any(t in c for t in added) for c in chunks]
    joined = np.asarray(encoding.encode_to_numpy("\n".join(c for c, s in zip(chunks, simple) if s), disallowed_special=()), np.uint32)
    ends = np.append(np.flatnonzero(joined == line_feed), len(joined))
    odd = [encoding.encode(c, allowed_special="all") for c, s in zip(chunks, simple) if not s]
    counts = np.zeros(len(chunks), np.int64)
    starts = np.zeros(len(chunks), np.int64)
    simple = np.array(simple, bool)
    if simple.any():
        starts[simple] = np.concatenate([[0], ends[:-1] + 1])
        counts[simple] = ends - starts[simple]
    counts[~simple] = [len(x) for x in odd]
    starts[~simple] = len(joined) + np.cumsum([0, *map(len, odd)])[:-1]
    return np.concatenate([joined, np.array([i for x in odd for i in x], np.uint32)]), np.stack([starts, counts])


def encode_texts(texts: pa.Array, vocabulary: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each with end_id behind it, and the bounds of the texts.

    A null text counts as empty.
    """
    encoding = encoder(vocabulary)
    data, offsets = words.utf8(texts)
    space = words.SPACE[data]
    start = np.zeros(len(data), bool)
    start[1:] = space[1:] & ~space[:-1]
    # A single line feed or tab between words is a chunk of its own.
    alone = space & (data != 0x20)
    alone[1:] &= ~space[:-1]
    start[1:] |= ~space[1:] & alone[:-1]
    whole = {}
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    if len(data) and data.max() >= 0xC2:
        for row, text in enumerate(texts.to_pylist()):
            if text and not text.isascii() and _WIDE_SPACE.search(text):
                start[offsets[row] : offsets[row + 1]] = False
                whole[row] = text
    start[rows] = True
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, first, place = np.unique(words.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    chunks = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    known, (at, counts) = _encode_chunks(chunks, encoding)

    sizes = counts[place]
    bounds = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
    ids = known[np.repeat(at[place] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    if end_id is not None:
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
    return ids.astype("<u4"), bounds
