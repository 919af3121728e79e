"""Piece vocabularies of SentencePiece models, and lattices over the distinct words of a block.

In these vocabularies a space can only begin a piece, so the lattice of a text
falls apart into those of its pre-tokens: spaces with the characters up to the
next space. In text without spaces a pre-token is as long as the text; it falls
apart wherever no piece crosses. The distinct pre-tokens of a block form a trie.
Each of its nodes is one prefix, and its incoming edges are the pieces that end
there; what is computed at a node holds for every pre-token that begins with
that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece

from basketlab.llm import words

_SLOTS = 20
_CHUNK = 1 << 20


def read_model(path: str) -> bytes:
    """Read a model file, where the job is defined; tasks get its content."""
    with open(path, "rb") as file:
        return file.read()


@dataclass
class Vocabulary:
    """Pieces as bytes with a space for the mark of a word's beginning, and their log-probabilities.

    The scores of a BPE model are merge ranks, not probabilities: there, the
    probability of piece n of the ranking is in proportion to 1 / (n + 2), and
    all add up to 1. A byte piece is less likely than any other by a factor of
    exp(10).
    """

    pieces: list[bytes]
    scores: np.ndarray
    ids: np.ndarray
    longest: int

    def __post_init__(self) -> None:
        usable = [self.pieces[i] for i in self.ids]
        data = np.frombuffer(b"".join(usable), np.uint8)
        ends = np.cumsum([len(p) for p in usable])
        keys = words.hash_spans(data, ends - np.array([len(p) for p in usable]), ends)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], self.ids[order]
        self.maybe = np.zeros(1 << _SLOTS, bool)
        self.maybe[(keys >> np.uint64(64 - _SLOTS)).astype(np.int64)] = True
        self.lengths = np.array([len(p) for p in self.pieces])
        self.flat = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.flat_starts = np.cumsum(self.lengths) - self.lengths

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these spans are pieces, and the pieces' ids."""
        keys = words.hash_spans(data, starts, ends)
        at = np.flatnonzero(self.maybe[(keys >> np.uint64(64 - _SLOTS)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        hit = self.keys[place] == keys[at]
        return at[hit], self.key_ids[place[hit]]

    def find_before(self, data: np.ndarray, ends: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that end at these places and fit into the room before them: which place, length and id."""
        found = [(np.zeros(0, np.int64),) * 3]
        for first in range(0, len(ends), _CHUNK):
            end, free = ends[first : first + _CHUNK], room[first : first + _CHUNK]
            for length in range(1, min(int(free.max()), self.longest) + 1):
                fits = np.flatnonzero(free >= length)
                at, ids = self.find(data, end[fits] - length, end[fits])
                found.append((fits[at] + first, np.full(len(at), length), ids))
        at, length, ids = map(np.concatenate, zip(*found))
        return at, length, ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a row of ids, in UTF-8; no byte is lost."""
        sizes = self.lengths[ids]
        text = self.flat[np.repeat(self.flat_starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        return text[1:].tobytes()


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """Build the vocabulary once in each process."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    count = sp.get_piece_size()
    pieces, scores = [], np.array([sp.get_score(i) for i in range(count)])
    is_byte = np.array([sp.is_byte(i) for i in range(count)])
    is_other = np.array([sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(count)])
    for i in range(count):
        piece = sp.id_to_piece(i)
        pieces.append(bytes([int(piece[3:-1], 16)]) if is_byte[i] else b"" if is_other[i] else piece.replace("▁", " ").encode())
    plain = ~is_byte & ~is_other
    if any(b" " in p.lstrip(b" ") for p in pieces if len(p) > 1):
        raise ValueError("a piece of this model crosses the beginning of a word")
    if (scores[plain] == np.round(scores[plain])).all():
        scores = -np.log(2 - scores)
        scores -= np.log(np.exp(scores[plain]).sum())
    scores[is_byte] = scores[plain].min() - 10
    known = {pieces[i] for i in np.flatnonzero(plain)}
    ids = np.array([i for i in range(count) if plain[i] or is_byte[i] and pieces[i] not in known])
    return Vocabulary(pieces, scores, ids, max(len(pieces[i]) for i in ids))


@dataclass
class Level:
    """The nodes first to last at one depth, with their incoming edges sorted by node."""

    first: int
    last: int
    node: np.ndarray
    source: np.ndarray
    piece: np.ndarray


@dataclass
class PreTokens:
    """The pre-tokens of a block: where each stands, and the distinct ones."""

    bounds: np.ndarray
    place: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def pre_tokens(texts: pa.Array) -> PreTokens:
    """Cut texts at spaces; each text gets a space in front, as the models expect."""
    raw, offsets = words.utf8(texts)
    filled = offsets[1:] > offsets[:-1]
    data = np.insert(raw, offsets[:-1][filled], 0x20)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    space = data == 0x20
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[offsets[:-1][filled]] = True
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, first, place = np.unique(words.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    return PreTokens(np.searchsorted(starts, offsets), place, data, starts[first], ends[first])


def cut_long(found: PreTokens, pieces: Vocabulary) -> PreTokens:
    """Cut pre-tokens longer than any piece wherever no piece crosses.

    Every segmentation has a boundary there, so the parts can be segmented alone.
    """
    sizes = found.ends - found.starts
    long = np.flatnonzero(sizes > pieces.longest)
    if not len(long):
        return found
    token = np.repeat(long, sizes[long])
    inside = np.arange(len(token)) - np.repeat(np.cumsum(sizes[long]) - sizes[long], sizes[long])
    at, length, _ = pieces.find_before(found.data, found.starts[token] + inside + 1, inside + 1)
    change = np.bincount(at - length + 2, minlength=len(token) + 2) - np.bincount(at + 1, minlength=len(token) + 2)
    free = np.flatnonzero((np.cumsum(change)[: len(token)] == 0) & (inside > 0))

    token, starts = np.concatenate([np.arange(len(sizes)), token[free]]), np.concatenate([found.starts, (found.starts[token] + inside)[free]])
    order = np.lexsort((starts, token))
    token, starts = token[order], starts[order]
    parts = np.bincount(token)
    ends = np.append(starts[1:], 0)
    ends[np.cumsum(parts) - 1] = found.ends
    _, first, place = np.unique(words.hash_spans(found.data, starts, ends), return_index=True, return_inverse=True)
    many = parts[found.place]
    until = np.cumsum(many)
    every = np.repeat((np.cumsum(parts) - parts)[found.place] - until + many, many) + np.arange(until[-1])
    return PreTokens(np.concatenate([[0], until])[found.bounds], place[every], found.data, starts[first], ends[first])


def trie_levels(found: PreTokens, pieces: Vocabulary, terminal: np.ndarray) -> Iterator[Level]:
    """Insert the distinct pre-tokens in a trie, level by level; node 0 is the root.

    terminal gets the node at which each pre-token ends.
    """
    sizes = found.ends - found.starts
    node_of = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    base = np.cumsum(sizes + 1) - sizes - 1
    open_, bounds = np.arange(len(sizes)), [1]
    parent, word = np.zeros(len(sizes), np.int64), []
    while len(open_):
        depth = len(bounds)
        step = parent * 256 + found.data[found.starts[open_] + depth - 1]
        _, first, place = np.unique(step, return_index=True, return_inverse=True)
        parent = bounds[-1] + place
        node_of[base[open_] + depth] = parent
        word.append(open_[first])
        bounds.append(bounds[-1] + len(first))
        more = sizes[open_] > depth
        terminal[open_[~more]] = parent[~more]
        open_, parent = open_[more], parent[more]
    if not word:
        return
    depth, word = np.repeat(np.arange(1, len(bounds)), np.diff(bounds)), np.concatenate(word)
    node, length, piece = pieces.find_before(found.data, found.starts[word] + depth, depth)
    order = np.argsort(node, kind="stable")
    node, length, piece = node[order], length[order], piece[order]
    source = node_of[base[word[node]] + depth[node] - length]
    cuts = np.searchsorted(node + 1, bounds)
    for first, last, a, b in zip(bounds, bounds[1:], cuts.tolist(), cuts[1:].tolist()):
        yield Level(first, last, node[a:b] + 1, source[a:b], piece[a:b])
