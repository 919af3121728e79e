"""Best-fit packing of tokenised documents into sequences of fixed length.

Every document becomes the token ids of its text and an end mark. Only a longer
document is cut; its first piece takes the remainder and the others are full.
The other pieces are packed best-fit, longest first, and a local search then
moves and exchanges pieces between underfull sequences so that full ones get
fuller and the emptiest run out. The pieces of all documents are written once
and then dealt into large sets to be packed, so that the number of sequences
doesn't depend on how the documents are split into tasks.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import words
from basketlab.llm.byte_pairs import encode_texts, read_vocabulary
from basketlab.session import new_run_dir

MAX_TOKENS = 1024
END_ID = 2
PACK_PIECES = 8192
"""About as many pieces are packed together; at most the last sequence of each such set is short for want of pieces."""

_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place each length, longest first, where it leaves the least room; returns indexes by bin."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = next((r for r in range(lengths[i], capacity + 1) if by_room.get(r)), None)
        if room is None:
            bins.append([])
            at, room = len(bins) - 1, capacity
        else:
            at = by_room[room].pop()
        bins[at].append(i)
        by_room[room - lengths[i]].append(at)
    return bins


class _Search:
    """Moves and exchanges between underfull bins that raise the sum of squared fills."""

    def __init__(self, lengths: list[int], bins: list[list[int]], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins = [list(b) for b in bins]
        self.fill = [sum(lengths[i] for i in b) for b in bins]
        self.of = {i: at for at, b in enumerate(self.bins) for i in b if self.fill[at] < capacity}
        self.by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, at in self.of.items():
            heappush(self.by_length[lengths[i]], (self.fill[at], i))
        self.sums: dict[int, int] = {}

    def pair_sums(self, at: int) -> int:
        """The sums of every two lengths in the bin, as the bits of a number."""
        if at not in self.sums:
            counts = Counter(self.lengths[i] for i in self.bins[at])
            every, found = sum(1 << n for n in counts), 0
            for n, count in counts.items():
                found |= (every if count > 1 else every ^ (1 << n)) << n
            self.sums[at] = found
        return self.sums[at]

    def emptiest(self, length: int, target: int) -> int | None:
        """An item of this length from a bin that is less full than the target, the emptiest if known."""
        heap, aside, found = self.by_length.get(length, []), [], None
        while heap:
            fill, i = heap[0]
            if self.of.get(i) is None or self.fill[self.of[i]] != fill:
                heappop(heap)
                if i in self.of:
                    heappush(heap, (self.fill[self.of[i]], i))
            elif self.of[i] == target:
                aside.append(heappop(heap))
            else:
                found = i if fill <= self.fill[target] else None
                break
        for x in aside:
            heappush(heap, x)
        return found

    def put(self, i: int, to: int) -> None:
        at, size = self.of[i], self.lengths[i]
        self.bins[at].remove(i)
        self.bins[to].append(i)
        self.of[i] = to
        self.fill[at] -= size
        self.fill[to] += size
        self.sums.pop(at, None)
        self.sums.pop(to, None)

    def improve(self, target: int) -> bool:
        """Fill the target further by a move or an exchange of one for one or two for one."""
        room = self.capacity - self.fill[target]
        for size in range(room, 0, -1):
            if (i := self.emptiest(size, target)) is not None:
                self.put(i, target)
                return True
        best = None
        for out in {self.lengths[i]: i for i in self.bins[target]}.values():
            size = self.lengths[out]
            for gain in range(room, best[0] if best else 0, -1):
                if (i := self.emptiest(size + gain, target)) is not None:
                    best = gain, out, [i]
                    break
        if not best or best[0] < room:
            gain, pair = best[0] if best else 0, None
            outs = {self.lengths[i]: i for i in self.bins[target]}
            for source in (b for b, fill in enumerate(self.fill) if 0 < fill <= self.fill[target] and b != target):
                sums = self.pair_sums(source)
                for size, out in outs.items():
                    if more := (sums >> (size + gain + 1)) & ((1 << (room - gain)) - 1):
                        gain, pair = gain + more.bit_length(), (source, out)
                if gain == room:
                    break
            if pair:
                source, out = pair
                whole, seen = self.lengths[out] + gain, {}
                for i in self.bins[source]:
                    if (j := seen.get(whole - self.lengths[i])) is not None:
                        best = gain, out, [i, j]
                        break
                    seen[self.lengths[i]] = i
        if not best:
            return False
        _, out, items = best
        source = self.of[items[0]]
        for i in items:
            self.put(i, target)
        self.put(out, source)
        return True

    def run(self) -> list[list[int]]:
        for target in sorted(range(len(self.bins)), key=lambda b: -self.fill[b]):
            while 0 < self.fill[target] < self.capacity and self.improve(target):
                pass
            if self.fill[target] == self.capacity:
                for i in self.bins[target]:
                    self.of.pop(i, None)
        return [b for b in self.bins if b]


def pack_lengths(lengths: list[int], capacity: int = MAX_TOKENS) -> list[list[int]]:
    """Pack lengths of at most capacity into few bins; returns indexes by bin."""
    return _Search(lengths, best_fit(lengths, capacity), capacity).run()


def pack_pieces(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack the pieces of a table; sets sequence_id, the number of the sequence's first piece, and offset."""
    pieces = pieces.sort_by([("length", "descending"), *((c, "ascending") for c in ("doc_id", "piece", "sequence_id"))])
    sequences = pack_lengths(pieces.column("length").to_pylist(), capacity)
    pieces = pieces.take(pa.array([i for members in sequences for i in members]))
    counts = np.array([len(members) for members in sequences])
    first = np.repeat(np.cumsum(counts) - counts, counts)
    before = np.cumsum(pieces.column("length").to_numpy()) - pieces.column("length").to_numpy()
    for name, values in (("sequence_id", pieces.column("sequence_id").to_numpy()[first]), ("offset", before - before[first])):
        pieces = pieces.set_column(pieces.schema.get_field_index(name), name, pa.array(values))
    return pieces


def pack_documents(documents: DataFrame, vocabulary_path: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and ids if asked for.

    start counts the ids of the document before the piece, offset its place in
    the sequence. ids_crc32 is the checksum of the ids as little-endian unsigned
    32-bit numbers. A null or empty text is a document of the end mark alone.
    Repeated rows are packed as often as they come; other columns are dropped.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All pieces, each numbered as a sequence of its own."""
        number = TaskContext.get().partitionId() << 40
        for block in words.blocks(batches, max_bytes=4 * words.BLOCK_BYTES):
            ids, bounds = encode_texts(block.column("text"), vocabulary, end_id)
            found = []
            for doc, a, b in zip(block.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                cuts = [a, *range(a + ((b - a) % max_tokens or max_tokens), b, max_tokens), b]
                for piece, (s, e) in enumerate(zip(cuts, cuts[1:])):
                    found.append((doc, piece, s - a, e - s, zlib.crc32(ids[s:e]), number, 0, s))
                    number += 1
            arrays = [pa.array(column, pa.int64()) for column in zip(*found)]
            if with_ids:
                arrays[7] = pa.ListArray.from_arrays(pa.array([*(r[7] for r in found), len(ids)], pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(arrays[: 7 + with_ids], _COLUMNS + ["ids"] * with_ids)

    schema = ", ".join(f"{c} long" for c in _COLUMNS) + ", ids array<int>" * with_ids
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "packing")
    documents.select("doc_id", "text").mapInArrow(cut, schema).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(schema).parquet(f"{folder}/pieces")
    short = pieces.where(F.col("length") < max_tokens)
    sets = math.ceil(short.count() / PACK_PIECES) or 1
    dealt = short.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(sets)).alias("set"))
    return pieces.where(F.col("length") == max_tokens).unionByName(dealt.applyInArrow(lambda rows: pack_pieces(rows, max_tokens), schema))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
