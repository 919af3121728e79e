"""Mine collocations: phrases of two to four words that occur more often together than their parts suggest.

Texts are cut into overlapping chunks by prefix-free parsing: a chunk begins
wherever a window of three words has a certain hash and ends with the window
that begins the next one. The cuts depend on the content alone, so repeated
text gives the same chunks wherever it stands, and the distinct chunks with
their frequencies stand for the whole corpus. Phrases are then counted inside
distinct chunks, weighted; one that lies in the overlap of two chunks belongs
to the chunk in which it begins before the overlap.

A phrase can be frequent only if its parts are. Words, pairs and longer phrases
are therefore counted one after another, each leaving out what the last count
rules out. The frequent ones of a count travel to the tasks as a bit filter of
fixed size; where it errs, a phrase is counted in vain, but never missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import words
from basketlab.session import new_run_dir

MIN_COUNT = 30
MAX_WORDS = 4
CHUNK_WORDS = 64
"""Mean number of words between two cuts."""
FILTER_BITS = 25
"""The filter of frequent phrases has 2 to this power bits (4 MB), whatever the corpus."""
DOMINATED = 80
"""Per cent of a phrase's occurrences inside one longer phrase from which the longer one replaces it."""

_OVERLAP = MAX_WORDS - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LINE = 0x0A
_SPLITS = np.zeros(256, bool)
_SPLITS[[*b".,;:!?\x0a\x0b\x0c\x0d"]] = True
_GAP = _SPLITS.copy()
_GAP[[0x20, 0x09]] = True


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of many spans in a row, and their offsets."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], np.concatenate([[0], ends])


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between gap bytes, and each row's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gap[data]
    begin, end = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first, last = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    begin[first], end[last] = inside[first + 1], inside[last + 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def cut_chunks(texts: pa.Array, mean_words: int = CHUNK_WORDS) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunks of each text: row, chunk, and how many of its last words begin no phrase of its own.

    In a chunk, words are in lower case (A-Z only) and followed by one space,
    or by a line feed where a piece of text ends.
    """
    data, offsets = words.utf8(texts)
    data = words.lower_case(data)
    starts, ends, bounds = _spans(data, offsets, _GAP)
    count = np.diff(bounds)
    row = np.repeat(np.arange(len(texts)), count)
    if not len(starts):
        return row, pa.array([], pa.string()), row
    splits = np.concatenate([[0], np.cumsum(_SPLITS[data])])
    piece_ends = np.ones(len(starts), bool)
    piece_ends[:-1] = splits[starts[1:]] > splits[ends[:-1]]
    piece_ends[bounds[1:][count > 0] - 1] = True

    sizes = ends - starts + 1
    text, at = _gather(np.append(data, np.uint8(0x20)), starts, sizes)
    text[at[1:] - 1] = np.where(piece_ends, _LINE, 0x20)

    hashed = words.hash_spans(data, starts, ends) * np.uint64(2) + piece_ends
    window = hashed.copy()
    for k in range(1, _OVERLAP):
        window[:-k] = window[:-k] * _STEP + hashed[k:]
    left = np.repeat(bounds[1:], count) - np.arange(len(starts))
    begins = (words.mix(window) % np.uint64(mean_words) == 0) & (left >= _OVERLAP)
    begins[bounds[:-1][count > 0]] = True
    first = np.flatnonzero(begins)
    next_ = np.append(first[1:], len(starts))
    tail = np.where(row[first] == row[np.minimum(next_, len(row) - 1)], _OVERLAP, 0)
    tail[-1] = 0
    stop = next_ + tail
    chunks, at = _gather(text, at[first], at[stop] - at[first])
    return row[first], _strings(chunks, at), tail


def parse(documents: DataFrame) -> DataFrame:
    """The dictionary of distinct chunks: lang, chunk, tail, and its frequency."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            row, chunks, tail = cut_chunks(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("lang").take(pa.array(row)), chunks, pa.array(tail, pa.int32())], ["lang", "chunk", "tail"])

    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "lang string, chunk string, tail int").groupBy("lang", "chunk", "tail").agg(F.count("*").alias("frequency"))


def _slots(hashed: np.ndarray) -> np.ndarray:
    return (words.mix(hashed) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _hash_phrases(batch: pa.RecordBatch) -> np.ndarray:
    """A hash per row of lang and phrase, alike for a phrase here and inside a chunk."""
    data, offsets = words.utf8(batch.column("phrase"))
    starts, ends, bounds = _spans(data, offsets, _GAP)
    hashed = np.append(words.hash_spans(data, starts, ends), np.uint64(0))
    found, count = hashed[bounds[:-1]], np.diff(bounds)
    for k in range(1, int(count.max(initial=1))):
        found = np.where(count > k, found * _STEP + hashed[np.minimum(bounds[:-1] + k, len(hashed) - 1)], found)
    return found ^ _hash_langs(batch.column("lang"))


def _hash_langs(langs: pa.Array) -> np.ndarray:
    """A hash per language, unlike that of a word of the same letters."""
    data, offsets = words.utf8(langs)
    return words.mix(words.hash_spans(data, offsets[:-1], offsets[1:]) + _STEP)


def count_phrases(chunks: DataFrame, sizes: list[int], frequent: np.ndarray | None = None, known: int = 0) -> DataFrame:
    """Occurrences of phrases with these numbers of words: lang, phrase, words, f.

    With a filter of the frequent phrases of known words, phrases that contain
    another one are left out. Counting single words also gives the number of
    all words, as the phrase of none.
    """
    bits = chunks.sparkSession.sparkContext.broadcast(frequent) if frequent is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "chunk", 4 * words.BLOCK_BYTES):
            data, offsets = words.utf8(block.column("chunk"))
            starts, ends, bounds = _spans(data, offsets, _GAP)
            count = np.diff(bounds)
            hashed = words.hash_spans(data, starts, ends)
            row = np.repeat(np.arange(len(count)), count)
            lang = _hash_langs(block.column("lang"))[row]
            tail, frequency = block.column("tail").to_numpy(), block.column("frequency").to_numpy()
            own = np.arange(len(starts)) < np.repeat(bounds[1:] - tail, count)
            room = np.append(np.flatnonzero(data[ends] == _LINE), len(starts))
            room = room[np.searchsorted(room, np.arange(len(starts)))] - np.arange(len(starts)) + 1
            phrase, usable = hashed, None
            for n in range(1, max(sizes) + 1):
                if n > 1:
                    phrase = phrase[:-1] * _STEP + hashed[n - 1 :]
                if bits is not None and n == known:
                    slots = _slots(phrase ^ lang[: len(phrase)])
                    usable = (bits.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
                if n not in sizes:
                    continue
                at = own[: len(phrase)] & (room[: len(phrase)] >= n)
                for k in range(n - known + 1 if usable is not None else 0):
                    at &= usable[k : k + len(phrase)]
                at = np.flatnonzero(at)
                _, first, place = np.unique(phrase[at] ^ lang[at], return_index=True, return_inverse=True)
                f = np.zeros(len(first), np.int64)
                np.add.at(f, place, frequency[row[at]])
                at = at[first]
                text, cuts = _gather(data, starts[at], ends[at + n - 1] - starts[at])
                yield pa.RecordBatch.from_arrays([block.column("lang").take(pa.array(row[at])), _strings(text, cuts), pa.array(np.full(len(at), n, np.int32)), pa.array(f)], ["lang", "phrase", "words", "f"])
                if n == 1:
                    total = pa.table({"lang": block.column("lang"), "f": np.where(count, (count - tail) * frequency, 0)}).group_by("lang").aggregate([("f", "sum")])
                    langs = total.column("lang").combine_chunks()
                    yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)), total.column("f_sum").combine_chunks()], ["lang", "phrase", "words", "f"])

    found = chunks.mapInArrow(run, "lang string, phrase string, words int, f long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))


def bit_filter(phrases: DataFrame) -> np.ndarray:
    """Mark the slots of these phrases; the bytes that reach the driver are bounded by FILTER_BITS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots(_hash_phrases(batch))
            yield pa.RecordBatch.from_arrays([pa.array(slots >> 3), pa.array(1 << (slots & 7))], ["byte", "bit"])

    rows = phrases.mapInArrow(run, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    found[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return found


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of up to four words that occur at least so often in their language: lang, phrase, words, f.

    The phrase without words has the number of all words. The dictionary of
    chunks and each count are written below the shared folder.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "phrases")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    often = (F.col("f") >= min_count) | (F.col("words") == 0)
    chunks = kept("chunks", parse(documents))
    singles = kept("words", count_phrases(chunks, [1]).where(often))
    pairs = kept("pairs", count_phrases(chunks, [2], bit_filter(singles.where("words = 1")), 1).where(often))
    longer = kept("longer", count_phrases(chunks, [*range(3, MAX_WORDS + 1)], bit_filter(pairs), 2).where(often))
    return singles.union(pairs).union(longer)


def collocations(documents: DataFrame, top: int = 2000, min_count: int = MIN_COUNT) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, l and r the two parts at its weakest cut, n all words
    of the language; the score is 2,000,000 a / (l + r), rounded down. Phrases
    of which a longer one covers most occurrences are left out. A null lang
    counts as `und`, a null text as empty; repeated rows count as often as they
    come, and other columns are ignored. Without texts there are no rows.
    """
    found = frequent_phrases(documents, min_count)
    split = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    phrases = found.where("words > 1")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    parts = found.where(F.col("words").between(1, MAX_WORDS - 1))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    weakest = F.min(F.struct(F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("cut"))

    inner = F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda s: part(s, n)))
    covered = phrases.where("words > 2").select("lang", F.explode(F.flatten(inner)).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    scored = scored.join(covered, ["lang", "phrase"], "left").where(F.expr(f"longer is null or cast(100 as decimal(3,0)) * longer < cast({DOMINATED} as decimal(3,0)) * a"))

    totals = found.where("words = 0").select("lang", F.col("f").alias("n"))
    best = scored.selectExpr("lang", "row_number() over (partition by lang order by cut.score desc, a desc, phrase) as rank", "phrase", "a", "cut.l", "cut.r", "cut.score").where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
