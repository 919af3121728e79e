"""Identify the language of texts by compression.

Per language, a sample of labelled texts becomes the raw-content dictionary of a
Zstandard compressor. A text is compressed with each of them; the language whose
dictionary makes it smallest wins. The relative distance to the runner-up is the
score, and a text whose score is too low to tell is not accepted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.llm import words

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 160
"""Labelled documents per language that a dictionary is made of, at most."""
SAMPLE_CHARS = 2000
"""Characters taken from each of them."""
MIN_SCORE = 0.004
"""Texts below it are too close to two languages to tell."""

_LETTERS = re.compile(r"[^\W\d_]+")
_PIECE = 4096
_LEVEL = 4
_MIN_MATCH = 3


def letters_of(text: str | None) -> bytes:
    """The words of a text in lower case, without anything but letters; a word said again at once counts once."""
    found = (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in _LETTERS.findall((text or "").lower()))
    return " ".join(word for word, _ in groupby(filter(None, found))).encode()


def learn(documents: DataFrame, label: str = "lang", sample: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary per label from at most sample documents of each, drawn by a hash of doc_id.

    Rows without label or text are left out. The result has at most sample x
    chars characters per language, whatever the size of the corpus. Languages
    with more documents come first.
    """
    rows = documents.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    drawn = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = rows.select("doc_id", label).withColumn("nth", F.row_number().over(drawn)).where(F.col("nth") <= sample).select("doc_id").distinct()
    texts = rows.join(F.broadcast(picked), "doc_id").select("doc_id", label, F.substring("text", 1, chars).alias("text")).collect()
    found = defaultdict(set)
    for row in texts:
        found[row[label]].add(letters_of(row["text"]))
    frequent = rows.groupBy(label).count().orderBy(F.desc("count"), label).collect()
    return {row[label]: b" ".join(sorted(found[row[label]])) for row in frequent}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    """A compressor per language, built once in each process."""
    settings = zstandard.ZstdCompressionParameters.from_level(_LEVEL, min_match=_MIN_MATCH, write_checksum=False, write_content_size=False)
    out = []
    for name, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        out.append((name, zstandard.ZstdCompressor(dict_data=data, compression_params=settings)))
    return out


def identify(text: str | None, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float]:
    """Language and score (0 to 1) of a text; UNKNOWN and 0 if it has no letter.

    A long text is compressed in pieces, so that the dictionary helps with all
    of it. Equal sizes go to the language that comes first.
    """
    body = letters_of(text)
    if not body or not compressors:
        return UNKNOWN, 0.0
    pieces = [body[i : i + _PIECE] for i in range(0, len(body), _PIECE)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), nth, name) for nth, (name, c) in enumerate(compressors))
    return sizes[0][2], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def predict(documents: DataFrame, dictionaries: dict[str, bytes], min_score: float = MIN_SCORE) -> DataFrame:
    """All columns of documents with lang_pred, score and accepted behind them, from the text alone.

    Columns of documents that have one of these names are replaced.
    """
    known = tuple(dictionaries.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(known)
        for block in words.blocks(batches):
            found = [identify(x, compressors) for x in block.column("text").to_pylist()]
            new = {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64()), "accepted": pa.array([f[0] != UNKNOWN and f[1] >= min_score for f in found], pa.bool_())}
            kept = [n for n in block.schema.names if n not in new]
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in kept), *new.values()], [*kept, *new])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name not in ("lang_pred", "score", "accepted")]
    return documents.mapInArrow(run, ", ".join([*kept, "lang_pred string, score double, accepted boolean"]))


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the key, is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from those that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    dictionaries = learn(documents.where(~held_out()))
    return predict(documents.select("doc_id", held_out().alias("held_out"), "text"), dictionaries).drop("text")
