"""Find secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Known forms are assignments of a password or token, access-key ids and long
hexadecimal strings. Beyond them, a string that was made by a random generator
and written in some encoding uses its alphabet evenly and without order. Each
long string of letters and digits is therefore tested against the alphabet
that its characters suggest: chi-squared for uniformity, runs, and serial
correlation. Paths, slugs and identifiers are made of words, so runs and a second
chi-squared test tell the characters that are usual in words from the others;
that sets them apart from random strings even where they are short.

Only a string that passes may be a secret. How well it must pass is set for
each alphabet and length class, by control of the false discoveries among the
strings reported. The p-values of random strings are spread evenly, so those
above one half tell how many random strings there are; what lies above a level
beyond their share are ordinary strings. The level rises until these are few.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import words
from basketlab.session import new_run_dir

KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERY_RATE = 0.05
"""Share of ordinary strings among those reported as random, at most."""
LEAST_P = 0.02
"""Strings with a smaller p-value are never reported; of random ones this misses as large a share."""
BINS_PER_DECADE = 8
MIN_LENGTH = 20

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")

#: Alphabets from the narrowest; a string is taken to be in the first that holds all its characters.
_ALPHABETS = {
    "digits": "0123456789",
    "lower_letters": "abcdefghijklmnopqrstuvwxyz",
    "upper_letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "hex": "0123456789abcdef",
    "hex_upper": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "upper_symbols": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-_",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "mixed": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64_url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_INDEX = {name: {c: i for i, c in enumerate(letters)} for name, letters in _ALPHABETS.items()}
#: Characters of paths, slugs and identifiers, the most usual first.
_USUAL = "-_/etaoinsrhldcumgpfbvwykzjxqETAOINSRHLDCUMGPFBVWYKZJXQ0123456789+"
_HALF = {name: set(sorted(letters, key=_USUAL.index)[: len(letters) // 2]) for name, letters in _ALPHABETS.items()}

_FOUND = "doc_id long, base array<struct<start:long,end:long,kind:string>>, tested array<struct<start:long,end:long,class:string,bin:int>>"


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the known forms, by start and then kind as in KINDS."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def encoding_of(string: str) -> str | None:
    """The narrowest alphabet that holds the string."""
    used = set(string.rstrip("="))
    return next((name for name, index in _INDEX.items() if used <= index.keys()), None) if used else None


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _uniform(counts: list[int], shares: list[float]) -> float:
    """p-value of the chi-squared test that counts follow these shares."""
    n, df = sum(counts), len(shares) - 1
    chi = max(sum(c * c / (n * share) for c, share in zip(counts, shares)) - n, 0)
    if df == 1:
        return math.erfc(math.sqrt(chi / 2))
    return _upper_tail(((chi / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df)))


def randomness(string: str, encoding: str) -> float:
    """p-value of the string under even, independent draws from its alphabet: the least of four tests, times four."""
    index, usual, body = _INDEX[encoding], _HALF[encoding], string.rstrip("=")
    values, high = [index[c] for c in body], [c in usual for c in body]
    n, k, a = len(body), len(index), sum(high)
    even = _uniform([values.count(v) for v in range(k)], [1 / k] * k)
    halves = _uniform([a, n - a], [len(usual) / k, 1 - len(usual) / k])
    if a in (0, n):
        runs = 2.0 ** (1 - n)
    else:
        mean = 1 + 2 * a * (n - a) / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = 2 * _upper_tail(abs(1 + sum(x != y for x, y in zip(high, high[1:])) - mean) / spread)
    middle = sum(values) / n
    variance = sum((v - middle) ** 2 for v in values)
    serial = 0.0 if not variance else 2 * _upper_tail(abs(sum((x - middle) * (y - middle) for x, y in zip(values, values[1:])) / variance * math.sqrt(n) + 1 / math.sqrt(n)))
    return min(1.0, 4 * min(even, halves, runs, serial))


def tested_strings(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str, int]]:
    """Long strings outside the known spans that may be random: start, end, class (alphabet and doublings of length), bin of the p-value."""
    found = []
    for m in _STRING.finditer(text):
        encoding = encoding_of(m[0])
        if encoding and not any(s < m.end() and m.start() < e for s, e, _ in known):
            p = randomness(m[0], encoding)
            if p >= LEAST_P:
                found.append((m.start(), m.end(), f"{encoding}:{(m.end() - m.start()).bit_length()}", math.ceil(math.log10(p) * BINS_PER_DECADE)))
    return found


def failing_bins(histogram: list[Row], rate: float = FALSE_DISCOVERY_RATE) -> dict[str, int]:
    """Per class the highest bin of p-values that are too low for a secret.

    Above it, ordinary strings are at most this share. One random string is
    taken for granted, so that it can be found where it is the only one.
    """
    classes = defaultdict(list)
    for row in histogram:
        classes[row["class"]].append((row["bin"], row["count"]))
    half, least = -2, math.floor(math.log10(LEAST_P) * BINS_PER_DECADE)
    limits = {}
    for name, bins in classes.items():
        above = lambda b: sum(count for bin_, count in bins if bin_ > b)
        random = (above(half) + 1) / (1 - 10 ** (half / BINS_PER_DECADE))
        even = lambda b: random * (1 - 10 ** (b / BINS_PER_DECADE))
        limits[name] = next((b for b in range(least, half) if above(b) - even(b) <= rate * above(b)), half)
    return limits


def test_strings(documents: DataFrame) -> DataFrame:
    """Known forms and test results of every document, without its text: doc_id, base, tested."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            texts = [x or "" for x in block.column("text").to_pylist()]
            known = [base_spans(x) for x in texts]
            tested = [tested_strings(x, k) for x, k in zip(texts, known)]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array([[dict(zip(("start", "end", "kind"), s)) for s in k] for k in known], spans),
                    pa.array([[dict(zip(("start", "end", "class", "bin"), s)) for s in t] for t in tested], candidates),
                ],
                ["doc_id", "base", "tested"],
            )

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    candidates = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("class", pa.string()), ("bin", pa.int32())]))
    return documents.select("doc_id", "text").mapInArrow(run, _FOUND)


def levels(tested: DataFrame, rate: float) -> dict[str, int]:
    """failing_bins over all strings of the corpus; only their histogram reaches the driver."""
    return failing_bins(tested.select(F.explode("tested").alias("t")).groupBy("t.class", "t.bin").count().collect(), rate)


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """One row per document: doc_id, base and random, both arrays of (start, end, kind) in code points.

    base has the known forms, random the further strings that pass as random. A
    null text has no secrets. Repeated rows are returned as often as they come;
    other columns are dropped. The texts are read once: what was found in them,
    without the texts, is written below the shared folder before the levels are set.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "secrets")
    test_strings(documents).write.parquet(folder)
    found = spark.read.schema(_FOUND).parquet(folder)
    limits = F.create_map(*(F.lit(x) for pair in {"": 0, **levels(found, rate)}.items() for x in pair))
    passes = lambda t: F.coalesce(t["bin"] > limits[t["class"]], F.lit(True))
    random = F.transform(F.filter("tested", passes), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("random").alias("kind")))
    return found.select("doc_id", "base", random.alias("random"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]", rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Replace every secret in text by the mark; all rows and columns stay.

    Spans that overlap share one mark. A null text stays null. The texts are
    read twice, to set the levels and to replace, which spares moving them.
    """
    limits = levels(test_strings(documents), rate)

    def clean(text: str | None) -> str | None:
        known = base_spans(text or "")
        known += [(s, e, "random") for s, e, name, bin_ in tested_strings(text or "", known) if bin_ > limits.get(name, -(10**6))]
        out, end = [], 0
        for start, stop, _ in sorted(known):
            if start >= end:
                out += [text[end:start], mark]
            end = max(end, stop)
        return "".join(out) + text[end:] if known else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            at = block.schema.get_field_index("text")
            yield block.set_column(at, block.schema.field("text"), pa.array([clean(x) for x in block.column("text").to_pylist()], block.schema.field("text").type))

    return documents.mapInArrow(run, documents.schema)


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts of each known kind and the spans as text, for audits that must not show the secrets."""
    kind_order = F.create_map(*(F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair))
    text = lambda spans: F.array_join(
        F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("s"), kind_order[s["kind"]].alias("k"), s["end"].alias("e"), s["kind"].alias("n")))), lambda s: F.concat_ws(":", s["n"], s["s"], s["e"])), ","
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(text(F.col("base")), 256).alias("base_sha256"), text(F.concat("base", "random")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in all documents."""
    return secret_digests(find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")))
