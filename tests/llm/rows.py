"""Small made-up documents that hold the odd cases every text operator must bear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PASSAGE = " ".join(f"shared{i}" for i in range(60))
PROSE = "The ferry left the harbour before dawn and the gulls went with it as far as the lighthouse on the point"

ODD_TEXTS = [
    None, "", " ", "\n\t \r", "word", "  two   words\n\n", PROSE, PROSE, PROSE.upper(), PROSE + " today",
    "x" * 5000, "naïve café 日本語 \U0001f600", "a b   c　\nd", "▁mark ▁ in text", "it's  we'll\t'd",
    f"first {PASSAGE} end", f"second start {PASSAGE} other end here", "again and again " * 400, "tab\there\nline", "<|endoftext|> </s> <0x41>",
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The texts above with columns whose names the operators use themselves."""
    rows = [(i, text, None if i % 3 else "en", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3)


def empty(frame: DataFrame) -> DataFrame:
    return frame.where("doc_id is null and doc_id is not null")
