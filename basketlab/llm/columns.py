"""Keep a table's own columns apart from those an operator adds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def numbered(frame: DataFrame, keep: list[str]) -> DataFrame:
    """The frame with all columns but those to keep renamed by their place, so that no name can clash.

    `toDF(*frame.columns)` gives the names back.
    """
    return frame.toDF(*(name if name in keep else f"column{place}" for place, name in enumerate(frame.columns)))
