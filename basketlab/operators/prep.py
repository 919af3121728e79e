"""Preprocessing of the model dataset: fill, scale, one-hot, assemble."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.sources.schemas import KEYS


def feature_columns(df: DataFrame, label: str = "label") -> list[str]:
    """Every column but the keys, the label and a split marker."""
    return [c for c in df.columns if c not in (*KEYS, label, "split", "fold")]


def fill_missing(df: DataFrame, cols: list[str] | None = None, value: float = 0.0) -> DataFrame:
    """Replace NULL feature values with ``value`` (types unchanged)."""
    cols = cols if cols is not None else feature_columns(df)
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in cols})


def fit_min_max(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Per column (min, max), from one aggregate row."""
    aggs = [f(F.col(c).cast("double")).alias(f"{n}_{i}")
            for i, c in enumerate(cols) for f, n in ((F.min, "lo"), (F.max, "hi"))]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def apply_min_max(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - min) / (max - min), or 0 for a constant column; no clipping."""
    out = {}
    for c, (lo, hi) in bounds.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out[c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def min_max_scale(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rescale each feature to 0..1 by its minimum and maximum."""
    cols = cols if cols is not None else feature_columns(df)
    return apply_min_max(df, fit_min_max(df, cols))


def department_categories(df: DataFrame, col: str = "product__department_id") -> list[int]:
    """Distinct department ids, ascending (a small, bounded list)."""
    return [r[0] for r in df.select(col).distinct().where(F.col(col).isNotNull())
            .orderBy(col).collect()]


def one_hot(df: DataFrame, categories: list[int], col: str = "product__department_id") -> DataFrame:
    """Replace ``col`` by one 0/1 column ``{col}__{v}`` per category, appended last."""
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, *[(F.col(col) == F.lit(v)).cast("int").alias(f"{col}__{v}")
                             for v in categories])


def assemble_array(df: DataFrame, cols: list[str], label: str = "label") -> DataFrame:
    """Keys, ``features`` as ARRAY<DOUBLE> in column order, label as double."""
    return df.select(*KEYS, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
                     F.col(label).cast(T.DoubleType()).alias(label))
