"""Column expressions shared by the operators."""

from basketlab.functions.columns import (
    EVAL_SETS, WEEKDAY_NAMES, canonical_eval_set, pair_key, percent,
    weekday_name)

__all__ = ["EVAL_SETS", "WEEKDAY_NAMES", "canonical_eval_set", "pair_key",
           "percent", "weekday_name"]
