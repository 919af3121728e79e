"""Scalar column expressions, all built-in Spark functions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Weekday names indexed by order_dow: 0 is Sunday through 6 Saturday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday",
                 "Friday", "Saturday"]

#: The canonical eval_set values: history, the order to predict, and a
#: last order whose lines are withheld.
EVAL_SETS = ("prior", "train", "test")


def weekday_name(col: Column | str) -> Column:
    """Weekday name of a 0..6 day number; other values pass through as text.

    ``get`` returns NULL out of range, so the fallback keeps unexpected
    values visible instead of silently dropping them; NULL stays NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.coalesce(F.get(names, col), col.cast("string"))


def canonical_eval_set(col: Column | str) -> Column:
    """eval_set trimmed of surrounding white space (tabs too) and lower-cased."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def pair_key(user: Column | str, product: Column | str) -> Column:
    """'<user>_<product>' as decimal text, e.g. '17_7391'."""
    user = F.col(user) if isinstance(user, str) else user
    product = F.col(product) if isinstance(product, str) else product
    return F.concat(user.cast("string"), F.lit("_"), product.cast("string"))


def percent(num: Column, den: Column) -> Column:
    """100 * num / den as a double; NULL when den is 0."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def percent_text(share: Column, decimals: int) -> Column:
    """A share of 1 as formatted percentage, e.g. '9.81%'; NULL stays NULL."""
    return F.when(share.isNotNull(), F.format_string(f"%.{decimals}f%%", share * 100.0))
