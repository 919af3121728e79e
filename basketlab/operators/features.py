"""Labels and features of (user, product) reorder candidates.

All features come from prior lines only, so the label (membership in the
user's train order) cannot leak into them. The plans are grouped
aggregates over the line-level details:

- per (user, product): the candidate row and its purchase activity,
- per product: popularity over every user,
- per user: shopping habits over every order,

joined back on their keys. Every aggregate is partially combined before
its shuffle, so a product on a tenth of all lines is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.columns import canonical_eval_set, pair_key
from basketlab.operators.lines import order_details, train_pairs
from basketlab.sources.schemas import FEATURE_TABLE, KEYS, RAW_FEATURES

ORDER_ATTRS = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]
CANDIDATE_COLUMNS = ["user_id", "product_id", *ORDER_ATTRS, "unique_key"]
USER_PRODUCT_FEATURES = ["user_product__total_orders", "user_product__add_to_cart_order_mean",
                         "user_product__reordered_mean"]


def flag_train_users(orders: DataFrame) -> DataFrame:
    """Orders with ``is_train_user``: the user has a (canonical) train order.

    A window per user (at most ~100 orders each) marks the orders, which
    are far fewer than lines, so the flag reaches the lines through the
    order join instead of a second shuffle of the lines by user.
    """
    is_train = (canonical_eval_set("eval_set") == "train")
    return orders.withColumn(
        "is_train_user", F.max(is_train).over(Window.partitionBy("user_id")))


def pair_history(details: DataFrame, order_by: str = "order_id") -> DataFrame:
    """One row per (user, product) with its first line's order attributes
    and the pair's purchase activity, from one grouped aggregate.

    The kept line is the one with the lowest ``order_by`` value
    (``order_id`` by default, ``order_number`` for the earliest purchase).
    """
    first = F.min(F.struct(F.col(order_by).alias("_by"), *[F.col(c) for c in ORDER_ATTRS]))
    agg = details.groupBy("user_id", "product_id").agg(
        first.alias("_first"),
        F.count("order_id").alias("user_product__total_orders"),
        F.avg("add_to_cart_order").alias("user_product__add_to_cart_order_mean"),
        F.avg("reordered").alias("user_product__reordered_mean"))
    return agg.select(
        "user_id", "product_id", *[F.col(f"_first.{c}").alias(c) for c in ORDER_ATTRS],
        pair_key("user_id", "product_id").alias("unique_key"), *USER_PRODUCT_FEATURES)


def flagged_details(orders: DataFrame, prior: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Prior line details carrying ``is_train_user`` from their order.

    ``user_id`` and ``product_id`` are never null in valid tables; saying
    so up front gives the pair, product and user aggregates one identical
    details plan, so Spark scans and shuffles the lines once and reuses
    that exchange for all three instead of inferring a different filter
    (and a separate shuffle) for each.
    """
    keyed_orders = orders.where(F.col("user_id").isNotNull())
    keyed_lines = prior.where(F.col("product_id").isNotNull())
    n_lines = prior.count() if n_lines is None else n_lines
    return order_details(keyed_lines, flag_train_users(keyed_orders), ("is_train_user",), n_lines)


def candidate_pairs(flagged: DataFrame, order_by: str = "order_id") -> DataFrame:
    """Pairs bought in prior orders by users who have a train order.

    ``flagged`` is the output of :func:`flagged_details`.
    """
    return pair_history(flagged.where("is_train_user"), order_by).select(*CANDIDATE_COLUMNS)


def reorder_labels(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """``label`` = 1 when the candidate is among the train (user, product) pairs."""
    marked = pairs.select(*KEYS).distinct().withColumn("_in_train", F.lit(1))
    return (candidates.join(marked, KEYS, "left")
            .withColumn("label", F.coalesce("_in_train", F.lit(0)).cast("int"))
            .drop("_in_train"))


def user_product_features(details: DataFrame) -> DataFrame:
    """Per (user, product): line count, mean cart position, mean reorder flag."""
    return details.groupBy("user_id", "product_id").agg(
        F.count("order_id").alias("user_product__total_orders"),
        F.avg("add_to_cart_order").alias("user_product__add_to_cart_order_mean"),
        F.avg("reordered").alias("user_product__reordered_mean"))


def product_features(details: DataFrame) -> DataFrame:
    """Per product over every user: orders, users, means over its lines.

    Summed up from the (user, product) pairs, so no line is copied for a distinct count.
    """
    return features_from_sums(product_sums(details))


def product_category_features(features: DataFrame, products: DataFrame) -> DataFrame:
    """Product features of catalogue products, with aisle and department ids."""
    cats = products.select("product_id", F.col("aisle_id").alias("product__aisle_id"),
                           F.col("department_id").alias("product__department_id"))
    return features.join(cats, "product_id")


def user_features(details: DataFrame) -> DataFrame:
    """Per user: orders, lines, mean gap and reorder rate over lines, modes.

    Lines are summed up by order first, as all lines of an order share its
    weekday, hour and gap. What is left per user are their orders, from which
    the modes are read: the value with most lines, ties to the smallest.
    """
    by_order = details.groupBy("order_id", "user_id", "order_dow", "order_hour_of_day", "days_since_prior_order").agg(
        F.count("order_id").alias("lines"), F.count("reordered").alias("flags"), F.sum("reordered").alias("reorders"))
    gap = F.col("days_since_prior_order")
    users = by_order.groupBy("user_id").agg(
        F.collect_set("order_id").alias("orders"), F.sum("lines").alias("user__product_count"),
        F.sum(gap * F.col("lines")).alias("days"), F.sum(F.when(gap.isNotNull(), F.col("lines"))).alias("gaps"),
        F.sum("reorders").alias("reorders"), F.sum("flags").alias("flags"),
        F.collect_list(F.struct("order_dow", "order_hour_of_day", "lines")).alias("times"))
    return users.select(
        "user_id", F.size("orders").cast("long").alias("user__order_count"), "user__product_count",
        F.try_divide("days", "gaps").alias("user__days_since_prior_order_mean"),
        F.try_divide(F.col("reorders").cast("double"), "flags").alias("user__reordered_mean"),
        _weighted_mode("times", "order_dow").alias("user__most_dow"),
        _weighted_mode("times", "order_hour_of_day").alias("user__most_hod"))


def _weighted_mode(times: str, field: str) -> Column:
    """The value of ``field`` with most lines in an array of structs; ties to the smallest, nulls left out."""
    values = F.array_sort(F.array_distinct(F.filter(F.col(times)[field], lambda v: v.isNotNull())))
    lines = lambda v: F.aggregate(times, F.lit(0).cast("long"), lambda n, t: n + F.when(t[field] == v, t["lines"]).otherwise(0))
    counts = F.transform(values, lines)
    return F.get(values, (F.array_position(counts, F.array_max(counts)) - 1).cast("int"))


def user_product_time_modes(details: DataFrame) -> DataFrame:
    """Most frequent weekday and hour per (user, product); ties to the smallest."""
    return details.groupBy("user_id", "product_id").agg(
        F.mode("order_dow", deterministic=True).alias("user_product__most_dow"),
        F.mode("order_hour_of_day", deterministic=True).alias("user_product__most_hod"))


def product_time_modes(details: DataFrame) -> DataFrame:
    """Most frequent weekday and hour per product; ties to the smallest.

    ``mode`` keeps a small value -> count map per group and merges the maps
    partially, so the hot product is combined map-side like any other.
    """
    return details.groupBy("product_id").agg(
        F.mode("order_dow", deterministic=True).alias("product__most_dow"),
        F.mode("order_hour_of_day", deterministic=True).alias("product__most_hod"))


def feature_table(orders: DataFrame, prior: DataFrame, train: DataFrame,
                  products: DataFrame, order_by: str = "order_id") -> DataFrame:
    """The labelled 24-column feature table, one row per candidate pair.

    Train users are flagged on the orders before the line join, the pair
    aggregate yields candidates and their activity together, and product
    and user aggregates are joined back on their keys. Candidates whose
    product is not in the catalogue drop out with the category join.
    """
    details = flagged_details(orders, prior)
    pairs = pair_history(details.where("is_train_user"), order_by)
    labelled = reorder_labels(pairs, train_pairs(train, orders))
    products_f = product_category_features(product_features(details), products)
    users_f = user_features(details)
    out = labelled.join(products_f, "product_id").join(users_f, "user_id")
    return out.select(*[f.name for f in FEATURE_TABLE.fields])


def model_dataset(features: DataFrame) -> DataFrame:
    """Keys, the 18 raw features and the label (unique_key and modes dropped)."""
    return features.select(*KEYS, *RAW_FEATURES, "label")


PRODUCT_COLUMNS = [f.name for f in FEATURE_TABLE.fields if f.name.startswith("product__")]
SUM_COLUMNS = ["n_orders", "n_users", "n_lines", "sum_cart", "sum_reordered", "sum_days",
               "n_days"]


def product_sums(details: DataFrame) -> DataFrame:
    """Per product, the additive parts of its features.

    Every order belongs to one user, so a product's distinct orders are the
    sum over its (user, product) pairs of the pair's distinct orders, and
    its distinct users are its pair count; the means are sums over counts.
    Sums of any set of users therefore add up, which is what lets a
    refresh move product features by the changed users' part alone.
    """
    pairs = details.groupBy("user_id", "product_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.lit(1).cast("long").alias("n_users"),
        F.count("order_id").alias("n_lines"),
        F.sum("add_to_cart_order").cast("long").alias("sum_cart"),
        F.sum("reordered").cast("long").alias("sum_reordered"),
        F.sum("days_since_prior_order").alias("sum_days"),
        F.count("days_since_prior_order").alias("n_days"))
    return pairs.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def features_from_sums(sums: DataFrame) -> DataFrame:
    """Orders, users and means of each product from its sums."""
    def mean(total: str, count: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))

    return sums.where(F.col("n_lines") > 0).select(
        "product_id",
        F.col("n_orders").alias("product__total_orders"),
        mean("sum_cart", "n_lines").alias("product__add_to_cart_order_mean"),
        F.col("n_users").alias("product__total_users"),
        mean("sum_reordered", "n_lines").alias("product__reordered_mean"),
        F.when(F.col("n_days") > 0, mean("sum_days", "n_days"))
        .alias("product__days_since_prior_order_mean"))


def changed_users(orders: DataFrame, prior: DataFrame, train: DataFrame,
                  since: Column) -> DataFrame:
    """Distinct users with an order row, or a prior or train line, that
    arrived after ``since`` (a timestamp column expression).

    A line names only its order, so the owners of new lines are found by a
    semi join of the orders to the new lines' order ids, before any
    de-duplication, so only the matching orders are shuffled.
    """
    new_orders = orders.where(F.col("loaded_at") > since).select("user_id")
    new_lines = (prior.where(F.col("loaded_at") > since).select("order_id")
                 .unionByName(train.where(F.col("loaded_at") > since).select("order_id")))
    owners = orders.select("order_id", "user_id").join(new_lines, "order_id", "left_semi")
    return new_orders.unionByName(owners.select("user_id")).distinct()


def refresh_feature_table(saved: DataFrame, sums: DataFrame, orders: DataFrame,
                          prior: DataFrame, train: DataFrame, products: DataFrame,
                          since: Column) -> tuple[DataFrame, DataFrame]:
    """The feature table and product sums after the rows that arrived past
    ``since``, recomputing only what those rows can change.

    ``saved`` and ``sums`` are the table and :func:`product_sums` built from
    every row up to ``since``. Only the changed users' orders and lines are
    read in full: their rows are rebuilt from their whole history (a new
    order or line can move any of their pair, user or label values), and
    their product sums as of now minus as of ``since`` move the product
    sums. Rows of other users keep their user-side values and take fresh
    product values where their product's sums moved. No product is
    re-aggregated from all its lines, so a refresh costs what the changed
    users bought, however popular the products. The catalogue is taken as
    unchanged since the table was saved; a new catalogue calls for a full
    rebuild.

    The result has the same rows and values as a full rebuild over all
    rows (means up to floating-point rounding of the sums).
    """
    users = changed_users(orders, prior, train, since)
    user_orders = orders.join(users, "user_id", "left_semi")
    user_lines = prior.join(user_orders.select("order_id"), "order_id", "left_semi")
    n_lines = prior.count()
    now = flagged_details(user_orders, user_lines, n_lines)
    then = flagged_details(user_orders.where(F.col("loaded_at") <= since),
                           user_lines.where(F.col("loaded_at") <= since), n_lines)

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select("product_id", *[(F.col(c) * F.lit(sign)).alias(c)
                                         for c in SUM_COLUMNS])

    delta = signed(product_sums(now), 1).unionByName(signed(product_sums(then), -1))
    new_sums = (signed(sums, 1).unionByName(delta)
                .groupBy("product_id").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS]))
    touched = delta.select("product_id").distinct()
    products_f = product_category_features(features_from_sums(new_sums), products)

    pairs = pair_history(now.where("is_train_user"))
    labelled = reorder_labels(pairs, train_pairs(train, user_orders))
    fresh = labelled.join(products_f, "product_id").join(user_features(now), "user_id")

    columns = [f.name for f in FEATURE_TABLE.fields]
    kept = saved.join(users, "user_id", "left_anti")
    kept_same = kept.join(touched, "product_id", "left_anti")
    kept_moved = (kept.join(touched, "product_id", "left_semi")
                  .drop(*PRODUCT_COLUMNS)
                  .join(products_f, "product_id"))
    table = (kept_same.select(*columns)
             .unionByName(kept_moved.select(*columns))
             .unionByName(fresh.select(*columns)))
    return table, new_sums.where(F.col("n_lines") > 0)
