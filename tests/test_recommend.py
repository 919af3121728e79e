"""Recommendations: who gets which new products, on customers made up for the tests and on the given tables."""

import random
from collections import Counter, defaultdict

from basketlab.operators.lines import train_pairs
from basketlab.operators.recommend import purchase_histories, recommend_products, related_products
from basketlab.plans.baskets import recommend_new_products
from basketlab.sources.tables import BasketTables

PAIR = "user_id long, product_id long"


def by_user(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["user_id"], r["rank"])):
        assert r["rank"] == len(found[r["user_id"]]) + 1
        found[r["user_id"]].append(r["product_id"])
    return found


def test_related_products_are_shares_of_buyers(spark):
    histories = {1: [1, 2, 3], 2: [1, 2], 3: [1], 4: [2, 3], 5: [9]}
    rows = [(u, p) for u, ps in histories.items() for p in ps]
    found = {(r[0], r[1]): r[2] for r in related_products(spark.createDataFrame(rows, PAIR)).collect()}
    buyers = Counter(p for _, p in rows)
    expected = {(a, b): n / (buyers[a] + 20) for (a, b), n in Counter((a, b) for ps in histories.values() for a in ps for b in ps if a != b).items()}
    assert found == expected
    nearest = related_products(spark.createDataFrame(rows, PAIR), neighbours=1).collect()
    assert sorted((r[0], r[1]) for r in nearest) == [(1, 2), (2, 1), (3, 2)]


def test_two_groups_of_customers_get_their_own_products(spark):
    draw = random.Random(4)
    rows = []
    for user in range(400):
        shelf = range(0, 60) if user % 2 else range(1000, 1060)
        rows += [(user, p) for p in draw.sample(shelf, draw.choice([1, 2, 20, 45]))]
    catalogue = spark.createDataFrame([(p,) for p in [*range(60), *range(1000, 1060), 5000]], "product_id long")
    found = by_user(recommend_products(spark.createDataFrame(rows, PAIR), catalogue).collect())
    assert len(found) == 400 and all(len(x) == 10 for x in found.values())
    assert all((p < 60) == bool(user % 2) for user, products in found.items() for p in products)
    assert not {(u, p) for u, ps in found.items() for p in ps} & set(rows)


def test_few_products_and_products_outside_the_catalogue(spark):
    rows = [(1, 1), (1, 2), (1, 77), (2, 2), (2, 3), (3, 8), (4, 77)]
    catalogue = spark.createDataFrame([(p,) for p in (1, 2, 3, 4, 8)], "product_id long")
    found = by_user(recommend_products(spark.createDataFrame(rows, PAIR), catalogue).collect())
    assert found == {1: [3, 8], 2: [1, 8], 3: [2, 1, 3], 4: [1, 2, 3, 8]}
    assert recommend_products(spark.createDataFrame([], PAIR), catalogue).count() == 0


def test_recommendations_find_what_customers_buy_next(spark, mid_dir, odd_dir):
    t = BasketTables.load(spark, mid_dir)
    histories = purchase_histories(t.prior, t.orders).cache()
    found = by_user(recommend_new_products(spark, mid_dir).collect())
    own = defaultdict(set)
    for user, product in histories.collect():
        own[user].add(product)
    assert found.keys() == own.keys() and all(len(p) == 10 and not own[u] & set(p) for u, p in found.items())
    bought = {(u, p) for u, p in train_pairs(t.train, t.orders).collect()}
    catalogue = {r[0] for r in t.products.select("product_id").collect()}
    popular = [p for p, _ in sorted(Counter(p for ps in own.values() for p in ps).items(), key=lambda x: (-x[1], x[0])) if p in catalogue]
    usual = sum((u, p) in bought for u in own for p in [p for p in popular[:300] if p not in own[u]][:10])
    assert usual >= 50 and sum((u, p) in bought for u, ps in found.items() for p in ps) >= usual / 2
    assert all(len(p) == 10 for p in by_user(recommend_new_products(spark, odd_dir).collect()).values())
