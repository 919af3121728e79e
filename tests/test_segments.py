"""Customer segments on profiles made up for the tests and on the given tables."""

import numpy as np

from basketlab.operators.lines import order_details
from basketlab.operators.segments import department_profiles, describe_segments, segment_customers
from basketlab.sources.tables import BasketTables

PROFILE = "user_id long, profile array<double>"


def test_few_profiles_are_segments_of_their_own(spark):
    rows = [(u, [float(u % 4 == k) for k in range(4)]) for u in range(40)]
    found = {r["user_id"]: r["segment"] for r in segment_customers(spark.createDataFrame(rows, PROFILE), 4).collect()}
    assert len(found) == 40 and set(found.values()) == {1, 2, 3, 4}
    assert all(found[u] == found[u % 4] for u in found)
    assert segment_customers(spark.createDataFrame([], PROFILE)).count() == 0


def test_customers_are_nearest_to_their_own_centre(spark, mid_dir):
    t = BasketTables.load(spark, mid_dir)
    profiles = department_profiles(order_details(t.prior, t.orders), t.products).cache()
    segments = segment_customers(profiles).cache()
    rows = segments.join(profiles, "user_id").collect()
    x, own = np.array([r["profile"] for r in rows]), np.array([r["segment"] for r in rows])
    assert len(rows) == profiles.count() and np.allclose(x.sum(1), 1) and set(own) == set(range(1, 9))
    centres = np.array([x[own == k].mean(0) for k in range(1, 9)])
    distance = np.linalg.norm(x[:, None] - centres, axis=2)
    assert (distance[np.arange(len(own)), own - 1] <= distance.min(1) + 1e-9).mean() >= 0.99
    described = {r["segment"]: r for r in describe_segments(segments, profiles).collect()}
    assert all(described[k]["customers"] == (own == k).sum() and np.allclose(described[k]["mean_profile"], centres[k - 1]) for k in described)
