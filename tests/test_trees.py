"""Deep trees: splits found in one task and over the cluster, forests, saved models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from basketlab.operators.models import ReorderClassifier, fit_reorder_classifier
from basketlab.operators.trees import fit_trees, grow
from tests.test_models import FEATURES, planted


def test_a_tree_is_grown_until_its_leaves_are_pure():
    bins = np.array([[a, b] for a in range(4) for b in range(4)], np.uint8)
    labels = np.array([(a >= 2) != (b >= 1) for a, b in bins]).astype(np.uint8)
    nodes = grow(bins, labels, np.ones(16, np.uint8), 30, 2, np.random.default_rng(1))
    assert nodes.score[nodes.find(bins)].tolist() == labels.tolist()
    stump = grow(bins, labels, np.ones(16, np.uint8), 1, 2, np.random.default_rng(1))
    assert len(stump.feature) == 3


def test_pieces_of_a_tree_score_like_the_whole_tree(spark):
    rows = planted(spark).na.fill(0.0).cache()
    whole, pieces = (fit_trees(rows, FEATURES, fit_rows=n) for n in (10_000, 300))
    assert whole.pieces.count() == 1 and pieces.pieces.count() > 3
    binned = whole.transform(rows).select("user_id", "product_id", F.col("probability").alias("whole"))
    both = pieces.transform(rows).join(binned, ["user_id", "product_id"])
    assert both.count() == rows.count()
    # Ties between equally good splits may fall differently, so only nearly all rows are alike.
    assert both.where(F.abs(F.col("probability") - F.col("whole")) > 1e-6).count() <= 0.01 * rows.count()


def test_a_saved_forest_scores_the_same(spark, tmp_path):
    df = planted(spark, users=60)
    model = fit_reorder_classifier(df, "random_forest", FEATURES, seed=1, params={"numTrees": 5})
    again = ReorderClassifier.load(spark, model.save(spark, str(tmp_path / "forest")))
    a, b = ({(r.user_id, r.product_id): r.probability for r in m.score(df).collect()} for m in (model, again))
    assert a == pytest.approx(b) and len(a) == df.count()
