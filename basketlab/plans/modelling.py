"""Modelling jobs: split, sample, prepare, fit, compare, tune, score, evaluate.

Every job starts from the saved feature table (see
:func:`basketlab.plans.features.saved_feature_table`), so modelling runs
on re-read files and never re-derives features. Random steps take a fixed
seed. Fitted models, the department category list and predictions are
written under the session's shared folder.
"""

from __future__ import annotations

import json
import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.operators import metrics as mx
from basketlab.operators import prep, sampling
from basketlab.operators.features import flagged_details, pair_history, product_category_features
from basketlab.operators.features import product_features, user_features
from basketlab.operators.lines import users_of_eval_set
from basketlab.operators.models import CLASSIFIERS, NEURAL_NETWORK, ReorderClassifier
from basketlab.operators.models import fit_reorder_classifier as fit_classifier
from basketlab.operators.selection import compare_classifiers, cv_boosted_f1
from basketlab.plans.features import FEATURE_CTES, model_dataset
from basketlab.session import new_run_dir
from basketlab.sources.schemas import KEYS, RAW_FEATURES
from basketlab.sources.tables import BasketTables, contents_id

SEED = 42
TEST_FRACTION = 0.25
TUNING_FRACTION = 0.05
FOLDS = 5
TOP_K = 20
GRID_ROUNDS = [100, 150, 200]
GRID_RATES = [0.1, 0.2, 0.3]
FINAL_ROUNDS = 150
FINAL_RATE = 0.2


def split_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model dataset with ``split``: a seeded quarter of users is 'test'."""
    return sampling.split_by_user(model_dataset(spark, data_dir), TEST_FRACTION, SEED)


_STATE: dict[tuple[str, str, int, str], object] = {}


def _memo(spark: SparkSession, data_dir: str, what: str, build):
    """Compute ``what`` once per application and state of the tables in the data folder."""
    key = (spark.sparkContext.applicationId, data_dir, contents_id(spark, data_dir), what)
    if key not in _STATE:
        _STATE[key] = build()
    return _STATE[key]


def split_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """The 'train' or 'test' rows. Fits read them many times, so they are kept as Parquet."""
    def build():
        out = new_run_dir(spark, "split_rows")
        split_by_user(spark, data_dir).write.parquet(out)
        return out
    rows = spark.read.parquet(_memo(spark, data_dir, "split_rows", build))
    return rows.where(F.col("split") == split).drop("split")


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir, "train")


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir, "test")


def _balanced_rows(spark: SparkSession, data_dir: str, one_hot: bool = False) -> DataFrame:
    """The undersampled training rows. All models are fitted on them, so they are drawn once and kept as Parquet."""
    def build():
        out = new_run_dir(spark, "balanced_rows")
        undersample(spark, data_dir).write.parquet(out)
        return out
    rows = spark.read.parquet(_memo(spark, data_dir, "balanced_rows", build))
    return prep.one_hot(rows, _categories(spark, data_dir)) if one_hot else rows


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of 5% of the training users, for tuning."""
    return sampling.sample_users(_train_rows(spark, data_dir), TUNING_FRACTION, SEED)


def _tuning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`sample_users` with department indicators. Tuning and refitting read them many times,
    so they are kept as Parquet."""
    def build():
        out = new_run_dir(spark, "tuning_rows")
        sample_users(spark, data_dir).write.parquet(out)
        return out
    return prep.one_hot(spark.read.parquet(_memo(spark, data_dir, "tuning_rows", build)), _categories(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model dataset with missing feature values set to 0."""
    return prep.fill_missing(model_dataset(spark, data_dir), RAW_FEATURES)


FILL_MISSING_SQL = f"""WITH {FEATURE_CTES}
SELECT user_id, product_id, order_number, order_dow, order_hour_of_day,
       coalesce(days_since_prior_order, 0.0) AS days_since_prior_order,
       user_product__total_orders, user_product__add_to_cart_order_mean,
       user_product__reordered_mean, product__total_orders, product__add_to_cart_order_mean,
       product__total_users, product__reordered_mean,
       coalesce(product__days_since_prior_order_mean, 0.0) AS product__days_since_prior_order_mean,
       user__order_count, user__product_count,
       coalesce(user__days_since_prior_order_mean, 0.0) AS user__days_since_prior_order_mean,
       user__reordered_mean, product__aisle_id, product__department_id, label
FROM ft"""


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the majority label cut to the minority count."""
    return sampling.undersample(_train_rows(spark, data_dir), seed=SEED)


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled model dataset with every feature rescaled to 0..1."""
    return prep.min_max_scale(prep.fill_missing(model_dataset(spark, data_dir), RAW_FEATURES),
                              RAW_FEATURES)


MIN_MAX_SCALE_SQL = "WITH f AS ({fill})\nSELECT user_id, product_id, {cols}, label FROM f".format(
    fill=FILL_MISSING_SQL.replace("\n", "\n  "),
    cols=", ".join(
        f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
        f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
        for c in RAW_FEATURES))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, the 18 filled features as one array, and the label as double."""
    return prep.assemble_array(prep.fill_missing(model_dataset(spark, data_dir), RAW_FEATURES),
                               RAW_FEATURES)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with a five-way fold, stratified by label."""
    return sampling.stratified_folds(_train_rows(spark, data_dir), FOLDS, SEED).select(
        *KEYS, "label", "fold")


def _categories(spark: SparkSession, data_dir: str) -> list[int]:
    """The department ids of the whole model dataset."""
    return _memo(spark, data_dir, "departments",
                 lambda: prep.department_categories(model_dataset(spark, data_dir)))


def one_hot_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model dataset with one indicator column per observed department id.

    The category list is stored beside the run for later scoring.
    """
    cats = _categories(spark, data_dir)
    out = new_run_dir(spark, "department_categories")
    spark.createDataFrame([(json.dumps(cats),)], "value string").coalesce(1).write.text(out)
    return prep.one_hot(model_dataset(spark, data_dir), cats)


def _one_hot_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cats = _categories(spark, data_dir)
    return (prep.one_hot(_train_rows(spark, data_dir), cats),
            prep.one_hot(_test_rows(spark, data_dir), cats))


def _fit_and_score(spark: SparkSession, data_dir: str, classifier: str,
                   params: dict | None = None) -> DataFrame:
    """Fit on the 'train' split with the raw features, score every 'test' row."""
    model = fit_classifier(_balanced_rows(spark, data_dir), classifier, RAW_FEATURES, SEED, params, balanced=True)
    return model.score(_test_rows(spark, data_dir))


def fit_reorder_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted stumps behind the preparation, save it, score the training rows."""
    model = fit_classifier(_balanced_rows(spark, data_dir), "adaboost", RAW_FEATURES, SEED, balanced=True)
    model.save(spark, new_run_dir(spark, "reorder_classifier"))
    return model.score(_train_rows(spark, data_dir))


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, 100 iterations), scored on held-out users."""
    return _fit_and_score(spark, data_dir, "logistic_regression")


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Gini tree grown to depth 30, scored on held-out users."""
    return _fit_and_score(spark, data_dir, "decision_tree")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest, scored on held-out users."""
    return _fit_and_score(spark, data_dir, "random_forest")


def adaboost_reorder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted stumps, 50 rounds at rate 1.0, scored on held-out users."""
    return _fit_and_score(spark, data_dir, "adaboost", {"n_estimators": 50, "learning_rate": 1.0})


def gradient_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 depth-3 log-loss trees at rate 0.1, scored on held-out users."""
    return _fit_and_score(spark, data_dir, "gradient_boosting")


def neural_network_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network 30-15-5, scored on held-out users."""
    return _fit_and_score(spark, data_dir, NEURAL_NETWORK)


COMPARISON_SCHEMA = T.StructType([
    T.StructField("classifier", T.StringType()),
    T.StructField("f1_mean", T.DoubleType()),
    T.StructField("f1_std", T.DoubleType()),
    T.StructField("seconds", T.DoubleType()),
])


def _with_folds(df: DataFrame) -> DataFrame:
    return sampling.stratified_folds(df, FOLDS, SEED)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold F1 (x 100, mean and population std) and time of five classifiers."""
    train, _ = _one_hot_split(spark, data_dir)
    features = prep.feature_columns(train)
    rows = compare_classifiers(_with_folds(train), list(CLASSIFIERS), features, FOLDS, SEED)
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

def _importances(spark: SparkSession, data_dir: str) -> list[tuple[str, float, int]]:
    def build():
        train = _balanced_rows(spark, data_dir, one_hot=True)
        features = prep.feature_columns(train)
        model = fit_classifier(train, "adaboost", features, SEED,
                               {"n_estimators": 50, "learning_rate": 1.0}, balanced=True)
        pairs = list(zip(features, model.model.feature_importances()))
        pairs.sort(key=lambda p: (-p[1], p[0]))
        return [(f, float(v), i + 1) for i, (f, v) in enumerate(pairs)]
    return _memo(spark, data_dir, "importances", build)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by their share of 50 boosted stumps on the training users."""
    return spark.createDataFrame(_importances(spark, data_dir), IMPORTANCE_SCHEMA)


def top_features(spark: SparkSession, data_dir: str) -> list[str]:
    """The 20 most important features, in rank order."""
    return [f for f, _, r in _importances(spark, data_dir) if r <= TOP_K]


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept features with rank and importance."""
    rows = [(r, f, v) for f, v, r in _importances(spark, data_dir) if r <= TOP_K]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def compare_models_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison on the 20 selected features, with the neural network added."""
    train, _ = _one_hot_split(spark, data_dir)
    features = top_features(spark, data_dir)
    rows = compare_classifiers(_with_folds(train), [*CLASSIFIERS, NEURAL_NETWORK], features,
                               FOLDS, SEED)
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted stumps tuned over rounds x rate by five-fold CV on 5% of users."""
    features = top_features(spark, data_dir)
    f1s = cv_boosted_f1(_with_folds(_tuning_rows(spark, data_dir)), features, GRID_RATES, GRID_ROUNDS, FOLDS, SEED)
    means = {(n, r): statistics.fmean(v) for (r, n), v in f1s.items()}
    best = min(means, key=lambda nr: (-means[nr], nr[0], nr[1]))
    rows = [(n, r, means[(n, r)], (n, r) == best) for n in GRID_ROUNDS for r in GRID_RATES]
    return spark.createDataFrame(
        rows, "n_estimators int, learning_rate double, mean_f1 double, best boolean")


def refit_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted stumps refitted on the whole tuning sample with the best grid setting, held-out scores.

    The model and its setting are saved side by side.
    """
    best = grid_search(spark, data_dir).where("best").select("n_estimators", "learning_rate")
    setting = best.first().asDict()
    _, test = _one_hot_split(spark, data_dir)
    model = fit_classifier(_tuning_rows(spark, data_dir), "adaboost", top_features(spark, data_dir), SEED, setting)
    folder = new_run_dir(spark, "refitted_reorder_model")
    model.save(spark, f"{folder}/model")
    best.write.parquet(f"{folder}/setting")
    return model.score(test).select(
        *KEYS, "label", "probability", "predict", F.lit(setting["n_estimators"]).alias("n_estimators"),
        F.lit(setting["learning_rate"]).alias("learning_rate"))


def _final_model(spark: SparkSession, data_dir: str) -> ReorderClassifier:
    def build():
        model = fit_classifier(_balanced_rows(spark, data_dir, one_hot=True), "adaboost", top_features(spark, data_dir), SEED,
                               {"n_estimators": FINAL_ROUNDS, "learning_rate": FINAL_RATE}, balanced=True)
        path = model.save(spark, new_run_dir(spark, "final_reorder_model"))
        return path
    return ReorderClassifier.load(spark, _memo(spark, data_dir, "final_model", build))


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final boosted stumps (150 rounds, rate 0.2, top 20 features), held-out scores."""
    _, test = _one_hot_split(spark, data_dir)
    return _final_model(spark, data_dir).score(test)


def predict_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs with the final model's prediction and the true label, written out."""
    _, test = _one_hot_split(spark, data_dir)
    scored = _final_model(spark, data_dir).score(test).select(*KEYS, "predict", "label")
    out = new_run_dir(spark, "reorder_predictions")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reorder_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs with the final model's probability and the true label."""
    _, test = _one_hot_split(spark, data_dir)
    return _final_model(spark, data_dir).score(test).select(*KEYS, "probability", "label")


def train_and_evaluate_reorder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out row count, accuracy, precision, recall, F1 and exact AUC of the
    final model; its held-out predictions are written beside it."""
    _, test = _one_hot_split(spark, data_dir)
    scored = _final_model(spark, data_dir).score(test)
    out = new_run_dir(spark, "heldout_predictions")
    scored.write.mode("errorifexists").parquet(out)
    scored = spark.read.parquet(out)
    m = mx.classification_metrics(scored).first()
    auc = mx.auc_of(scored, "probability")
    row = (scored.count(), m.accuracy, m.precision, m.recall, m.f1, auc)
    return spark.createDataFrame(
        [row], "test_rows long, accuracy double, precision double, recall double, "
               "f1 double, auc double")


def _reordered_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.score_by(model_dataset(spark, data_dir), "user_product__reordered_mean")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 x 2 counts of label against (user_product__reordered_mean > 0.5)."""
    return mx.confusion_matrix(_reordered_mean_scores(spark, data_dir))


_SCORED = f"""WITH {FEATURE_CTES},
sc AS (SELECT label, CAST(user_product__reordered_mean > 0.5 AS INTEGER) AS predict,
              user_product__reordered_mean AS score FROM ft)"""

CONFUSION_MATRIX_SQL = _SCORED + """,
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p))
SELECT CASE WHEN a = 1 THEN 'reorder' ELSE 'not reorder' END AS actual,
       CASE WHEN p = 1 THEN 'reorder' ELSE 'not reorder' END AS predicted,
       (SELECT count(*) FROM sc WHERE sc.label = a AND sc.predict = p) AS count
FROM cells"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and label-1 precision, recall, F1 of the reordered-mean score."""
    return mx.classification_metrics(_reordered_mean_scores(spark, data_dir))


CLASSIFICATION_METRICS_SQL = _SCORED + """,
c AS (SELECT count(*) FILTER (WHERE label = 1 AND predict = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND predict = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND predict = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND predict = 0) AS tn FROM sc)
SELECT coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the reordered-mean score against the label."""
    return mx.roc_auc(_reordered_mean_scores(spark, data_dir))


ROC_AUC_SQL = _SCORED + """,
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p,
             count(*) FILTER (WHERE label = 0) AS n FROM sc GROUP BY score),
c AS (SELECT *, sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS cn FROM g)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (cn - n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c"""


#: What a customer's habits tell about their next basket.
HABITS = ["user_product__total_orders", "user__product_count", "user__order_count"]


def _scored_with_habits(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Keys, label, probability and predict of every row, with its habits as they were before scaling."""
    habits = F.struct(*HABITS).alias("_habits")
    return _final_model(spark, data_dir).transform(rows.select("*", habits)).select(
        *KEYS, "label", "probability", "predict", "_habits.*")


def open_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prior product of users whose last order is a test order, with habits and probability.

    Candidates and features are built like the training table (no label),
    one-hot encoded with the training categories, and scored by the final model.
    """
    t = BasketTables.load(spark, data_dir)
    details = flagged_details(t.orders, t.prior)
    test_users = users_of_eval_set(t.orders, "test")
    pairs = pair_history(details.join(test_users, "user_id", "left_semi"))
    products_f = product_category_features(product_features(details), t.products)
    table = pairs.join(products_f, "product_id").join(user_features(details), "user_id")
    encoded = prep.one_hot(table.withColumn("label", F.lit(0)), _categories(spark, data_dir))
    return _scored_with_habits(spark, data_dir, encoded)


def score_test_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, probability and prediction of the rows of users with a test order, written out."""
    scored = open_order_rows(spark, data_dir).select(*KEYS, "probability", "predict")
    out = new_run_dir(spark, "test_order_scores")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def split_rows_scored(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """The 'train' or 'test' rows with habits, label and the final model's probability."""
    rows = _one_hot_split(spark, data_dir)[split == "test"]
    return _scored_with_habits(spark, data_dir, rows)
