"""Real AdaBoost (class-probability boosting, SAMME.R) of decision stumps.

MLlib has no AdaBoost, so this is a small estimator of its own. With labels
coded y = +1 / -1:

1. Each feature is cut once into at most ``max_bins`` bins: between its
   values where it has few, so that a rare 0/1 indicator keeps its cut,
   else at quantiles.
2. Each round sums row weights by (feature, bin, label) and picks the
   stump (feature, cut) with the lowest weighted Gini impurity, ties going
   to the lower feature index and then the lower cut.
3. Each leaf scores h = 0.5 * ln(p / (1 - p)), p being its weighted share
   of label 1, clipped away from 0 and 1.
4. A row's weight is exp(-learning_rate * y * F(x)), F(x) being the sum of
   the leaf scores of the row's bins so far. Stumps add up per feature, so
   a model scores with one score-per-bin array per feature.
5. The decision is F(x) > 0; the probability of label 1 is
   sigmoid(2 * F(x) / M) for M stumps; a feature's importance is its share
   of the stumps that split. A perfect stump stops the boosting early.

A booster is fitted on all its rows. Where they fit one task, that task runs
all rounds, and several independent boosters (for example one per
cross-validation fold and learning rate) take as many tasks of one job.
Somewhat larger ones are binned over all executors first, since one task can
hold several times as many rows as bin numbers. Yet larger tables are kept as
blocks of bin numbers over all executors; each round then is one stage, in
which every task sums its own weights by bin and only these sums are merged.
Scoring covers all rows, as Spark columns.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(np.float64).eps
FIT_ROWS = 200_000
"""Rows that one task holds in a fit; with 40 features they take 64 MB."""
BINNED = 4
"""How many times as many rows a task holds as bin numbers, which take 2 bytes instead of 8."""


def quantile_cuts(values: np.ndarray, max_bins: int = 32) -> list[float]:
    """At most max_bins - 1 cuts of one feature.

    A feature of at most max_bins values is cut at each value but the lowest,
    however rare; others are cut at their distinct quantiles.
    """
    found = np.unique(values)
    if len(found) > max_bins:
        return np.unique(np.quantile(values, np.arange(1, max_bins) / max_bins, method="inverted_cdf")).tolist()
    return (found[1:] if len(found) > 1 else found).tolist() or [0.0]


def bin_columns(df: DataFrame, cols: list[str], cuts: list[list[float]],
                out: str = "_bins") -> DataFrame:
    """Add ``out``: array of bin numbers, bin b of a feature being
    cuts[b-1] <= x < cuts[b]."""
    names = [f"_bin{i}" for i in range(len(cols))]
    splits = [[-math.inf, *c, math.inf] for c in cuts]
    binned = Bucketizer(splitsArray=splits, inputCols=cols, outputCols=names,
                        handleInvalid="keep").transform(df)
    return binned.withColumn(out, F.array(*[F.col(n).cast("int") for n in names])).drop(*names)


def _offsets(cuts: list[list[float]]) -> list[int]:
    """Start of each feature's bins in the flat bin numbering (+1 for invalid)."""
    sizes = [len(c) + 2 for c in cuts]
    return [int(v) for v in np.concatenate([[0], np.cumsum(sizes)])]


def flat_index(bins: str, offsets: list[int]) -> Column:
    """Flat bin ids: feature f's bin b becomes offsets[f] + b."""
    offs = F.from_json(F.lit(json.dumps(offsets[:-1])), "array<int>")
    return F.zip_with(F.col(bins), offs, lambda b, o: b + o)


def _score_of(idx: Column, scores: Column) -> Column:
    """Sum of the per-bin scores of a row's flat bin ids."""
    return F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + F.element_at(scores, i + 1))


@dataclass
class Stump:
    feature: int      # index into the feature list, -1 when no split was possible
    cut: int          # rows with bin <= cut go left
    left: float       # leaf score h of the left side
    right: float      # leaf score h of the right side


@dataclass
class BoosterSpec:
    """One booster to fit: its learning rate, rounds and training rows."""

    key: str
    learning_rate: float = 1.0
    n_estimators: int = 50
    group: int = 0      # the booster trains on the rows whose group column equals this


@dataclass
class BoostedStumps:
    """A fitted booster: binning, stumps, and scoring as Spark columns."""

    features: list[str]
    cuts: list[list[float]]
    stumps: list[Stump] = field(default_factory=list)
    learning_rate: float = 1.0

    def bin_scores(self, n_stumps: int | None = None) -> list[float]:
        """Flat score-per-bin array after the first ``n_stumps`` stumps."""
        offs = _offsets(self.cuts)
        scores = np.zeros(offs[-1])
        for s in self.stumps[:n_stumps]:
            if s.feature < 0:
                continue
            lo, hi = offs[s.feature], offs[s.feature + 1]
            scores[lo:lo + s.cut + 1] += s.left
            scores[lo + s.cut + 1:hi - 1] += s.right
        return scores.tolist()

    def truncated(self, n_stumps: int) -> "BoostedStumps":
        return BoostedStumps(self.features, self.cuts, self.stumps[:n_stumps], self.learning_rate)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of label 1 and ``predict`` (probability > 0.5)."""
        m = max(len(self.stumps), 1)
        offs = _offsets(self.cuts)
        scores = F.from_json(F.lit(json.dumps(self.bin_scores())), "array<double>")
        binned = bin_columns(df, self.features, self.cuts, "_bins")
        decision = _score_of(flat_index("_bins", offs), scores)
        prob = 1.0 / (1.0 + F.exp(-2.0 * decision / m))
        return (binned.withColumn("probability", prob)
                .withColumn("predict", (F.col("probability") > 0.5).cast("int"))
                .drop("_bins"))

    def feature_importances(self) -> list[float]:
        """Share of the splitting stumps that use each feature (sums to 1)."""
        counts = np.zeros(len(self.features))
        for s in self.stumps:
            if s.feature >= 0:
                counts[s.feature] += 1
        total = counts.sum()
        return (counts / total if total > 0 else counts).tolist()

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "cuts": self.cuts,
                           "learning_rate": self.learning_rate,
                           "stumps": [[s.feature, s.cut, s.left, s.right] for s in self.stumps]})

    @classmethod
    def from_json(cls, text: str) -> "BoostedStumps":
        d = json.loads(text)
        return cls(d["features"], d["cuts"], [Stump(*s) for s in d["stumps"]],
                   d["learning_rate"])


def _leaf_score(pos: float, neg: float) -> float:
    total = pos + neg
    p = 0.5 if total <= 0 else pos / total
    p = min(max(p, EPS), 1.0 - EPS)
    return 0.5 * math.log(p / (1.0 - p))


def best_stump(hist: np.ndarray, offsets: list[int]) -> tuple[Stump, float]:
    """Lowest weighted-Gini stump from a (flat bin, label) weight histogram.

    ``hist[i, 0]`` / ``hist[i, 1]`` are the weights of label 0 / 1 in flat
    bin i. Returns the stump and its weighted training error.
    """
    best = None
    for f in range(len(offsets) - 1):
        h = hist[offsets[f]:offsets[f + 1]]
        neg_l, pos_l = np.cumsum(h[:-1, 0]), np.cumsum(h[:-1, 1])
        neg_t, pos_t = h[:, 0].sum(), h[:, 1].sum()
        neg_r, pos_r = neg_t - neg_l, pos_t - pos_l
        wl, wr = neg_l + pos_l, neg_r + pos_r
        valid = (wl > 0) & (wr > 0)
        if not valid.any():
            continue
        with np.errstate(divide="ignore", invalid="ignore"):
            gini = (wl - (neg_l ** 2 + pos_l ** 2) / np.where(wl > 0, wl, 1)
                    + wr - (neg_r ** 2 + pos_r ** 2) / np.where(wr > 0, wr, 1))
        gini = np.where(valid, gini, np.inf)
        cut = int(np.argmin(gini))
        if best is None or gini[cut] < best[0] - 1e-12 * max(1.0, abs(best[0])):
            best = (gini[cut], f, cut, neg_l[cut], pos_l[cut], neg_r[cut], pos_r[cut])
    if best is None:  # every row in one bin of every feature: a constant leaf
        neg, pos = hist[:, 0].sum(), hist[:, 1].sum()
        leaf = _leaf_score(pos, neg)
        return Stump(-1, 0, leaf, leaf), min(pos, neg) / max(pos + neg, 1e-300)
    _, f, cut, nl, pl, nr, pr = best
    left, right = _leaf_score(pl, nl), _leaf_score(pr, nr)
    # Weighted error of the stump's class decision (leaf majority).
    err = (min(nl, pl) + min(nr, pr)) / max(nl + pl + nr + pr, 1e-300)
    return Stump(f, cut, left, right), err


def _binned_blocks(df: DataFrame, features: list[str], cuts: dict[int, list[list[float]]],
                   label: str, group: str | None) -> DataFrame:
    """Rows as blocks of one group: labels, and the bin numbers feature by feature, as bytes."""
    def run(batches):
        for batch in batches:
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for g in np.unique(values[1]):
                rows = values[1] == g
                if int(g) not in cuts:
                    continue
                bins = [np.searchsorted(np.array(c), v[rows], side="right")
                        for c, v in zip(cuts[int(g)], values[2:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(g)], pa.int32()),
                     pa.array([values[0][rows].astype(np.int8).tobytes()]),
                     pa.array([np.stack(bins).astype(np.int16).tobytes()])],
                    ["group", "labels", "bins"])

    group_col = F.col(group) if group else F.lit(0)
    return df.select(F.col(label).cast("int").alias("y"), group_col.cast("int").alias("g"),
                     *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]
                     ).mapInArrow(run, "group int, labels binary, bins binary")


def _decisions(bins: np.ndarray, scores: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Sum of the per-bin scores of each row; features that no stump uses are passed over."""
    total = np.zeros(bins.shape[1])
    for f, row in enumerate(bins):
        of_bins = scores[offsets[f]:offsets[f + 1]]
        if of_bins.any():
            total += of_bins[row]
    return total


def boost(values: np.ndarray, labels: np.ndarray, rounds: int, rate: float,
          max_bins: int) -> tuple[list[list[float]], list[Stump]]:
    """Cuts and stumps of one booster over rows held in memory."""
    cuts = [quantile_cuts(v, max_bins) for v in values.T]
    offs = _offsets(cuts)
    index = np.stack([np.searchsorted(c, v, side="right") + o
                      for c, v, o in zip(cuts, values.T, offs)], axis=1)
    cells, signs = (2 * index + labels[:, None]).ravel(), 2 * labels - 1
    decision, stumps = np.zeros(len(labels)), []
    while len(stumps) < rounds:
        log_weight = -rate * signs * decision
        weight = np.exp(log_weight - log_weight.max())
        hist = np.bincount(cells, np.repeat(weight, len(cuts)), 2 * offs[-1])
        stump, err = best_stump(hist.reshape(-1, 2), offs)
        stumps.append(stump)
        if stump.feature < 0 or err <= 0:
            break
        left = index[:, stump.feature] <= offs[stump.feature] + stump.cut
        decision += np.where(left, stump.left, stump.right)
    return cuts, stumps


def _fit_in_tasks(rows: DataFrame, features: list[str], specs: list[BoosterSpec],
                  max_bins: int) -> dict[str, BoostedStumps]:
    """Fit each booster in a task of its own that holds all its rows."""
    columns = [f"x{i}" for i in range(len(features))]
    known = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s.group).alias("group")) for i, s in enumerate(specs)])
    mine = F.transform(F.filter(known, lambda s: s["group"] == F.col("g")), lambda s: s["i"])

    def fit(table: pa.Table) -> pa.Table:
        spec = specs[table.column("spec")[0].as_py()]
        values = np.stack([table.column(x).to_numpy() for x in columns], axis=1)
        cuts, stumps = boost(values, table.column("y").to_numpy().astype(np.int64), spec.n_estimators,
                             spec.learning_rate, max_bins)
        model = BoostedStumps(features, cuts, stumps, spec.learning_rate)
        return pa.table({"key": [spec.key], "model": [model.to_json()]})

    fitted = (rows.select("y", *columns, F.explode(mine).alias("spec")).groupBy("spec")
              .applyInArrow(fit, "key string, model string").collect())
    return {r["key"]: BoostedStumps.from_json(r["model"]) for r in fitted}


def group_cuts(rows: DataFrame, sizes: dict[int, int], n_features: int, max_bins: int,
               fit_rows: int) -> dict[int, list[list[float]]]:
    """The cuts of every feature in every group of rows.

    Features with few values are cut at each of them, found over all rows; the
    quantiles of others come from about ``fit_rows`` rows, drawn by a hash.
    """
    columns = [f"x{i}" for i in range(n_features)]

    def few(batches):
        for batch in batches:
            group = batch.column("g").to_numpy()
            for g in np.unique(group).tolist():
                found = [np.unique(batch.column(x).to_numpy()[group == g]) for x in columns]
                found = [v if len(v) <= max_bins else np.arange(max_bins + 1.0) for v in found]  # more than enough to tell that they are many
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(sum(map(len, found)), g)), pa.array(np.repeat(np.arange(n_features), list(map(len, found)))),
                     pa.array(np.concatenate(found))], ["g", "feature", "value"])

    def quantiles(table: pa.Table) -> pa.Table:
        cuts = [quantile_cuts(table.column(x).to_numpy(), max_bins) for x in columns]
        return pa.table({"g": table.column("g")[:1].cast(pa.int64()), "cuts": [json.dumps(cuts)]})

    values = (rows.mapInArrow(few, "g long, feature long, value double").distinct()
              .groupBy("g", "feature").agg(F.slice(F.sort_array(F.collect_set("value")), 1, max_bins + 1).alias("values")))
    share = F.element_at(F.create_map(*[F.lit(v) for g, n in sizes.items() for v in (g, int(fit_rows / n * (1 << 30)))]), F.col("g"))
    drawn = rows.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) < share)
    cuts = {r["g"]: json.loads(r["cuts"]) for r in drawn.groupBy("g").applyInArrow(quantiles, "g long, cuts string").collect()}
    for r in values.where(F.size("values") <= max_bins).collect():
        cuts.setdefault(r["g"], [[0.0]] * n_features)[r["feature"]] = quantile_cuts(np.array(r["values"]), max_bins)
    return cuts


def boost_binned(bins: np.ndarray, labels: np.ndarray, rounds: int, rate: float, offsets: list[int]) -> list[Stump]:
    """The stumps of one booster over bin numbers, feature by feature, held in memory."""
    cells, signs = 2 * bins + labels, 2 * labels - 1
    decision, stumps = np.zeros(len(labels)), []
    while len(stumps) < rounds:
        log_weight = -rate * signs * decision
        weight = np.exp(log_weight - log_weight.max())
        sums = [np.bincount(row, weight, 2 * (end - start)) for row, start, end in zip(cells, offsets, offsets[1:])]
        stump, error = best_stump(np.concatenate(sums).reshape(-1, 2), offsets)
        stumps.append(stump)
        if stump.feature < 0 or error <= 0:
            break
        decision += np.where(bins[stump.feature] <= stump.cut, stump.left, stump.right)
    return stumps


def _fit_binned_in_tasks(rows: DataFrame, features: list[str], specs: list[BoosterSpec],
                         cuts: dict[int, list[list[float]]]) -> dict[str, BoostedStumps]:
    """Fit each booster in a task of its own that holds the bin numbers of all its rows."""
    named = rows.select("y", "g", *[F.col(f"x{i}").alias(c) for i, c in enumerate(features)])
    known = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s.group).alias("group")) for i, s in enumerate(specs)])
    mine = F.transform(F.filter(known, lambda s: s["group"] == F.col("group")), lambda s: s["i"])

    def fit(table: pa.Table) -> pa.Table:
        spec = specs[table.column("spec")[0].as_py()]
        labels = [np.frombuffer(y.as_buffer(), np.int8) for y in table.column("labels")]
        bins = [np.frombuffer(b.as_buffer(), np.int16).reshape(len(features), -1) for b in table.column("bins")]
        stumps = boost_binned(np.concatenate(bins, axis=1), np.concatenate(labels), spec.n_estimators,
                              spec.learning_rate, _offsets(cuts[spec.group]))
        model = BoostedStumps(features, cuts[spec.group], stumps, spec.learning_rate)
        return pa.table({"key": [spec.key], "model": [model.to_json()]})

    fitted = (_binned_blocks(named, features, cuts, "y", "g").select("labels", "bins", F.explode(mine).alias("spec"))
              .groupBy("spec").applyInArrow(fit, "key string, model string").collect())
    return {r["key"]: BoostedStumps.from_json(r["model"]) for r in fitted}


def _next_stumps(blocks: RDD, models: dict[int, tuple[BoosterSpec, BoostedStumps]]) -> dict[int, tuple[Stump, float]]:
    """One round of several boosters: the next stump of each and its error.

    A task sums the weights of its rows by bin and label, relative to the
    largest weight it has. The driver merges these sums, a few kilobytes per
    task and booster, so a round is one stage without a shuffle.
    """
    state = {i: (spec.group, spec.learning_rate, np.array(m.bin_scores()), _offsets(m.cuts)) for i, (spec, m) in models.items()}

    def weigh(rows):
        found: dict[int, tuple[float, np.ndarray]] = {}
        for g, labels, bins in rows:
            y = np.frombuffer(labels, np.int8).astype(np.int64)
            index = np.frombuffer(bins, np.int16).reshape(-1, len(y))
            for i, (group, rate, scores, offsets) in state.items():
                if group == g:
                    log_weight = -rate * (2 * y - 1) * _decisions(index, scores, offsets)
                    top = log_weight.max()
                    weight = np.exp(log_weight - top)
                    sums = np.concatenate([np.bincount(2 * row.astype(np.int64) + y, weight, 2 * (end - start))
                                           for row, start, end in zip(index, offsets, offsets[1:])])
                    found[i] = _merged([found[i], (top, sums)]) if i in found else (top, sums)
        return [(i, float(top), sums.tobytes()) for i, (top, sums) in found.items()]

    parts: dict[int, list[tuple[float, np.ndarray]]] = {}
    for i, top, sums in blocks.mapPartitions(weigh).collect():
        parts.setdefault(i, []).append((top, np.frombuffer(sums)))
    return {i: best_stump(_merged(found)[1].reshape(-1, 2), state[i][3]) for i, found in parts.items()}


def _merged(parts: list[tuple[float, np.ndarray]]) -> tuple[float, np.ndarray]:
    """Sums of weights that are each relative to another largest weight, given as its logarithm."""
    top = max(t for t, _ in parts)
    return top, np.sum([sums * math.exp(t - top) for t, sums in parts], axis=0)


def _fit_in_rounds(rows: DataFrame, features: list[str], specs: list[BoosterSpec],
                   cuts: dict[int, list[list[float]]]) -> dict[str, BoostedStumps]:
    """Fit boosters together over blocks of binned rows, one job a round.

    Rounds are short, so the blocks are dealt to as many tasks as run at once.
    Rows of a group lie together, so that a task weighs them for few boosters.
    """
    named = rows.select(F.col("y"), F.col("g"), *[F.col(f"x{i}").alias(c) for i, c in enumerate(features)])
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    named = named.repartitionByRange(tasks, "g", F.xxhash64(*features)) if len(cuts) > 1 else named.coalesce(tasks)
    blocks = _binned_blocks(named, features, cuts, "y", "g").rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    models = {i: (s, BoostedStumps(features, cuts[s.group], [], s.learning_rate)) for i, s in enumerate(specs) if s.group in cuts}
    open_ = dict(models)
    try:
        while open_ := {i: (s, m) for i, (s, m) in open_.items() if len(m.stumps) < s.n_estimators}:
            for i, (stump, error) in _next_stumps(blocks, open_).items():
                open_[i][1].stumps.append(stump)
                if stump.feature < 0 or error <= 0:
                    del open_[i]
    finally:
        blocks.unpersist()
    return {s.key: m for s, m in models.values()}


def fit_boosters(df: DataFrame, features: list[str], specs: list[BoosterSpec],
                 label: str = "label", group: str | None = None, max_bins: int = 32,
                 fit_rows: int = FIT_ROWS) -> dict[str, BoostedStumps]:
    """Fit several boosters, each on all rows of its group.

    ``group`` names an integer column; a booster trains on the rows whose
    group equals its ``group`` (every row is group 0 when no column is
    named). Groups of at most ``fit_rows`` rows, or nearly ``BINNED`` times as many as
    bin numbers, are fitted in one task each, larger ones over all executors,
    with the same stumps. Rows must carry no
    NULL features.
    """
    rows = df.select(F.col(label).cast("int").alias("y"), (F.col(group) if group else F.lit(0)).cast("int").alias("g"),
                     *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    # One row per group, of which there are as many as folds.
    sizes = {r["g"]: r["count"] for r in rows.groupBy("g").count().collect()}
    if max(sizes.values(), default=0) <= fit_rows:
        fitted = _fit_in_tasks(rows, features, specs, max_bins)
    else:
        fit = _fit_binned_in_tasks if max(sizes.values()) < BINNED * fit_rows else _fit_in_rounds
        fitted = fit(rows, features, specs, group_cuts(rows, sizes, len(features), max_bins, fit_rows))
    return {s.key: BoostedStumps(features, [[0.0]] * len(features), [], s.learning_rate) for s in specs} | fitted


def fit_adaboost(df: DataFrame, features: list[str], n_estimators: int = 50,
                 learning_rate: float = 1.0, label: str = "label",
                 max_bins: int = 32) -> BoostedStumps:
    """Fit one booster on every row of ``df``."""
    spec = BoosterSpec("model", learning_rate, n_estimators, 0)
    return fit_boosters(df, features, [spec], label, None, max_bins)["model"]


def score_boosters(df: DataFrame, boosters: dict[str, tuple[BoostedStumps, int]],
                   group: str, label: str = "label") -> DataFrame:
    """Confusion counts of several boosters, each on the rows of its group.

    ``boosters`` maps a key to (booster, group); boosters of one group must
    share one binning (as those of one :func:`fit_boosters` call do).
    """
    cuts = {g: b.cuts for b, g in boosters.values()}
    features = next(iter(boosters.values()))[0].features
    models = [(key, g, np.array(b.bin_scores())) for key, (b, g) in boosters.items()]
    offsets = {g: _offsets(c) for g, c in cuts.items()}

    def count(batches):
        for batch in batches:
            out = []
            for g, labels, bins in zip(*(c.to_pylist() for c in batch.columns)):
                y = np.frombuffer(labels, np.int8) == 1
                index = np.frombuffer(bins, np.int16).reshape(len(features), -1)
                for key, group_, scores in models:
                    if group_ == g:
                        said = _decisions(index, scores, offsets[g]) > 0
                        out.append((key, *(int(n.sum()) for n in (said & y, said & ~y, ~said & y, ~said & ~y))))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["key", "tp", "fp", "fn", "tn"])

    counted = _binned_blocks(df, features, cuts, label, group).mapInArrow(
        count, "key string, tp long, fp long, fn long, tn long")
    return counted.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")])
