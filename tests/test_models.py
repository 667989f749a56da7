"""Model laws on the training set, unseen tyres, persistence, the network."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwalk import jobs
from gridwalk.plans import models, network, splits
from gridwalk.plans.features import training_set
from gridwalk.session import materialize
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split_rows(spark):
    training = materialize(jobs.training_set(spark, data_dir("sf0.01")), "training-test")
    return splits.with_group_split(training)


def test_linear_residuals_are_orthogonal_to_features(spark, split_rows):
    train = split_rows.where("split = 'train'")
    model = models.fit_models(train, names=("linear",))
    scored = model.transform(train).toPandas()
    resid = (scored["next_lap_time"] - scored["linear"]).to_numpy()
    x = np.array([v.toArray() for v in scored["features"]])
    y = scored["next_lap_time"].to_numpy()
    assert abs(resid.sum()) <= 1e-6 * np.abs(y).sum()
    for j in range(x.shape[1]):
        scale = np.abs(x[:, j] * y).sum() or 1.0
        assert abs((resid * x[:, j]).sum()) <= 1e-6 * scale, j


def test_forest_predictions_within_train_labels(spark, split_rows):
    out = models.fit_one(split_rows, "forest").toPandas()
    train = out[out.split == "train"]
    assert out.prediction.between(train.label.min(), train.label.max()).all()
    again = models.fit_one(split_rows, "forest").toPandas()
    merged = out.merge(again, on=["session_key", "driver_number", "lap_number"])
    assert np.allclose(merged.prediction_x, merged.prediction_y)


def test_gbt_beats_the_mean_on_train(spark, split_rows):
    out = models.fit_one(split_rows, "gbt").toPandas()
    train = out[out.split == "train"]
    assert np.isfinite(out.prediction).all()
    rmse = math.sqrt(((train.prediction - train.label) ** 2).mean())
    base = math.sqrt(((train.label.mean() - train.label) ** 2).mean())
    assert rmse < base


def test_tree_leaves_are_train_means(spark, split_rows):
    out = models.fit_one(split_rows, "tree").toPandas()
    assert out.prediction.nunique() <= 32
    train = out[out.split == "train"]
    for value, group in train.groupby("prediction"):
        assert math.isclose(group.label.mean(), value, rel_tol=1e-9)


def test_compare_models_laws(spark, split_rows):
    rows = {r.model: r for r in models.compare_models(split_rows).collect()}
    assert set(rows) == {"linear", "forest", "gbt", "tree", "mean"}
    four = [rows[m].rmse for m in ("linear", "forest", "gbt", "tree")]
    assert all(math.isfinite(v) and v >= 0 for v in four)
    assert rows["mean"].rmse <= sum(four) / 4 + 1e-12
    counts = {(r.method, r.split): r.n_rows for r in splits.split_counts(split_rows).collect()}
    assert rows["mean"].n_train == counts[("group", "train")]
    assert rows["mean"].n_test == counts[("group", "test")]


def test_ensemble_mean_is_the_mean(spark, split_rows):
    out = models.ensemble_report(split_rows).toPandas()
    four = out[["linear", "forest", "gbt", "tree"]].mean(axis=1)
    assert np.allclose(out.mean_prediction, four, rtol=1e-12)


def test_unseen_tyre_scores(spark, split_rows):
    rows = split_rows.withColumn(
        "current_tire", F.when(F.col("split") == "test", F.lit("ONLY_IN_TEST"))
        .otherwise(F.col("current_tire")))
    out = models.fit_one(rows, "linear").where("split = 'test'").toPandas()
    assert len(out) > 0 and np.isfinite(out.prediction).all()


def test_current_lap_model_recovers_the_identity_and_reloads(spark, scratch):
    rows = materialize(splits.row_split(jobs.lap_features(spark, data_dir("sf0.01"))), "rows")
    model = models.fit_current_lap_model(rows)
    report = models.current_lap_report(model, rows).first()
    counts = rows.groupBy("split").count().collect()
    assert {r.split: r["count"] for r in counts} == {"train": report.n_train, "test": report.n_test}
    assert report.rmse < 1e-3
    path = os.path.join(scratch, "current-lap-model")
    models.save_model(model, path)
    a = models.score_current_lap(model, rows).toPandas()
    b = models.score_current_lap(models.load_model(path), rows).toPandas()
    merged = a.merge(b, on=["session_key", "driver_number", "lap_number"])
    assert np.allclose(merged.prediction_x, merged.prediction_y)
    assert (merged.prediction_x - merged.label_x).abs().max() <= 0.01


def test_network_learns_a_planted_signal(spark, scratch):
    rng = np.random.default_rng(7)
    n = 4000
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 90.0 + 3.0 * x1 - 2.0 * x2 + rng.normal(scale=0.1, size=n)
    pdf = {"session_key": ["1"] * n, "driver_number": list(range(n)), "lap_number": [1] * n,
           "x1": x1.tolist(), "x2": x2.tolist(), "y": y.tolist()}
    import pandas as pd
    df = spark.createDataFrame(pd.DataFrame(pdf)).repartition(4)
    df = df.withColumn("split", F.when(F.col("driver_number") % 5 == 0, "test").otherwise("train"))
    model, history = network.train_network(df.where("split = 'train'"), ["x1", "x2"], "y",
                                           epochs=5)
    assert all(math.isfinite(v) for v in history)
    path = os.path.join(scratch, "network")
    network.save_network(spark, model, path)
    loaded = network.load_network(spark, path)
    m = network.holdout_metrics(network.score(df, loaded), "y").first()
    assert math.isclose(m.rmse ** 2, m.mse, rel_tol=1e-9) and m.mae <= m.rmse
    assert m.rmse < 0.5 * float(np.std(y))


def test_an_epoch_goes_on_with_the_moments_of_the_last(spark):
    """On one partition, two epochs equal Adam run through over both."""
    import pandas as pd
    rng = np.random.default_rng(1)
    x = rng.normal(size=(256, 2))
    rows = pd.DataFrame({"x0": x[:, 0], "x1": x[:, 1], "y": x @ [1.0, -2.0]})
    like = network.init_params(2, 0)
    state = network.start_state(like)
    for seed in (3, 4):
        (out,) = network._epoch_fn(state, like, 2, 1e-3, 64, seed)([rows])
        state = (out.wsum / out.n).to_numpy()
    params, m, v, step = like, [0.0] * 6, [0.0] * 6, 0
    for seed in (3, 4):
        order = np.random.default_rng(seed).permutation(256)
        for start in range(0, 256, 64):
            some = rows.iloc[order[start:start + 64]].to_numpy()
            step += 1
            for k, g in enumerate(network.gradients(params, some[:, :2], some[:, 2])):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                change = m[k] / (1 - 0.9 ** step) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-7)
                params = [*params[:k], params[k] - 1e-3 * change, *params[k + 1:]]
    assert state[-1] == step == 8
    assert np.allclose(state[:len(state) // 3], network.flatten(params), atol=1e-9)


def test_training_set_never_holds_unknown_tyres(spark):
    ts = training_set(jobs.lap_features(spark, data_dir("odd")))
    assert ts.where("current_tire IS NULL OR current_tire = 'TEST_UNKNOWN' "
                    "OR next_lap_time IS NULL").count() == 0


def test_select_groups_and_prediction_range(spark, split_rows):
    test_groups = splits.group_split(split_rows.drop("u", "split")).where("split = 'test'")
    chosen = splits.select_groups(split_rows, test_groups, ["circuit_key", "session_key"])
    assert chosen.count() == split_rows.where("split = 'test'").count()
    report = models.ensemble_report(split_rows)
    rng = models.prediction_range(report).first()
    pdf = report.toPandas()
    cols = ["label", "linear", "forest", "gbt", "tree", "mean_prediction"]
    assert rng.lowest == pdf[cols].min().min() and rng.highest == pdf[cols].max().max()


def test_holdout_counts_agree(spark):
    folder = data_dir("sf0.01")
    counts = {(r.method, r.split): r.n_rows for r in jobs.split_counts(spark, folder).collect()}
    compare = {r.model: r for r in jobs.compare_models_holdout(spark, folder).collect()}
    assert compare["mean"].n_train == counts[("holdout", "train")]
    assert compare["mean"].n_test == counts[("holdout", "test")]
    net = jobs.lap_time_network(spark, folder).first()
    assert (net.n_train, net.n_test) == (counts[("holdout", "train")], counts[("holdout", "test")])
    assert math.isclose(net.rmse ** 2, net.mse, rel_tol=1e-9) and net.mae <= net.rmse


def test_dummy_columns_mark_the_row_s_tyre(spark):
    rows = jobs.tyre_dummy_columns(spark, data_dir("odd")).toPandas()
    marks = [c for c in rows.columns if c.startswith("tire_")]
    expected = {(r.session_key, r.driver_number, r.lap_number): r.current_tire
                for r in jobs.training_set(spark, data_dir("odd")).collect()}
    assert len(rows) == len(expected) > 0 and (rows[marks].sum(axis=1) == 1).all()
    for r in rows.to_dict("records"):
        assert r[f"tire_{expected[r['session_key'], r['driver_number'], r['lap_number']]}"] == 1
