"""Lap-time regression with MLlib: encoders, four regressors, comparison.

Encoders are fitted on training rows only. The tyre indexer keeps unseen
levels (``handleInvalid='keep'``) and the one-hot encoder drops the last slot,
so a tyre seen only in test rows scores as the all-zero vector instead of
failing. Every fit reads one written training set (see ``session.materialize``)
so the feature plan runs once, not once per model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, functions as F

from gridwalk.plans.features import TRAINING_SET_CTE
from gridwalk.session import materialize

MODEL_SEED = 99
NEXT_LAP_INPUTS = ["previous_lap_time", "current_lap_time", "lap_time_delta",
                   "accumulated_time", "laps_on_current_tire", "box_stops"]
CURRENT_LAP_INPUTS = ["previous_lap_time", "lap_time_delta", "accumulated_time",
                      "laps_on_current_tire", "box_stops"]
MODEL_NAMES = ("linear", "forest", "gbt", "tree")
KEY = ["session_key", "driver_number", "lap_number"]


def encoding_stages(numeric: list[str], tyre_col: str = "current_tire") -> list:
    indexer = StringIndexer(inputCol=tyre_col, outputCol="tyre_index",
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    one_hot = OneHotEncoder(inputCols=["tyre_index"], outputCols=["tyre_vector"],
                            dropLast=True, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, "tyre_vector"], outputCol="features")
    return [indexer, one_hot, assembler]


def regressor(name: str, label: str, prediction: str = "prediction"):
    """The four model families with their fixed hyperparameters."""
    common = dict(featuresCol="features", labelCol=label, predictionCol=prediction)
    if name == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, **common)
    if name == "forest":
        return RandomForestRegressor(numTrees=20, maxDepth=5, maxBins=32, seed=MODEL_SEED, **common)
    if name == "gbt":
        return GBTRegressor(maxIter=20, maxDepth=5, stepSize=0.1, lossType="squared",
                            maxBins=32, seed=MODEL_SEED, **common)
    if name == "tree":
        return DecisionTreeRegressor(maxDepth=5, maxBins=32, seed=MODEL_SEED, **common)
    raise ValueError(f"unknown model {name!r}")


def fit_encoders(train: DataFrame, numeric: list[str]) -> PipelineModel:
    return Pipeline(stages=encoding_stages(numeric)).fit(train)


def fit_models(train: DataFrame, names=MODEL_NAMES, label: str = "next_lap_time",
               numeric: list[str] = NEXT_LAP_INPUTS) -> PipelineModel:
    """Fit the encoders on train rows, then each regressor on the encoded
    train rows; returns one pipeline that adds a ``<name>`` column per model.
    Scoring is a chain of projections, so aligning the models' outputs needs
    no join.

    Rows are encoded once, into a written table that all fits read. The fits run
    side by side, so short stages of one fill the cores that another leaves idle."""
    encoders = fit_encoders(train, numeric)
    encoded = materialize(encoders.transform(train).select("features", label), "encoded-rows")
    with ThreadPoolExecutor(len(names)) as pool:
        fits = [pool.submit(inheritable_thread_target(train.sparkSession)(regressor(n, label, prediction=n).fit), encoded)
                for n in names]
        return PipelineModel(stages=[*encoders.stages, *(f.result() for f in fits)])


def rmse(label: str, prediction: str):
    return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))


def predictions(scored: DataFrame, name: str, label: str = "next_lap_time") -> DataFrame:
    return scored.select(*KEY, "split", F.col(label).alias("label"),
                         F.col(name).alias("prediction"))


def compare_models(split_rows: DataFrame, races_only: bool = False,
                   label: str = "next_lap_time") -> DataFrame:
    """Fit the four models on ``split == 'train'`` rows and report test RMSE per
    model and for their unweighted mean. Every row is scored once and all
    counts and metrics come from one conditional aggregate, so no join is
    needed to put train and test counts beside the metrics."""
    train = split_rows.where(F.col("split") == "train")
    model = fit_models(train)
    is_test = F.col("split") == "test"
    if races_only:
        is_test = is_test & (F.col("session_type") == "Race")
    scored = model.transform(split_rows).withColumn(
        "mean", sum(F.col(n) for n in MODEL_NAMES) / F.lit(float(len(MODEL_NAMES))))
    names = [*MODEL_NAMES, "mean"]
    sq = {n: F.when(is_test, F.pow(F.col(n) - F.col(label), 2)) for n in names}
    metrics = scored.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(is_test, 1)).alias("n_test"),
        *[F.sqrt(F.avg(sq[n])).alias(n) for n in names])
    stacked = metrics.select("n_train", "n_test", F.explode(F.array(*[
        F.struct(F.lit(n).alias("model"), F.col(n).alias("rmse")) for n in names])).alias("m"))
    return stacked.select("m.model", "n_train", "n_test", "m.rmse")


def ensemble_report(split_rows: DataFrame, label: str = "next_lap_time") -> DataFrame:
    """Test rows with the actual value, each model's prediction and their mean."""
    model = fit_models(split_rows.where(F.col("split") == "train"))
    test = split_rows.where(F.col("split") == "test")
    scored = model.transform(test)
    return scored.select(
        *KEY, F.col(label).alias("label"), *[F.col(n) for n in MODEL_NAMES],
        (sum(F.col(n) for n in MODEL_NAMES) / F.lit(float(len(MODEL_NAMES))))
        .alias("mean_prediction"))


def prediction_range(report: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The common axis range of a predicted-versus-actual report: least and
    greatest value over the label and every prediction column, in one
    aggregate (the data behind the scatter plot's axes)."""
    columns = columns or ["label", *MODEL_NAMES, "mean_prediction"]
    return report.agg(F.least(*[F.min(c) for c in columns]).alias("lowest"),
                      F.greatest(*[F.max(c) for c in columns]).alias("highest"))


def fit_one(split_rows: DataFrame, name: str, label: str = "next_lap_time") -> DataFrame:
    """Fit one model on train rows and predict every row (train and test)."""
    model = fit_models(split_rows.where(F.col("split") == "train"), names=(name,))
    return predictions(model.transform(split_rows), name, label)


def fit_current_lap_model(split_rows: DataFrame) -> PipelineModel:
    """Unregularised least squares of the current lap time (encoders and
    model in one pipeline, so a saved model scores raw feature rows)."""
    train = split_rows.where(F.col("split") == "train")
    stages = [*encoding_stages(CURRENT_LAP_INPUTS),
              regressor("linear", "current_lap_time")]
    return Pipeline(stages=stages).fit(train)


def current_lap_report(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    scored = model.transform(split_rows)
    return scored.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        F.sqrt(F.avg(F.when(F.col("split") == "test",
                            F.pow(F.col("prediction") - F.col("current_lap_time"), 2))))
        .alias("rmse"))


def score_current_lap(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        *KEY, F.col("current_lap_time").alias("label"), "prediction")


def save_model(model: PipelineModel, path: str) -> None:
    """Save to a new folder (an existing one is an error, never replaced)."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def stand_in_metrics(training: DataFrame) -> DataFrame:
    """RMSE, MAE and MSE of the naive forecast "next lap = this lap" over all
    rows and over race rows; an empty scope has n 0 and NULL metrics."""
    err = F.col("current_lap_time") - F.col("next_lap_time")
    scoped = training.select(err.alias("e"), (F.col("session_type") == "Race").alias("race"))

    def figures(scope, cond):
        return F.struct(F.lit(scope).alias("scope"), F.count(F.when(cond, 1)).alias("n"),
                        F.avg(F.when(cond, F.col("e") * F.col("e"))).alias("mse"),
                        F.avg(F.when(cond, F.abs("e"))).alias("mae"))

    # Both scopes come from one pass over the training rows.
    both = scoped.agg(F.array(figures("all", F.lit(True)), figures("race", F.col("race"))).alias("scopes")).select(
        F.inline("scopes"))
    return both.select("scope", F.col("n").cast("long").alias("n"),
                       F.sqrt("mse").alias("rmse"), "mae", "mse")


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
REGRESSION_METRICS_SQL = f"""
WITH {TRAINING_SET_CTE},
e AS (SELECT current_lap_time - next_lap_time AS e, session_type = 'Race' AS race FROM training),
s AS (
  SELECT 'all' AS scope, count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae FROM e
  UNION ALL
  SELECT 'race', count(*) FILTER (WHERE race), avg(e * e) FILTER (WHERE race),
         avg(abs(e)) FILTER (WHERE race) FROM e)
SELECT scope, n, sqrt(mse) AS rmse, mae, mse FROM s
"""
