"""A small feed-forward regression network trained data-parallel on Spark.

MLlib has no network regressor, so training is written as model averaging:
each epoch, every partition starts from the current weights (shipped with the
task), runs mini-batch Adam over its own rows with NumPy inside
``mapInPandas``, and emits its weights as (parameter index, weighted value,
rows) records. Adam's moments and step count travel with the weights, so an
epoch goes on where the last one ended. A ``groupBy`` on the index averages
all of them weighted by row count, combining map-side, so only one vector of
numbers (some thousand, fixed by the architecture) ever reaches the driver. Training rows
never leave the executors. Inputs and label are standardised with statistics
from one distributed aggregate.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from gridwalk.functions.keys import unit_hash

HIDDEN = (64, 64)

# The training and scoring functions run in Python workers; shipping this
# module's code with the tasks keeps them working where the package is not
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class NetworkModel:
    inputs: list[str]
    mean: np.ndarray
    scale: np.ndarray
    label_mean: float
    label_scale: float
    params: list[np.ndarray]   # W1, b1, W2, b2, W3, b3


def init_params(n_in: int, seed: int, hidden=HIDDEN) -> list[np.ndarray]:
    """Glorot-uniform weights, zero biases."""
    rng = np.random.default_rng(seed)
    sizes = [n_in, *hidden, 1]
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (a + b))
        params += [rng.uniform(-limit, limit, size=(a, b)), np.zeros(b)]
    return params


def forward(params, x):
    w1, b1, w2, b2, w3, b3 = params
    z1 = x @ w1 + b1
    h1 = np.maximum(z1, 0.0)
    z2 = h1 @ w2 + b2
    h2 = np.maximum(z2, 0.0)
    return (h2 @ w3 + b3)[:, 0], (x, z1, h1, z2, h2)


def gradients(params, x, y):
    """Gradients of the mean squared error for one mini-batch."""
    w1, b1, w2, b2, w3, b3 = params
    out, (x, z1, h1, z2, h2) = forward(params, x)
    n = len(y)
    d_out = (2.0 / n) * (out - y)[:, None]
    g_w3 = h2.T @ d_out
    g_b3 = d_out.sum(axis=0)
    d_h2 = (d_out @ w3.T) * (z2 > 0)
    g_w2 = h1.T @ d_h2
    g_b2 = d_h2.sum(axis=0)
    d_h1 = (d_h2 @ w2.T) * (z1 > 0)
    g_w1 = x.T @ d_h1
    g_b1 = d_h1.sum(axis=0)
    return [g_w1, g_b1, g_w2, g_b2, g_w3, g_b3]


def flatten(params) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(vector: np.ndarray, like) -> list[np.ndarray]:
    out, i = [], 0
    for p in like:
        out.append(vector[i:i + p.size].reshape(p.shape))
        i += p.size
    return out


def start_state(params: list[np.ndarray]) -> np.ndarray:
    """What an epoch starts from: weights, Adam's first and second moments, steps."""
    weights = flatten(params)
    return np.concatenate([weights, np.zeros(2 * weights.size + 1)])


def _epoch_fn(state: np.ndarray, shapes_like, n_in: int, lr: float, batch: int, seed: int):
    """Partition function: Adam over the partition's rows, then emit its state."""
    def run(frames):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        rng = np.random.default_rng(seed + (ctx.partitionId() if ctx else 0))
        params, m, v = (unflatten(part.copy(), shapes_like) for part in np.split(state[:-1], 3))
        b1, b2, eps, t, seen = 0.9, 0.999, 1e-7, state[-1], 0
        for pdf in frames:
            x = pdf.iloc[:, :n_in].to_numpy(dtype=np.float64)
            y = pdf.iloc[:, n_in].to_numpy(dtype=np.float64)
            order = rng.permutation(len(y))
            for s in range(0, len(y), batch):
                idx = order[s:s + batch]
                grads = gradients(params, x[idx], y[idx])
                t += 1
                for k, g in enumerate(grads):
                    m[k] = b1 * m[k] + (1 - b1) * g
                    v[k] = b2 * v[k] + (1 - b2) * g * g
                    m_hat = m[k] / (1 - b1 ** t)
                    v_hat = v[k] / (1 - b2 ** t)
                    params[k] = params[k] - lr * m_hat / (np.sqrt(v_hat) + eps)
            seen += len(y)
        if seen:
            flat = np.concatenate([*map(flatten, (params, m, v)), [t]])
            yield pd.DataFrame({"idx": np.arange(flat.size, dtype=np.int64),
                                "wsum": flat * seen, "n": np.full(flat.size, seen, dtype=np.int64)})
    return run


WEIGHT_SCHEMA = StructType([StructField("idx", LongType()), StructField("wsum", DoubleType()),
                            StructField("n", LongType())])


def standardise(df: DataFrame, inputs: list[str], label: str):
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in [*inputs, label]],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in [*inputs, label]]).first()
    mean = np.array([stats[f"m_{c}"] or 0.0 for c in inputs])
    scale = np.array([stats[f"s_{c}"] or 0.0 for c in inputs])
    scale[scale == 0] = 1.0
    lm, ls = stats[f"m_{label}"] or 0.0, stats[f"s_{label}"] or 1.0
    return mean, scale, float(lm), float(ls if ls else 1.0)


def scaled_matrix(df: DataFrame, model: NetworkModel, label: str | None = None) -> DataFrame:
    cols = [((F.col(c) - float(mu)) / float(sd)).alias(f"x{i}")
            for i, (c, mu, sd) in enumerate(zip(model.inputs, model.mean, model.scale))]
    if label is not None:
        cols.append(((F.col(label) - model.label_mean) / model.label_scale).alias("y"))
    return df.select(*cols)


def train_network(train: DataFrame, inputs: list[str], label: str, epochs: int = 5,
                  batch: int = 64, lr: float = 1e-3, validation_fraction: float = 0.2,
                  seed: int = 99, key: list[str] | None = None,
                  validate_every_epoch: bool = False) -> tuple[NetworkModel, list[float]]:
    """Fit the network; returns the model and the validation MSE (in label
    units squared) after the last epoch, or after every epoch with
    ``validate_every_epoch``. A hash of the row key holds out
    ``validation_fraction`` of the training rows for validation; validation
    only monitors the fit, it does not steer it."""
    key = key or ["session_key", "driver_number", "lap_number"]
    mean, scale, lm, ls = standardise(train, inputs, label)
    params = init_params(len(inputs), seed)
    model = NetworkModel(inputs, mean, scale, lm, ls, params)
    marked = train.withColumn("_val", unit_hash(seed, *key) < validation_fraction)
    fit_rows = scaled_matrix(marked.where(~F.col("_val")), model, label)
    val_rows = marked.where(F.col("_val"))
    history = []
    state = start_state(params)
    for epoch in range(epochs):
        fn = _epoch_fn(state, model.params, len(inputs), lr, batch, seed + epoch)
        averaged = (fit_rows.mapInPandas(fn, WEIGHT_SCHEMA)
                    .groupBy("idx").agg((F.sum("wsum") / F.sum("n")).alias("w")))
        rows = averaged.collect()
        if rows:
            for r in rows:
                state[r["idx"]] = r["w"]
            model.params = unflatten(state[:len(state) // 3].copy(), model.params)
        if validate_every_epoch or epoch == epochs - 1:
            val = score(val_rows, model).agg(
                F.avg(F.pow(F.col("prediction") - F.col(label), 2)).alias("mse")).first()["mse"]
            history.append(val)
    return model, history


def score(df: DataFrame, model: NetworkModel, prediction: str = "prediction") -> DataFrame:
    """Add predictions with a vectorised (Arrow-batched) pandas UDF."""
    params = [p.copy() for p in model.params]
    mean, scale = model.mean.copy(), model.scale.copy()
    lm, ls = model.label_mean, model.label_scale

    @F.pandas_udf(DoubleType())
    def predict(*cols: pd.Series) -> pd.Series:
        x = (np.column_stack([c.to_numpy(dtype=np.float64) for c in cols]) - mean) / scale
        out, _ = forward(params, x)
        return pd.Series(out * ls + lm)

    return df.withColumn(prediction, predict(*[F.col(c).cast("double") for c in model.inputs]))


def save_network(spark: SparkSession, model: NetworkModel, path: str) -> None:
    """Store weights and scaling as a small Parquet table."""
    rows = []
    for name, arr in [("mean", model.mean), ("scale", model.scale),
                      ("label", np.array([model.label_mean, model.label_scale]))]:
        rows += [(name, i, float(v)) for i, v in enumerate(arr)]
    rows += [(f"p{k}", i, float(v)) for k, p in enumerate(model.params) for i, v in enumerate(p.ravel())]
    meta = [("input", i, 0.0, c) for i, c in enumerate(model.inputs)]
    df = spark.createDataFrame([(a, b, c, None) for a, b, c in rows] + meta,
                               "part string, idx long, value double, name string")
    df.coalesce(1).write.mode("errorifexists").parquet(path)


def load_network(spark: SparkSession, path: str) -> NetworkModel:
    """Read a saved network (its size is fixed by the architecture)."""
    pdf = spark.read.parquet(path).toPandas()
    inputs = list(pdf[pdf.part == "input"].sort_values("idx").name)

    def arr(name):
        return pdf[pdf.part == name].sort_values("idx").value.to_numpy()

    like = init_params(len(inputs), 0)
    params = [arr(f"p{k}").reshape(p.shape) for k, p in enumerate(like)]
    label = arr("label")
    return NetworkModel(inputs, arr("mean"), arr("scale"), float(label[0]), float(label[1]), params)


def holdout_metrics(scored: DataFrame, label: str) -> DataFrame:
    """n_train, n_test and test MSE, MAE and RMSE in one aggregate."""
    is_test = F.col("split") == "test"
    err = F.col("prediction") - F.col(label)
    return (scored.agg(F.count(F.when(~is_test, 1)).alias("n_train"),
                       F.count(F.when(is_test, 1)).alias("n_test"),
                       F.avg(F.when(is_test, err * err)).alias("mse"),
                       F.avg(F.when(is_test, F.abs(err))).alias("mae"))
            .select("n_train", "n_test", "mse", "mae", F.sqrt("mse").alias("rmse")))
