"""Embedding whitening: rotate and scale vectors so that their leading
components are uncorrelated and have variance one.

Equal vectors are grouped first. The covariance is fitted on the distinct
vectors, weighted by one or by their number of copies; each distinct vector is
whitened once, and its rows take the result by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridwalk.session import materialize

# Entries are rounded down to this fraction of one before anything is computed.
STEPS = 256
COMPONENTS = 4
# A component whose variance is under this share of the largest one is rounding
# error and can't be scaled to one.
LEAST_VARIANCE = 1e-12
# Rows that a task multiplies at a time.
_BLOCK = 8192
_WIDTHS = (np.int8, np.int16, np.int32, np.int64)


def pack_vector(x: np.ndarray) -> bytes:
    """A whole-number vector in the narrowest type that holds it, after a byte
    with the type's width: equal vectors have equal bytes."""
    low, high = (int(x.min()), int(x.max())) if len(x) else (0, 0)
    width = next(k for k in _WIDTHS if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return bytes([np.dtype(width).itemsize]) + x.astype(width).tobytes()


def unpack_vectors(packed: list[bytes], size: int) -> np.ndarray:
    """Packed vectors as rows of 64-bit numbers; shorter ones end in zeros."""
    rows = np.zeros((len(packed), size), np.int64)
    for row, value in zip(rows, packed):
        x = np.frombuffer(value, f"i{value[0]}", offset=1)
        row[:len(x)] = x
    return rows


def quantised_vectors(embeddings: DataFrame, column: str = "embedding", steps: int = STEPS) -> DataFrame:
    """vec_id and ``packed``: the whole numbers floor(steps * entry) of each row.

    Rows whose vector is null or holds a null or non-finite entry are dropped.
    """
    def pack(batches):
        for batch in batches:
            values = batch["vector"]
            entries = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(values.value_lengths().to_numpy(zero_copy_only=False))
            # Doubles beyond the range of 64 bits take its nearest end.
            whole = np.clip(np.floor(steps * entries), -2.0 ** 63, 2.0 ** 63 - 1024).astype(np.int64)
            packed = [pack_vector(x) for x in np.split(whole, ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(packed, pa.binary())], names=["vec_id", "packed"])

    vector = F.col(column).cast("array<double>")
    usable = vector.isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(usable).select("vec_id", vector.alias("vector"))
    return rows.mapInArrow(pack, f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, packed binary")


@dataclass
class Whitening:
    """Maps whole-number vectors to components of variance one."""

    n: int  # total weight of the fitted vectors
    sums: list[int]  # weighted sum of each dimension
    variances: np.ndarray  # of the kept components, falling
    directions: np.ndarray  # (dimensions, components), unit length
    total_variance: float

    @property
    def means(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.means) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n x - sums)^2 over the dimensions, exactly; None beyond 64 bits."""
        reach = self.n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, self.sums), default=0)
        if reach ** 2 * max(1, x.shape[1]) < 2 ** 63:
            return ((self.n * x - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = (sum((self.n * v - s) ** 2 for v, s in zip(row, self.sums)) for row in x.tolist())
        return [d if d < 2 ** 63 else None for d in exact]


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each packed vector once, with its number of ``copies``."""
    return vectors.groupBy("packed").agg(F.count(F.lit(1)).alias("copies"))


def _sum_rows(rows: DataFrame, size: int, kind: str) -> list[list]:
    """Add up arrays ``row`` that have the same ``place``, in order of place."""
    sums = rows.groupBy("place").agg(*[F.sum(F.col("row")[k].cast(kind)).alias(f"d{k}") for k in range(size)])
    return [list(r)[1:] for r in sums.orderBy("place").collect()]


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS, weight_by_copies: bool = False) -> Whitening | None:
    """Fit on ``distinct(packed, copies)``, each vector weighted by one or by its copies.

    The weighted sums come first, so the products are of centred values; each
    task adds up one matrix. Shorter vectors count as ending in zeros. Returns
    None if there is no vector; components without variance are left out.
    """
    weight = F.col("copies") if weight_by_copies else F.lit(1).cast("bigint")
    width = F.conv(F.hex(F.substring("packed", 1, 1)), 16, 10).cast("int")
    n, size = distinct.agg(F.sum(weight), F.max(((F.length("packed") - 1) / width).cast("int"))).first()
    if not n or not size:
        return None
    rows = distinct.select("packed", weight.alias("weight"))

    def blocks(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                yield (unpack_vectors(part["packed"].to_pylist(), size),
                       part["weight"].to_numpy(zero_copy_only=False))

    def add(batches):
        sums = [0] * size
        for x, w in blocks(batches):
            if int(w.sum()) * max(abs(int(x.min())), abs(int(x.max()))) < 2 ** 63:
                sums = [a + b for a, b in zip(sums, (w @ x).tolist())]
            else:
                sums = [a + sum(k * v for k, v in zip(w.tolist(), column)) for a, column in zip(sums, x.T.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([list(map(str, sums))])], names=["place", "row"])

    sums = [int(s) for s in _sum_rows(rows.mapInArrow(add, "place bigint, row array<string>"), size, "decimal(38,0)")[0]]
    means = np.array([s / n for s in sums])

    def multiply(batches):
        products = np.zeros((size, size))
        for x, w in blocks(batches):
            centred = x - means
            products += (centred * w[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(products.tolist())], names=["place", "row"])

    covariance = np.array(_sum_rows(rows.mapInArrow(multiply, "place bigint, row array<double>"), size, "double")) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > LEAST_VARIANCE * variances[-1] > 0]
    return Whitening(n, sums, variances[kept], directions[:, kept], float(np.trace(covariance)))


def whiten_vectors(distinct: DataFrame, whitening: Whitening) -> DataFrame:
    """Whiten each vector of ``distinct(packed, copies)`` once: adds ``deviation``
    (how far it is from the mean, see ``Whitening.deviations``) and ``whitened``."""
    shared = distinct.sparkSession.sparkContext.broadcast(whitening)

    def apply(batches):
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                x = unpack_vectors(part["packed"].to_pylist(), len(model.sums))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.deviations(x), pa.int64()),
                     pa.array(model.apply(x).tolist(), pa.list_(pa.float64()))],
                    names=[*part.schema.names, "deviation", "whitened"])

    return distinct.mapInArrow(apply, "packed binary, copies bigint, deviation bigint, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity: the largest
    absolute entry of their difference, each row counted once."""
    column = F.col("whitened")
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(column[i], column[j]) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every stored embedding.

    Returns a row for each usable row and component: vec_id, component (from 1,
    by falling variance), n (distinct vectors), deviation (exact; null where it
    doesn't fit 64 bits), whitened, explained (the component's share of all
    variance) and identity_error (of the whitened distinct vectors). Components
    without variance are left out, so a table of equal vectors gives no rows.
    """
    vectors = quantised_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    distinct = materialize(distinct_vectors(vectors), "distinct-vectors")
    model = fit_whitening(distinct)
    if model is None or not len(model.variances):
        return vectors.where("false").selectExpr(
            "vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    whitened = materialize(whiten_vectors(distinct, model), "whitened-vectors")
    shares = F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances])
    # One row for each vector on the right: Spark splits a vector with very many
    # rows on the left into several tasks.
    return (vectors.join(whitened.drop("copies"), "packed")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", shares[F.col("place")].alias("explained"),
                    F.lit(identity_error(whitened, len(model.variances))).alias("identity_error")))
