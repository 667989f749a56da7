"""Relational database tables over JDBC (the driver jar must be on the
classpath; connection details are arguments, never constants)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a table (or a parenthesised subquery with an alias) in parallel.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries at once instead of one single-connection scan; filters and
    column selections on the result are pushed into those queries."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Append rows in batched inserts, at most ``max_connections`` writers."""
    out = df.coalesce(max_connections) if max_connections else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode="append", properties=props)


def unseen_rows(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key of ``batch`` that ``stored`` lacks; rows without a whole
    key are left out.

    Only stored rows between the least and greatest key values of the batch are
    looked at. A database gets these bounds with the query, so it can answer from
    an index on the keys."""
    rows = batch.dropna(subset=keys).dropDuplicates(keys)
    bounds = rows.agg(*[f(k).alias(f"{n}_{k}") for k in keys for n, f in (("least", F.min), ("greatest", F.max))]).first()
    for k in keys:
        stored = stored.where(F.col(k).between(F.lit(bounds[f"least_{k}"]), F.lit(bounds[f"greatest_{k}"])))
    return rows.join(stored.select(*keys), keys, "left_anti").select(*batch.columns)


def jdbc_batch_writer(url: str, table: str, keys: list[str], properties: dict | None = None):
    """foreachBatch sink that inserts into a database table the rows whose key it
    lacks. A batch that is tried again after it was stored, whole or in part, adds
    just what is missing. The table must exist."""
    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_jdbc(batch.sparkSession, url, table, properties)
        append_jdbc(unseen_rows(batch, stored, keys), url, table, properties)
    return write
