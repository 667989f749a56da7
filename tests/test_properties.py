"""Properties: the split hash is reproducible and bounded, splits are
disjoint, and results do not depend on partitioning."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from gridwalk import jobs
from gridwalk.functions.keys import unit_hash
from gridwalk.plans import splits
from tests.conftest import data_dir

keys = st.lists(st.tuples(st.integers(1, 10**6), st.integers(1, 99), st.integers(1, 300)),
                min_size=1, max_size=30, unique=True)


@settings(max_examples=10, deadline=None)
@given(keys, st.integers(0, 1000))
def test_unit_hash_matches_its_definition(spark, rows, seed):
    df = spark.createDataFrame(rows, "s long, d int, l int")
    got = {(r.s, r.d, r.l): r.u for r in df.select("*", unit_hash(seed, "s", "d", "l").alias("u"))
           .collect()}
    for (s, d, lap), u in got.items():
        digest = hashlib.md5(f"{seed}|{s}|{d}|{lap}".encode()).hexdigest()
        assert u == int(digest[:8], 16) / 2**32
        assert 0.0 <= u < 1.0


def test_group_split_is_disjoint_and_partitioning_free(spark):
    training = jobs.training_set(spark, data_dir("sf0.01"))
    a = splits.group_split(training).collect()
    b = splits.group_split(training.repartition(7, "lap_number")).collect()
    assert sorted(a) == sorted(b)
    marked = splits.with_group_split(training)
    both = (marked.groupBy("circuit_key", "session_key")
            .agg(F.count_distinct("split").alias("n")).where("n > 1"))
    assert both.count() == 0


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_features_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    base = _rows(jobs.lap_features(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = _rows(jobs.lap_features(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_feature_keys_are_unique(spark):
    features = jobs.lap_features(spark, data_dir("odd"))
    dup = features.groupBy("session_key", "driver_number", "lap_number").count().where("count > 1")
    assert dup.count() == 0
