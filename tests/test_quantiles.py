"""Exact quantiles found by narrowing, against Spark's own percentile on the same values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwatch.models.quantiles import exact_quantile

RNG = np.random.default_rng(8)
CASES = {
    "all different": RNG.permutation(3000) / 7,
    "few values": RNG.integers(0, 4, 3000).astype(float),
    "one value nearly everywhere": np.where(RNG.random(3000) < 0.98, 5.0, RNG.random(3000) * 10),
    "long tail": RNG.pareto(0.4, 3000),
}


@pytest.mark.parametrize("case", CASES)
def test_equals_percentile(spark, case):
    rows = spark.createDataFrame([(float(v),) for v in CASES[case]] + [(None,)] * 5, "score double")
    shares = [0.0, 0.1, 0.5, 0.99, 0.9999, 1.0]
    expected = rows.agg(F.percentile("score", shares)).first()[0]
    for share, value in zip(shares, expected):
        assert math.isclose(exact_quantile(rows, "score", share, few=40), value, rel_tol=1e-12), share


def test_without_values(spark):
    assert exact_quantile(spark.createDataFrame([(None,)], "score double"), "score", 0.5) is None


def test_computes_each_value_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        computed.add(1)
        return None if i % 4 == 0 else float(i)

    rows = spark.range(1, 101).select(score("id").alias("score"))
    assert exact_quantile(rows, "score", 0.5) == 50.0
    assert computed.value == 100
