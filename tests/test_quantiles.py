"""Tests for exact quantiles against NumPy."""

from __future__ import annotations

import random

import numpy as np

from nearcell.operators.frames import literal_table
from nearcell.operators.quantiles import compute_exact_quantiles
from tests.comparing import assert_rows


def test_quantiles_match_numpy_across_distributions(spark):
    rng = random.Random(3)
    groups = {
        "one": [5.0],
        "two far apart": [-1e6, 9e6],
        "all equal": [256.0] * 50,
        "on bucket borders": [256.0 * step for step in range(-5, 6)],
        "inside one fine bucket": [1 + rng.random() / 1000 for _ in range(101)],
        "mostly one value": [7.5] * 300 + [rng.uniform(-900, 900) for _ in range(200)],
        "wide": [rng.uniform(4.5e6, 9.5e6) for _ in range(998)],
    }
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    df = literal_table(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, x double",
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_rows(
        compute_exact_quantiles(df.repartition(4), ["name"], "x", quantiles), expected
    )
