import random
from fractions import Fraction

import numpy as np
import pytest

from tenderflow.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    nearest_rank,
)
from tests.support import make_df

RNG = random.Random(3)
GROUPS = [
    [1.0, 2.0, 3.0, 10.0],
    [7.5],
    [0.0, -0.0, 0.0, 5e-324, -5e-324],
    [49.0] * 400 + [round(RNG.lognormvariate(4, 1), 2) for _ in range(800)],
    [RNG.choice([-1, 1]) * 10 ** RNG.uniform(-300, 300) for _ in range(500)],
    # Values clustered increasingly tightly around one point exercise every refinement pass.
    [1e6 + sign * 2.0**-power for power in range(-9, 34) for sign in (-1, 1)],
]


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (group_id, value)
        for group_id, group in enumerate(GROUPS)
        for value in [*group, None]
    ]
    return make_df(spark, [*rows, (99, None), (None, 1.0)], "kind int, amount double")


def test_interpolated_quantiles_match_numpy(values):
    levels = [Fraction(0), *QUARTILES, Fraction(1)]
    actual = compute_exact_quantiles(values, "kind", "amount", levels)
    assert list(actual) == list(range(len(GROUPS)))
    for group_id, group in enumerate(GROUPS):
        expected = np.quantile(group, [float(level) for level in levels])
        assert actual[group_id] == pytest.approx(list(expected), rel=1e-15, abs=0)


def test_nearest_rank_returns_observed_values(values):
    actual = compute_exact_quantiles(
        values, "kind", "amount", [Fraction(k, 10) for k in range(1, 10)], nearest_rank
    )
    for group_id, group in enumerate(GROUPS):
        assert actual[group_id] == [
            sorted(group)[-(-k * len(group) // 10) - 1] for k in range(1, 10)
        ]
