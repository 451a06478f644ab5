"""Money-weighted rates against a fine grid of rates."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.functions.rates import money_weighted_rate


def _even(amounts, years, rate):
    return sum(a * (1 + rate) ** y for a, y in zip(amounts, years))


@pytest.mark.parametrize("amounts, years, expected", [
    ([100, -110], [1, 0], 0.1), ([100, -100], [1.5, 0], 0.0), ([100, -25], [2, 0], -0.5), ([100, -0.5], [1, 0], None),
    ([0, 0], [1, 0], None), ([5, -5], [0, 0], None), ([100, -100, -50], [1, 1, 0], None), ([], [], None),
    # both 10 % and 20 %: the one nearer to 0
    ([100, -230, 132], [2, 1, 0], 0.1),
    # both -20 % and 10 %
    ([100, -190, 88], [2, 1, 0], 0.1), ([1, 1], [1, 0], None), ([100, -10_100], [1, 0], 100.0)])
def test_known_rates(amounts, years, expected):
    found = money_weighted_rate(np.array(amounts, float), np.array(years, float))
    assert found is None if expected is None else found == pytest.approx(expected, abs=1e-9)


def test_no_nearer_rate_is_missed():
    rng = np.random.default_rng(6)
    grid = np.expm1(np.linspace(np.log(0.01), np.log(101), 40_001))
    solved = 0
    for _ in range(150):
        n = rng.integers(1, 30)
        years = np.append(rng.integers(0, 546, n) / 365, [545 / 365, 0])
        amounts = np.append(rng.normal(0, 100, n).round(2), [rng.uniform(0, 300), -rng.uniform(0, 300)])
        sums = sum(a * (1 + grid) ** y for a, y in zip(amounts, years))
        turns = np.flatnonzero(np.diff(np.sign(sums)))
        found = money_weighted_rate(amounts, years)
        if found is None:
            assert not len(turns)
            continue
        solved += 1
        assert abs(_even(amounts, years, found)) < 1e-6 * np.abs(amounts).sum() * max(1, 1 + found) ** 1.5
        if len(turns):
            assert abs(found) <= np.abs(grid[turns + (np.abs(grid[turns + 1]) > np.abs(grid[turns]))]).min() + 1e-2 * (1 + abs(found))
    assert solved > 50
