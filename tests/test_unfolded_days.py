"""Single days of a portfolio come into being after the last join, so that no shuffle or sort carries them."""

from __future__ import annotations

import re

import pytest

from ledgerlens.plans import jobs

REPORTS = [
    "portfolio_report",
    "chart_series",
    "daily_holdings",
    "price_matrix",
]


def steps_above_days(df) -> list[str]:
    """Operators that work on the rows of the last unfolding of days."""
    above = []
    for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines():
        depth, step = re.match(r"([ :+-]*)(.*)", line).groups()
        above = [(d, s) for d, s in above if d < len(depth)]
        if re.match(r"Generate (posexplode\(slice|explode\()\(?.*days", step):
            return [s.split(" ")[0] for _, s in above]
        above.append((len(depth), step))
    raise AssertionError("the plan unfolds no days")


@pytest.mark.parametrize("name", REPORTS)
def test_days_are_unfolded_last(spark, data_dir, name):
    assert set(steps_above_days(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))) <= {"Project", "Filter", "Generate"}
