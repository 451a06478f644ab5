"""Money-weighted rates of return: the rate at which a series of payments comes out even."""

from __future__ import annotations

import numpy as np

LOWEST, HIGHEST = -0.99, 100.0
NARROWEST = 1e-14


def money_weighted_rate(amounts: np.ndarray, years: np.ndarray) -> float | None:
    """The rate r nearest to 0, from -0.99 to 100, with sum(amounts * (1 + r) ** years) = 0.

    None when there is no such rate or the sum does not depend on r.  Over a
    range of rates, the amounts paid in and those taken out each grow with the
    rate, which bounds the sum and its slope.  Ranges that cannot hold a
    solution are left out, ranges in which the sum only rises or only falls are
    solved by halving, and others are cut in two, so that none is missed.
    """
    years, place = np.unique(np.asarray(years, float), return_inverse=True)
    amounts = np.bincount(place, np.asarray(amounts, float), len(years)) if len(years) else np.zeros(0)
    if not np.any(amounts[years > 0]):
        return None

    def split(weights: np.ndarray, log_rate: float) -> tuple[float, float]:
        grown = weights * np.exp(years * log_rate)
        return grown[grown > 0].sum(), grown[grown < 0].sum()

    found, ranges = [], [(np.log1p(LOWEST), 0.0), (0.0, np.log1p(HIGHEST))]
    while ranges:
        low, high = ranges.pop()
        (in_low, out_low), (in_high, out_high) = split(amounts, low), split(amounts, high)
        if in_low + out_high > 0 or in_high + out_low < 0:
            continue
        (up_low, down_low), (up_high, down_high) = (split(amounts * years, s) for s in (low, high))
        middle = (low + high) / 2
        if up_low + down_high > 0 or up_high + down_low < 0:
            at_low, at_high = in_low + out_low, in_high + out_high
            if at_low * at_high <= 0:
                while low < (middle := (low + high) / 2) < high:
                    if sum(split(amounts, middle)) * (at_high - at_low) < 0:
                        low = middle
                    else:
                        high = middle
                found.append(np.expm1(high if abs(high) < abs(low) else low))
        elif high - low < NARROWEST:
            found.append(np.expm1(middle))
        else:
            ranges += [(low, middle), (middle, high)]
    return float(min(found, key=abs)) if found else None
