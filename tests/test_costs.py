"""Average cost basis and FIFO gains against a row-by-row state machine in plain Python."""

from __future__ import annotations

from collections import deque
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators.ledger import ACTIVE_ASSETS_SQL, CLEAN_LEDGER_SQL
from ledgerlens.plans import jobs
from tests.frames import duck_query

Q = Decimal("0.00000001")


def _ledger(folder):
    df = duck_query(folder, f"SELECT * FROM ({CLEAN_LEDGER_SQL}) ORDER BY owner_id, asset_id, date, txn_seq")
    df["price_eur"] = df["price_eur"].astype(object).where(df["price_eur"].notna(), None)
    return df


def _qty(v):
    return Decimal(0) if v is None or v != v else Decimal(repr(float(v))).quantize(Q)


def average_cost(rows):
    units, cost = Decimal(0), 0.0
    for q, price in rows:
        q = _qty(q)
        if q > 0:
            cost = None if (cost is None or price is None) else cost + float(q) * price
            units += q
        elif q < 0:
            if -q >= units:
                units, cost = Decimal(0), 0.0
            else:
                if cost is not None:
                    cost -= cost * float(-q) / float(units)
                units += q
    avg = None if units == 0 or cost is None else cost / float(units)
    return float(units), cost, avg


def fifo(rows):
    lots, sold, unmatched, gain, sells = deque(), Decimal(0), Decimal(0), 0.0, 0
    for q, price in rows:
        q = _qty(q)
        if q > 0:
            lots.append([q, price])
        elif q < 0:
            sells += 1
            left = -q
            sold += left
            while left > 0 and lots:
                take = min(left, lots[0][0])
                lot_price = lots[0][1]
                if gain is not None:
                    gain = None if (price is None or lot_price is None) else gain + float(take) * (price - lot_price)
                lots[0][0] -= take
                left -= take
                if lots[0][0] == 0:
                    lots.popleft()
            unmatched += left
    return sells, float(sold), float(unmatched), gain


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and np.isnan(a)):
        return (a is None or np.isnan(a)) and (b is None or (isinstance(b, float) and np.isnan(b)))
    return bool(np.isclose(a, b, rtol=1e-9, atol=1e-6))


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_average_cost_basis_matches_state_machine(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    ledger = _ledger(folder)
    active = duck_query(folder, ACTIVE_ASSETS_SQL)[["owner_id", "asset_id"]]
    got = {(r["owner_id"], r["asset_id"]): r for r in jobs.average_cost_basis(spark, folder).collect()}
    assert len(got) == len(active)
    groups = {k: g for k, g in ledger.groupby(["owner_id", "asset_id"])}
    for key in active.itertuples(index=False, name=None):
        g = groups[key]
        units, cost, avg = average_cost(zip(g["quantity"], g["price_eur"]))
        row = got[key]
        assert _close(row["units"], units) and _close(row["cost"], cost) and _close(row["avg_cost"], avg), key


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_fifo_gains_match_state_machine(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    ledger = _ledger(folder)
    got = {(r["owner_id"], r["asset_id"]): r for r in jobs.fifo_realized_gains(spark, folder).collect()}
    expected = {}
    for key, g in ledger.groupby(["owner_id", "asset_id"]):
        sells, sold, unmatched, gain = fifo(zip(g["quantity"], g["price_eur"]))
        if sells:
            expected[key] = (sold, unmatched, gain)
    assert set(got) == set(expected)
    for key, (sold, unmatched, gain) in expected.items():
        row = got[key]
        assert _close(row["sold_units"], sold) and _close(row["unmatched"], unmatched), key
        assert _close(row["realized_gain"], gain), (key, row["realized_gain"], gain)


def fifo_by_year(rows):
    """Per year of sale: units sold and unmatched, proceeds and cost (None when a price is missing)."""
    lots, years = deque(), {}
    for q, price, year in rows:
        q = _qty(q)
        if q > 0:
            lots.append([q, price])
        elif q < 0:
            y = years.setdefault(year, [Decimal(0), Decimal(0), 0.0, 0.0])
            left = -q
            y[0] += left
            while left > 0 and lots:
                take = min(left, lots[0][0])
                for k, p in ((2, price), (3, lots[0][1])):
                    y[k] = None if y[k] is None or p is None else y[k] + float(take) * p
                lots[0][0] -= take
                left -= take
                if lots[0][0] == 0:
                    lots.popleft()
            y[1] += left
    return years


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_yearly_gains_match_state_machine_and_add_up(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    got = jobs.realized_gains_by_year(spark, folder).toPandas()
    rows = {(r.owner_id, r.asset_id, r.year): r for r in got.itertuples()}
    expected = {}
    for key, g in _ledger(folder).groupby(["owner_id", "asset_id"]):
        for year, found in fifo_by_year(zip(g["quantity"], g["price_eur"], pd.to_datetime(g["date"]).dt.year)).items():
            expected[(*key, year)] = found
    assert set(rows) == set(expected) and len(rows) == len(got)
    for key, (sold, unmatched, proceeds, cost) in expected.items():
        row, gain = rows[key], None if proceeds is None or cost is None else proceeds - cost
        assert _close(row.sold_units, float(sold)) and _close(row.unmatched, float(unmatched)), key
        assert _close(row.proceeds, proceeds) and _close(row.cost, cost) and _close(row.realized_gain, gain), key
    total = got.groupby(["owner_id", "asset_id"])["realized_gain"].agg(lambda x: x.sum(skipna=False))
    for r in jobs.fifo_realized_gains(spark, folder).collect():
        assert _close(r.realized_gain, total[(r.owner_id, r.asset_id)])


def test_unrealized_gains_is_last_value_minus_average_cost(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = jobs.unrealized_gains(spark, folder).toPandas()
    report = jobs.portfolio_report(spark, folder).toPandas()
    last = report[report["date"] == report.groupby("owner_id")["date"].transform("max")]
    costs = jobs.average_cost_basis(spark, folder).toPandas()
    want = last.merge(costs, on=["owner_id", "asset_id"], how="left")
    assert len(got) == len(want)
    both = got.merge(want, on=["owner_id", "asset_id"], suffixes=("", "_w"))
    assert len(both) == len(got)
    for _, r in both.iterrows():
        assert _close(r["value"], r["value_w"]) and _close(r["cost"], r["cost_w"])
        missing = pd.isna(r["value_w"]) or pd.isna(r["cost_w"])
        gain = None if missing else r["value_w"] - r["cost_w"]
        assert _close(r["gain"], gain)
        pct = None if gain is None or r["cost_w"] == 0 else gain / r["cost_w"] * 100
        assert _close(r["gain_pct"], pct)
